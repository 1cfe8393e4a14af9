"""Result type for jobs that return a main DataFrame and accompanying reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quern.runtime import run_in_parallel, make_scratch_path
from quern.sources.json_files import write_json_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows`` and named ``reports``, as DataFrames callers can use directly."""

    rows: DataFrame
    reports: Mapping[str, DataFrame]

    def deliver(self, output_dir: str | None = None) -> DataFrame:
        """Write each report as JSON Lines to ``<output_dir>/<name>`` and return ``rows``.

        ``output_dir`` defaults to a new directory under the shared checkpoint directory.
        """
        spark = self.rows.sparkSession
        report_dir = output_dir or make_scratch_path(spark, "reports")

        def write_report(name: str) -> None:
            write_json_lines(self.reports[name], f"{report_dir}/{name}")
            logger.info("wrote report %s/%s", report_dir, name)

        run_in_parallel(spark, write_report, self.reports)
        return self.rows
