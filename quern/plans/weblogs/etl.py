"""Convert a directory of log files to validated CSV and JSON Lines outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.operators.access_log import clean_requests
from quern.operators.validation import require_no_nulls, require_same_rows
from quern.runtime import materialize, ensure_min_partitions
from quern.sources.csv_files import read_csv, write_csv
from quern.sources.json_files import write_json_lines
from quern.sources.text_files import read_lines


def convert_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    line_separator: str | None = None,
) -> DataFrame:
    """Clean plain or gzip logs and write them to ``<output_dir>/csv`` and ``<output_dir>/json``.

    The logs are parsed once. Both outputs are read back and validated against the cleaned
    requests, which are returned.
    """
    lines = ensure_min_partitions(
        read_lines(spark, input_dir, line_separator).select("line")
    )
    requests = materialize(clean_requests(lines))
    require_no_nulls(requests, ["status", "content_size"])

    write_csv(requests, f"{output_dir}/csv", lineSep="\n")
    outputs = {
        "the CSV delivery": read_csv(
            spark, f"{output_dir}/csv", requests.schema, lineSep="\n"
        ),
        "the JSON Lines delivery": write_json_lines(requests, f"{output_dir}/json"),
    }
    require_same_rows(requests, outputs)
    return requests
