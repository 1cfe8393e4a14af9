"""Test that JSON array files are read in a single pass, regardless of their contents."""

import json

from pyspark.sql.functions import lit

from quern.functions.documents import STRICT_JSON_OPTIONS, parse_json_object
from quern.sources.json_files import read_json_arrays
from tests.helpers import assert_rows, run_with_metrics

SCHEMA = "n bigint, name string"


def test_schema_mismatches_do_not_trigger_extra_reads(spark, tmp_path):
    # Synthetic records that intentionally put a string in the numeric field.
    text = json.dumps([{"n": "unknown", "name": f"name {n}"} for n in range(200)])
    (tmp_path / "records.json").write_text(text)
    rows, metrics = run_with_metrics(
        spark, read_json_arrays(spark, str(tmp_path), SCHEMA).collect
    )
    assert rows == [(None, f"name {n}") for n in range(200)]
    assert 0 < metrics.read < 2 * len(text)


def test_edge_case_files_match_spark_json_reader(spark, tmp_path):
    # Synthetic files, some intentionally malformed.
    valid_json = '[{"n": 1, "name": "Zoë"},\n {"name": "half", "n": 1.5}]'
    encodings = ("utf-8", "utf-8-sig", "utf-16", "utf-16-be", "utf-32-be")
    contents = [valid_json.encode(enc) for enc in encodings] + [
        b"",
        b"[]",
        b'{"n": 3}',
        b'[{"n": ',
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.json").write_bytes(content)
    expected_df = spark.read.options(**STRICT_JSON_OPTIONS).json(
        str(tmp_path), SCHEMA, multiLine=True
    )
    assert_rows(read_json_arrays(spark, str(tmp_path), SCHEMA), expected_df.collect())


def test_number_to_string_coercion_matches_parse_json_object(spark, tmp_path):
    document = '{"name": 2.50}'
    (tmp_path / "records.json").write_text(f"[{document}]")
    expected = (
        spark.range(1).select(parse_json_object(lit(document), SCHEMA)).first()[0]
    )
    assert read_json_arrays(spark, str(tmp_path), SCHEMA).collect() == [expected]
