"""Tests for readers, writers and catalog operations."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from quern.sources import catalog
from quern.sources.csv_files import read_csv, write_csv
from quern.sources.json_files import read_json_lines, write_json_lines
from quern.sources.keyed_table import KeyedTable
from quern.sources.tables import from_records, write_table
from tests.helpers import assert_rows

SCHEMA = "id bigint, note string, day date, time timestamp_ntz"
ROWS = [
    (
        2**40,
        ' a, "b"\r\nc\\ ',
        date(1999, 12, 31),
        datetime(2021, 3, 14, 2, 30, 0, 123456),
    ),
    (1, "NA", None, None),
    (None, None, None, None),
]


@pytest.fixture
def table(spark):
    return from_records(spark, ROWS, SCHEMA)


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    path = str(tmp_path / "csv")
    read_options = {"line_breaks": True, "lineSep": "\n"}
    write_csv(table, path)
    assert_rows(read_csv(spark, path, SCHEMA, **read_options), ROWS)
    inferred_df = read_csv(spark, path, columns=["id", "day"], **read_options)
    assert inferred_df.dtypes == [("id", "bigint"), ("day", "date")]


def test_json_lines_round_trip_and_append(spark, table, tmp_path):
    path = str(tmp_path / "feed")
    assert_rows(write_json_lines(table, path), ROWS)
    assert_rows(write_json_lines(table, path, append=True), ROWS * 2)
    assert read_json_lines(spark, path).columns == ["day", "id", "note", "time"]


@pytest.mark.parametrize("write", [write_csv, write_json_lines, write_table])
def test_writers_raise_if_path_exists(table, tmp_path, write):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(table, str(tmp_path))


def test_write_table_with_partitioning_and_sorting(table, tmp_path):
    assert_rows(
        write_table(table, str(tmp_path / "t"), partition_by=["day"], sort_by=["id"]),
        ROWS,
    )
    assert (tmp_path / "t" / "day=1999-12-31").is_dir()


def test_keyed_table_upsert_appends_only_newer_versions(spark, tmp_path):
    schema = "key string, version int, value string"
    keyed_table = KeyedTable(spark, str(tmp_path / "log"), schema, ["key"], ["version"])
    first_batch = [("a", 2, "new"), (None, 1, "x")]
    second_batch = [("a", 1, "old"), (None, 3, None)]
    assert keyed_table.read().isEmpty()
    for batch in (first_batch, second_batch, first_batch):
        keyed_table.upsert(from_records(spark, batch, schema))

    expected = [("a", 2, "new"), (None, 3, None)]
    assert_rows(keyed_table.read(), expected)
    assert spark.read.parquet(keyed_table.path).count() == 3
    assert_rows(
        spark.read.parquet(keyed_table.compact(str(tmp_path / "compact")).path),
        expected,
    )


def test_catalog_rejects_drops_that_would_delete_files(spark, table, tmp_path):
    catalog.recreate_database(spark, "guarded", str(tmp_path / "first"))
    table.write.saveAsTable("guarded.managed")

    with pytest.raises(ValueError, match="would delete files"):
        catalog.recreate_database(spark, "guarded", str(tmp_path / "second"))
    with pytest.raises(ValueError, match="would delete files"):
        catalog.drop_table(spark, "guarded.managed")
    with pytest.raises(FileExistsError):
        catalog.save_table(table, "guarded.other", str(tmp_path / "first"))
    assert_rows(spark.table("guarded.managed"), ROWS)


@pytest.mark.parametrize("can_move", [True, False])
def test_recreate_database_drops_tables_and_preserves_files(
    spark, table, tmp_path, monkeypatch, can_move
):
    if not can_move:
        monkeypatch.setattr(catalog, "_relocate", lambda *_: False)
    catalog.recreate_database(spark, "rebuilt", str(tmp_path / "first"))
    catalog.save_table(table, "rebuilt.inside", str(tmp_path / "first" / "inside"))

    catalog.recreate_database(spark, "rebuilt", str(tmp_path / "second"))

    assert catalog.list_tables(spark, "rebuilt").isEmpty()
    assert_rows(spark.read.parquet(str(tmp_path / "first" / "inside")), ROWS)
