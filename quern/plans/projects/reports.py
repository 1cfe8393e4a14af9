"""Flatten and rank the nested arrays of decoded projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from quern.operators.cleaning import fill_from_key, first_non_blank
from quern.operators.ranking import top_k
from quern.operators.reshape import flatten_records
from quern.runtime import materialize

FILE_ORDER = ("record_id", "pos")


def fill_theme_names(projects: DataFrame) -> DataFrame:
    """Return one row per project theme, filling blank names from entries with the same code."""
    themes = flatten_records(
        projects,
        "mjtheme_namecode",
        fields={"theme_code": "code", "theme_name": "name"},
        parent={"record_id": "record_id", "project_id": "id"},
    ).select(*FILE_ORDER, "project_id", "theme_code", "theme_name")
    return fill_from_key(materialize(themes), "theme_code", "theme_name", FILE_ORDER)


def repair_summary(themes: DataFrame) -> DataFrame:
    """Count total, filled and still-missing theme names."""
    return themes.agg(
        count("*").alias("themes"),
        count_if("was_filled").alias("filled"),
        count_if(col("theme_name").isNull()).alias("still_missing"),
    )


def sector_records(projects: DataFrame) -> DataFrame:
    """Return one row per sector share, including the parent project's fields."""
    project_fields = {
        "project_id": "id",
        "countryname": "countryname",
        "totalamt": "totalamt",
        "main_sector": "sector1.Name",
    }
    sector_fields = {"sector": "Name", "share_percent": "Percent"}
    return flatten_records(
        projects,
        "majorsector_percent",
        sector_fields,
        parent={"record_id": "record_id"} | project_fields,
    ).select(*FILE_ORDER, *sector_fields, *project_fields)


def rankings(projects: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` countries and themes by frequency in a single decoding pass.

    Themes are grouped by code so that entries with a blank name are still counted.
    """

    def make_entry(category: str, item: Column, name: Column) -> Column:
        return struct(
            lit(category).alias("board"), item.alias("item"), name.alias("name")
        )

    country = make_entry("countries", col("countryname"), col("countryname"))
    themes = transform(
        "mjtheme_namecode", lambda t: make_entry("themes", t["code"], t["name"])
    )
    entries = array_append(coalesce(themes, array()), country)
    item_name = when(col("board") == "countries", col("item")).otherwise(
        first_non_blank("name", FILE_ORDER)
    )
    counts = (
        projects.select("record_id", posexplode(entries).alias("pos", "entry"))
        .select(*FILE_ORDER, "entry.*")
        .filter(col("item").isNotNull())
        .groupBy("board", "item")
        .agg(item_name.alias("item_name"), count("*").alias("n"))
    )
    top_items = top_k(counts, [desc("n"), "item"], k, by=["board"])
    return top_items.select("board", "place", "item", "item_name", "n")
