"""Synthetic documents for the corpus tests."""

import random

from pyarrow import parquet
from pyspark.sql.functions import lit

from quern.sources.tables import from_records

# Column names that could collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "doc_key",
    "text_key",
    "data",
    "count",
    "score",
    "size",
    "line",
    "a.b",
)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "naïve 😀 東京 x\x00y"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9005, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
]


def prose(seed, num_words, vocabulary=50_000):
    """Generate reproducible random text made of lowercase ASCII words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "etaoinshrd")
    )


def perturb_text(text, seed, num_edits):
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = prose(
            rng.random(), rng.randrange(3)
        ).split()
    return " ".join(words)


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = from_records(spark, rows, schema).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = parquet.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))
