"""Document quality rules, with failures stored as a bitmask in a metrics table.

The text is scanned once to compute metrics and evaluate every rule. Policies and ablations then
read only the stored table, which encodes each document's failures in a single integer.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    inline,
    lit,
    struct,
    when,
)

from quern.functions.numeric import sum_of
from quern.llm.rows import flat_map_rows, text_bytes
from quern.llm.shingles import shingle_hashes
from quern.runtime import make_scratch_path
from quern.sources.tables import write_table

REPEAT_WINDOW = 3
WHITE_SPACE = b" \t\n\v\f\r"
# UTF-8 leading bytes of non-ASCII characters, all of which count as letters.
LEADING_BYTES = bytes(range(0xC0, 0x100))
# Maps each character-count metric to the first UTF-8 bytes of the characters it counts.
CHARACTER_CLASSES = {
    "word_chars": bytes(byte for byte in range(0x80) if byte not in WHITE_SPACE)
    + LEADING_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + LEADING_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_sentence_marks": b".!?",
}
METRIC_COLUMNS = (
    "n_words",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


# Failure condition per rule. A rule's index is its bit in stored tables, so only append new rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: col("n_words") < 50,
    "repetitive": lambda: _exceeds_percent("n_repeat_words", 50, "n_words"),
    "symbol_heavy": lambda: _exceeds_percent("n_symbols", 10, "n_words"),
    "duplicate_lines": lambda: _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "few_letters": lambda: 100 * col("n_letters") < 60 * col("word_chars"),
    "shouting": lambda: _exceeds_percent("n_capitals", 50, "n_letters"),
    "short_words": lambda: col("word_chars") < 3 * col("n_words"),
    "long_words": lambda: col("word_chars") > 12 * col("n_words"),
    "no_sentences": lambda: col("n_sentence_marks") == 0,
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        passes_fatal_rules = failures.bitwiseAND(rule_mask(self.fatal)) == 0
        n_minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return passes_fatal_rules & (n_minor_failures <= self.tolerated)


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "duplicate_lines",
        "few_letters",
        "shouting",
    ),
    minor=("short_words", "long_words", "no_sentences"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, ``METRIC_COLUMNS`` and the ``failures`` bitmask for each row.

    The table is written to the new directory ``path``, or to shared scratch space by default.
    Words are split on ASCII whitespace. Null or empty text scores 0 on every metric and fails
    ``too_short``. Rows are evaluated independently, so null and duplicate ids pass through.
    Text is never truncated, and other columns are ignored.
    """
    class_masks = np.array(
        [np.isin(range(256), list(chars)) for chars in CHARACTER_CLASSES.values()]
    )

    def compute_metrics(doc_id: int | None, data: bytes) -> Iterator[tuple]:
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        char_counts = class_masks @ np.bincount(
            np.frombuffer(data, np.uint8), minlength=256
        )
        repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
        yield doc_id, len(words), *char_counts.tolist(), len(lines), *repeat_counts

    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRIC_COLUMNS))
    metrics = flat_map_rows(
        docs.select("doc_id", text_bytes()), compute_metrics, schema
    )
    failure_bits = [
        fails().cast("bigint") * rule_mask([rule]) for rule, fails in RULES.items()
    ]
    result = metrics.withColumn("failures", sum_of(failure_bits))
    return write_table(
        result, path or make_scratch_path(docs.sparkSession, "quality-ledger")
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the metrics table."""
    policy_cols = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return metrics.withColumns(policy_cols)


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Per policy and rule, count documents that fail it, are kept, and would be kept without it.

    ``implied`` is the bitmask of rules that fail whenever this rule does. The metrics are
    pre-aggregated to a count per failure bitmask. Empty input returns no rows.
    """
    failures = col("failures")
    doc_count = col("count")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_mask([rule])) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rule_mask([rule]))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]
    counts = [
        F.sum(doc_count * col(flag).cast("bigint")).alias(f"n_{flag}")
        for flag in ("failed", "kept", "kept_without")
    ]
    return (
        metrics.groupBy(failures)
        .count()
        .select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(*counts, bit_and(when(col("failed"), failures)).alias("implied"))
    )


def _count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by a shingle that occurs more than once in the text."""
    shingles = shingle_hashes(words, REPEAT_WINDOW)
    order = np.argsort(shingles)
    dup_idx = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    covered = np.zeros(len(words), bool)
    covered[
        np.append(order[dup_idx], order[dup_idx + 1])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return int(np.count_nonzero(covered))
