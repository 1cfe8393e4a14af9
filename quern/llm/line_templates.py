"""Boilerplate line detection with a fixed-depth template tree, using only DataFrame operations.

As in log parsing (He et al. 2017), each line is routed to a *leaf* by its token count and leading
tokens. Within a leaf, token support is counted per position and low-support tokens are replaced
with a wildcard, so that "Posted in News by Ann" and "Posted in News by Bo" can share a template.
Unlike sequential insertion, this is order-independent and no task has to hold an entire leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from quern.llm.rows import ROW_KEY, broadcast_if_small, to_keyed_rows, row_key
from quern.runtime import with_computed_columns
from quern.sources.tables import snapshot

WILDCARD = "<*>"
# Tokens containing a digit, or an email or URL marker, are treated as variables before mining.
VARIABLE_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    The first ``depth`` tokens select the leaf. A line is generalised only if at least a
    ``similarity`` fraction of its remaining tokens stay constant. A template recurs if it appears
    in ``min_texts`` distinct texts, so duplicates of one document never make its lines boilerplate.
    """

    depth: int = 3
    similarity: float = 0.5
    min_texts: int = 5


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return lines with a recurring template: ``ROW_KEY``, 0-based ``line_no`` and ``template``.

    ``n_texts`` counts the texts containing the template, and ``is_first`` flags lines from the one
    with the smallest id. A null id is replaced by a hash of its text.
    """
    lines = _parse_lines(docs, config)
    frequent_leaves = snapshot(
        lines.groupBy("leaf").count().filter(col("count") >= config.min_texts)
    )
    candidates = snapshot(
        lines.join(
            broadcast_if_small(frequent_leaves.select("leaf")), "leaf", "left_semi"
        ).withColumn("form", xxhash64("line"))
    )
    templates = snapshot(_mine_templates(candidates, config))
    occurrences = snapshot(
        candidates.drop("line").join(templates.drop("template"), ["leaf", "form"])
    )
    recurring_keys = snapshot(
        occurrences.groupBy("leaf", "template_key", "text_key")
        .agg(F.min("doc_key").alias("doc_key"))
        .groupBy("leaf", "template_key")
        .agg(count("*").alias("n_texts"), F.min(struct(*ROW_KEY)).alias("first"))
        .filter(col("n_texts") >= config.min_texts)
    )
    recurring_templates = templates.join(recurring_keys, ["leaf", "template_key"]).drop(
        "template_key"
    )
    is_first = (col("text_key") == col("first.text_key")).alias("is_first")
    return occurrences.join(recurring_templates, ["leaf", "form"]).select(
        *ROW_KEY, "line_no", "template", "n_texts", is_first
    )


def drop_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines found by ``find_recurring_lines``, returning a ``row`` struct and ``n_dropped``.

    With ``keep_first``, the first text containing a template keeps those lines, so one document in
    a near-duplicate cluster stays intact. Lines are split on ``\\n``; blank lines are always kept.
    Null and empty texts are unchanged, identical texts get identical results regardless of id, and
    a text with every line removed becomes empty. Texts are never truncated; other columns pass
    through.
    """
    lines = find_recurring_lines(docs, config)
    lines_to_drop = lines.filter(~col("is_first")) if keep_first else lines
    drops_by_doc = snapshot(
        lines_to_drop.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("doomed"))
    )
    with_drops = to_keyed_rows(docs).join(
        broadcast_if_small(drops_by_doc), ROW_KEY, "left"
    )
    has_drops = isnotnull("doomed")
    with_lines = with_computed_columns(
        with_drops, {"lines": when(has_drops, split("row.text", "\n"))}
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "doomed")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda i: get("lines", i)), "\n"
    )
    text = when(has_drops, cleaned_text).otherwise(col("row.text"))
    return with_lines.select(
        col("row").withField("text", text).alias("row"),
        zeroifnull(array_size("doomed")).cast("bigint").alias("n_dropped"),
    )


def _count_occurrences(line: Column, substring: str) -> Column:
    removed_bytes = octet_length(line) - octet_length(replace(line, lit(substring)))
    return (removed_bytes / len(substring)).cast("int")


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank ``line`` and its ``leaf``, normalising spaces and masking variables."""
    raw_lines = docs.select(*row_key(), split("text", "\n").alias("lines")).select(
        *ROW_KEY, posexplode("lines").alias("line_no", "raw")
    )
    normalized = col("tidy")
    masked = col("masked")
    n_tokens = col("n_tokens")
    lines = with_computed_columns(
        raw_lines, {"tidy": trim(regexp_replace("raw", r"\s\s+|[\t-\r]", " "))}
    )
    with_wildcards = regexp_replace(
        normalized, rf"(?<!\S)\S*?(?:{VARIABLE_PATTERN})\S*", WILDCARD
    )
    lines = with_computed_columns(
        lines.filter(normalized != ""),
        {
            "masked": when(
                normalized.rlike(VARIABLE_PATTERN), with_wildcards
            ).otherwise(normalized),
            "n_tokens": _count_occurrences(normalized, " ") + 1,
        },
    )
    # A line that is mostly variables, such as a row of numbers, is content and is left unmasked.
    is_mostly_constant = (
        _count_occurrences(masked, WILDCARD) <= (1 - config.similarity) * n_tokens
    )
    lines = with_computed_columns(
        lines, {"line": when(is_mostly_constant, masked).otherwise(normalized)}
    )
    leaf = xxhash64(n_tokens, substring_index("line", " ", config.depth))
    return lines.select(*ROW_KEY, "line_no", "line", leaf.alias("leaf"))


def _mine_templates(candidates: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` and ``template_key`` for each distinct line (``leaf``, ``form``)."""
    distinct_lines = snapshot(
        candidates.groupBy("leaf", "form", "line").agg(
            count_distinct("text_key").alias("texts")
        )
    )
    tokens = split("line", " ")
    line_tokens = distinct_lines.select(
        "leaf", "form", "texts", posexplode(tokens).alias("at", "token")
    )
    suffix_tokens = line_tokens.filter(col("at") >= config.depth).select(
        "leaf", "form", "texts", "at", xxhash64("leaf", "at", "token").alias("field")
    )
    token_support = suffix_tokens.groupBy("field").agg(F.sum("texts").alias("support"))
    ranked_tokens = (
        suffix_tokens.join(
            snapshot(token_support.filter(col("support") >= config.min_texts)), "field"
        )
        .groupBy("leaf", "form")
        .agg(
            sort_array(collect_list(struct("support", "at")), asc=False).alias("ranked")
        )
    )
    # The lowest support among a line's top ``n_required`` tokens sets the threshold for all its tokens.
    n_required = ceil((size("tokens") - config.depth) * config.similarity).cast("int")
    scored = with_computed_columns(
        distinct_lines.join(ranked_tokens, ["leaf", "form"], "left"), {"tokens": tokens}
    )
    scored = with_computed_columns(
        scored, {"bar": get("ranked", n_required - 1)["support"]}
    )
    constant_positions = F.filter(
        "ranked", lambda token: 2 * token["support"] > col("bar")
    )["at"]
    masked_line = _mask_variable_tokens(col("tokens"), constant_positions, config.depth)
    template = when(isnull("bar"), col("line")).otherwise(masked_line)
    return with_computed_columns(scored, {"template": template}).select(
        "leaf", "form", "template", xxhash64("template").alias("template_key")
    )


def _mask_variable_tokens(
    tokens: Column, constant_positions: Column, depth: int
) -> Column:
    """Rebuild the line, masking all tokens except the first ``depth`` and ``constant_positions``."""
    positions = sequence(lit(0), size(tokens) - 1)
    variable_positions = array_except(
        F.filter(positions, lambda pos: pos >= depth), constant_positions
    )
    literals = transform(
        array_except(positions, variable_positions),
        lambda pos: struct(pos.alias("at"), get(tokens, pos).alias("token")),
    )
    wildcards = transform(
        variable_positions,
        lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
    )
    return array_join(sort_array(concat(literals, wildcards))["token"], " ")
