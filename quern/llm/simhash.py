"""SimHash fingerprints and multi-index Hamming blocking keys, compiled by Spark codegen."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

BITS = 64
FEATURES_PER_STEP = 16


def with_simhash(df: DataFrame, features_col: str, max_features: int) -> DataFrame:
    """Replace an array of 1 to ``max_features`` hashes with their bitwise majority, ``simhash``.

    The 64 counters are updated in parallel using bit planes: plane ``k`` holds bit ``k`` of every
    counter, and carry-save adders add each hash in five operations. Counters are initialised so
    that they carry into the top plane if and only if there is a strict majority.
    """
    other_cols = [name for name in df.columns if name != features_col]
    top_plane = (max_features // 2).bit_length()
    bias = (2**top_plane - shiftright(size(features_col), 1) - 1).cast("bigint")
    planes = [f"plane_{k}" for k in range(top_plane + 1)]
    initial_planes = (
        shiftright(shiftleft(bias, BITS - 1 - k), BITS - 1) for k in range(BITS)
    )
    df = df.withColumns(dict(zip(planes, initial_planes, strict=False)))

    for offset in range(0, max_features, FEATURES_PER_STEP):
        indices = range(offset, min(offset + FEATURES_PER_STEP, max_features))
        addends = [[coalesce(plane, lit(0))] for plane in planes]
        addends[0] += [coalesce(get(features_col, i), lit(0)) for i in indices]
        df = _split_codegen_method(df)
        while any(len(terms) > 1 for terms in addends):
            df, addends = _project_addends(df, [*other_cols, features_col], addends)
            addends = _apply_adder_layer(addends)
        sums = (
            terms[0].alias(plane) for terms, plane in zip(addends, planes, strict=True)
        )
        df = df.select(*other_cols, features_col, *sums)
    return _split_codegen_method(
        df.select(*other_cols, col(planes[top_plane]).alias("simhash"))
    )


def hamming_blocks(radius: int, *scope_cols: str) -> Column:
    """Return ``simhash`` blocking keys. Fingerprints within ``radius`` bits share at least one.

    Each fingerprint is split into ``radius + 1`` blocks. Keys match only if ``scope_cols`` match.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be within 0 to {BITS - 1}")
    bounds = [BITS * block // (radius + 1) for block in range(radius + 2)]

    def hash_block(low: int, high: int) -> Column:
        bits = shiftrightunsigned(shiftleft("simhash", BITS - high), BITS - high + low)
        return xxhash64(*scope_cols, lit(low), bits)

    return array(*map(hash_block, bounds, bounds[1:]))


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Force a new codegen method to keep each one small enough to compile. Rows are unchanged."""
    return df.select(inline(array(struct(*df.columns))))


def _project_addends(
    df: DataFrame, keep_cols: list[str], addends: list[list[Column]]
) -> tuple[DataFrame, list[list[Column]]]:
    """Project each addend into its own column, because an adder references each input twice."""
    names = [
        [f"addend_{k}_{n}" for n in range(len(terms))]
        for k, terms in enumerate(addends)
    ]
    aliased = (
        term.alias(name)
        for term, name in zip(chain(*addends), chain(*names), strict=True)
    )
    return df.select(*keep_cols, *aliased), [list(map(col, plane)) for plane in names]


def _apply_adder_layer(addends: list[list[Column]]) -> list[list[Column]]:
    """Apply one adder layer, reducing groups of up to three terms to a sum and a next-plane carry."""
    sums = [[] for _ in range(len(addends) + 1)]
    for k, terms in enumerate(addends):
        for i in range(0, len(terms), 3):
            match terms[i : i + 3]:
                case [a, b, c]:
                    sums[k].append(a.bitwiseXOR(b).bitwiseXOR(c))
                    sums[k + 1].append(
                        a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))
                    )
                case [a, b] if (
                    all(len(lower) == 1 for lower in addends[:k]) and len(terms) == 2
                ):
                    sums[k].append(a.bitwiseXOR(b))
                    sums[k + 1].append(a.bitwiseAND(b))
                case remaining:
                    sums[k] += remaining
    return sums[:-1]
