"""Test benchmark decontamination and SimHash against brute-force reference results."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import explode

from quern.llm import jobs
from quern.llm.decontamination import LeakRule, drop_leaks, find_leaks, flag_leaks
from quern.llm.simhash import hamming_blocks, with_simhash
from quern.sources.tables import from_records
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows

ITEM_SCHEMA = "item_id long, text string"


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("most", [3, 11, 47, 63])
def test_simhash_is_the_bitwise_majority(spark, most):
    rng = random.Random(most)
    hash_arrays = [
        [signed(rng.getrandbits(64)) for _ in range(n)] for n in range(1, most + 1)
    ]
    majorities = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        for hashes in hash_arrays
    ]
    df = from_records(
        spark, enumerate(hash_arrays), "n int, hashes array<long>"
    ).repartition(2)
    assert_rows(with_simhash(df, "hashes", most), enumerate(map(signed, majorities)))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng, rows = random.Random(radius), []
    for pair in range(300):
        bits = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        rows += [(pair, signed(bits)), (pair, signed(bits ^ flip_mask))]
    df = from_records(spark, rows, "pair int, simhash long")
    blocks = df.select("pair", explode(hamming_blocks(radius)).alias("block"))
    matched_pairs = (
        blocks.groupBy("pair", "block")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
    )
    assert matched_pairs.count() == 300


@pytest.mark.parametrize("index_rows", [1_000_000, 3000])
def test_finds_items_of_any_length_at_any_offset(spark, index_rows):
    items = [(n, prose(n, n)) for n in (8, 9, 12, 13, 18, 19, 31, 39, 55, 79, 300)]
    rows = [
        (
            100 * n + offset,
            f"{prose(-n - 0.5, offset)} {text.upper().replace(' ', ',\n')}",
        )
        for n, text in items
        for offset in range(17)
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    leaks = find_leaks(docs, benchmark, index_rows=index_rows).drop("text_key")
    assert_rows(leaks, [(doc_id, doc_id // 100, 1.0) for doc_id, _ in rows])


def test_flags_edits_and_excerpts_but_not_boilerplate(spark):
    words = prose("item", 54).split()
    preamble = prose("preamble", 15)
    items = [
        (0, " ".join(words)),
        *((n, f"{preamble} {prose(n, 30)}") for n in range(1, 5)),
    ]
    texts = [
        [*words[:25], "edit", *words[26:]],
        words[7:20],
        words[7:19],
        [preamble],
        words[::-1],
    ]
    docs = make_documents_df(
        spark, [(n, f"{prose(n + 9, 9)} {' '.join(t)}") for n, t in enumerate(texts)]
    )
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    flags = flag_leaks(docs, benchmark).select("doc_id", "similarity")
    assert_rows(flags, enumerate([0.9, 0.18, 0.0, 0.0, 0.0]))
    full_item_leaks = find_leaks(docs, benchmark, LeakRule(excerpt_weight=float("inf")))
    assert_rows(full_item_leaks.select("doc_key"), [(0,)])


def test_finds_all_edited_copies_matching_leak_rule_at_both_offsets(spark):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # Synthetic variants: one word replaced, deleted or inserted, or every ninth word replaced.
    items = {n: prose(n, n).split() for n in (9, 13, 14, 18, 20, 23, 30, 59)}
    rows, expected = [], []
    for n, words in items.items():
        variants = [["edit" if i % 9 == 8 else word for i, word in enumerate(words)]]
        for i, (inserted, n_deleted) in product(
            range(n), [(["edit"], 1), ([], 1), (["edit"], 0)]
        ):
            variants.append([*words[:i], *inserted, *words[i + n_deleted :]])
        for variant, offset in product(variants, (10, 11)):
            n_shared = len(get_shingles(words) & get_shingles(variant))
            if n_shared >= 9 or n_shared / (n - 4) >= 0.8:
                expected.append((len(rows), n, n_shared / (n - 4)))
            rows.append(
                (
                    len(rows),
                    f"{prose('lead', offset)} {' '.join(variant)} {prose('end', 10)}",
                )
            )
    benchmark = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEM_SCHEMA
    )
    leaks = find_leaks(make_documents_df(spark, rows), benchmark).drop("text_key")
    assert leaks.count() == len(expected)
    assert_rows(leaks, expected)


def test_shared_shingles_alone_can_reach_leak_threshold(spark):
    # Two synthetic items share a prefix, which is quoted with every ninth word replaced.
    prefix = prose("opening", 45).split()
    items = [(n, f"{' '.join(prefix)} {prose(n, 20)}") for n in range(2)]
    edited_prefix = ["edit" if i % 9 == 8 else word for i, word in enumerate(prefix)]
    docs = make_documents_df(
        spark, [(0, " ".join(edited_prefix)), (1, " ".join(edited_prefix[:36]))]
    )
    leaks = find_leaks(docs, make_documents_df(spark, items, ITEM_SCHEMA))
    assert_rows(leaks.select("doc_key", "item_id"), [(0, 0), (0, 1)])


def test_boilerplate_adds_weight_but_does_not_reach_leak_threshold_alone(spark):
    # Synthetic documents: a phrase of weight 4, a replaced word, and 5 or 4 item-specific shingles.
    boilerplate = prose("stock", 12)
    item_words = prose(0, 20).split()
    items = [(n, f"{boilerplate} {prose(n, 20)}") for n in range(2)]
    docs = make_documents_df(
        spark,
        [(end, f"{boilerplate} edit {' '.join(item_words[1:end])}") for end in (9, 10)],
    )
    leaks = find_leaks(docs, make_documents_df(spark, items, ITEM_SCHEMA))
    assert_rows(leaks.select("doc_key", "item_id"), [(10, 0)])


@pytest.mark.parametrize(
    ("rule", "shortest", "warnings"),
    [
        (LeakRule(), 5, ["skipped 4 benchmark item(s) of under 5 words"]),
        (LeakRule(min_item_words=1), 1, []),
    ],
)
def test_short_items_match_in_full_or_are_skipped_with_warning(
    spark, caplog, rule, shortest, warnings
):
    items = [(n, prose(n, n)) for n in range(1, 8)]
    exact_matches = [
        (10 * n + offset, f"{prose('lead', offset)} {text}")
        for n, text in items
        for offset in range(3)
    ]
    # Synthetic near misses: the last word of each item is misspelt.
    near_misses = [(-n, f"{text}x") for n, text in items]
    docs = make_documents_df(spark, exact_matches + near_misses)
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    leaks = find_leaks(docs, benchmark, rule).drop("text_key")
    assert_rows(
        leaks,
        [(key, key // 10, 1.0) for key, _ in exact_matches if key // 10 >= shortest],
    )
    assert [message for message in caplog.messages if "skipped" in message] == warnings


def test_edge_case_rows_and_empty_tables(spark):
    item = prose("item", 20)
    items = [(None, item), (1, item), (1, None), (2, ""), (3, "twice the same row")]
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    contaminated_rows = [(None, item), (9005, f"{prose('long', 200_000)} {item}")]
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows, contaminated_rows[0]]
    )
    assert_rows(
        drop_leaks(docs, benchmark), make_documents_df(spark, EDGE_CASE_ROWS).collect()
    )
    assert (
        drop_leaks(docs, make_documents_df(spark, [], ITEM_SCHEMA)).count()
        == docs.count()
    )
    assert flag_leaks(make_documents_df(spark, []), benchmark).collect() == []


def test_job_flags_documents_with_13_gram_overlap(spark, data_dir):
    def get_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            get_ngrams(text)
            for (text,) in read_sample_rows(data_dir, "benchmark", "text")
        )
    )
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    flags = jobs.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert_rows(
        flags,
        [(doc_id, bool(get_ngrams(text) & benchmark_ngrams)) for doc_id, text in rows],
    )
