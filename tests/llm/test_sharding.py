"""Test that shard assignments are complete, balanced and have few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

from quern.llm import jobs
from quern.llm.sharding import assign_shards, link_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows


def verify_shard_assignment(assignments_df, rows, n_shards):
    """Check sizes, slots and shard balance, then return a mapping of doc_id to shard."""
    assignments = assignments_df.collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    sizes = [row.size for row in assignments]
    assert {row.shard for row in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / n_shards) <= max(
            sizes, default=0
        )
    return {row.doc_id: row.shard for row in assignments}


def test_job_colocates_exact_duplicates(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    shards_by_text = defaultdict(set)
    shard_by_id = verify_shard_assignment(
        jobs.document_shards(spark, data_dir), rows, 8
    )
    for doc_id, text in rows:
        shards_by_text[text].add(shard_by_id[doc_id])
    assert max(map(len, shards_by_text.values())) == 1


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(0)
    rows = [(n, prose(n, 10)) for n in range(1200)]
    pairs = [
        (n, n // 12 * 12 + rng.randrange(12)) for n in range(1200) for _ in range(6)
    ]
    links = make_documents_df(spark, [*pairs, (None, 1), (2, 99_999)], "a long, b long")
    shard_by_id = verify_shard_assignment(
        assign_shards(make_documents_df(spark, rows), links, 4, max_passes=6), rows, 4
    )
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in pairs) < 0.2 * len(pairs)


def test_splits_oversized_group_and_handles_edge_case_rows(spark):
    rows = [
        (n, "one text many times" if n % 3 else prose(n, 6)) for n in range(600)
    ] + EDGE_CASE_ROWS
    docs = make_documents_df(spark, rows)
    verify_shard_assignment(
        assign_shards(docs, link_exact_duplicates(docs), 8), rows, 8
    )


def test_empty_table_and_single_long_document(spark):
    for rows in ([], [(1, "é" * 2_000_000)]):
        docs = make_documents_df(spark, rows)
        verify_shard_assignment(
            assign_shards(docs, link_exact_duplicates(docs), 8), rows, 8
        )
