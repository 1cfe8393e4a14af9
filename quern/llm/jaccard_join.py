"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root, so the corpus is
split across many trees. Sets are partitioned into cells such that any two similar sets share one:

1. Each set is hash-partitioned into more parts than a similar set can differ in, so similar sets
   have an identical part (Deng et al. 2015). Sets with too many unshared parts are pruned.
2. Identical sets are deduplicated into one member, assigned to the cells of its rarest shared parts.
3. Large cells are split into blocks. Each task handles one tile (a pair of blocks): it builds their
   trees, traverses them together, and returns a spanning forest and link counts. Pairs are never
   materialised as rows.

Work is linear in the corpus size, except that counting every link in a cell of ``b`` blocks takes
``b (b + 1) / 2`` tasks. Deduplication needs only the connected components, so each block is first
compared with its neighbours and the cell's highest-degree sets. Sets connected in that pass are not
compared with each other again, so a cluster of near-duplicates takes about ``3 b`` tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from quern.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    flat_map_rows,
    to_keyed_rows,
    row_key,
    text_bytes,
)
from quern.llm.shingles import run_starts, shingle_hashes
from quern.llm.signature_tree import (
    Level,
    count_bits,
    build_shared_token_bitmaps,
    find_similar_leaves,
)
from quern.operators.components import connected_components
from quern.operators.ranking import top_k
from quern.runtime import spread
from quern.sources.tables import snapshot

BLOCK_SHINGLES = 1 << 19
# Minimum weight of a set when sizing blocks, which bounds the number of sets per block.
MIN_WEIGHT = 256
# Cells with more blocks than this benefit from a connectivity pass before the full traversal.
SMALL_CELL_BLOCKS = 4
# Maximum number of highest-degree sets (hubs) to compare with every block of a large cell.
MAX_HUBS = 16
# The low bits of a part key hold its size class.
SIZE_CLASS_MASK = 63


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold (``percent``) and shingle length (``shingle_words``) for linking texts.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent within 1 to 100"
            )

    def shingle_set(self, data: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text, in ascending order."""
        words = data.lower().split()
        hashes = np.sort(
            shingle_hashes(words, max(min(self.shingle_words, len(words)), 1))
        )
        return hashes[run_starts(hashes)]

    def slack(self, size: int) -> dict[int, int]:
        """Return the maximum symmetric difference allowed for a set of ``size``, per size class.

        A class holds all sizes of one bit length. Two sets are compared in the smaller one's class.
        """
        min_match_size = -(-size * self.percent // 100)
        size_classes = range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)
        return {bits: self._difference(min(size, 2**bits - 1)) for bits in size_classes}

    def part_keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the keys of a set's non-empty parts and its slack, for each size class."""
        for size_class, slack in self.slack(len(shingles)).items():
            n_parts = self._difference(2**size_class) * 5 // 4 + 4
            part_ids = (shingles >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
            part_hashes = np.add.reduceat(shingles, run_starts(part_ids)).view(np.int64)
            if len(part_hashes) <= slack:
                # A similar set could differ in every part, so such sets share a fallback key.
                part_hashes = np.append(part_hashes, 0)
            yield part_hashes & ~SIZE_CLASS_MASK | size_class, slack

    def _difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    other rows it links to. Null, empty and blank texts have no links. Duplicate rows link to each
    other, but rows that only share an id do not. ``component_id`` is null only if every id in the
    component is null. Texts are never truncated; other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, similarity, block_shingles, _find_all_links
    )
    component_id = col("leader.doc_id").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each component of ``jaccard_components``.

    Null ids sort last and ties are broken by a hash of the text. Rows without words are all kept.
    """
    is_leader = (col("doc_key") == col("leader.doc_key")) & (
        col("text_key") == col("leader.text_key")
    )
    grouped = _assign_duplicate_groups(
        docs, similarity, block_shingles, _find_spanning_links
    )
    linked = grouped.filter(col("n_links") > 0)
    duplicate_keys = snapshot(
        linked.groupBy(*ROW_KEY, is_leader.alias("is_leader"))
        .count()
        .filter(~col("is_leader") | (col("count") > 1))
    )
    rows = to_keyed_rows(docs)
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti")
    leader_copies = rows.join(
        broadcast_if_small(duplicate_keys.filter("is_leader")), ROW_KEY, "left_semi"
    )
    return unique_rows.unionByName(leader_copies.dropDuplicates(ROW_KEY)).select(
        "row.*"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    find_links: Callable[[DataFrame, DataFrame, int, int], DataFrame],
) -> DataFrame:
    """Return each row's key, set size, link count from ``find_links`` and group ``leader``."""

    def summarize_doc(
        doc_id: int | None, doc_key: int, text_key: int, data: bytes
    ) -> Iterator[tuple]:
        shingles = similarity.shingle_set(data)
        set_id = xxh3_128_digest(shingles) if len(shingles) else None
        yield doc_id, doc_key, text_key, len(shingles), set_id, similarity.slack(
            len(shingles)
        )

    texts = docs.select("doc_id", *row_key(), text_bytes())
    doc_summaries = snapshot(
        flat_map_rows(
            texts,
            summarize_doc,
            "doc_id long, doc_key long, text_key long, n_shingles long, set_id binary, "
            "slack map<long, long>",
        )
    )
    row_sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    distinct_sets = snapshot(
        doc_summaries.filter(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(count("*").alias("copies"), F.min(row_sort_key).alias("leader"))
    )
    members = _build_members(
        texts,
        distinct_sets,
        _find_candidate_keys(texts, doc_summaries, similarity),
        similarity,
    )
    forests = find_links(
        members, _assign_cells(members), similarity.percent, block_shingles
    )
    linked_sets = _summarize_components(members.drop("shingles", "parts"), forests)

    n_links = col("copies") - 1 + zeroifnull("n_links")
    groups = snapshot(
        distinct_sets.join(linked_sets, "set_id", "left")
        .select(
            "set_id",
            coalesce("first", "leader").alias("leader"),
            n_links.alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    return doc_summaries.join(groups, "set_id", "left").withColumns(
        {"leader": coalesce("leader", row_sort_key), "n_links": zeroifnull("n_links")}
    )


def _size_class() -> Column:
    return col("key").bitwiseAND(SIZE_CLASS_MASK)


def _find_candidate_keys(
    texts: DataFrame, doc_summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate ``doc_key`` values, pruning rows with too many unshared parts to link."""

    def emit_part_keys(doc_key: int, data: bytes) -> Iterator[tuple]:
        return (
            (doc_key, keys)
            for keys, _ in similarity.part_keys(similarity.shingle_set(data))
        )

    unshared_counts = (
        flat_map_rows(
            texts.select("doc_key", "data"),
            emit_part_keys,
            "doc_key long, keys array<long>",
        )
        .select("doc_key", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_key").alias("doc_key"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_key", _size_class().alias("size_class"))
        .agg(count("*").alias("unshared"))
    )
    slack_limits = (
        doc_summaries.select("doc_key", explode("slack").alias("size_class", "slack"))
        .groupBy("doc_key", "size_class")
        .agg(F.max("slack").alias("slack"), count("*").alias("namesakes"))
    )
    # Counts are combined across rows with the same id, so those rows cannot safely be pruned.
    is_candidate = (zeroifnull("unshared") <= col("slack")) | (col("namesakes") > 1)
    return slack_limits.join(unshared_counts, ["doc_key", "size_class"], "left").filter(
        is_candidate
    )


def _build_members(
    texts: DataFrame,
    sets: DataFrame,
    candidate_keys: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the distinct candidate sets, each with a ``member`` id, its shingles and its parts."""

    def build_member(
        set_id: bytes, copies: int, leader: dict, data: bytes
    ) -> Iterator[tuple]:
        shingles = similarity.shingle_set(data)
        parts = [
            (keys, len(keys) - slack - 1)
            for keys, slack in similarity.part_keys(shingles)
        ]
        yield set_id, copies, leader, len(shingles), shingles.view(np.int64), parts

    candidate_sets = snapshot(
        sets.select("*", "leader.doc_key", "leader.text_key").join(
            candidate_keys, "doc_key", "left_semi"
        )
    )
    leader_texts = texts.join(
        broadcast_if_small(candidate_sets), ROW_KEY
    ).dropDuplicates(["set_id"])
    members = flat_map_rows(
        leader_texts.select("set_id", "copies", "leader", "data"),
        build_member,
        f"set_id binary, copies long, leader {sets.schema['leader'].dataType.simpleString()}, "
        "size long, shingles array<long>, parts array<struct<keys: array<long>, spare: long>>",
    )
    return snapshot(members.withColumn("member", monotonically_increasing_id()))


def _assign_cells(members: DataFrame) -> DataFrame:
    """Return (``member``, ``size``, ``cell``) rows such that similar members share a cell."""
    postings = members.select("member", "size", inline("parts")).select(
        "member", "size", "spare", explode("keys").alias("key")
    )
    shared_keys = snapshot(
        postings.groupBy("key")
        .agg(count("*").alias("holders"), F.min("member").alias("anchor"))
        .filter(col("holders") > 1)
    )
    # Prefix filter: the rarest key shared by two similar sets is never among the ``spare`` most
    # frequent keys of either.
    by_frequency = Window.partitionBy("member", _size_class()).orderBy(
        desc("holders"), "key"
    )
    member_anchors = snapshot(
        postings.join(shared_keys, "key")
        .withColumn("place", row_number().over(by_frequency))
        .filter(col("place") > col("spare"))
        .groupBy("member", "size")
        .agg(collect_set("anchor").alias("anchors"), F.min("anchor").alias("lowest"))
        .select("member", "size", "lowest", explode("anchors").alias("anchor"))
    )
    # Merge anchors that share members, so a cluster of near-duplicates is traversed about once.
    anchor_cells = snapshot(
        member_anchors.groupBy("anchor")
        .agg(F.min("lowest").alias("cell"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return snapshot(
        member_anchors.join(anchor_cells, "anchor")
        .select("member", "size", "cell")
        .distinct()
    )


def _find_all_links(
    members: DataFrame, cells: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the spanning forests of all tiles, counting each link exactly once."""
    assignments = _assign_blocks(
        cells.withColumn("settled", lit(False)), block_shingles
    )
    return _traverse(_replicate_to_tiles(members, assignments), percent)


def _find_spanning_links(
    members: DataFrame, cells: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Find the same components as ``_find_all_links``, skipping redundant links in large ones."""
    assignments = _assign_blocks(
        cells.withColumn("settled", lit(False)), block_shingles
    )
    large_cell_rows = assignments.filter(col("last") >= SMALL_CELL_BLOCKS)
    if large_cell_rows.isEmpty():
        return _traverse(_replicate_to_tiles(members, assignments), percent)

    initial_forest = snapshot(
        _merge_forests(_find_likely_links(members, snapshot(large_cell_rows), percent))
    )
    with_roots = snapshot(cells.join(initial_forest.drop("n_links"), "member", "left"))
    component_sizes = (
        with_roots.filter(isnotnull("root")).groupBy("cell", "root").count()
    )
    largest_root = max_by("root", struct("count", "root")).alias("largest")
    with_largest = with_roots.join(
        snapshot(component_sizes.groupBy("cell").agg(largest_root)), "cell", "left"
    )
    in_largest = coalesce(col("root") == col("largest"), lit(False)).alias("settled")
    remaining = _assign_blocks(
        snapshot(with_largest.select(*cells.columns, in_largest)), block_shingles
    )
    return initial_forest.unionByName(
        _traverse(_replicate_to_tiles(members, remaining), percent)
    )


def _find_likely_links(
    members: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Return the forests from comparing each block with its neighbours, then with the cell's hubs.

    Hubs are the highest-degree members from the first pass. They are needed because independently
    edited copies link to their original, but not to each other.
    """
    block, hub_block = col("block"), lit(-1)
    adjacent_range = {
        "first": greatest(block - 1, "first"),
        "last": least(block + 1, "last"),
    }
    adjacent_forests = _traverse(
        _replicate_to_tiles(members, assignments.withColumns(adjacent_range)), percent
    )

    degrees = adjacent_forests.groupBy("member").agg(F.sum("n_links").alias("degree"))
    hubs = top_k(
        assignments.join(degrees, "member"),
        [desc("degree"), "member"],
        MAX_HUBS,
        by=["cell"],
    )
    hubs = snapshot(hubs.withColumn("block", hub_block).select(*assignments.columns))
    non_hubs = assignments.join(hubs, ["member", "cell"], "left_anti")
    hub_assignments = non_hubs.withColumns(
        {"first": hub_block, "last": hub_block}
    ).unionByName(hubs)
    return adjacent_forests.unionByName(
        _traverse(_replicate_to_tiles(members, hub_assignments), percent)
    )


def _assign_blocks(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each cell member a ``block`` and a ``first`` to ``last`` block range to compare with.

    A cell's ``settled`` members are already known to be connected. Their blocks are numbered last
    and are compared only with the blocks of the remaining members.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(greatest("size", lit(MIN_WEIGHT)) * condition.cast("int"))
        return least(ceil(weight / block_shingles), count_if(condition))

    settled = col("settled")
    n_loose = col("n_loose")
    n_settled = col("n_settled")
    block_counts = cells.groupBy("cell").agg(
        count_blocks(~settled).alias("n_loose"),
        count_blocks(settled).alias("n_settled"),
    )
    member_hash = xxhash64("member")
    block = when(settled, n_loose + pmod(member_hash, n_settled)).otherwise(
        pmod(member_hash, n_loose)
    )
    n_compared = when(settled, n_loose).otherwise(n_loose + n_settled)
    return cells.join(snapshot(block_counts.filter(n_loose > 0)), "cell").select(
        "member",
        "cell",
        block.alias("block"),
        lit(0).alias("first"),
        (n_compared - 1).alias("last"),
    )


def _replicate_to_tiles(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``cell``, ``low`` block, ``high`` block) it is in."""
    assignment = struct("cell", "block", "first", "last")
    member_assignments = assignments.groupBy("member").agg(
        collect_list(assignment).alias("homes")
    )
    assigned = members.join(member_assignments, "member").select("*", inline("homes"))
    replicated = assigned.select(
        "cell",
        "member",
        "copies",
        "shingles",
        F.filter("homes.cell", lambda cell: cell < col("cell")).alias("earlier_cells"),
        "block",
        explode(sequence("first", "last")).alias("other"),
    )
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(block_pair).drop("other")


def _traverse(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the component ``root`` and ``n_links`` of each linked ``member`` within each tile."""

    def build_tile_forest(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("member")
        member_ids = tile["member"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(member_ids))
        n_links = np.zeros(len(member_ids), np.int64)
        for a, b in _find_tile_links(tile, key[1].as_py(), key[2].as_py(), percent):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = _union_roots(roots, a, b)
        forest = pa.table(
            {"member": member_ids, "root": member_ids[roots], "n_links": n_links}
        )
        return forest.filter(n_links > 0)

    tile_key = ["cell", "low", "high"]
    grouped = spread(tiles, *tile_key).groupBy(*tile_key)
    return snapshot(
        grouped.applyInArrow(build_tile_forest, "member long, root long, n_links long")
    )


def _find_tile_links(
    tile: pa.Table, low: int, high: int, percent: int
) -> Iterator[tuple]:
    """Yield batches of linked row pairs, excluding pairs that also share an earlier cell."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bitmaps = build_shared_token_bitmaps(sets)
    # Sets with the same minimum shingle tend to be similar, so this order keeps parent bitmaps sparse.
    order = np.lexsort((sizes, sets.flatten().to_numpy()[np.cumsum(sizes) - sizes]))
    order = order[(100 * count_bits(bitmaps) >= percent * sizes)[order]]
    block_rows = {
        block: order[tile["block"].to_numpy()[order] == block] for block in {low, high}
    }
    if not all(map(len, block_rows.values())):
        return
    leaves = {
        block: Level(bitmaps[rows], sizes[rows], sizes[rows])
        for block, rows in block_rows.items()
    }
    earlier_cell_bitmaps = build_shared_token_bitmaps(
        tile["earlier_cells"].combine_chunks()
    )
    for left, right in find_similar_leaves(leaves[low], leaves[high], percent):
        a = block_rows[low][left]
        b = block_rows[high][right]
        is_new = ~(earlier_cell_bitmaps[a] & earlier_cell_bitmaps[b]).any(axis=1)
        yield a[is_new], b[is_new]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union rows ``a`` with rows ``b`` and return the smallest index in each row's component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge forests into one row per linked ``member``, with its ``root`` and total ``n_links``."""
    roots = connected_components(forests.select("member", "root").toDF("a", "b"))
    link_counts = forests.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    with_roots = link_counts.join(roots.toDF("member", "root"), "member", "left")
    return with_roots.withColumn("root", coalesce("root", "member"))


def _summarize_components(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component leader (``first``) for each linked ``set_id``.

    ``n_links`` counts only links to rows of other sets.
    """
    with_roots = members.join(_merge_forests(forests), "member")
    linked_sets = snapshot(with_roots.select("set_id", "leader", "n_links", "root"))
    component_leaders = snapshot(
        linked_sets.groupBy("root").agg(F.min("leader").alias("first"))
    )
    return linked_sets.join(component_leaders, "root").select(
        "set_id", "n_links", "first"
    )
