"""SentencePiece encoding and decoding of whole documents.

Texts are split into *words* at boundaries that no piece can span, so each word can be segmented
independently by the lattice in ``piece_lattice``. Shuffling every word occurrence would move many
times the corpus size. The most frequent words are therefore segmented once and broadcast, and only
rare words are shuffled for segmentation and joined back. Both paths produce the same token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    spark_partition_id,
    when,
)

from quern.functions.seeded import seeded_uniform
from quern.llm.piece_lattice import MAX_WORD_BYTES, build_piece_table, segment_words
from quern.llm.piece_model import SPACE_MARKER, PieceModel, decode_to_bytes
from quern.llm.rows import (
    arrow_schema,
    flat_map_rows,
    limit_arrow_batch_size,
    row_key,
    split_batches,
    text_or_empty,
)
from quern.runtime import compute_task_count

MAX_BROADCAST_WORDS = 500_000
SAMPLE_BYTES = 128 << 20
# Text bytes per lattice task, and input partitions whose rare words are deduplicated together.
BYTES_PER_TASK, MAX_TASKS = 12 << 20, 200_000
PARTITIONS_PER_LANE = 256
PACKED_SLICE_BYTES = 1 << 20

ENCODED_SCHEMA = "doc_id long, token_ids array<int>, round_trip boolean"


def encode_documents(
    docs: DataFrame, model: PieceModel, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``token_ids`` and a ``round_trip`` flag.

    At most ``max_broadcast_words`` words are broadcast. Words longer than ``MAX_WORD_BYTES``, such
    as a long run of one letter, are encoded within their task because a lattice would take
    quadratic time. Null or empty text produces no tokens. Rows are encoded independently, so null
    and duplicate ids are preserved. Texts are never truncated; other columns are ignored.
    """
    spark, text = docs.sparkSession, text_or_empty()
    limit_arrow_batch_size(spark)
    normalized = replace(make_valid_utf8(text), lit(SPACE_MARKER), lit(" "))
    data = when(text != "", concat(lit(" "), normalized)).otherwise("").cast("binary")
    is_lossless = (is_valid_utf8(text) & ~text.contains(SPACE_MARKER)).alias(
        "is_spellable"
    )
    texts = docs.select(*row_key(), "doc_id", is_lossless, data.alias("data"))
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_tasks = min(compute_task_count(spark, total_bytes, BYTES_PER_TASK), MAX_TASKS)
    pieces = build_piece_table(spark, model)
    joinable = model.joinable()

    sample = texts.filter(
        seeded_uniform("common words", "doc_key") < SAMPLE_BYTES / total_bytes
    )
    frequent_words = _find_most_frequent_words(sample, joinable, max_broadcast_words)
    n_sample_tasks = compute_task_count(
        spark, min(total_bytes, SAMPLE_BYTES), BYTES_PER_TASK
    )
    segmented = segment_words(
        frequent_words.repartition(n_sample_tasks, "word"), pieces, model
    )
    common_bc = spark.sparkContext.broadcast(
        segmented.select("ids").toArrow()["ids"].combine_chunks()
    )

    rare_words = (
        _find_rare_words(texts, joinable, common_bc, model.surfaces)
        .withColumn("lane", floor(spark_partition_id() / PARTITIONS_PER_LANE))
        .repartition(n_tasks, "word", "lane")
        .groupBy("word", "lane")
        .agg(collect_set("doc_key").alias("holders"))
    )
    rare_ids = (
        segment_words(rare_words, pieces, model)
        .select(explode("holders").alias("doc_key"), "ids")
        .repartition(n_tasks, "doc_key")
        .groupBy("doc_key")
        .agg(collect_list("ids").alias("rare"))
    )
    joined = (
        _compress_texts(texts)
        .repartition(n_tasks, "doc_key")
        .join(rare_ids, "doc_key", "left")
    )
    return _assemble_token_ids(joined, joinable, common_bc, model)


def decode_tokens(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids are dropped and invalid byte sequences become U+FFFD. As in SentencePiece, U+2581
    in the original text decodes to a space; all other text round-trips unchanged.
    """
    surfaces = model.surfaces

    @arrow_udf("binary")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        parts = [
            decode_to_bytes(batch["ids"], surfaces)
            for batch in split_batches([pa.record_batch({"ids": ids})])
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *parts])

    return regexp_replace(
        make_valid_utf8(decode_pieces(token_ids).cast("string")), r"\A ", ""
    )


def _split_words(texts: pa.BinaryArray, joinable: np.ndarray) -> pa.ListArray:
    """Split each text into a list of words."""
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    content = b"".join(texts.to_pylist())
    data = np.frombuffer(content, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _lookup_word_indices(words: pa.BinaryArray, vocab: pa.BinaryArray) -> np.ndarray:
    """Return each word's index in ``vocab``, or -1.

    The hash table is built only from the distinct values of ``words``, which are few.
    """
    encoded = words.dictionary_encode()
    codes = (
        pc.index_in(vocab, encoded.dictionary)
        .fill_null(len(encoded.dictionary))
        .to_numpy()
    )
    vocab_indices = np.full(len(encoded.dictionary) + 1, -1, np.int32)
    vocab_indices[codes] = np.arange(len(vocab))
    return vocab_indices[encoded.indices.to_numpy()]


def _fits_lattice(words: pa.BinaryArray) -> pa.BooleanArray:
    return pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES)


def _find_most_frequent_words(
    sample: DataFrame, joinable: np.ndarray, limit: int
) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _split_words(batch["data"], joinable).flatten()
            distinct, frequencies = (
                words.filter(_fits_lattice(words)).value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": distinct.cast(pa.string()), "uses": frequencies}
            )

    counts = sample.select("data").mapInArrow(count_words, "word string, uses long")
    totals = (
        counts.groupBy("word").agg(F.sum("uses").alias("uses")).filter(col("uses") > 1)
    )
    return totals.orderBy(desc("uses"), "word").limit(limit).select("word")


def _find_rare_words(
    texts: DataFrame,
    joinable: np.ndarray,
    common_bc: Broadcast,
    surfaces: pa.BinaryArray,
) -> DataFrame:
    """Return the ``doc_key`` and ``word`` of each occurrence that needs lattice segmentation."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_words = decode_to_bytes(common_bc.value, surfaces)
        for batch in split_batches(batches):
            doc_words = _split_words(batch["data"], joinable)
            words = doc_words.flatten()
            doc_indices = doc_words.value_parent_indices()
            is_rare = pc.and_(
                _fits_lattice(words), _lookup_word_indices(words, common_words) < 0
            )
            keys = batch["doc_key"].take(doc_indices.filter(is_rare))
            rare = words.filter(is_rare)
            yield pa.record_batch({"doc_key": keys, "word": rare.cast(pa.string())})

    return texts.select("doc_key", "data").mapInArrow(
        extract_rare_words, "doc_key long, word string"
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts into ``packed`` before the shuffle, whose codec compresses prose poorly."""

    def compress_row(
        doc_key: int, doc_id: int | None, is_lossless: bool, data: bytes
    ) -> Iterator[tuple]:
        yield doc_key, doc_id, is_lossless, zstandard.compress(data, 1)

    schema = "doc_key long, doc_id long, is_spellable boolean, packed binary"
    return flat_map_rows(texts.drop("text_key"), compress_row, schema)


def _assemble_token_ids(
    docs: DataFrame, joinable: np.ndarray, common_bc: Broadcast, model: PieceModel
) -> DataFrame:
    """Concatenate the token ids of each text's words.

    Segmentation results carry only ids, so their words are recovered by decoding them.
    """
    schema = arrow_schema(ENCODED_SCHEMA)
    surfaces = model.surfaces

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ids = common_bc.value.cast(pa.list_(pa.int32()))
        common_words = decode_to_bytes(common_ids, surfaces)
        for batch in split_batches(batches, PACKED_SLICE_BYTES):
            texts = pa.array(
                map(zstandard.decompress, batch["packed"].to_pylist()), pa.binary()
            )
            doc_words = _split_words(texts, joinable)
            words = doc_words.flatten()
            long_words = (
                words.filter(pc.invert(_fits_lattice(words))).unique().to_pylist()
            )
            long_ids = pa.array(
                [model.encode_word(w.decode()) for w in long_words], common_ids.type
            )
            batch_ids = pa.concat_arrays(
                [batch["rare"].flatten().cast(common_ids.type), long_ids]
            )

            vocab = pa.concat_arrays(
                [common_words, decode_to_bytes(batch_ids, surfaces)]
            )
            ids = pa.concat_arrays([common_ids, batch_ids]).take(
                _lookup_word_indices(words, vocab)
            )
            token_offsets = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
            token_ids = pa.ListArray.from_arrays(
                token_offsets[doc_words.offsets], ids.flatten()
            )
            round_trip = pc.and_(
                batch["is_spellable"],
                pc.equal(decode_to_bytes(token_ids, surfaces), texts),
            )
            yield pa.record_batch([batch["doc_id"], token_ids, round_trip], schema)

    return docs.mapInArrow(assemble, ENCODED_SCHEMA)
