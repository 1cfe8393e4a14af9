"""Test lattice tokenization against SentencePiece and check the encode/decode round trip."""

import os
import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from quern.llm import jobs
from quern.llm.piece_lattice import build_piece_table, segment_words
from quern.llm.piece_model import DEFAULT_FILE, PieceModel
from quern.llm.tokenization import decode_tokens, encode_documents
from quern.sources.tables import from_records
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
    )


def test_lattice_segmentation_matches_sentencepiece(spark, model, library):
    rng, pieces = random.Random(0), list(model.ids)
    texts = {"".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(8000)}
    for alphabet in ("le", "ab ", "-=", "  x", "*/", ".", " "):
        texts |= {
            "".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(150)
        }
    words = from_records(spark, [(f" {text}",) for text in texts], "word string")
    segmented = segment_words(
        words.repartition(3, "word"), build_piece_table(spark, model), model
    )
    assert physical_plan(segmented).count("Exchange hashpartitioning") == 1
    assert_rows(segmented, [(f" {text}", library.encode(text)) for text in texts])


@pytest.mark.parametrize("common_words", [0, 50])
def test_encodes_and_decodes_edge_case_texts(spark, model, library, common_words):
    texts = [
        "  a  b\n c\t12 ",
        "<s> </s> <unk> <0x41>",
        "a▁b",
        "ﬁ\U0010fffd\x7f",
        " " * 700,
    ]
    texts += ["a" * 100_000, "l" * 255, "l" * 256, prose(1, 30_000, 2000)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = encode_documents(make_documents_df(spark, rows), model, common_words)
    expected = [
        (doc_id, library.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    decoded = decode_tokens(col("token_ids"), model)
    assert_rows(encoded.select("doc_id", "token_ids", decoded), expected)
    assert_rows(
        encoded.filter("not round_trip").select("doc_id"), [(texts.index("a▁b"),)]
    )


def test_decoding_skips_control_ids_and_replaces_invalid_utf8(spark, model, library):
    token_id_lists = [[1, *library.encode("hi"), 2], [model.byte_ids[0xE2]], [], None]
    df = from_records(spark, enumerate(token_id_lists), "n int, ids array<int>")
    decoded = df.select("n", decode_tokens(col("ids"), model))
    assert_rows(decoded, enumerate(["hi", "�", "", ""]))


def test_job_matches_sentencepiece(spark, library, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, token_ids := library.encode(text), True, len(token_ids))
        for doc_id, text in rows
    ]
    assert_rows(jobs.piece_tokens(spark, data_dir), expected)


def test_empty_table(spark, model):
    assert encode_documents(make_documents_df(spark, []), model).collect() == []
