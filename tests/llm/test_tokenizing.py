import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    sample_texts,
)
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.piece_model import PieceModel
from trackpulse.llm.queries import piece_tokens
from trackpulse.llm.tokenizing import decode, default_model_path, encode


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(default_model_path()).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def unigram_model(pieces):
    """Build a unigram model proto from the given pieces, with random scores and no byte fallback."""
    proto = ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    rng = random.Random(0)
    for piece in pieces:
        proto.pieces.add(piece=piece, score=-rng.uniform(2, 6))
    return proto


@settings(deadline=None, max_examples=1500)
@given(st.one_of(st.text(), st.text(" \nthea▁=-é漢", max_size=60)))
def test_bpe_encoding_and_decoding_match_sentencepiece(model, library, text):
    ids = model.encode(text)
    assert ids.tolist() == library.encode(text)
    assert model.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("across_words", [[], ["b▁a", "c▁"]])
def test_unigram_segmentation_matches_sentencepiece_up_to_ties(across_words):
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "cab",
        "bb",
        "bdb",
        *across_words,
    ]
    serialized = unigram_model(pieces).SerializeToString()
    piece_model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("aabbbccd ", k=rng.randint(0, 25)))
        # Compare sorted IDs: segmentations with the same pieces in a different order have equal scores.
        assert sorted(piece_model.encode(text)) == sorted(reference.encode(text))
        assert piece_model.decode(
            np.array(reference.encode(text), int)
        ) == reference.decode(reference.encode(text))


def test_rejects_unsupported_model_type():
    proto = unigram_model(["a"])
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(proto.SerializeToString())


def test_encode_decode_round_trip_in_spark(spark):
    rng = random.Random(0)
    long_texts = [
        random_text(rng, 50_000),
        random_text(rng, 5000).replace(" ", ""),
        " " * 1000,
        "<s> <0x41> </s>",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        (40, "twice"),
        (40, "twice"),
    ]
    assert_same_rows(
        decode(encode(create_documents_df(spark, rows))),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_handles_null_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -5, 10**6],
        [library.piece_to_id("<0xC3>")],
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    assert_same_rows(
        decode(encoded), enumerate([None, "", "Hello", "Hello ⁇  ⁇  ⁇ ", "�"])
    )


def test_verify_flags_lossy_normalization(spark):
    assert collect_rows(
        encode(create_documents_df(spark, [(1, "a▁b")]), verify=True), "round_trips"
    ) == [(False,)]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(create_documents_df(spark, []))).count() == 0


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in sample_texts(sample_dir)
    ]
    assert_same_rows(
        piece_tokens(spark, sample_dir),
        [(doc_id, len(ids), ids, True) for doc_id, ids in encoded],
    )
