"""Test the rebuilt tokenizer against the sentencepiece library on full texts."""

import unicodedata
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from dealvault.llm import sentence_pieces
from dealvault.llm.encoding import TOKEN_IDS_TYPE
from dealvault.llm.queries import SENTENCEPIECE_MODEL
from dealvault.llm.sentence_pieces import (
    SPACE_MARKER,
    SentencePieceCodec,
    Piece,
    decode_documents,
    encode_documents,
    rebuild_tokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_fuzz_texts,
    generate_zipf_text,
    collect_rows,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    *generate_fuzz_texts(600),
    *(f"{' ' * size}a{' ' * size}" for size in range(50)),
]


@pytest.fixture(scope="module")
def proto(tokenizer_dir):
    return (tokenizer_dir / SENTENCEPIECE_MODEL).read_bytes()


def as_unigram(model):
    """Convert to a unigram model in place, with distinct random log probabilities to limit segmentation ties."""
    rng, model.trainer_spec.model_type = Random(0), TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.type == Piece.NORMAL:
            piece.score = rng.uniform(-12, -4)
            piece.type = (
                Piece.UNUSED
                if len(piece.piece) > len(set(piece.piece)) == 1
                else Piece.NORMAL
            )


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


def tidying_spaces(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def with_a_user_piece(model):
    model.pieces.add(piece="<|endoftext|>", type=Piece.USER_DEFINED)


def tidying_around_a_user_piece(model):
    tidying_spaces(model)
    with_a_user_piece(model)


TOKENIZER_VARIANTS = [
    as_unigram,
    without_byte_fallback,
    tidying_spaces,
    with_a_user_piece,
    tidying_around_a_user_piece,
]


@pytest.mark.parametrize("alter", [None, *TOKENIZER_VARIANTS])
def test_encode_and_decode_match_sentencepiece(proto, alter):
    model = ModelProto.FromString(proto)
    if alter:
        alter(model)
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    codec = SentencePieceCodec(model.SerializeToString())
    ids, parity = codec.encode(pa.array(TEXTS))
    assert ids.to_pylist() == reference.encode(TEXTS)
    assert parity.all()
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_rebuilds_precompiled_normaliser(proto, rules):
    model = ModelProto.FromString(proto)
    compiled = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    model.normalizer_spec.name = rules
    model.normalizer_spec.precompiled_charsmap = (
        compiled.normalizer_spec.precompiled_charsmap
    )
    tidying_spaces(model)
    common_texts = [
        "Tiếng Việt rất đẹp",
        "한국어 がぎぐ",
        "Ｗｉｄｅ ﬁne ½ ㍿",
        " tabs\tand\r\nlines  end ",
        "\x01 a",
        "\x01",
    ]
    common_texts += [unicodedata.normalize("NFD", text) for text in common_texts]
    texts = common_texts + TEXTS
    ids, parity = SentencePieceCodec(model.SerializeToString()).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert ids.to_pylist()[: len(common_texts)] == expected[: len(common_texts)]
    assert parity.tolist() == [
        actual_ids == expected_ids
        for actual_ids, expected_ids in zip(ids.to_pylist(), expected)
    ]


def test_unigram_parity_reflects_full_text_encoding(proto):
    model = ModelProto.FromString(proto)
    rng = Random(1)
    as_unigram(model)
    text = " ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(60_000))
    ids, parity = SentencePieceCodec(model.SerializeToString()).encode(pa.array([text]))
    assert parity[0] == (
        ids[0].as_py()
        == SentencePieceProcessor(model_proto=model.SerializeToString()).encode(text)
    )


def test_rebuilt_tokenizer_matches_sentencepiece_without_codec(proto):
    tokenizer = rebuild_tokenizer(ModelProto.FromString(proto))
    reference = SentencePieceProcessor(model_proto=proto)
    ids = [encoding.ids for encoding in tokenizer.encode_batch(TEXTS)]
    assert ids == reference.encode(TEXTS)
    assert tokenizer.decode_batch(ids) == reference.decode(ids)


def test_faulty_backend_fails_parity_only_for_affected_texts(proto, monkeypatch):
    def rebuild_with_missing_piece(model):
        corrupted_model = ModelProto.FromString(model.SerializeToString())
        next(
            piece
            for piece in corrupted_model.pieces
            if piece.piece == f"{SPACE_MARKER}the"
        ).type = Piece.UNUSED
        return rebuild_tokenizer(corrupted_model)

    monkeypatch.setattr(
        sentence_pieces, "rebuild_tokenizer", rebuild_with_missing_piece
    )
    codec = SentencePieceCodec(proto)
    for _ in range(2):
        assert codec.encode(pa.array(["in the end", "in an end"]))[1].tolist() == [
            False,
            True,
        ]


def test_documents_encode_decode_round_trip(spark, proto):
    texts = [*EDGE_CASE_TEXTS, generate_zipf_text(Random(0), 300_000)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, texts), "ids", "parity"),
        SENTENCEPIECE_MODEL,
    )
    encoded_by_id = collect_by_id(encoded_df)
    decoded_by_id = collect_by_id(decode_documents(encoded_df, SENTENCEPIECE_MODEL))
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = SentencePieceProcessor(model_proto=proto).encode(text)
        is_lossless = SPACE_MARKER not in text
        assert list(encoded_by_id[doc_id].values()) == [
            doc_id,
            ids,
            len(ids),
            True,
            is_lossless,
        ]
        assert decoded_by_id[doc_id]["text"] == text.replace(SPACE_MARKER, " ")


def test_decode_handles_null_special_and_invalid_ids(spark, proto):
    reference = SentencePieceProcessor(model_proto=proto)
    word_ids = reference.encode("word")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    ids = [
        None,
        [],
        [1, *word_ids, 2],
        [-5, None, 10**6, *word_ids],
        [lead_byte_id],
        [0],
    ]
    encoded_df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.nulls(6, pa.int64()), "ids": pa.array(ids, TOKEN_IDS_TYPE)}
        )
    )
    texts = [
        row["text"]
        for row in collect_rows(decode_documents(encoded_df, SENTENCEPIECE_MODEL))
    ]
    assert texts == ["", "", "word", "word", "\ufffd", reference.decode([0])]
