"""SentencePiece encoding and decoding backed by the tokenizers library.

The model's protobuf is rebuilt as a ``tokenizers.Tokenizer``: normaliser, space marker, unigram scores
or the merges derived from a BPE model's scores, and byte fallback. All output from that backend is
checked for parity with the sentencepiece library.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from dealvault.llm.encoding import (
    TOKEN_IDS_TYPE,
    CachingEncoder,
    build_word_split_table,
    broadcast_tokenizer,
    configure_thread_pool,
)
from dealvault.llm.runtime import (
    Batches,
    to_id_column,
    map_batches,
    map_texts,
    to_text_column,
)
from dealvault.llm.words import to_list_array

SPACE_MARKER = "▁"
Piece = ModelProto.SentencePiece
# Subtracted from the lowest unigram score for pieces that must never match input text, such as <s>.
UNKNOWN_PENALTY = 1000.0
IDENTITY_NORMALISER_SPEC = NormalizerSpec(
    precompiled_charsmap=b"", add_dummy_prefix=False, remove_extra_whitespaces=False
)


def encode_documents(
    docs_df: DataFrame,
    model_file: str,
    model_dir: str | None = None,
    n_threads: int = 2,
) -> DataFrame:
    """Encode each row of ``docs_df`` and return doc_id, ids, n_tokens, parity and round_trip.

    ``model_file`` is a ``.model`` file in ``model_dir``. No BOS or EOS id is added. ``parity`` is true if the
    sentencepiece library produces the same ids. ``round_trip`` is true if decoding them restores the text,
    which fails if the model normalises the text or the text contains the space marker. Each task uses
    ``n_threads`` threads, or one per allocated core. A null text is treated as empty and has no ids,
    duplicate rows and null doc_ids are preserved, extra columns are ignored, and empty input produces
    empty output.
    """
    proto = broadcast_tokenizer(docs_df.sparkSession, model_file, model_dir)

    def encode_block(texts: pa.Array) -> dict:
        configure_thread_pool(n_threads)
        codec = load_codec(proto.value)
        ids, parity = codec.encode(texts)
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        return {
            "ids": ids,
            "n_tokens": n_tokens,
            "parity": parity,
            "round_trip": pc.equal(codec.decode(ids), texts),
        }

    added_schema = "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    return map_texts(
        docs_df.select(to_id_column(), to_text_column()), encode_block, added_schema
    )


def decode_documents(
    encoded_df: DataFrame, model_file: str, model_dir: str | None = None
) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, ids) and return doc_id and text.

    Control, null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    proto = broadcast_tokenizer(encoded_df.sparkSession, model_file, model_dir)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": load_codec(proto.value).decode(batch["ids"]),
                }
            )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return map_batches(
        encoded_df.select(to_id_column(), ids),
        decode_batches,
        "doc_id bigint, text string",
    )


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Convert a unigram or BPE SentencePiece model to a ``Tokenizer`` with the same token ids."""
    rules = model.normalizer_spec
    model_type = model.trainer_spec.model_type
    if (
        model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models that mark the starts of words are supported"
        )
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model_type == TrainerSpec.UNIGRAM
        else _build_bpe_model(model)
    )
    if steps := _build_normalisers(rules):
        tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    tokenizer.add_tokens(
        [
            AddedToken(piece, normalized=False)
            for piece in _get_piece_scores(model, Piece.USER_DEFINED)
        ]
    )
    replace_marker = decoders.Replace(SPACE_MARKER, " ")
    strip_prefix = decoders.Strip(" ", left=int(rules.add_dummy_prefix))
    tokenizer.decoder = decoders.Sequence(
        [replace_marker, decoders.ByteFallback(), decoders.Fuse(), strip_prefix]
    )
    return tokenizer


class SentencePieceCodec:
    """Encodes and decodes blocks of texts.

    Each text is normalised, then split between bytes that are never adjacent within a piece, so each distinct
    fragment is encoded and verified once. This is enough to establish parity for a BPE model without
    normalisation. For other models, or after any fragment mismatch, full texts are compared as well.
    """

    def __init__(self, proto: bytes):
        model = ModelProto.FromString(proto)
        rules = model.normalizer_spec
        self._native = SentencePieceProcessor(model_proto=proto)
        self._surfaces = _surfaces(model)
        nonempty_mid_text, nonempty_at_start = np.split(
            pc.binary_length(self._surfaces).to_numpy() > 0, 2
        )
        self._shows = (
            nonempty_at_start if rules.remove_extra_whitespaces else nonempty_mid_text
        )
        has_normalisation = (
            bool(rules.precompiled_charsmap) or rules.remove_extra_whitespaces
        )
        self._normaliser = (
            normalizers.Sequence(_build_normalisers(rules))
            if has_normalisation
            else None
        )
        self._prefix = " " * rules.add_dummy_prefix
        # Unigram path scores accumulate rounding error, so a near tie may resolve differently within a long text.
        self._disputed = (
            has_normalisation or model.trainer_spec.model_type == TrainerSpec.UNIGRAM
        )
        rules.MergeFrom(IDENTITY_NORMALISER_SPEC)
        self._backend = rebuild_tokenizer(model)
        self._verifier = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._encode = CachingEncoder(self._verified, _cuts(model))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the backend's token ids for each text and whether they match the sentencepiece library."""
        ids = self._encode(self._normalised(texts.cast(pa.string())))
        if not self._disputed:
            return ids, np.ones(len(texts), bool)
        expected_ids = self._native.encode(texts.to_pylist(), num_threads=1)
        return ids, np.array(
            [
                actual == expected
                for actual, expected in zip(ids.to_pylist(), expected_ids)
            ],
            bool,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._shows) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, vocab_size
        )
        # Use the start-of-text surface forms up to and including each text's first non-empty piece.
        starts, ends = bounds[:-1], bounds[1:]
        while (is_pending := starts < ends).any():
            starts = starts[is_pending]
            ends = ends[is_pending]
            is_empty = ~self._shows[flat_ids[starts]]
            flat_ids[starts] += vocab_size + 1
            starts = starts[is_empty] + 1
            ends = ends[is_empty]
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), bounds), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normaliser is None:
            return pc.if_else(
                pc.equal(texts, ""),
                "",
                pc.binary_join_element_wise(self._prefix, texts, ""),
            )
        return pa.array(
            map(self._normaliser.normalize_str, texts.to_pylist()), pa.string()
        )

    def _verified(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        ids = [
            encoding.ids
            for encoding in self._backend.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        self._disputed |= bool(strings) and ids != self._verifier.encode(
            strings, num_threads=1
        )
        return pa.array(ids, TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def load_codec(proto: bytes) -> SentencePieceCodec:
    """Load the codec, cached per worker for reuse across tasks."""
    return SentencePieceCodec(proto)


def _build_normalisers(rules: NormalizerSpec) -> list[normalizers.Normalizer]:
    # The backend looks up short grapheme clusters by prefix and long ones character by character, which would
    # drop or orphan combining marks. Apply NFC first when the rules would compose such clusters anyway.
    steps = (
        [normalizers.NFC()]
        if rules.precompiled_charsmap and "nfkc" in rules.name
        else []
    )
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    return steps


def _get_piece_scores(model: ModelProto, *piece_types: int) -> dict[str, float]:
    return {
        piece.piece: piece.score for piece in model.pieces if piece.type in piece_types
    }


def _build_unigram_model(model: ModelProto) -> models.Unigram:
    scores = _get_piece_scores(model, Piece.NORMAL)
    fallback_score = min(scores.values()) - UNKNOWN_PENALTY
    vocab = [
        (piece.piece, scores.get(piece.piece, fallback_score)) for piece in model.pieces
    ]
    return models.Unigram(
        vocab, model.trainer_spec.unk_id, model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.BPE:
    """Build a BPE model with SentencePiece's merge order: highest-scoring adjacent pair first, leftmost on ties.

    Breaking ties by the longer left part is equivalent, since that part was built by earlier leftmost merges.
    """
    scores = _get_piece_scores(model, Piece.NORMAL)
    splits = (
        (piece[:split_idx], piece[split_idx:])
        for piece in scores
        for split_idx in range(1, len(piece))
    )
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    return models.BPE(
        {piece.piece: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[model.trainer_spec.unk_id].piece,
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _cuts(model: ModelProto) -> np.ndarray:
    """Build the split table. Without byte fallback, adjacent unknowns fuse into one id, so split only at spaces."""
    pieces = _get_piece_scores(model, Piece.NORMAL, Piece.USER_DEFINED)
    # Input text may contain a literal space marker, which is treated as a space.
    word_end_bytes = set(range(256)) - {SPACE_MARKER.encode()[-1]}
    split_table = build_word_split_table(
        word_end_bytes, (piece.replace(SPACE_MARKER, " ").encode() for piece in pieces)
    )
    return (
        split_table
        if model.trainer_spec.byte_fallback
        else split_table & (np.arange(256) == ord(" ")) & (SPACE_MARKER in pieces)
    )


def _surfaces(model: ModelProto) -> pa.Array:
    """Return the decoded bytes of every token id plus an invalid id, followed by their start-of-text forms."""
    rules = model.normalizer_spec

    def decode_piece(piece: Piece, prefix: str) -> bytes:
        match piece.type:
            case Piece.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            case Piece.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
            case Piece.CONTROL:
                return b""
        return piece.piece.removeprefix(prefix).replace(SPACE_MARKER, " ").encode()

    pieces = [*model.pieces, Piece(type=Piece.CONTROL)]
    prefixes = (
        "",
        (
            SPACE_MARKER
            if rules.add_dummy_prefix or rules.remove_extra_whitespaces
            else ""
        ),
    )
    return pa.array(
        [decode_piece(piece, prefix) for prefix in prefixes for piece in pieces],
        pa.binary(),
    )
