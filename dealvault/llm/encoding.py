"""Encode batches of texts as token ids, with a cache to avoid re-tokenizing repeated words.

A tokenizer spends most of its time on words it has seen before. Texts are therefore split at
boundaries that no token can span, and each fragment's token ids are cached. The result is identical
to encoding each text in full.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dealvault.llm.words import (
    WHITESPACE_BYTES,
    Words,
    buffers,
    from_buffers,
    to_list_array,
)
from dealvault.sources.files import ImmutableFileStore

Encoder = Callable[[pa.Array], pa.ListArray]

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Per-worker fragment cache: the hash table's index bits, and the size in bytes above which it is cleared.
SLOT_BITS = 23
MEMORY_BYTES = 64 * 2**20
# Common pre-tokenizer regex: keeps contractions, letters, single digits and punctuation, and drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer pipeline steps supported by ``find_safe_splits``.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class _ListBuffer:
    """A buffer of numeric lists whose first list is empty. Appends in place, whereas Arrow would copy."""

    def __init__(self, kind: type):
        self._kind = kind
        self._values = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    @property
    def nbytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the values and offsets. They must be released before the next ``extend``."""
        return np.frombuffer(self._values, self._kind), np.frombuffer(
            self._offsets, np.int64
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> int:
        """Append lists and return the index of the first one added."""
        first_index = len(self.arrays()[1]) - 1
        base_offset = len(self.arrays()[0])
        self._values += values.tobytes()
        self._offsets += (offsets[1:].astype(np.int64) + base_offset).tobytes()
        return first_index


class CachingEncoder:
    """Wrap an encoder with a fragment cache. ``split_table`` marks the byte pairs that are safe to split."""

    def __init__(self, encode: Encoder, split_table: np.ndarray):
        self._encode = encode
        self._cuts = split_table.ravel()
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._fragments.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        data, offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = Words(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )
        entries = self._entries(from_buffers(data, boundaries), fragments.hashes())
        cached_ids, id_offsets = self._ids.arrays()
        token_ids = pa.LargeListArray.from_arrays(id_offsets, cached_ids).take(entries)
        return to_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[fragments.bounds]
        )

    def _entries(self, fragments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each fragment's cache index, encoding any misses. Bytes are compared to detect hash collisions."""
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        entries = self._entry_in_slot[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(
                from_buffers(*self._fragments.arrays()).take(entries), fragments
            )
        )
        new_fragments = fragments.take(cache_misses).dictionary_encode()
        token_ids = self._encode(new_fragments.dictionary)
        self._ids.extend(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())
        entries[cache_misses] = (
            self._fragments.extend(*buffers(new_fragments.dictionary))
            + new_fragments.indices.to_numpy()
        )
        self._entry_in_slot[slots[cache_misses]] = entries[cache_misses]
        return entries

    def _forget(self) -> None:
        self._entry_in_slot = np.zeros(2**SLOT_BITS, np.int32)
        self._fragments, self._ids = _ListBuffer(np.uint8), _ListBuffer(np.int32)


def broadcast_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer file (at most 64 MiB) to the executors.

    ``folder`` is a driver-local path unless it has a URI scheme, and defaults to ``$TOKENIZER_DIR``.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer's folder, or set TOKENIZER_DIR")
    content = ImmutableFileStore(
        spark, folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
    ).read_last(name)
    if content is None:
        raise FileNotFoundError(f"{folder}/{name}")
    return spark.sparkContext.broadcast(bytes(content))


def configure_thread_pool(min_threads: int = 1) -> None:
    """Size this worker's tokenizer thread pool, which would otherwise use every core on the machine."""
    task_context = TaskContext.get()
    num_threads = max(min_threads, task_context.cpus() if task_context else 1)
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled. Cached per worker across tasks."""
    configure_thread_pool()
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> Encoder:
    """Build an encoder from tokenizer JSON, with fragment caching if it is known to be safe for the tokenizer."""
    encode = partial(encode_whole, load_tokenizer(definition))
    split_table = find_safe_splits(json.loads(definition))
    return encode if split_table is None else CachingEncoder(encode, split_table)


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def find_safe_splits(definition: dict) -> np.ndarray | None:
    """Return a table of byte pairs that can be split without changing token ids, or None if unsupported.

    The word and byte-level regexes both scan left to right with no lookbehind. In both, a match ends
    where punctuation follows a letter and where whitespace follows non-whitespace.
    """
    pre_tokenizers = list(_flatten_steps(definition["pre_tokenizer"], "pretokenizers"))
    added_tokens = definition["added_tokens"]
    has_word_split = pre_tokenizers[:1] == [WORD_SPLIT]
    is_supported = (
        all(
            step in LOCAL_NORMALISERS
            for step in _flatten_steps(definition["normalizer"], "normalizers")
        )
        and all(
            BYTE_LEVEL.items() <= step.items()
            for step in pre_tokenizers[has_word_split:]
        )
        and (
            has_word_split
            or (len(pre_tokenizers) == 1 and pre_tokenizers[0].get("use_regex", True))
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not definition["model"].get("dropout")
    )
    if not is_supported:
        return None
    # The byte-level regex preserves whitespace, and a non-ASCII byte may end a multi-byte whitespace character.
    word_end_bytes = range(256) if has_word_split else range(ord("!"), ord("~") + 1)
    return build_word_split_table(
        word_end_bytes, (token["content"].encode() for token in added_tokens)
    )


def build_word_split_table(
    word_end_bytes: Iterable[int], protected_tokens: Iterable[bytes]
) -> np.ndarray:
    """Mark (word end, whitespace) and (letter, punctuation) byte pairs as splits, except those in ``protected_tokens``."""
    split_table = np.zeros((256, 256), bool)
    split_table[np.ix_(list(word_end_bytes), list(WHITESPACE_BYTES))] = True
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for pair in {pair for token in protected_tokens for pair in pairwise(token)}:
        split_table[pair] = False
    return split_table


def _flatten_steps(step: dict | None, members: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for member in step[members]:
            yield from _flatten_steps(member, members)
    elif step:
        yield step
