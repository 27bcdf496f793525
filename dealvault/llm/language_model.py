"""Document scoring with a gated recurrent language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. Every
training token is both counted and trained on:

1. Spark counts the tokens. The most frequent get a dedicated symbol in the network. The rest share a
   symbol with tokens that have the same two-byte prefix, and split its probability by add-one smoothed
   counts, with one pseudocount reserved for out-of-vocabulary tokens.
2. In each of a few passes, every task trains a replica of the network on its partition of that pass's
   documents, and Spark averages the weights. Failed tasks are simply retried.
3. Each text is run through the network from its first token to EOS. Counts are broadcast for common
   tokens and joined for rare ones, so the vocabulary size is unbounded.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    log10,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from dealvault.llm.recurrent import Network, NetworkShape, Trainer
from dealvault.llm.runtime import (
    Batches,
    to_id_column,
    map_batches,
    map_texts,
    collect_most_frequent,
    store,
    store_with_row_ids,
    iter_text_blocks,
    to_text_column,
)
from dealvault.llm.words import (
    Words,
    counts_to_bounds,
    buffers,
    to_list_array,
    sum_by_group,
)
from dealvault.operators.joins import lookup

# Large blocks amortise the cost of each lookup table and network step over many tokens.
BLOCK_BYTES = 6 * 2**20
NUM_TOKEN_PREFIXES = 2**16
# Fraction of symbols reserved for individual tokens.
DEDICATED_SYMBOL_FRACTION = 0.75
# Frequency assigned to symbols that no token maps to.
UNUSED = 1e-6
# Weights are split into this many slices so that separate tasks can average them.
WEIGHT_SLICES = 64


@dataclass(frozen=True)
class ModelSettings:
    """Training and broadcast settings for the language model.

    Documents are split across ``passes``, with each pass getting twice as many as the previous one.
    Backpropagation is truncated after ``window`` steps. Each task batches its text into ``columns`` parallel
    sequences, or fewer if needed to get ``min_updates`` windows. ``broadcast_tokens`` limits the number of
    token counts that are broadcast, and ``broadcast_token_bytes`` limits the length of those tokens.
    """

    shape: NetworkShape = NetworkShape()
    passes: int = 3
    window: int = 24
    columns: int = 320
    min_updates: int = 80
    learning_rate: float = 0.01
    broadcast_tokens: int = 2**18
    broadcast_token_bytes: int = 64


class Vocabulary:
    """Counts of the common tokens, and a mapping from any token to a symbol id, in descending frequency order."""

    def __init__(self, token_counts: DataFrame, settings: ModelSettings):
        short_tokens = token_counts.filter(
            octet_length("token") <= settings.broadcast_token_bytes
        )
        top_tokens = collect_most_frequent(short_tokens, settings.broadcast_tokens)
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        self.tokens = top_tokens["token"].combine_chunks().cast(pa.large_string())
        self.counts = top_tokens["count"].to_numpy()
        prefix_stats = (
            token_counts.groupBy("opening").agg(F.sum("count"), count("*")).collect()
        )
        prefixes, occurrences, distinct_counts = (
            np.array(prefix_stats, np.int64).reshape(-1, 3).T
        )
        self.total = int(occurrences.sum())
        self.distinct = int(distinct_counts.sum())

        num_symbols = settings.shape.symbols
        dedicated_masses = (
            self.counts[: int(num_symbols * DEDICATED_SYMBOL_FRACTION)] + 1
        )
        prefix_masses = np.bincount(
            prefixes, occurrences + distinct_counts, NUM_TOKEN_PREFIXES
        )
        prefix_masses = prefix_masses - np.bincount(
            _get_token_prefixes(self.tokens[: len(dedicated_masses)]),
            dedicated_masses,
            NUM_TOKEN_PREFIXES,
        )
        top_prefixes = np.argsort(-prefix_masses, kind="stable")[
            : min(
                np.count_nonzero(prefix_masses), num_symbols - len(dedicated_masses) - 1
            )
        ]
        # A symbol's mass is the sum of its tokens' add-one counts. The last is the fallback for all other prefixes.
        masses = np.concatenate(
            [
                dedicated_masses,
                prefix_masses[top_prefixes] + 1,
                [prefix_masses.sum() - prefix_masses[top_prefixes].sum() + 1],
            ]
        )
        symbol_ids = np.argsort(np.argsort(-masses, kind="stable")).astype(
            np.min_scalar_type(num_symbols)
        )
        self._own_symbols = symbol_ids[: len(dedicated_masses)]
        self._opening_symbols = np.full(NUM_TOKEN_PREFIXES, symbol_ids[-1])
        self._opening_symbols[top_prefixes] = symbol_ids[len(dedicated_masses) : -1]
        self.masses = np.full(num_symbols, UNUSED)
        self.masses[symbol_ids] = masses

    def ranks(self, tokens: pa.Array, limit: int | None = None) -> np.ndarray:
        """Return each token's frequency rank among the top ``limit`` tokens, or ``len(self.tokens)`` if absent."""
        return (
            pc.index_in(tokens, self.tokens[:limit])
            .fill_null(len(self.tokens))
            .to_numpy()
        )

    def symbols(self, tokens: pa.Array, ranks: np.ndarray | None = None) -> np.ndarray:
        ranks = self.ranks(tokens, len(self._own_symbols)) if ranks is None else ranks
        symbol_ids = self._opening_symbols[_get_token_prefixes(tokens)]
        dedicated_indices = np.flatnonzero(ranks < len(self._own_symbols))
        symbol_ids[dedicated_indices] = self._own_symbols[ranks[dedicated_indices]]
        return symbol_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the counts of all training tokens, plus the broadcast ``Vocabulary`` and weights."""

    counts: DataFrame
    vocabulary: Broadcast
    weights: Broadcast
    shape: NetworkShape


def train_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on every text in ``docs``. The weights depend on the partitioning; the token counts do not."""
    sc = docs.sparkSession.sparkContext
    shape = settings.shape
    partial_counts = map_batches(
        docs.select(to_text_column()),
        _count_tokens,
        "token string, opening int, count bigint",
    )
    token_counts = store(
        partial_counts.groupBy("token", "opening").agg(F.sum("count").alias("count"))
    )
    vocabulary = sc.broadcast(Vocabulary(token_counts, settings))
    weights = sc.broadcast(Network.untrained(shape, vocabulary.value.masses).weights)
    hash_bucket = pmod(xxhash64(to_id_column()), lit(2**settings.passes - 1)) + 1
    for pass_index in range(settings.passes):
        texts = docs.filter(shiftright(hash_bucket, pass_index) == 1).select(
            to_text_column()
        )
        replicas = _train_replicas(
            texts, vocabulary, weights, settings, settings.learning_rate / 2**pass_index
        )
        if (averaged_weights := _average_weights(replicas)) is not None:
            weights = sc.broadcast(averaged_weights)
    return LanguageModel(token_counts, vocabulary, weights, shape)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    ``score`` is the log10 probability of the whole text under the network, and ``base_score`` is the same under
    an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. Null or empty text is
    scored as a single EOS token. Duplicate rows are preserved, null ids are passed through, extra columns are
    ignored, and empty input produces empty output. A model trained on empty input treats every token as unknown.
    """
    vocabulary = model.vocabulary
    weights = model.weights
    shape = model.shape

    def score_texts(texts: pa.Array) -> dict:
        return _score_block(texts, vocabulary.value, Network(shape, weights.value))

    schema = "n_tokens bigint, log_shares double, log_counts double, rare array<string>"
    scored = store_with_row_ids(
        map_texts(
            docs.select(to_id_column(), to_text_column()),
            score_texts,
            schema,
            BLOCK_BYTES,
        ),
        "row",
    )
    rare_tokens = lookup(
        scored.select("row", explode("rare").alias("token")), model.counts, ["token"]
    )
    rare_token_stats = rare_tokens.groupBy("row").agg(
        count_if(isnull("count")).alias("unknown"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
    )
    total_tokens = vocabulary.value.total
    vocabulary_size = vocabulary.value.distinct
    log_counts = col("log_counts") + _coalesce_zero("rare_log_counts")
    score = col("log_shares") + log_counts
    return (
        scored.drop("rare")
        .join(rare_token_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - _coalesce_zero("unknown")).alias("n_known"),
            lit(total_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens") * log10(lit(total_tokens + vocabulary_size + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens and their per-text bounds. EOS is the empty string, which cannot collide with a word."""
    words = Words.of(pc.ascii_lower(texts))
    text_ends = buffers(texts)[1][1:]
    starts, ends = (
        np.insert(positions, words.bounds[1:], text_ends)
        for positions in (words.starts, words.ends)
    )
    tokens = Words(words.data, starts, ends, counts_to_bounds(words.counts + 1))
    return tokens.strings(), tokens.bounds


def _get_token_prefixes(tokens: pa.Array) -> np.ndarray:
    """Return the first two bytes of each token as an integer."""
    data, offsets = buffers(tokens)
    byte_pairs = np.ndarray(
        len(data) + 1, "<u2", np.append(data, np.zeros(2, np.uint8)), strides=(1,)
    )
    return (
        byte_pairs[offsets[:-1]]
        & np.array([0, 0xFF, 0xFFFF], np.uint16)[np.minimum(np.diff(offsets), 2)]
    )


def _count_tokens(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        tokens, counts = tokenize_texts(block["text"])[0].value_counts().flatten()
        prefixes = _get_token_prefixes(tokens).astype(np.int32)
        yield pa.record_batch(
            {"token": tokens.cast(pa.string()), "opening": prefixes, "count": counts}
        )


def _train_replicas(
    texts: DataFrame,
    vocabulary: Broadcast,
    weights: Broadcast,
    settings: ModelSettings,
    learning_rate: float,
) -> DataFrame:
    """Train one replica per partition and return its weight slices and training token count."""

    def train_partition(batches: Batches) -> Batches:
        trainer = Trainer(
            Network(settings.shape, weights.value.copy()),
            learning_rate,
            settings.window,
        )
        num_tokens = batch_size = 0
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            tokens, bounds = tokenize_texts(block["text"])
            batch_size = min(
                max(
                    batch_size,
                    -(-len(tokens) // (settings.window * settings.min_updates)),
                ),
                settings.columns,
            )
            trainer.learn(vocabulary.value.symbols(tokens), bounds, batch_size)
            num_tokens += len(tokens)
        if num_tokens:
            slices = [
                part.tobytes()
                for part in np.array_split(trainer.network.weights, WEIGHT_SLICES)
            ]
            yield pa.record_batch(
                {
                    "slice": range(WEIGHT_SLICES),
                    "tokens": [num_tokens] * WEIGHT_SLICES,
                    "weights": slices,
                }
            )

    return map_batches(
        texts, train_partition, "slice bigint, tokens bigint, weights binary"
    )


def _average_weights(replicas: DataFrame) -> np.ndarray | None:
    """Average the replicas, weighted by token count, or return None if there are none.

    Only the average is collected to the driver.
    """

    def average_slices(batches: Batches) -> Batches:
        weighted_sums = defaultdict(float)
        token_counts = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sums[row["slice"]] += (
                np.frombuffer(row["weights"], np.float32).astype(np.float64)
                * row["tokens"]
            )
            token_counts[row["slice"]] += row["tokens"]
        for slice_id, total in weighted_sums.items():
            yield pa.record_batch(
                {
                    "slice": [slice_id],
                    "mean": [
                        (total / token_counts[slice_id]).astype(np.float32).tobytes()
                    ],
                }
            )

    means = sorted(
        map_batches(
            replicas.repartition("slice"), average_slices, "slice bigint, mean binary"
        ).collect()
    )
    return (
        np.frombuffer(b"".join(row.mean for row in means), np.float32)
        if means
        else None
    )


def _score_block(texts: pa.Array, vocabulary: Vocabulary, network: Network) -> dict:
    """Compute partial scores for a block of texts, and list the rare tokens whose counts need a join.

    A token's probability is (count + 1) * share, where share is its symbol's probability divided by the symbol's mass.
    """
    tokens, bounds = tokenize_texts(texts)
    ranks = vocabulary.ranks(tokens)
    symbol_ids = vocabulary.symbols(tokens, ranks)
    is_rare = ranks == len(vocabulary.tokens)
    log_shares = (
        network.log_likelihoods(symbol_ids, bounds)
        - np.log(vocabulary.masses)[symbol_ids]
    )
    return {
        "n_tokens": np.diff(bounds),
        "log_shares": sum_by_group(log_shares, bounds) / np.log(10),
        "log_counts": sum_by_group(
            np.log10(np.append(vocabulary.counts, 0) + 1)[ranks], bounds
        ),
        "rare": to_list_array(
            tokens.filter(is_rare).cast(pa.string()),
            counts_to_bounds(sum_by_group(is_rare, bounds)),
        ),
    }


def _coalesce_zero(column: str) -> Column:
    return coalesce(column, lit(0))
