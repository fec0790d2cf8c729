"""Score documents with a log-bilinear language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The neural model predicts *symbols* (word
classes): each frequent token has a dedicated symbol, and the rest are hashed into shared symbols by prefix and
suffix. Within a symbol, token probabilities are proportional to smoothed corpus counts, with one extra pseudocount
for all unseen words. This normalises probabilities over an open vocabulary while keeping the model size bounded.
When used as context, all but the most frequent tokens map to their shared symbol, because exact normalisation
stores one value for every pair of context symbols.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import (
    segment_offsets,
    flatten_bytes,
    to_list_array,
    matrix_to_list_array,
    mix,
    concat_ranges,
    segment_sums,
)
from rentledger.llm.log_bilinear import LogBilinear
from rentledger.llm.texts import EncodedWords, clean_text, text_slices
from rentledger.sources.workspace import materialize

END = ""
"""The end-of-text token. Words are never empty, so it cannot collide with one."""

SMOOTHING = 0.1
_LONGEST_TOKEN = 64
_SLICE_BYTES = 2 << 20
_COUNTED_AT_ONCE = 1_000_000
_TOKENS_PER_VECTOR = 200


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to symbols.

    ``tokens`` holds the end token, then the most frequent tokens by descending count. The first ``own`` have
    dedicated symbols. The next ones have an entry in ``parents``: as targets they use dedicated symbols numbered
    after the ``shared`` ones, and as context they map to their shared parent symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    own: int
    shared: int
    parents: np.ndarray

    def __len__(self) -> int:
        return self.own + self.shared

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if out of vocabulary) and its symbol ID."""
        rank = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        is_dedicated = (rank >= 0) & (rank < self.own + len(self.parents))
        shared_ids = self.own + word_shapes(tokens, self.shared)
        return rank, np.where(
            is_dedicated, rank + self.shared * (rank >= self.own), shared_ids
        )

    def trigrams(self, symbols: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return two context symbols and a target symbol for each word and end token, given each text's word count."""
        targets = np.insert(symbols, np.cumsum(word_counts), 0)
        position = concat_ranges(0, word_counts + 1)
        contexts = np.append(np.arange(len(self)), self.parents)[targets]
        lagged_contexts = [
            np.where(position < lag, len(self), np.roll(contexts, lag))
            for lag in (2, 1)
        ]
        return np.stack([*lagged_contexts, targets], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A log-bilinear language model with its corpus token counts.

    ``counts`` holds every training ``token`` with its count ``n`` and stays distributed. All other fields are bounded
    in size. Very long words, such as URLs or lines in a script written without spaces, are represented by a digest.
    """

    counts: DataFrame
    symbols: Vocabulary
    network: LogBilinear
    symbol_mass: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        own_symbols: int = 1024,
        shared_symbols: int = 1024,
        dimensions: int = 16,
        num_rounds: int = 2,
        common_tokens: int = 200_000,
        seed: int = 0,
        min_count: int = 100,
    ) -> Self:
        """Count all tokens in ``docs`` and train on them for one epoch.

        Each task trains its own replica of the network, and the replicas are averaged after each of ``num_rounds``
        rounds. The weights therefore depend slightly on the partitioning; the counts do not. Only the
        ``common_tokens`` most frequent tokens are collected to the driver, and those that occur at least
        ``min_count`` times get a dedicated output vector. With empty input, all symbols are about equally likely.
        """
        texts = docs.select(clean_text().alias("text"))
        partial_counts = texts.mapInArrow(
            lambda batches: _count_tokens(batches, shared_symbols),
            "token string, shape int, n bigint",
        )
        counts = materialize(
            partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n"))
        )

        is_word = F.col("token") != END
        top_tokens = _most_frequent(counts.where(is_word), common_tokens)
        shape_counts = (
            counts.groupBy(F.when(is_word, F.col("shape")).alias("shape"))
            .agg(F.sum("n"), F.count("*"))
            .collect()
        )

        num_own = min(own_symbols, len(top_tokens) + 1)
        dedicated_tokens = top_tokens.slice(
            0,
            max(num_own - 1, np.count_nonzero(top_tokens["n"].to_numpy() >= min_count)),
        )
        parents = num_own + dedicated_tokens["shape"].to_numpy().astype(np.int64)
        token_counts, distinct_counts = np.zeros(
            (2, 1 + len(dedicated_tokens) + shared_symbols), np.int64
        )
        for shape, num_tokens, num_distinct in shape_counts:
            symbol_id = 0 if shape is None else num_own + shape
            token_counts[symbol_id], distinct_counts[symbol_id] = (
                num_tokens,
                num_distinct,
            )
        dedicated_ids = np.r_[1:num_own, num_own + shared_symbols : len(token_counts)]
        token_counts[dedicated_ids], distinct_counts[dedicated_ids] = (
            dedicated_tokens["n"].to_numpy(),
            1,
        )
        np.subtract.at(token_counts, parents, token_counts[dedicated_ids])
        np.subtract.at(distinct_counts, parents, 1)
        symbol_mass = token_counts + SMOOTHING
        symbol_mass[num_own : num_own + shared_symbols] += (
            SMOOTHING * distinct_counts[num_own : num_own + shared_symbols]
        )

        vocab_tokens = pa.array([END, *top_tokens["token"].to_pylist()], pa.string())
        vocab_counts = np.append(token_counts[0], top_tokens["n"].to_numpy())
        symbols = Vocabulary(
            vocab_tokens, vocab_counts, num_own, shared_symbols, parents[num_own - 1 :]
        )
        network = LogBilinear.untrained(
            symbol_mass / symbol_mass.sum(), symbols.parents, dimensions, seed
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        for round_index in range(num_rounds):
            shard = texts.where(
                F.pmod(F.xxhash64("text"), F.lit(num_rounds)) == round_index
            )
            shard = shard.coalesce(
                _copies(int(token_counts.sum()) // num_rounds, len(symbol_mass), cores)
            )
            network = _train_and_average(shard, symbols, network, (seed, round_index))
        return cls(
            counts,
            symbols,
            network,
            symbol_mass,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and log10 probabilities for each row.

        ``score`` comes from the full model, and ``base_score`` from the smoothed unigram counts alone. Null texts are
        treated as empty, so they contain only the end token. Null and duplicate IDs are scored like any other.

        Frequent tokens are looked up within each task. Only rare tokens are joined with the counts, so the
        join has no hot keys.
        """
        symbols = self.symbols
        network = self.network
        log_mass = np.log(self.symbol_mass)
        log_normalisers = docs.sparkSession.sparkContext.broadcast(
            network.log_normalisers()
        )

        def compute_partial_scores(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, words in _tokenize_batches(batches):
                rank, symbol_ids = symbols.look_up(words.vocabulary)
                trigrams = symbols.trigrams(symbol_ids[words.codes], words.counts)
                symbol_scores = (
                    network.log_probabilities(trigrams, log_normalisers.value)
                    - log_mass[trigrams[:, 2]]
                )
                log_counts = np.where(
                    rank >= 0, np.log10(symbols.counts[rank] + SMOOTHING), 0
                )
                is_rare = (rank < 0)[words.codes]
                rare_tokens = to_list_array(
                    words.vocabulary.take(words.codes[is_rare]),
                    segment_sums(is_rare, words.counts),
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "of_symbols": segment_sums(symbol_scores, words.counts + 1)
                    / np.log(10),
                    "of_common": words.total(log_counts)
                    + np.log10(symbols.counts[0] + SMOOTHING),
                    "n_rare": rare_tokens.value_lengths(),
                    "rare": pc.binary_join(rare_tokens, " "),
                }
                yield pa.record_batch(columns)

        schema = "doc_id bigint, n_tokens bigint, of_symbols double, of_common double, n_rare int, rare string"
        partial_scores = docs.select(
            F.col("doc_id").cast("long"), clean_text().alias("text")
        ).mapInArrow(compute_partial_scores, schema)
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        # Cast to decimal so the sum does not depend on row order.
        gain = F.log10(F.col("n") / SMOOTHING + 1).cast("decimal(18, 14)")
        rare_token_gains = (
            partial_scores.where("n_rare > 0")
            .select("row", F.explode(F.split("rare", " ")).alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(F.count("*").alias("n_seen"), F.sum(gain).cast("double").alias("gain"))
        )
        log_count_sum = (
            F.col("of_common")
            + F.col("n_rare") * float(np.log10(SMOOTHING))
            + F.zeroifnull("gain")
        )
        num_unknown = (
            F.col("n_rare") - F.zeroifnull("n_seen") + int(symbols.counts[0] == 0)
        )
        log_total = float(
            np.log10(self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
        )
        return partial_scores.join(rare_token_gains, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - num_unknown).alias("n_known"),
            (log_count_sum - F.col("n_tokens") * log_total).alias("base_score"),
            (log_count_sum + F.col("of_symbols")).alias("score"),
        )


def word_shapes(words: pa.Array, num_shapes: int) -> np.ndarray:
    """Hash each word's first byte and last two bytes into one of ``num_shapes`` buckets."""
    data, lengths = flatten_bytes(words)
    data = np.append(data, 0).astype(np.int64)
    offsets = segment_offsets(lengths)
    first = offsets[:-1]
    last = offsets[1:] - 1
    second_last = np.maximum(offsets[1:] - 2, offsets[:-1])
    packed_bytes = (data[first] << 16 | data[second_last] << 8 | data[last]) * (
        lengths > 0
    )
    return (mix(packed_bytes) % num_shapes).astype(np.int32)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            words = EncodedWords.of(pc.ascii_lower(batch["text"][chunk]))
            yield batch[chunk], replace(
                words, vocabulary=_shorten_long_words(words.vocabulary)
            )


def _shorten_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with a digest, keeping the prefix and suffix that determine their shape.

    The replacement contains a tab, so it cannot collide with a real word.
    """
    is_long = pc.greater(pc.binary_length(words), _LONGEST_TOKEN)
    long_words = words.filter(is_long).to_pylist()
    digests = [
        f"{word[0]}\t{blake2b(word.encode(), digest_size=16).hexdigest()}{word[-2:]}"
        for word in long_words
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _count_tokens(
    batches: Iterable[pa.RecordBatch], num_shapes: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated in a bounded buffer to limit memory use."""

    def aggregate_counts(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        for chunk in totals.to_batches(1 << 16):
            shape = word_shapes(chunk["token"], num_shapes)
            yield pa.record_batch(
                {"token": chunk["token"], "shape": shape, "n": chunk["n_sum"]}
            )

    pending = []
    for batch, words in _tokenize_batches(batches):
        pending.append(
            pa.table({"token": words.vocabulary, "n": np.bincount(words.codes)})
        )
        pending.append(
            pa.table(
                {"token": pa.array([END], words.vocabulary.type), "n": [len(batch)]}
            )
        )
        if sum(map(len, pending)) >= _COUNTED_AT_ONCE:
            yield from aggregate_counts(pending)
            pending = []
    if pending:
        yield from aggregate_counts(pending)


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows by count.

    Pre-filtering on a minimum count, taken from a log2 histogram, avoids having every task send ``limit`` rows.
    """
    histogram = counts.groupBy(F.floor(F.log2("n"))).agg(
        F.min("n").alias("floor"), F.count("*").alias("tokens")
    )
    min_count, num_candidates = 0, 0
    for row in sorted(histogram.collect(), reverse=True):
        if num_candidates < limit:
            min_count = row.floor
            num_candidates = num_candidates + row.tokens
    return (
        counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "token")
        .limit(limit)
        .toArrow()
    )


def _copies(num_tokens: int, num_vectors: int, cores: int) -> int:
    """Return the number of network replicas to train on ``num_tokens`` tokens.

    Each replica shuffles nearly all its vectors for averaging, and both the vocabulary and the number of input splits
    grow with the corpus. Beyond one replica per core, each therefore gets training data in proportion to its size.
    """
    return max(cores, num_tokens // (_TOKENS_PER_VECTOR * num_vectors))


def _train_and_average(
    texts: DataFrame, symbols: Vocabulary, start: LogBilinear, seed: tuple[int, int]
) -> LogBilinear:
    """Train a replica of ``start`` on each partition and return their average, weighted by token count."""
    dimensions = start.weights.shape[2]

    def stack_params(network: LogBilinear) -> np.ndarray:
        return np.concatenate(
            (network.weights.reshape(-1, dimensions), network.offsets)
        )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = replace(
            start, weights=start.weights.copy(), offsets=start.offsets.copy()
        )
        squared_grads = (np.zeros_like(start.weights), np.zeros_like(start.offsets))
        num_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for _, words in _tokenize_batches(batches):
            trigrams = symbols.trigrams(
                symbols.look_up(words.vocabulary)[1][words.codes], words.counts
            )
            network.train(trigrams, squared_grads, rng)
            num_tokens += len(trigrams)
        if num_tokens:
            # Shuffle only changed rows, but always include row 0 so its "seen" sum is the token count of all partitions.
            deltas = stack_params(network) - stack_params(start)
            rows = np.union1d(0, np.flatnonzero(deltas.any(axis=1)))
            yield pa.record_batch(
                {
                    "row": rows,
                    "seen": np.full(len(rows), num_tokens),
                    "step": matrix_to_list_array(deltas[rows]),
                }
            )

    weighted_sums = [
        F.sum(F.col("step")[i].cast("double") * F.col("seen")).cast("float")
        for i in range(dimensions)
    ]
    updates = texts.mapInArrow(
        train_partition, "row bigint, seen bigint, step array<float>"
    )
    totals = (
        updates.groupBy("row")
        .agg(F.sum("seen").alias("seen"), F.array(*weighted_sums).alias("step"))
        .toArrow()
    )
    if not len(totals):
        return start
    params = stack_params(start)
    delta_sums = (
        totals["step"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    params[totals["row"].to_numpy()] += delta_sums / totals["seen"].to_numpy().max()
    weights, offsets = np.split(params, [start.weights.size // dimensions])
    return replace(start, weights=weights.reshape(start.weights.shape), offsets=offsets)
