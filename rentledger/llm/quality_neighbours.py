"""Score document quality by k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

A text's terms are its words, word shapes, word-shape bigrams, and repetition and length features, so the space
captures style as well as topic. Terms are hashed, weighted by TF-IDF, and projected onto the leading singular
vectors of the labelled sample. Every document is then compared with every labelled vector.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import matrix_to_list_array, mix, segment_sums
from rentledger.llm.tables import collect_examples, sample_labelled_docs
from rentledger.llm.texts import EncodedWords, hash_strings, text_udf
from rentledger.sources.workspace import materialize

# A word's shape encodes its length bucket and which of these character classes it contains.
_SHAPE_PATTERNS = (
    r"\p{Ll}|\p{Lo}",
    r"\p{Lu}",
    r"\d",
    r"[.,;:?]",
    "!",
    r"[^\pL\pM\d.,;:?!]",
)
_SHAPE_LENGTHS = (4, 8, 20)
_SHAPES = 2 ** len(_SHAPE_PATTERNS) * (len(_SHAPE_LENGTHS) + 1)
_WORD_BUCKETS = 384
_PAIR_BUCKETS = 128
_LENGTH_THRESHOLDS = (10, 20, 40, 80)
_NUM_REPETITION_FEATURES = 3
NUM_TERMS = (
    _WORD_BUCKETS
    + _SHAPES
    + _PAIR_BUCKETS
    + _NUM_REPETITION_FEATURES
    + len(_LENGTH_THRESHOLDS)
)

# Integers this small multiply and add exactly in float32, so cosine similarities do not depend on batching.
_QUANTIZATION_SCALE = 2048
_COSINES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LatentSpace:
    """LSA projection. ``rarity`` holds each term's IDF, and ``axes`` has one column per latent dimension."""

    rarity: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, dimensions: int) -> Self:
        """Decompose the TF-IDF matrix of the examples' ``terms``. Only its Gram matrix is collected to the driver."""
        doc_counts = _summed(
            examples,
            lambda terms: np.append((terms > 0).sum(axis=0), len(terms)),
            NUM_TERMS + 1,
        )
        idf = 1 + np.log((doc_counts[-1] + 1) / (doc_counts[:-1] + 1))

        def gram(terms: np.ndarray) -> np.ndarray:
            tfidf = _normalize_rows(terms * idf)
            return tfidf.T @ tfidf

        eigvals, eigvecs = np.linalg.eigh(
            _summed(examples, gram, NUM_TERMS * NUM_TERMS).reshape(NUM_TERMS, NUM_TERMS)
        )
        return cls(idf, (eigvecs * (eigvals > 1e-9))[:, ::-1][:, :dimensions].copy())

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of term counts to a unit vector and quantise it to integer values."""
        return np.round(
            _QUANTIZATION_SCALE * _normalize_rows((terms * self.rarity) @ self.axes)
        ).astype(np.float32)


@dataclass(frozen=True)
class NeighbourClassifier:
    """k-NN quality classifier. ``examples`` is a broadcast of the labelled vectors and their labels."""

    space: LatentSpace
    examples: Broadcast
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 16_384,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> Self:
        """Fit on at most ``max_examples`` documents that have a ``quality`` in ``labels``.

        This caps the broadcast at ``4 * max_examples * dimensions`` bytes.
        """
        count_terms = text_udf(
            lambda texts: matrix_to_list_array(term_counts(texts)), "array<float>"
        )
        examples = sample_labelled_docs(docs, labels, "quality", max_examples)
        examples = materialize(
            examples.select("doc_id", "label", count_terms("text").alias("terms"))
        )
        space = LatentSpace.fit(examples, dimensions)

        @F.arrow_udf("array<float>")
        def project(terms: pa.Array) -> pa.Array:
            return matrix_to_list_array(space.vectors(_term_matrix(terms)))

        labelled = collect_examples(
            examples, project("terms"), space.axes.shape[1], max_examples
        )
        return cls(
            space, docs.sparkSession.sparkContext.broadcast(labelled), neighbours
        )

    def score(self, text: Column | str) -> Column:
        """Return the weighted fraction of positive labels among a text's neighbours (see ``predict_knn_scores``).

        The score is 0 for a text that is null or has no words, and for every text if there were no labels.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                predict_knn_scores(
                    self.space.vectors(term_counts(texts)),
                    *self.examples.value,
                    self.neighbours,
                )
            )

        return text_udf(score_batch, "double")(text)


def predict_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each vector's nearest examples, weighted by ``1 / (1.01 - cosine) ** 2``.

    Examples tied with the k-th neighbour are included, and those without a positive cosine similarity are excluded.
    A vector with no neighbours scores 0.
    """
    scores = np.zeros(len(vectors))
    batch_size = _COSINES_PER_BATCH // max(len(examples), 1) + 1
    kth = max(len(examples) - neighbours, 0)
    for start in range(0, len(vectors) if len(examples) else 0, batch_size):
        similarities = vectors[start : start + batch_size] @ examples.T
        thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1)
        row, neighbour = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(examples)
        )
        weights = (
            1
            / (
                1.01
                - similarities[row, neighbour].astype(np.float64)
                / _QUANTIZATION_SCALE**2
            )
            ** 2
        )
        total, positive = (
            np.bincount(row, w, len(similarities))
            for w in (weights, weights * labels[neighbour])
        )
        np.divide(
            positive, total, out=scores[start : start + batch_size], where=total > 0
        )
    return scores


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` counts per text. Repetition and length features count once per word they apply to."""
    words = EncodedWords.of(texts)
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    text_idx = words.texts
    shape = np.searchsorted(
        _SHAPE_LENGTHS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )
    for pattern in _SHAPE_PATTERNS:
        shape = 2 * shape + words.matches(pattern)
    shape = shape[words.codes]
    same_text = text_idx[1:] == text_idx[:-1]
    word_bucket = (
        hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS
    ).astype(np.int64)
    pair_bucket = (mix(np.arange(_SHAPES**2)) % _PAIR_BUCKETS).astype(np.int64)

    def histogram(text_ids: np.ndarray, term_ids: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            text_ids * size + term_ids, minlength=len(texts) * size
        ).reshape(len(texts), size)

    duplicate_line_ratio = segment_sums(lines.seen_before(), lines.counts) / np.maximum(
        lines.counts, 1
    )
    features = [
        histogram(text_idx, word_bucket[words.codes], _WORD_BUCKETS),
        histogram(text_idx, shape, _SHAPES),
        histogram(
            text_idx[1:][same_text],
            pair_bucket[(shape[:-1] * _SHAPES + shape[1:])[same_text]],
            _PAIR_BUCKETS,
        ),
        np.bincount(
            text_idx[1:], same_text & (words.codes[1:] == words.codes[:-1]), len(texts)
        ),
        segment_sums(words.in_repeated_window(3), words.counts),
        duplicate_line_ratio * words.counts,
        words.counts[:, None] * (words.counts[:, None] < _LENGTH_THRESHOLDS),
    ]
    return np.column_stack(features).astype(np.float32)


def _term_matrix(terms: pa.Array) -> np.ndarray:
    return terms.flatten().to_numpy().reshape(len(terms), NUM_TERMS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _summed(examples: DataFrame, batch_fn, size: int) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of the examples' term matrix and sum the flattened results."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += batch_fn(_term_matrix(batch["terms"])).ravel()
        yield pa.record_batch({"total": [total.tobytes()]})

    # The sample size is capped, so a fixed number of tasks is enough and limits the data collected to the driver.
    partial_sums = (
        examples.select("terms")
        .coalesce(8)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum((np.frombuffer(row.total) for row in partial_sums), np.zeros(size))
