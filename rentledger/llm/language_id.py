"""Span-level language identification.

Each word's candidate languages are restricted to those that use its script, and are scored by character n-grams.
Viterbi decoding then finds the best sequence of languages, with a penalty for each switch so that a single
ambiguous word does not start a new span.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import (
    segment_offsets,
    to_list_array,
    mix,
    segment_ids,
    concat_ranges,
    run_starts,
    to_struct_array,
    segment_sums,
)
from rentledger.llm.scripts import NO_LETTER, classify_scripts
from rentledger.llm.texts import (
    EncodedWords,
    clean_text,
    code_points,
    text_slices,
    text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BUCKETS = 1 << 16
_MAX_NGRAM_ORDER = 4
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_SCRIPT_MISMATCH_SCORE = -1000.0
_SCORES_PER_BATCH = 16 << 20
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<first_word: bigint, words: bigint, lang: string>>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier that stores hashed n-gram log-probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    switch_penalty: float

    @classmethod
    def fit(cls, docs: DataFrame, switch_penalty: float = 12.0) -> Self:
        """Fit the model on n-gram and script counts from all rows with a non-null ``lang``.

        Supports up to ``MAX_LANGUAGES`` languages, and the model size depends only on their number. Languages whose
        texts contain no letters are skipped.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), clean_text().alias("text")
        ).dropna()
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")

        partial_counts = labelled.mapInArrow(
            lambda batches: _count_ngrams_and_scripts(batches, languages),
            "cell bigint, n bigint",
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS + NO_LETTER + 1))
        counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

        has_letters = counts[:, _BUCKETS:-1].any(axis=1)
        ngram_counts = counts[has_letters, :_BUCKETS]
        letter_counts = counts[has_letters, _BUCKETS:-1]
        # Use one probability floor for all languages, or unseen n-grams would favour the one with the least training data.
        probs = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
            axis=1, keepdims=True
        ) + _SMOOTHING / _BUCKETS
        uses_script = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )
        fitted_languages = [
            language for language, is_fitted in zip(languages, has_letters) if is_fitted
        ]
        return cls(
            fitted_languages,
            np.log(probs.T).astype(np.float32, order="C"),
            uses_script.T,
            switch_penalty,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the text's primary ``lang``, a ``score`` from 0 to 1, and word-level ``spans``.

        The primary language is the one with the most letters, with ties broken by name. The score is its share of
        the letters multiplied by its posterior probability over the words assigned to it. Words without letters
        join the surrounding span. A script that no language uses does not exclude any candidates. Returns ``und``,
        0 and no spans if the text is null or has no letters, or if the model has no languages.
        """
        slice_bytes = _SCORES_PER_BATCH // max(len(self.languages), 6)
        return text_udf(
            lambda texts: self._identify(texts), _RESULT_SCHEMA, slice_bytes
        )(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        scores, letter_counts = self._word_scores(words.vocabulary)
        scores = scores[words.codes]
        letter_counts = letter_counts[words.codes]
        text_ids = words.texts
        labels = viterbi(scores, words.counts, self.switch_penalty)

        num_langs = scores.shape[1]
        letters_by_lang = np.bincount(
            text_ids * num_langs + labels, letter_counts, len(texts) * num_langs
        ).reshape(-1, num_langs)
        primary_lang = letters_by_lang.argmax(axis=1)
        is_determined = letters_by_lang.any(axis=1)
        log_likelihoods = segment_sums(
            scores * (labels == primary_lang[text_ids])[:, None], words.counts
        ).astype(np.float64)
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        confidence = likelihoods[np.arange(len(texts)), primary_lang] / likelihoods.sum(
            axis=1
        )

        span_starts = np.flatnonzero(run_starts(text_ids, labels))
        spans = to_struct_array(
            first_word=span_starts
            - segment_offsets(words.counts)[text_ids[span_starts]],
            words=np.diff(span_starts, append=len(labels)),
            lang=lang_names.take(labels[span_starts]),
        ).filter(is_determined[text_ids[span_starts]])
        return to_struct_array(
            lang=lang_names.take(
                np.where(is_determined, primary_lang, len(self.languages))
            ),
            score=confidence
            * letters_by_lang.max(axis=1)
            / np.maximum(letters_by_lang.sum(axis=1), 1),
            spans=to_list_array(
                spans,
                np.bincount(text_ids[span_starts], minlength=len(texts))
                * is_determined,
            ),
        )

    def _word_scores(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per language, relative to its best language, and its letter count."""
        if not self.languages:
            return np.zeros((len(vocabulary), 1), np.float32), np.zeros(
                len(vocabulary), np.int64
            )
        chars, lengths = _padded_code_points(vocabulary)
        scripts = classify_scripts(chars)
        letter_counts = segment_sums(scripts != NO_LETTER, lengths)
        is_mismatch = ~self.uses_script & self.uses_script.any(axis=1, keepdims=True)
        penalties = np.vstack(
            [
                is_mismatch * _SCRIPT_MISMATCH_SCORE * _MAX_NGRAM_ORDER,
                np.zeros(len(self.languages)),
            ]
        ).astype(np.float32)
        char_scores = penalties.take(scripts, axis=0)
        for buckets, within_word in _hash_ngrams(chars, lengths):
            char_scores += (
                self.log_probabilities.take(buckets, axis=0) * within_word[:, None]
            )
        scores = segment_sums(char_scores, lengths) / _MAX_NGRAM_ORDER
        return (scores - scores.max(axis=1, keepdims=True)) * (letter_counts > 0)[
            :, None
        ], letter_counts


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each row of ``scores``, subtracting ``penalty`` for each label switch.

    ``lengths`` gives the number of rows in each sequence. All sequences are decoded as one batch, sorted longest
    first so that the active sequences at any time step form a prefix.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(0, lengths)
    batch_sizes = np.bincount(time_steps)
    step_offsets = segment_offsets(batch_sizes)
    packed_indices = step_offsets[time_steps] + length_rank[segment_ids(lengths)]
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    steps = [
        memoryview(column)
        for column in (step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:])
    ]

    for prev, curr, count in zip(*steps):
        prev_scores = path_scores[prev : prev + count]
        path_scores[curr : curr + count] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )
    labels = path_scores.argmax(axis=1)
    keeps_label = path_scores - path_scores.max(axis=1, keepdims=True) >= -penalty
    backpointers = np.where(
        keeps_label,
        np.arange(path_scores.shape[1], dtype=np.uint8),
        labels.astype(np.uint8)[:, None],
    )
    rows = np.arange(len(path_scores))
    for prev, curr, count in zip(*(column[::-1] for column in steps)):
        labels[prev : prev + count] = backpointers[
            rows[prev : prev + count], labels[curr : curr + count]
        ]
    return labels[packed_indices]


def _padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of lowercased words, space-padded so that n-grams capture word boundaries."""
    return code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
        )
    )


def _hash_ngrams(
    chars: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash bucket of the n-gram at every position and whether it ends within its word."""
    chars_remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    hashes = np.zeros(len(chars), np.uint64)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = mix(hashes ^ np.roll(chars, -order))
        yield (hashes & _BUCKETS - 1).view(np.int64), chars_remaining > order


def _count_ngrams_and_scripts(
    batches: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of a matrix with one row per language: n-gram counts, then code point counts by script."""
    counts = np.zeros((len(languages), _BUCKETS + NO_LETTER + 1))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_counts = counts[languages.index(language)]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in text_slices(texts, 4 << 20):
                words = EncodedWords.of(texts[chunk])
                chars, lengths = _padded_code_points(words.vocabulary)
                occurrences = np.repeat(np.bincount(words.codes), lengths)
                lang_counts[_BUCKETS:] += np.bincount(
                    classify_scripts(chars), occurrences, NO_LETTER + 1
                )
                for buckets, within_word in _hash_ngrams(chars, lengths):
                    lang_counts[:_BUCKETS] += np.bincount(
                        buckets, occurrences * within_word, _BUCKETS
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells].astype(np.int64)})
