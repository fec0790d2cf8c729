"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated to a probability.

The features use two lexicons: a short fixed list of English insults, and a set of words and stems learned from the
labels, which covers any language with labelled examples. Target leakage would make the trees overweight the learned
lexicon, so each fold's features are computed with a lexicon fitted on the other folds. The calibrator is likewise
fitted only on out-of-fold scores.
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
    to_binary_array,
    flatten_bytes,
    look_up,
    matrix_to_list_array,
    run_starts,
)
from rentledger.llm.boosting import BoostedTrees, IsotonicCalibrator
from rentledger.llm.tables import collect_examples, sample_labelled_docs
from rentledger.llm.texts import (
    EncodedWords,
    clean_text,
    hash_strings,
    text_slices,
    text_udf,
)
from rentledger.sources.workspace import materialize

# Common English insults and profanity.
INSULTS = (
    "arsehole asshole bastard bitch bullshit cretin cunt dickhead dumbass fuck fucker fucking idiot idiots imbecile "
    "jackass jerk loser moron morons motherfucker prick scumbag shit shithead slut stupid twat wanker whore"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your you're yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()
# Maps leetspeak characters back to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[]^_`{|}~¡«»¿‘’“”„…"

FEATURES = (
    "log_words",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "lexicon_hits",
    "distinct_hits",
    "lexicon_weight",
    "strongest_hit",
    "densest_passage",
    "second_person_density",
    "hits_near_second_person",
    "capital_word_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)
_FOLDS = 5
_STEM_LENGTHS = (4, 5, 6)
_PROXIMITY_WINDOW_WORDS = 5
_PASSAGE_WORDS = 50
_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.8
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes. Row ``i`` of ``weights`` holds out fold ``i``; the last row uses all folds."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, max_terms: int) -> Self:
        """Select terms that occur in several toxic texts and few clean ones, weighted by smoothed log odds ratio."""
        toxic_prior = examples.agg(
            (F.zeroifnull(F.sum("label")) + 1) / (F.count("*") + 2)
        ).first()[0]
        partial_counts = examples.mapInArrow(
            _count_terms, "term bigint, texts array<int>"
        )
        bucket_sums = [F.sum(F.col("texts")[bucket]) for bucket in range(2 * _FOLDS)]
        clean_count = sum(bucket_sums[0::2])
        toxic_count = sum(bucket_sums[1::2])
        top_terms = (
            partial_counts.groupBy("term")
            .agg(
                F.array(*bucket_sums).alias("texts"),
                toxic_count.alias("toxic"),
                clean_count.alias("clean"),
            )
            .where(
                (F.col("toxic") >= _MIN_TOXIC_TEXTS)
                & (F.col("toxic") >= F.col("clean"))
            )
            .orderBy(F.desc("toxic"), "term")
            .limit(max_terms)
            .toArrow()
            .sort_by("term")
        )
        fold_counts = (
            top_terms["texts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _FOLDS, 2)
        )
        total_counts = fold_counts.sum(axis=1, keepdims=True)
        clean_count, toxic_count = np.concatenate(
            [total_counts - fold_counts, total_counts], axis=1
        ).T
        is_selected = (toxic_count >= _MIN_TOXIC_TEXTS) & (
            toxic_count
            >= max(_MIN_PRECISION, toxic_prior) * (toxic_count + clean_count)
        )
        log_odds = np.log(
            (toxic_count + toxic_prior)
            / (clean_count + 1 - toxic_prior)
            * (1 - toxic_prior)
            / toxic_prior
        )
        return cls(top_terms["term"].to_numpy(), np.where(is_selected, log_odds, 0))

    def features(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        """Compute the ``FEATURES`` of each text using its out-of-fold lexicon weights."""
        words = EncodedWords.of(texts)
        vocabulary = _normalise_words(words.vocabulary)
        text_idx = words.texts
        word_counts = np.maximum(words.counts, 1)
        term_idx = np.array(
            [
                look_up(self.terms, np.arange(1, len(self.terms) + 1), hashes)
                for hashes in _iter_term_hashes(vocabulary)
            ]
        )
        is_insult, is_second_person = (
            _isin(vocabulary, word_list) for word_list in (INSULTS, SECOND_PERSON)
        )
        is_obfuscated = words.matches(r"\pL[013457@$*]+\pL|^(\pL[._-]){2,}\pL")

        hits = np.flatnonzero((is_insult | term_idx.any(axis=0))[words.codes])
        weights = np.pad(self.weights, ((0, 0), (1, 0)))[
            folds[text_idx[hits]], term_idx[:, words.codes[hits]]
        ]
        is_valid_hit = is_insult[words.codes[hits]] | weights.any(axis=0)
        hits = hits[is_valid_hit]
        weights = weights[:, is_valid_hit]
        hit_text_idx = text_idx[hits]
        hit_codes = words.codes[hits]
        hit_weights = weights.max(axis=0)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(hit_text_idx, values, len(texts))

        def max_per_text(values: np.ndarray) -> np.ndarray:
            result = np.zeros(len(texts))
            np.maximum.at(result, hit_text_idx, values)
            return result

        # Pad the word positions between texts so that no window crosses a text boundary.
        hit_positions = hits + hit_text_idx * _PASSAGE_WORDS
        pronoun_positions = np.flatnonzero(is_second_person[words.codes])
        pronoun_positions += text_idx[pronoun_positions] * _PASSAGE_WORDS
        is_near_pronoun = np.searchsorted(
            pronoun_positions, hit_positions - _PROXIMITY_WINDOW_WORDS
        ) < np.searchsorted(
            pronoun_positions, hit_positions + _PROXIMITY_WINDOW_WORDS + 1
        )
        is_first_occurrence = np.zeros(len(hits))
        is_first_occurrence[
            np.unique(hit_text_idx * len(vocabulary) + hit_codes, return_index=True)[1]
        ] = 1
        columns = {
            "log_words": np.log(word_counts),
            "insult_density": sum_per_text(is_insult[hit_codes]) / word_counts,
            "learned_word_density": sum_per_text(weights[0] > 0) / word_counts,
            "learned_stem_density": sum_per_text(weights[1:].any(axis=0)) / word_counts,
            "lexicon_hits": sum_per_text(np.ones(len(hits))),
            "distinct_hits": sum_per_text(is_first_occurrence),
            "lexicon_weight": sum_per_text(is_first_occurrence * hit_weights),
            "strongest_hit": max_per_text(hit_weights),
            "densest_passage": max_per_text(
                np.searchsorted(hit_positions, hit_positions + _PASSAGE_WORDS)
                - np.arange(len(hits))
            ),
            "second_person_density": words.total(is_second_person) / word_counts,
            "hits_near_second_person": sum_per_text(is_near_pronoun),
            "capital_word_rate": words.total(
                words.matches(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")
            )
            / word_counts,
            "exclamation_rate": words.total(words.matches("!")) / word_counts,
            "punctuation_run_rate": words.total(words.matches("[[:punct:]]{2}"))
            / word_counts,
            "obfuscation_rate": words.total(is_obfuscated) / word_counts,
            "obfuscated_hits": sum_per_text(is_obfuscated[hit_codes]),
        }
        return np.stack([columns[name] for name in FEATURES], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one tree ensemble per fold. The score is the calibrated mean of their margins."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> Self:
        """Train on at most ``max_examples`` documents, labelled by the ``toxic`` column of ``labels``."""
        examples = sample_labelled_docs(docs, labels, "toxic", max_examples).withColumn(
            "text", clean_text()
        )
        # Deduplicate by text so that copies do not inflate the document frequency of their words.
        examples = examples.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
        examples = materialize(
            examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
        )
        lexicon = Lexicon.fit(examples, max_terms)

        def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                np.column_stack(
                    [folds.to_numpy(), lexicon.features(texts, folds.to_numpy())]
                )
            )

        features_col = text_udf(extract_features, "array<double>", _SLICE_BYTES)(
            "text", "fold"
        )
        features, targets = collect_examples(
            examples, features_col, 1 + len(FEATURES), max_examples
        )
        folds, features = features[:, 0], features[:, 1:]
        ensembles = []
        out_of_fold_margins = np.zeros(len(features))
        for fold in range(_FOLDS):
            ensembles.append(
                BoostedTrees.fit(
                    features[folds != fold],
                    targets[folds != fold],
                    trees,
                    depth,
                    learning_rate,
                )
            )
            out_of_fold_margins[folds == fold] = ensembles[-1].margins(
                features[folds == fold]
            )
        return cls(
            lexicon, ensembles, IsotonicCalibrator.fit(out_of_fold_margins, targets)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic; 0 if it is null or blank, or if there were no labels."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = self.lexicon.features(texts, np.full(len(texts), _FOLDS))
            margins = np.mean(
                [ensemble.margins(features) for ensemble in self.ensembles], axis=0
            )
            has_words = (
                pc.binary_length(pc.ascii_ltrim_whitespace(texts)).to_numpy() > 0
            )
            return pa.array(self.calibration(margins) * has_words)

        return text_udf(predict_proba, "double", _SLICE_BYTES)(text)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and convert leetspeak back to letters."""
    data, lengths = flatten_bytes(pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION))
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8), lengths
    ).view(pa.string())


def _isin(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list)).to_numpy(zero_copy_only=False)


def _iter_term_hashes(normalised_words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes, followed by the stem hashes for each stem length."""
    yield hash_strings(normalised_words).view(np.int64)
    for length in _STEM_LENGTHS:
        yield (
            hash_strings(pc.utf8_slice_codeunits(normalised_words, 0, length)) + length
        ).view(np.int64)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, by fold and label."""
    for batch in batches:
        buckets = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for text_slice in text_slices(batch["text"], _SLICE_BYTES):
            words = EncodedWords.of(batch["text"][text_slice])
            for hashes in _iter_term_hashes(_normalise_words(words.vocabulary)):
                terms, term_idx = np.unique(hashes, return_inverse=True)
                text_term_pairs = np.sort(words.texts << 32 | term_idx[words.codes])
                text_term_pairs = text_term_pairs[run_starts(text_term_pairs)]
                flat_idx = (text_term_pairs & 0xFFFFFFFF) * 2 * _FOLDS + buckets[
                    text_slice
                ][text_term_pairs >> 32]
                doc_counts = np.bincount(
                    flat_idx, minlength=2 * _FOLDS * len(terms)
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "term": terms,
                        "texts": matrix_to_list_array(
                            doc_counts.reshape(-1, 2 * _FOLDS)
                        ),
                    }
                )
