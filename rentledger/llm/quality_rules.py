"""Interpretable quality filtering with two fixed rules and a decision list learned from labels."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import to_struct_array, segment_sums
from rentledger.llm.decision_list import DecisionList
from rentledger.llm.tables import collect_examples, sample_labelled_docs
from rentledger.llm.texts import EncodedWords, text_udf

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATE_FIELDS = (
    "mean_word_length",
    "symbols_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
    "capital_word_share",
    "letterless_word_share",
    "digit_word_share",
    "exclaimed_word_share",
    "words_per_line",
    "finished_line_share",
)
_FEATURE_FIELDS = ("n_words", *RATE_FIELDS)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` and ``RATE_FIELDS``, all zero if the text is null or has no words.

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an earlier
    one. ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    fields = [
        *(f"{name}: bigint" for name in COUNT_FIELDS),
        *(f"{name}: double" for name in RATE_FIELDS),
    ]
    return text_udf(_compute_statistics, f"struct<{', '.join(fields)}>")(text)


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive. These checks do not depend on the labels."""
    too_repetitive = (
        100 * statistics["n_repeat_words"]
        > MAX_REPEATED_PERCENT * statistics["n_words"]
    )
    return (statistics["n_words"] < MIN_WORDS) | too_repetitive


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that applies the learned ``rejections`` to texts that pass the base rules."""

    rejections: DecisionList

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_rules: int = 12,
        max_conditions: int = 4,
    ) -> Self:
        """Fit on up to ``max_examples`` documents with a ``quality`` label. Learns no rules if there are none."""
        statistics = F.col("statistics")
        examples = sample_labelled_docs(docs, labels, "quality", max_examples)
        examples = examples.withColumn("statistics", text_statistics("text")).where(
            ~fails_base_rules(statistics)
        )
        features = F.array(
            *(statistics[name].cast("double") for name in _FEATURE_FIELDS)
        )
        matrix, quality = collect_examples(
            examples, features, len(_FEATURE_FIELDS), max_examples
        )
        return cls(
            DecisionList.fit(
                dict(zip(_FEATURE_FIELDS, matrix.T)),
                quality == 0,
                max_rules,
                max_conditions,
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``COUNT_FIELDS``, ``base_failed``, ``kept`` and the first matching learned ``rule``.

        Rows are evaluated independently, so null and duplicate ids are allowed. Null or empty text fails the base rules.
        """
        statistics = F.col("statistics")
        base_failed = fails_base_rules(statistics)
        matched_rule = self.rejections.first_match(statistics)
        return docs.select(
            "doc_id", text_statistics("text").alias("statistics")
        ).select(
            "doc_id",
            *(statistics[name].alias(name) for name in COUNT_FIELDS),
            base_failed.alias("base_failed"),
            (~base_failed & matched_rule.isNull()).alias("kept"),
            F.when(~base_failed, matched_rule).alias("rule"),
        )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = EncodedWords.of(texts)
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    word_denom = np.maximum(words.counts, 1)
    line_denom = np.maximum(lines.total(is_nonblank), 1)

    word_chars = words.total(
        pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    )
    symbols = words.total(
        pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy().astype(np.int64)
    )
    duplicate_lines = segment_sums(
        lines.seen_before() & is_nonblank[lines.codes], lines.counts
    )
    repeated_words = segment_sums(words.in_repeated_window(REPEAT_WINDOW), words.counts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=symbols,
        n_dup_lines=duplicate_lines,
        n_repeat_words=repeated_words,
        mean_word_length=word_chars / word_denom,
        symbols_per_word=symbols / word_denom,
        duplicate_line_share=duplicate_lines / line_denom,
        repeated_word_share=repeated_words / word_denom,
        distinct_word_share=segment_sums(~words.seen_before(), words.counts)
        / word_denom,
        capital_word_share=words.total(words.matches(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"))
        / word_denom,
        letterless_word_share=words.total(~words.matches(r"\pL")) / word_denom,
        digit_word_share=words.total(words.matches(r"\d")) / word_denom,
        exclaimed_word_share=words.total(words.matches("!")) / word_denom,
        words_per_line=words.counts / line_denom,
        finished_line_share=lines.total(lines.matches(r"[.!?\"”»]\s*$")) / line_denom,
    )
