"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Spark counts the character bigrams in labelled samples. The counts for each label define a first-order Markov chain,
and a string is scored by the log-likelihood ratio of the two. The model is a fixed-size lookup table embedded in
the query plan as a literal, so scoring needs neither a Python UDF nor a join.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    split,
    transform,
)

from tillhouse.llm.documents import evaluate_once

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+=",
)
_CHAR_TO_CLASS = {char: members for members in _CHAR_CLASSES for char in members}
_CODE_POINT_RANGE = range(ord(min(_CHAR_TO_CLASS)), ord(max(_CHAR_TO_CLASS)) + 1)
# Interpolation weight of the class-level transition probability, so that unseen words are not over-penalized.
CLASS_SMOOTHING_WEIGHT = 0.2


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio, in bits, of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit on the ``sample`` text and ``is_random`` label. Nulls and out-of-alphabet characters are skipped."""
        chars = samples.select("is_random", split("sample", "").alias("chars"))
        next_chars = F.slice("chars", 2, size("chars")).alias("second")
        bigrams = chars.select(
            "is_random", inline(arrays_zip(col("chars").alias("first"), next_chars))
        )
        valid_bigrams = bigrams.filter(
            col("first").isin(*_CHAR_TO_CLASS) & col("second").isin(*_CHAR_TO_CLASS)
        )
        # Safe to collect: the row count is bounded by the alphabet, regardless of the number of samples.
        counts = valid_bigrams.groupBy("is_random", "first", "second").count().collect()
        random_probs, identifier_probs = (
            _transition_probabilities(
                Counter(
                    {
                        (first, second): n
                        for label, first, second, n in counts
                        if label is target_label
                    }
                )
            )
            for target_label in (True, False)
        )
        all_pairs = [
            (chr(first), chr(second))
            for first in _CODE_POINT_RANGE
            for second in _CODE_POINT_RANGE
        ]
        return cls(
            tuple(
                (
                    round(math.log2(random_probs[pair] / identifier_probs[pair]), 2)
                    if pair in random_probs
                    else 0
                )
                for pair in all_pairs
            )
        )

    def literal(self) -> Column:
        """Return the lookup table as an array column.

        Sending one string to the JVM is much faster than sending thousands of numeric literals.
        """
        return split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )


def log_likelihood_ratio(token: Column, log_ratios: Column) -> Column:
    """Score a token of letters, digits and ``_-/+=`` in bits. Higher scores mean it is more likely random.

    ``log_ratios`` is the lookup table from ``SecretModel.literal``.
    """

    def sum_log_ratios(codes: Column) -> Column:
        transition_scores = transform(
            codes,
            lambda code, i: get(
                log_ratios, get(codes, i - 1) * len(_CODE_POINT_RANGE) + code
            ),
        )
        return aggregate(
            transition_scores,
            lit(0.0),
            lambda acc, score: acc + coalesce(score, lit(0.0)),
        )

    return evaluate_once(
        transform(
            split(token, ""), lambda char: F.ascii(char) - _CODE_POINT_RANGE.start
        ),
        sum_log_ratios,
    )


def _transition_probabilities(bigram_counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate character transition probabilities, interpolated with those of their character classes.

    Characters are weighted by frequency within a class, so an unseen bigram of common letters is more likely than
    one of rare letters.
    """
    (
        from_char_counts,
        from_class_counts,
        class_bigram_counts,
        to_char_counts,
        to_class_counts,
    ) = (Counter() for _ in range(5))
    for (first, second), count in bigram_counts.items():
        from_char_counts[first] += count
        from_class_counts[_CHAR_TO_CLASS[first]] += count
        class_bigram_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count
        to_char_counts[second] += count
        to_class_counts[_CHAR_TO_CLASS[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        from_class = _CHAR_TO_CLASS[first]
        to_class = _CHAR_TO_CLASS[second]
        within_class_prob = (to_char_counts[second] + 1) / (
            to_class_counts[to_class] + len(to_class)
        )
        class_level_prob = (
            (class_bigram_counts[from_class, to_class] + 1)
            / (from_class_counts[from_class] + len(_CHAR_CLASSES))
            * within_class_prob
        )
        char_level_prob = (bigram_counts[first, second] + class_level_prob) / (
            from_char_counts[first] + 1
        )
        return (
            CLASS_SMOOTHING_WEIGHT * class_level_prob
            + (1 - CLASS_SMOOTHING_WEIGHT) * char_level_prob
        )

    return {
        (first, second): estimate_probability(first, second)
        for first in _CHAR_TO_CLASS
        for second in _CHAR_TO_CLASS
    }
