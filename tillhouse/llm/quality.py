"""Document-level and host-level quality filtering.

Each document's text metrics are checked against the rules. Failures are counted per host, and each host's failure
rate is shrunk towards the corpus mean by a beta prior fitted to all hosts, since rates from small samples are noisy.
A host whose rate is too high is rejected with all its documents, including those that passed the rules.

Only built-in functions are used. Metrics are computed per row in O(n log n) time, without shuffling the text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    sanitize_text,
    tokenize_words,
)
from tillhouse.llm.groups import drop_groups, join_groups
from tillhouse.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two fields define the base rule."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    min_mean_word_chars: int = 3
    max_mean_word_chars: int = 10
    max_host_failure_rate: float = 0.5
    # Bounds on the prior's strength, as an equivalent number of documents.
    min_prior_docs: float = 2.0
    max_prior_docs: float = 1000.0


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, given by its ``mean`` and its ``strength`` in equivalent documents."""

    mean: float
    strength: float


def build_quality_report(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its id, text metrics, failed rules, host statistics and ``kept`` flag.

    ``kept`` is true if the document passes every rule and its host is not rejected. Null or empty text has no words
    and fails. Duplicate rows each count towards their host. Documents with a null host are unrelated to each other,
    so they are excluded from the prior and checked against the document rules only.
    """
    evaluated = _apply_rules(materialize(_measure_documents(docs, host)), rules)
    return join_groups(
        evaluated, _evaluate_hosts(evaluated, rules), "host", spread_by="document"
    ).select(
        "document.doc_id",
        "measures.*",
        "base_failed",
        "failed_rules",
        "host",
        col("n_rows").alias("host_docs"),
        "host_failures",
        "host_failure_rate",
        "host_rejected",
        (col("passed") & ~col("host_rejected")).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``build_quality_report`` marks as kept, unchanged.

    Each text is measured once and materialized only if it passes. It is not shuffled unless millions of hosts are
    rejected.
    """
    evaluated = _apply_rules(
        _measure_documents(docs, host, struct("*").alias("row")), rules
    )
    materialized = materialize(
        evaluated.select(
            "document", "host", "passed", when(col("passed"), col("row")).alias("row")
        )
    )
    filtered = drop_groups(
        materialized.filter("passed"),
        _evaluate_hosts(materialized, rules),
        "host",
        "host_rejected",
        "document",
    )
    return filtered.select("row.*")


def extract_url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host name without the ``www.`` prefix, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def fit_prior(hosts: DataFrame, rules: QualityRules) -> BetaPrior:
    """Fit the prior to per-host ``n_rows`` and ``host_failures`` by beta-binomial method of moments (Kleinman, 1973).

    The greater the overdispersion between hosts, the weaker the prior.
    """
    size = col("n_rows").cast("double")
    failures = col("host_failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, rules.max_prior_docs)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    if overdispersion <= 0 or max_overdispersion <= 0:
        return BetaPrior(mean, rules.max_prior_docs)
    return BetaPrior(
        mean,
        min(
            max(max_overdispersion / overdispersion - 1, rules.min_prior_docs),
            rules.max_prior_docs,
        ),
    )


def _measure_documents(
    docs: DataFrame, host: Column | str, *extra_columns: Column
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    return docs.select(
        document_key(),
        host.alias("host"),
        _compute_text_metrics().alias("measures"),
        *extra_columns
    )


def _apply_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    failure_conditions = _build_failure_conditions(col("measures"), rules)
    evaluated = metrics_df.withColumns(
        {
            "base_failed": failure_conditions["few_words"]
            | failure_conditions["repeated_words"],
            "failed_rules": array_compact(
                array(
                    *[
                        when(condition, name)
                        for name, condition in failure_conditions.items()
                    ]
                )
            ),
        }
    )
    return evaluated.withColumn("passed", F.size("failed_rules") == 0)


def _evaluate_hosts(evaluated: DataFrame, rules: QualityRules) -> DataFrame:
    agg_exprs = [
        F.count("*").alias("n_rows"),
        count_if(~col("passed")).alias("host_failures"),
    ]
    hosts = materialize(evaluated.groupBy("host").agg(*agg_exprs))
    prior = fit_prior(hosts.filter("host IS NOT NULL"), rules)
    observed_rate = col("host_failures") / col("n_rows")
    smoothed_rate = F.round(
        (col("host_failures") + prior.mean * prior.strength)
        / (col("n_rows") + prior.strength),
        9,
    )
    # Both rates must exceed the threshold, so the prior of a low-quality corpus cannot reject a small host by itself.
    is_rejected = isnotnull("host") & (
        least(observed_rate, smoothed_rate) > rules.max_host_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def _build_failure_conditions(
    metrics: Column, rules: QualityRules
) -> dict[str, Column]:
    n_words = metrics["n_words"]
    n_chars = metrics["word_chars"]
    return {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * n_words,
        "symbols": 100 * metrics["n_symbols"]
        > rules.max_symbols_per_100_words * n_words,
        "repeated_lines": 100 * metrics["n_dup_lines"]
        > rules.max_dup_line_percent * metrics["n_lines"],
        "word_length": ~n_chars.between(
            rules.min_mean_word_chars * n_words, rules.max_mean_word_chars * n_words
        ),
    }


def _compute_text_metrics() -> Column:
    def build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    def measure_text(text: Column) -> Column:
        lines_with_words = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return evaluate_once(
            tokenize_words(text),
            lambda words: evaluate_once(
                lines_with_words, lambda lines: build_metrics_struct(text, words, lines)
            ),
        )

    return evaluate_once(sanitize_text(), measure_text)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. Primitives sort fastest, so each n-gram is first packed into a long, with
    its hash in the high bits and its position in the low bits. Only n-grams that share a hash are then sorted and
    compared as text.
    """
    offsets = range(REPEAT_WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    starts = sequence(lit(0), F.size(words) - REPEAT_WINDOW_WORDS)
    packed_ngrams = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 31).bitwiseOR(start),
    )
    candidates = _filter_to_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 31)
    )
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    ngrams = transform(
        positions,
        lambda pos: struct(
            concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        ),
    )
    duplicates = _filter_to_duplicate_keys(ngrams, lambda ngram: ngram["text"])
    covered_positions = flatten(
        transform(
            duplicates,
            lambda ngram: array(*[ngram["at"] + offset for offset in offsets]),
        )
    )
    return when(
        F.size(words) > REPEAT_WINDOW_WORDS, F.size(array_distinct(covered_positions))
    ).otherwise(0)


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the ``values`` whose ``key`` occurs more than once. Their natural order must sort by ``key`` first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                *[key(get(sorted_values, i + offset)) for offset in (-1, 1)]
            ),
        )

    return evaluate_once(sort_array(values), keep_adjacent_duplicates)
