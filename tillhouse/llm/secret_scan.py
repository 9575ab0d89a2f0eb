"""Detect passwords, keys and tokens in text.

Regex patterns match secrets with a known format. All other long tokens are scored by the Markov models in
``secret_model``. The scan is a single projection of built-in functions, so it needs no shuffle and supports streaming.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    ceil,
    coalesce,
    exists,
    flatten,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.documents import evaluate_once, sanitize_text
from tillhouse.llm.secret_model import SecretModel, log_likelihood_ratio


class SecretPattern(NamedTuple):
    """A ``regex`` whose capture ``group`` is a secret if at least ``min_chars`` long. The group must end the match."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}={0,2}")
_SECRET_KINDS = [pattern.kind for pattern in (*SECRET_PATTERNS, CANDIDATE_PATTERN)]


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start and then by pattern order.

    Offsets are zero-based code points with an exclusive end. Matches of one kind are leftmost and non-overlapping,
    but different kinds may overlap. A token is ``random`` if it scores at least ``min_bits`` and no pattern matched
    exactly the same span. Rows are scanned independently, and null text has no secrets.

    An assignment's span covers its value. With ``whole_matches`` it starts at the name, as in ``token=abcdef``.
    """

    def find_secrets(log_ratios: Column, text: Column) -> Column:
        pattern_spans = array(
            *[_find_secret_spans(text, pattern) for pattern in SECRET_PATTERNS]
        )
        model_spans = _find_secret_spans(
            text,
            CANDIDATE_PATTERN,
            lambda token: log_likelihood_ratio(token, log_ratios) >= min_bits,
        )
        spans_by_kind = evaluate_once(
            pattern_spans,
            lambda spans: array_append(
                spans, _exclude_spans(model_spans, flatten(spans))
            ),
        )
        return _sort_spans(spans_by_kind, "match_start" if whole_matches else "start")

    return docs.withColumn(
        "secrets",
        evaluate_once(
            model.literal(),
            lambda log_ratios: evaluate_once(
                sanitize_text(), partial(find_secrets, log_ratios)
            ),
        ),
    )


def _find_secret_spans(
    text: Column,
    pattern: SecretPattern,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Find the spans of a pattern's secrets. Spark returns no match offsets, so sum the match and gap lengths."""

    def is_secret(value: Column) -> Column:
        return predicate(value) if predicate else length(value) >= pattern.min_chars

    def get_match_bounds(match: Column, end: Column) -> Column:
        return struct(end.alias("end"), (end - length(match)).alias("match_start"))

    def build_span(value: Column, bounds: Column) -> Column:
        start = (bounds["end"] - length(value)).alias("start")
        return when(
            is_secret(value), struct(start, bounds["end"], bounds["match_start"])
        )

    def locate_secrets(values: Column) -> Column:
        matches = (
            regexp_extract_all(text, lit(pattern.regex), 0) if pattern.group else values
        )
        gaps = F.slice(split(text, pattern.regex), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(values, zip_with(matches, ends, get_match_bounds), build_span)
        return when(exists(values, is_secret), array_compact(spans)).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern.regex), pattern.group), locate_secrets
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in log n passes, doubling the stride each time. Appending one by one would be quadratic."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    return evaluate_once(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), ceil(log2(size(values)))), values, add_shifted
        ),
    )


def _exclude_spans(spans: Column, excluded: Column) -> Column:
    """Apply ``array_except`` to spans packed into longs, because Spark would compare structs pairwise."""

    def pack_spans(span_array: Column) -> Column:
        return transform(
            span_array,
            lambda span: span["start"] * 2**32 + (span["end"] - span["start"]),
        )

    def unpack_span(packed: Column) -> Column:
        start = shiftright(packed, 32)
        return struct(start, start + packed % 2**32, start).cast(
            "struct<start: int, end: int, match_start: int>"
        )

    return transform(array_except(pack_spans(spans), pack_spans(excluded)), unpack_span)


def _sort_spans(spans_by_kind: Column, start_field: str) -> Column:
    def add_rank(spans: Column, rank: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span[start_field].alias("start"), rank.alias("rank"), span["end"]
            ),
        )

    def resolve_kind(span: Column) -> Column:
        return struct(
            lit(_SECRET_KINDS)[span["rank"]].alias("kind"), span["start"], span["end"]
        )

    return transform(
        sort_array(flatten(transform(spans_by_kind, add_rank))), resolve_kind
    )
