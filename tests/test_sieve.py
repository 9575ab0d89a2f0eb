"""Tests that Bloom filtering never loses or duplicates rows, even when the filter is saturated."""

import pytest

from tests.support import create_df, sort_rows, rows_of
from tillhouse.operators import sieve


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(1, 4_000), (sieve.MAX_WORDS, 600)]
)
def test_bloom_filter_has_no_false_negatives_across_integer_widths(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    probe_df = spark.range(4_000).selectExpr("nullif(id % 2000, 1) AS key", "id")
    keys = [None, -3, 0, *range(0, 2_000, 10)]
    build_df = create_df(spark, [(key,) for key in keys], "key int")
    candidates, non_matches = map(
        rows_of, sieve.split_by_bloom_filter(probe_df, build_df, ["key"])
    )
    assert sort_rows(candidates + non_matches) == rows_of(probe_df)
    assert len(candidates) <= most_passed and not [
        row for row in non_matches if row[0] in keys
    ]
    assert rows_of(sieve.bloom_semi_join(probe_df, build_df, ["key"])) == [
        row for row in rows_of(probe_df) if row[0] in keys
    ]
