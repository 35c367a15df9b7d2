"""Test that Bloom-filtered joins match plain joins and drop most rows before the shuffle."""

import pytest

from orderlake.operators import joins
from tests.compare import collect_sorted
from tests.shop import table

pytestmark = pytest.mark.usefixtures("spark", "as_if_large")


@pytest.mark.parametrize(
    "key_type, words", [("long", 1 << 19), ("long", 1), ("int", 1 << 19)]
)
def test_bloom_filtered_semi_and_anti_joins_are_exact(monkeypatch, key_type, words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    left_keys = [None, None, 7, *range(300)]
    right_keys = [None, 7, *range(0, 400, 7)]
    left_df = table("key long", list(zip(left_keys)))
    right_df = table(f"key {key_type}", list(zip(right_keys)))
    for join_fn, keep_matches in [(joins.with_keys, True), (joins.without_keys, False)]:
        expected = [(key,) for key in left_keys if (key in right_keys) == keep_matches]
        assert collect_sorted(join_fn(left_df, right_df, ["key"])) == collect_sorted(
            expected
        )


def test_bloom_filter_has_low_false_positive_rate(spark):
    filtered_df = joins.bloom_filter_join(
        spark.range(100_000), spark.range(1000), ["id"]
    )
    assert 1000 <= filtered_df.count() < 1100
