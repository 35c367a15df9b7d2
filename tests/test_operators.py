"""Test the generic operators against brute-force references, using their large-input query plans."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id, when

from orderlake.operators import (
    components,
    itemsets,
    profiles,
    series,
    spelling,
    versions,
)
from orderlake.operators.nesting import explode_with_ordinal, nest_children
from orderlake.operators.pagerank import pagerank
from orderlake.operators.running import (
    max_value,
    row_count,
    with_running_aggregates,
    total,
)
from orderlake.operators.sessions import sessionize
from orderlake.operators.sketches import heavy_hitters
from orderlake.operators.subtotals import distinct_subtotals, subtotals
from tests.compare import assert_same_rows, physical_plan, collect_sorted
from tests.shop import table

pytestmark = pytest.mark.usefixtures("spark", "as_if_large")


@pytest.fixture
def random() -> Random:
    return Random(11)


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_aggregates_match_window_functions(random, keys):
    skewed_keys = ["hot"] * 8 + [None, None, "a", "z"]
    df = table(
        "id int, key string, value int",
        [
            (i, random.choice(skewed_keys), random.choice([None, *range(50)]))
            for i in range(600)
        ],
    )
    group_window = Window.partitionBy(lit(0), *keys)
    preceding_window = group_window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(group_window),
    )
    preceding_aggs = {"place": row_count(), "record": max_value(col("value"))}
    actual_df = with_running_aggregates(
        df, keys, [desc("id")], preceding_aggs, {"all": total(col("value"))}
    )
    assert_same_rows(actual_df, expected_df)


def test_deduplication_and_ranking_treat_null_keys_as_equal():
    df = table(
        "key string, at int, id int",
        [(None, 1, 9), (None, 2, 1), (None, 2, 2), ("a", 1, 3)],
    )
    assert collect_sorted(versions.dedupe_latest(df, ["key"], ["at", "id"]), "id") == [
        (2,),
        (3,),
    ]
    ranked_df = versions.rank_versions(df, ["key"], ["at", "id"])
    assert collect_sorted(
        ranked_df, "id", "version_rank", "version_count", "latest.id"
    ) == [
        (1, 2, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 1, 3),
        (9, 3, 3, 2),
    ]


def test_upsert_changes_only_keys_in_batch():
    target_df = table("key string, value int", [(None, 1), ("kept", 2), ("same", None)])
    batch_df = table("key string, value int", [(None, 5), ("new", 6), ("same", None)])
    merged_df = versions.upsert_by_key(target_df, batch_df, ["key"])
    assert collect_sorted(merged_df) == [
        (None, 5),
        ("kept", 2),
        ("new", 6),
        ("same", None),
    ]
    diff_df = versions.compare_by_key(target_df, merged_df, ["key"])
    assert collect_sorted(diff_df) == [(None, (1,), (5,)), ("new", None, (6,))]


def test_nest_and_explode_round_trip():
    parents_df = table("key int", [(1,), (2,)])
    children_df = table(
        "key int, place int", [(1, None), (1, 7), (1, 3), (1, 3), (9, 1)]
    )
    nested_df = nest_children(parents_df, children_df, "key", ["place"], "children")
    assert collect_sorted(nested_df) == [(1, ((3,), (3,), (7,), (None,))), (2, ())]
    exploded_df = explode_with_ordinal(nested_df, col("children"))
    assert collect_sorted(exploded_df, "item_index", "item.place") == [
        (1, 3),
        (2, 3),
        (3, 7),
        (4, None),
    ]


def test_nesting_scales_partition_count_with_row_count(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    parents_df = spark.range(100_000).toDF("key")
    children_df = spark.range(900_000).selectExpr("id % 100000 AS key", "id AS place")
    nested_df = nest_children(parents_df, children_df, "key", ["place"], "children")
    partition_sizes_df = nested_df.groupBy(spark_partition_id()).agg(
        F.sum(F.size("children"))
    )
    child_counts = [count for _, count in partition_sizes_df.collect()]
    assert sum(child_counts) == 900_000 and max(child_counts) <= 400_000

    size_hinted_df = nest_children(
        parents_df, children_df, "key", ["place"], "children", 400_000_000
    )
    assert ", 1000), REPARTITION_BY_NUM" in physical_plan(size_hinted_df)


def test_distinct_subtotals_match_count_distinct(random):
    def sample_value(cardinality: int):
        return random.choice([None, *map(str, range(cardinality))])

    df = table(
        "a string, b string, rare string, common string, amount int",
        [
            (
                sample_value(2),
                sample_value(3),
                sample_value(300),
                sample_value(5),
                random.randrange(9),
            )
            for _ in range(300)
        ]
        + [("only nulls", None, None, None, 1)],
    )
    grouping_sets = {"both": ["a", "b"], "a": ["a"], "b": ["b"], "none": []}
    reference_aggs = (
        F.count_distinct("rare"),
        F.count_distinct("common"),
        F.sum("amount"),
    )
    assert_same_rows(
        distinct_subtotals(
            df, grouping_sets, "level", {"x": "rare", "y": "common"}, "amount"
        ),
        subtotals(df, grouping_sets, "level", *reference_aggs),
    )


def test_session_continues_when_gap_equals_timeout(random):
    midnight = datetime(2026, 7, 1)
    offsets_by_key = {key: random.choices(range(-400, 400, 10), k=25) for key in "abc"}
    expected = []
    for key, offsets in offsets_by_key.items():
        sessions = []
        for time in sorted(midnight + timedelta(minutes=offset) for offset in offsets):
            if not sessions or time - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(time)
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]
    events_df = table(
        "key string, time timestamp_ntz",
        [
            (key, midnight + timedelta(minutes=m))
            for key in offsets_by_key
            for m in offsets_by_key[key]
        ],
    )
    assert_same_rows(
        sessionize(events_df, "key", "time", 30, {"events": row_count()}), expected
    )


def test_rolling_distinct_counts_match_brute_force(random):
    events = [
        (
            random.choice([None, "a"]),
            date(2026, 7, random.randint(1, 31)),
            random.randrange(8),
        )
        for _ in range(90)
    ]

    def count_distinct(key, day, window_days):
        return len(
            {m for k, d, m in events if k == key and 0 <= (day - d).days < window_days}
        )

    expected = {
        (key, day, count_distinct(key, day, 1), count_distinct(key, day, 7))
        for key, day, _ in events
    }
    df = table("key string, day date, member int", events)
    counts_df = series.rolling_distinct_counts(
        df, ["key"], "day", "member", {"one": 1, "seven": 7}
    )
    assert_same_rows(counts_df, expected)


def test_missing_days_are_filled_with_zero():
    df = table(
        "key string, day date, value int", [(None, date(2026, 7, d), d) for d in (1, 4)]
    )
    filled_df = series.fill_missing_days(df, ["key"], "day", "value")
    assert [value for _, _, value in collect_sorted(filled_df)] == [1, 0, 0, 4]


def test_connected_components_handles_long_paths_and_star_graphs(
    random, left_in_scratch
):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(100, 300)]
    edges += [
        (random.randrange(400, 460), random.randrange(400, 460)) for _ in range(35)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    actual = defaultdict(set)
    for node, component_id in collect_sorted(
        components.connected_components(table("node int, other int", edges))
    ):
        actual[component_id].add(node)
    expected = {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }
    assert set(map(frozenset, actual.values())) == expected
    assert all(component_id in nodes for component_id, nodes in actual.items())
    assert left_in_scratch() == 1


def test_pagerank_matches_exact_solution(random):
    weights = np.zeros((16, 16))
    for a, b in [*random.sample(list(combinations(range(14), 2)), 40), (14, 15)]:
        weights[a, b] = weights[b, a] = random.choice([1, 2, 1000])
    expected = np.linalg.solve(
        np.eye(16) - 0.85 * weights / weights.sum(0), np.full(16, 0.15 / 16)
    )
    edges = [
        (int(a), int(b), weights[a, b]) for a, b in zip(*np.triu(weights).nonzero())
    ]
    ranked_df = pagerank(table("node int, other int, weight double", edges))
    _, degrees, scores = zip(*collect_sorted(ranked_df))
    assert list(degrees) == list(np.count_nonzero(weights, axis=0))
    assert scores == pytest.approx(expected, rel=1e-8)


def test_pagerank_raises_instead_of_returning_unconverged_scores(left_in_scratch):
    with pytest.raises(ArithmeticError, match="does not converge"):
        pagerank(
            table("node int, other int, weight double", [(1, 2, 1.0), (2, 3, np.nan)])
        )
    assert left_in_scratch() == 0


@pytest.fixture
def baskets(random) -> list[list[int]]:
    small_baskets = [random.sample(range(9), random.randint(1, 6)) for _ in range(60)]
    return [sorted(basket) for basket in (*small_baskets, range(30), range(10, 45))]


def make_basket_items(baskets):
    return table(
        "basket int, item int",
        [(n, i) for n, items in enumerate(baskets) for i in items],
    )


def test_cooccurrence_counts_are_exact_for_large_baskets(baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    counts_df = itemsets.cooccurrence_counts(make_basket_items(baskets), block_size=4)
    assert_same_rows(counts_df, [(*pair, count) for pair, count in pair_counts.items()])


def test_frequent_itemsets_have_no_size_limit(baskets):
    candidates = (
        items for size in range(2, 10) for items in combinations(range(9), size)
    )
    support_counts = (
        (items, sum(set(items) <= set(basket) for basket in baskets))
        for items in candidates
    )
    expected = [(items, count) for items, count in support_counts if count >= 3]
    assert max(len(items) for items, _ in expected) >= 5
    assert_same_rows(
        itemsets.frequent_itemsets(make_basket_items(baskets), 3), expected
    )


@cache
def edits_between(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edits_between(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edits_between(a[1:], b) + 1, edits_between(a, b[1:]) + 1
    )


WORDS = [
    "".join(letters) for length in range(7) for letters in product("a😀", repeat=length)
]


def test_distinct_strings_share_a_pattern_iff_edit_distance_is_one():
    words_df = table("word string", zip(WORDS))
    patterns_df = words_df.withColumn(
        "pattern", explode(spelling.one_edit_patterns(col("word")))
    )
    pairs_df = patterns_df.join(patterns_df.toDF("other", "pattern"), "pattern").filter(
        "word != other"
    )
    expected = {pair for pair in product(WORDS, WORDS) if edits_between(*pair) == 1}
    assert set(collect_sorted(pairs_df, "word", "other")) == expected


def test_edit_distance_join_finds_all_matches_within_threshold():
    words_df = table("word string", zip(WORDS))
    matches_df = spelling.edit_distance_join(
        words_df, "word", words_df.toDF("known"), "known", 2
    )
    distances = {(*pair, edits_between(*pair)) for pair in product(WORDS, WORDS)}
    assert set(collect_sorted(matches_df)) == {
        match for match in distances if match[2] <= 2
    }


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    n = col("id")
    value = (
        when(n % 10 == 0, "hot").when(n % 90 == 1, "").when(n % 9 > 0, n.cast("string"))
    )
    df = spark.range(90_000).select(value.alias("value"))
    result_df = heavy_hitters(df, ["value"], share=0.01, error=0.0005)
    assert collect_sorted(result_df, "filled_rows") == [(81_000,)] * 2
    estimates = dict(collect_sorted(result_df, "heavy_value", "estimated_lines"))
    assert estimates == pytest.approx({"hot": 9_000, "": 1_000}, abs=0.0005 * 81_000)


def test_json_paths_are_counted_once_per_document():
    documents = [
        '{"a": [1, 2.5, "3", {"b": null}, [true]], "A": {}}',
        '{"a": []}',
        "{}",
    ]
    df = table("batch int, text string", [(1, document) for document in documents])
    counts_df = profiles.count_json_paths(df, "text", by="batch")
    assert collect_sorted(counts_df, "json_path", "json_type", "documents") == [
        ("A", "object", 1),
        ("a", "array", 2),
        ("a[]", "array", 1),
        ("a[]", "number", 1),
        ("a[]", "object", 1),
        ("a[]", "string", 1),
        ("a[].b", "null", 1),
        ("a[][]", "boolean", 1),
    ]


def test_json_path_counts_handle_deep_nesting_and_duplicate_keys():
    documents = [
        '{"a":' * 300 + "1" + "}" * 300,
        '{"b": 1, "b": "last", "c.d": 1, "c": {"d": 2}}',
    ]
    df = table("batch int, text string", enumerate(documents))
    paths = collect_sorted(profiles.count_json_paths(df, "text", by="batch"))
    assert paths[299:] == [
        (0, ".".join("a" * 300), "number", 1),
        (1, "b", "string", 1),
        (1, "c", "object", 1),
        (1, "c.d", "number", 1),
    ]
