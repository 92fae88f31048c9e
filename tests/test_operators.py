"""Test generic operators against brute-force references, with input spread over many partitions."""

from collections import Counter
from functools import cache
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from gridledger.operators.components import connected_components, find_component_roots
from gridledger.operators.frames import drop_duplicate_columns, sort_with_salt
from gridledger.operators.intervals import with_max_over_ranges
from gridledger.operators.quantiles import aggregate_with_quantiles
from gridledger.operators.ranking import rank_within_groups, top
from gridledger.operators.running import with_range_buckets, with_running_aggregates
from gridledger.operators.skew import TASK_ROWS_SETTING, apply_with_skew_split
from gridledger.operators.spelling import find_closest_names
from gridledger.streaming.runner import session_settings
from tests.support import assert_rows_equal, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("scattered")


def find_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components if len(component) > 1}


def group_by_label(labels):
    nodes_by_label = {}
    for node, label in labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {
        frozenset(component)
        for component in nodes_by_label.values()
        if len(component) > 1
    }


@cache
def edits(first, second):
    if not first or not second:
        return len(first + second)
    substitution_cost = edits(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost, edits(first[1:], second) + 1, edits(first, second[1:]) + 1
    )


def test_skew_split_flags_only_oversized_groups_and_preserves_rows(spark):
    keys = ["small"] * 12 + ["large"] * 13 + [None] * 20
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    flagged_df = apply_with_skew_split(
        df, ["key"], lambda split_df, hot: split_df.withColumn("hot", lit(hot))
    )
    assert Counter(to_sorted_tuples(flagged_df)) == {
        ("small", False): 12,
        ("large", True): 13,
        (None, True): 20,
    }


@pytest.mark.parametrize(
    "size, hot_rows, merging", [(4000, 0, True), (16000, 50, False)]
)
def test_partition_size_stays_bounded_as_unskewed_group_count_grows(
    spark, size, hot_rows, merging
):
    def with_partition_id(split_df, hot):
        return split_df.withColumns({"hot": lit(hot), "task": spark_partition_id()})

    df = spark.range(size + hot_rows).selectExpr(
        f"IF(id < {size}, id DIV 2, NULL) AS key"
    )
    conf = {
        TASK_ROWS_SETTING: 500,
        "spark.sql.adaptive.coalescePartitions.enabled": merging,
    }
    with session_settings(spark, conf):
        rows = to_sorted_tuples(apply_with_skew_split(df, ["key"], with_partition_id))
    unskewed_rows = [(key, partition_id) for key, hot, partition_id in rows if not hot]
    assert (len(unskewed_rows), len(rows)) == (size, size + hot_rows)
    assert set(Counter(unskewed_rows).values()) == {2}
    assert (
        max(Counter(partition_id for _, partition_id in unskewed_rows).values()) < 750
    )


def test_range_buckets_are_balanced_for_clustered_values(spark):
    df = spark.range(8000).selectExpr(
        "1 AS key", "IF(id < 7000, id, id * 1000000) AS at"
    )
    bucket_sizes_df = with_range_buckets(df, ["key", "at"]).groupBy("_slice").count()
    assert max(size for _, size in to_sorted_tuples(bucket_sizes_df)) < 2000


def test_salted_sort_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, 1, 16).selectExpr("IF(id % 4 = 0, id, 5) AS value")
    partition_sizes_df = (
        sort_with_salt(df, desc("value")).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in to_sorted_tuples(partition_sizes_df)) < 2500


@pytest.mark.parametrize("hot, inclusive", list(product([False, True], repeat=2)))
def test_running_sums_and_maxima(spark, hot, inclusive):
    rng = Random(2)
    rows = [
        (
            rng.choice(["a", "a", "a", "b", None]),
            position,
            rng.choice([None, *range(-9, 9)]),
        )
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, at int, total long")
    aggregations = {"total": F.sum, "peak": F.max}
    df = df.withColumn("peak", col("total"))
    result_df = with_running_aggregates(
        df, ["key"], ["at"], aggregations, hot=hot, inclusive=inclusive
    )

    expected = []
    for key, position, _ in rows:
        window = [
            v
            for k, t, v in rows
            if k == key and t < position + inclusive and v is not None
        ]
        expected.append(
            (key, position, sum(window) if window else None, max(window, default=None))
        )
    assert_rows_equal(to_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("hot", [False, True])
def test_exact_quantiles(spark, hot):
    rng = Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(500)],
        "ties": [float(rng.randint(-2, 2)) for _ in range(200)],
        "one": [4.0],
        "no values": [],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {f"q{percent}": percent / 100 for percent in range(0, 101, 5)}
    df = spark.createDataFrame(rows, "key string, value double")
    result_df = aggregate_with_quantiles(
        df, ["key"], "value", probabilities, F.count("*").alias("rows"), hot=hot
    )

    def compute_quantiles(values):
        return [
            float(np.quantile(values, p)) if values else None
            for p in probabilities.values()
        ]

    expected = [
        (key, len(values) + 1, *compute_quantiles(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(to_sorted_tuples(result_df), expected)


def test_max_value_over_covering_ranges(spark):
    rng = Random(4)
    ranges = [
        (rng.choice("ab"), value, low, low + rng.choice([0, 1, 2, 3, 7, 8, 33, 64]))
        for value, low in enumerate(rng.choices(range(200), k=60))
    ]
    positions = list(product("ab", range(280)))
    result_df = with_max_over_ranges(
        spark.createDataFrame(positions, "key string, position long"),
        spark.createDataFrame(ranges, "key string, value int, low long, high long"),
        "key",
        "value",
    )
    covering_values = {
        (key, position): [
            value
            for k, value, low, high in ranges
            if k == key and low <= position < high
        ]
        for key, position in positions
    }
    assert_rows_equal(
        to_sorted_tuples(result_df),
        [(*point, max(values)) for point, values in covering_values.items() if values],
    )


def test_near_ties_are_broken_by_name_across_top_n_cutoff(spark):
    tied_rows = [("g", f"tied {i:02}", 5.0 + i * 1e-12) for i in range(40)]
    rows = [("g", "top", 9.0), *tied_rows, ("g", None, 5.0), ("g", "below", 4.9999)]
    df = spark.createDataFrame(rows, "key string, name string, total double")
    expected_order = ["top", *(name for _, name, _ in tied_rows), None, "below"]
    expected = list(enumerate(expected_order, 1))
    assert (
        to_sorted_tuples(
            rank_within_groups(df, ["key"], "total", "name"), "place", "name"
        )
        == expected
    )
    assert (
        to_sorted_tuples(top(df, ["key"], "total", "name", 3), "place", "name")
        == expected[:3]
    )


def test_closest_names_match_brute_force_edit_distance(spark):
    rng = Random(5)

    def generate_words(count):
        lengths = rng.choices(range(1, 10), k=count)
        return sorted(
            {"".join(rng.choices("abÉé\U0001d405", k=length)) for length in lengths}
        )

    names = generate_words(300)
    candidates = generate_words(25)
    dfs = (
        spark.createDataFrame(zip(words), "name string")
        for words in (names, candidates)
    )
    best_matches = {
        name: min((edits(name.lower(), w.lower()), w) for w in candidates)
        for name in names
    }
    assert_rows_equal(
        to_sorted_tuples(find_closest_names(*dfs, "name", 2)),
        [
            (name, word, distance)
            for name, (distance, word) in best_matches.items()
            if distance <= 2
        ],
    )


def test_connected_components_of_path_star_and_random_graphs_with_small_chunks(spark):
    rng = Random(6)
    edges = [
        *pairwise(f"chain {i:03}" for i in range(300)),
        *(("hub", f"spoke {i}") for i in range(200)),
        *((f"n{rng.randrange(250)}", f"n{rng.randrange(250)}") for _ in range(150)),
        ("loop", "loop"),
        ("", "é"),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels = to_sorted_tuples(
        connected_components(edges_df, chunk_links=25), "node", "component"
    )
    assert group_by_label(labels) == find_connected_components(edges)
    assert len(labels) == sum(map(len, find_connected_components(edges)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_array_union_find(edges):
    roots = find_component_roots(30, *np.array(edges).T)
    assert group_by_label(enumerate(roots)) == find_connected_components(edges)
    assert all(
        roots[node] == min(component)
        for component in find_connected_components(edges)
        for node in component
    )


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`, 3 AS a")
    assert drop_duplicate_columns(df).first().asDict() == {"a": 1, "b.c": 2}
