"""Tests that compare operators with brute-force results, using groups that span many partitions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import assert_rows_equal, at, make_dataframe
from wardlake.operators import expectations, graphs, intervals, ordered, versions
from wardlake.operators.expectations import Action, ExpectationError, Rule
from wardlake.operators.joins import find_orphans, get_single_value
from wardlake.operators.profiles import profile_columns


def sample_skewed_key(rng: random.Random):
    return rng.choice(["hot"] * 6 + ["a", "z", None])


def test_running_aggregates_span_slice_boundaries(scattered):
    rng = random.Random(0)
    rows = [
        (sample_skewed_key(rng), position, rng.choice([None, *range(-5, 50)]))
        for position in range(300)
    ]
    ordering = ordered.Ordering(["key"], ["place"])
    sliced_df = ordering.slice(
        make_dataframe(scattered, rows, "key string, place int, value int")
    )
    assert (
        sliced_df.filter("key = 'hot'").select(ordered.SLICE_COLUMN).distinct().count()
        > 2
    )
    summed_df = ordering.before(sliced_df, "sum_before", ordered.SUM, col("value"))
    result_df = ordering.after(summed_df, "least_after", ordered.LEAST, col("value"))

    def get_non_null_values(key, window_rows):
        return [
            value
            for row_key, _, value in window_rows
            if row_key == key and value is not None
        ]

    assert_rows_equal(
        result_df.select("place", "sum_before", "least_after"),
        [
            (
                n,
                sum(get_non_null_values(key, rows[:n])),
                min(get_non_null_values(key, rows[n + 1 :]), default=None),
            )
            for key, n, _ in rows
        ],
    )


def test_rows_are_numbered_without_gaps(scattered):
    numbered_df = ordered.number_rows(scattered.range(500), [-col("id")])
    assert_rows_equal(numbered_df, [(i, 500 - i) for i in range(500)])


def test_exact_quantiles_use_nearest_rank(scattered):
    rng = random.Random(1)
    rows = [(sample_skewed_key(rng), rng.randrange(60)) for _ in range(301)] + [
        ("single", 7)
    ]
    groups = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    df = make_dataframe(scattered, rows, "key string, value int")
    assert_rows_equal(
        ordered.exact_quantiles(df, ["key"], "value", {"low": 0.25, "high": 0.75}),
        [
            (
                key,
                len(values),
                *(values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75)),
            )
            for key, values in groups.items()
        ],
    )


@pytest.fixture
def periods(scattered):
    rng, rows = random.Random(2), []
    for period_id in range(200):
        start = at("2024-01-01") + timedelta(days=rng.randrange(400))
        rows.append(
            (
                sample_skewed_key(rng),
                period_id,
                start,
                start + timedelta(days=rng.choice([0, 1, 2, 3] * 9 + [90])),
            )
        )
    return rows, make_dataframe(
        scattered, rows, "key string, id int, starts timestamp, ends timestamp"
    )


def test_next_period_starts_strictly_after_current_period_ends(periods):
    rows, df = periods
    result_df = intervals.find_next_period(df, ["key"], "id", "starts", "ends")
    expected = [
        (
            period_id,
            *min(
                ((s, n) for k, n, s, _ in rows if k == key and s > end),
                default=(None, None),
            ),
        )
        for key, period_id, _, end in rows
    ]
    assert_rows_equal(result_df.select("id", "next_start", "next_id"), expected)


@pytest.mark.parametrize("endless_id", [None, 7, 11])
def test_overlapping_or_adjacent_periods_merge_into_episodes(periods, endless_id):
    (rows, df), open_end, expected = periods, at("9999-01-01"), []
    for key in {row[0] for row in rows}:
        episodes = []
        for start, end in sorted(
            (s, open_end if n == endless_id else e) for k, n, s, e in rows if k == key
        ):
            episode_start, episode_end, count = (
                episodes.pop()
                if episodes and start <= episodes[-1][1]
                else (start, end, 0)
            )
            episodes.append((episode_start, max(episode_end, end), count + 1))
        expected += [
            (key, start, None if end == open_end else end, count)
            for start, end, count in episodes
        ]
    df = df.withColumns(
        {
            "ends": when(~col("id").eqNullSafe(endless_id), col("ends")),
            "periods": lit(1),
        }
    )
    assert_rows_equal(
        intervals.merge_periods(df, ["key"], "starts", "ends", ["periods"]), expected
    )


def test_classifies_merge_action_for_each_key(spark):
    target_df = make_dataframe(
        spark, [("a", 5), (None, None), ("c", 1), ("tie", 1)], "key string, n int"
    )
    changes_df = make_dataframe(
        spark,
        [("a", 4), (None, 1), ("b", 1), ("b", None), ("tie", 1)],
        "key string, n int",
    )
    assert_rows_equal(
        versions.classify_merge_actions(target_df, changes_df, ["key"], ["n"]),
        [
            ("a", "kept"),
            (None, "updated"),
            ("b", "inserted"),
            ("c", "untouched"),
            ("tie", "kept"),
        ],
    )


def test_scd2_history_collapses_only_consecutive_duplicates(scattered):
    values = ["a"] * 40 + [None] * 40 + ["a"] * 20
    states_df = make_dataframe(
        scattered,
        [("k", v, n) for n, v in enumerate(values)],
        "key string, v string, n int",
    )
    assert_rows_equal(
        versions.build_scd2_history(states_df, ["key"], "n"),
        [("k", "a", 0, 40), ("k", None, 40, 80), ("k", "a", 80, None)],
    )


def test_change_feed_matches_null_keys_and_nan(spark):
    schema = "key string, value double"
    nan = float("nan")
    old_df = make_dataframe(spark, [(None, 1.0), ("same", nan), ("gone", None)], schema)
    new_df = make_dataframe(spark, [(None, None), ("same", nan), ("new", 2.0)], schema)
    assert_rows_equal(
        versions.build_change_feed(old_df, new_df, ["key"]),
        [
            ("update_preimage", None, 1.0),
            ("update_postimage", None, None),
            ("delete", "gone", None),
            ("insert", "new", 2.0),
        ],
    )


def test_trace_to_roots_finds_roots_broken_links_and_cycles_at_any_depth(spark):
    chain = [(0, 5, True)] + [(node, node - 1, False) for node in range(1, 70)]
    cycles = [
        (100, 100, False),
        (101, 102, False),
        (102, 103, False),
        (103, 101, False),
        (104, 103, False),
    ]
    broken_links = [
        (200, 999, False),
        (201, 200, False),
        (202, None, False),
        (203, 202, False),
    ]
    nodes_df = make_dataframe(
        spark, chain + cycles + broken_links, "node int, parent int, is_root boolean"
    )
    assert_rows_equal(
        graphs.trace_to_roots(nodes_df),
        [(node, "rooted", 0, node) for node, _, _ in chain]
        + [(node, "loop", None, None) for node, _, _ in cycles]
        + [(node, "broken", None, None) for node, _, _ in broken_links],
    )


def test_trace_to_roots_matches_brute_force_on_random_graph(scattered):
    rng = random.Random(4)
    parents = {
        node: rng.choice([node - 1, node - 1, node - 2, node - 3, rng.randrange(420)])
        for node in range(400)
    }
    roots = set(rng.sample(sorted(parents), 12))

    def trace_node(start: int) -> tuple:
        path = [start]
        while (
            path[-1] in parents and path[-1] not in roots and path[-1] not in path[:-1]
        ):
            path.append(parents[path[-1]])
        if path[-1] in roots:
            return start, "rooted", path[-1], len(path) - 1
        return start, "loop" if path[-1] in parents else "broken", None, None

    nodes = [(node, parent, node in roots) for node, parent in parents.items()]
    traced_df = graphs.trace_to_roots(
        make_dataframe(scattered, nodes, "node int, parent int, is_root boolean")
    )
    assert_rows_equal(traced_df, map(trace_node, parents))


def test_connected_components_on_shuffled_chain_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(100, 300), 2) for _ in range(110)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = graphs.connected_components(
        make_dataframe(spark, [(max(e), min(e)) for e in edges], "node int, least int")
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_null_fails_a_rule_unless_allowed(spark):
    df = make_dataframe(spark, [(1,), (-1,), (None,), (200,)], "x int")
    rules = [
        Rule("small", "x < 100"),
        Rule("positive", "x > 0", Action.DROP, null_ok=True),
    ]
    assert_rows_equal(
        expectations.tag_violations(df, rules),
        [
            (1, (), "passed"),
            (-1, ("positive",), "dropped"),
            (None, ("small",), "warned"),
            (200, ("small",), "warned"),
        ],
    )
    assert_rows_equal(
        expectations.filter_valid_rows(df, rules).union(
            expectations.rejected(df, rules)
        ),
        df,
    )
    counts = expectations.observe_rule_counts(
        df, rules, lambda observed_df: assert_rows_equal(observed_df, df)
    )
    assert counts == expectations.check_rules(df, rules)
    with pytest.raises(ExpectationError, match="known .* 1 of 4 rows"):
        expectations.check_rules(df, [Rule("known", "x IS NOT NULL", Action.FAIL)])


def test_find_orphans_ignores_null_foreign_keys(spark):
    child_df = make_dataframe(spark, [("a",), ("A",), ("A",), (None,)], "id string")
    parent_df = make_dataframe(spark, [("a",), ("a",), (None,)], "id string")
    assert_rows_equal(find_orphans(child_df, parent_df, ["id"]), [("A",), ("A",)])


def test_get_single_value_requires_at_most_one_match(spark):
    df = spark.range(3)
    assert get_single_value(df, col("id") > 5, "id") is None
    assert get_single_value(df, col("id") > 1, "id") == 2
    with pytest.raises(LookupError):
        get_single_value(df, col("id") > 0, "id")


def test_profile_columns_handles_empty_input_and_signed_zeros(spark):
    df = make_dataframe(spark, [(0.0,), (-0.0,), (float("nan"),), (None,)], "x double")
    assert_rows_equal(profile_columns(df), [("x", 1, 4, 1, 2, 0.0, 0.0)])
    assert_rows_equal(profile_columns(df.limit(0)), [("x", 1, 0, 0, 0, None, None)])
