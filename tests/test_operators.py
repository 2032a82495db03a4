"""Unit tests for the generic operators on small, hand-written datasets."""

from datetime import date
from fractions import Fraction
from itertools import product
from math import dist, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from touchline.operators import columns, imputation, joins, profiling, ranking, sets
from touchline.operators.family import (
    stack_tables,
    transform_stacked,
    union_distinct_lookup,
    union_entities,
)
from touchline.operators.nearest import nearest_join
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.quantiles import (
    box_summary,
    exact_quantiles,
    quantile_bins,
    value_counts,
)
from touchline.operators.summaries import (
    group_mean_trend,
    pairwise_correlations,
    zscore,
)
from touchline.operators.wide_merge import merged_missing_counts, wide_outer_merge
from touchline.runtime import measure


@pytest.fixture
def frame(spark):
    return lambda schema, *rows: spark.createDataFrame(
        [r if isinstance(r, tuple) else (r,) for r in rows], schema
    )


def test_projections(frame):
    df = frame("a int, b int, key int")
    assert columns.project_columns(df, drop=["b", "absent"]).columns == ["a", "key"]
    assert columns.key_column_first(df, "key").columns == ["key", "a", "b"]
    assert columns.key_column_first(df, "absent").columns == df.columns
    assert columns.drop_overlapping_columns(df, df.drop("a"), ["key"]).columns == [
        "a",
        "key",
    ]
    assert columns.rename_columns(df, {"a": "b", "b": "a", "absent": "c"}).columns == [
        "b",
        "a",
        "key",
    ]
    with pytest.raises(ValueError, match="repeat"):
        columns.rename_columns(df, {"a": "key"})


def test_filters(frame):
    strings_df = frame("d string", "2017-12-31", "2018-01-01", "bad", None)
    assert collect_rows(columns.filter_min_year(strings_df, "d", 2018)) == [
        ("2018-01-01",)
    ]
    assert (
        columns.filter_min_year(
            frame("d date", date(2017, 12, 31), date(2018, 1, 1)), "d", 2018
        ).count()
        == 1
    )
    assert columns.filter_values(strings_df, "d", None).count() == 4
    assert collect_rows(columns.recode_allowlist(strings_df, "d", {"bad": "good"})) == [
        ("good",)
    ]
    assert collect_rows(
        columns.drop_null_rows(frame("a double", 1.0, nan, None), ["a"])
    ) == [(1.0,)]


def test_numeric_coercion_and_unpivot_preserve_rows(frame):
    numeric_df = columns.coerce_numeric(
        frame("a string, b double", ("1d", 2.0), (" 7 ", nan)), ["a", "b"]
    )
    long_df = columns.unpivot_values(
        numeric_df, [], {"a": "Young", "b": "Old"}, "type", "value"
    )
    assert_same_rows(
        long_df, [("Young", None), ("Old", 2.0), ("Young", 7.0), ("Old", None)]
    )


def test_null_join_keys_match_only_in_group_summary_join(frame):
    df = frame("k string", "a", None, "b")
    right_df = frame("k string, v int", ("a", 1), (None, 2))
    assert_same_rows(
        joins.join_group_summary(df, right_df, ["k"]), [("a", 1), (None, 2)]
    )
    assert_same_rows(
        joins.lookup_join(df, right_df, ["k"]), [("a", 1), (None, None), ("b", None)]
    )
    assert_same_rows(joins.semi_join_keys(df, right_df, ["k"]), [("a",)])
    assert_same_rows(joins.anti_join_keys(df, right_df, ["k"]), [(None,), ("b",)])


def test_attach_entity_id_uses_highest_id_for_duplicate_names(frame):
    people_df = frame("id long, name string", (9, "Lee"), (7, "Lee"))
    linked_df = joins.attach_entity_id(
        frame("name string", "Lee", "Kim"), people_df, "name", "id"
    )
    assert_same_rows(linked_df, [(9, "Lee", 2), (None, "Kim", 0)])


def test_overlap_counts_joined_rows(frame):
    overlap = joins.key_overlap_join(
        frame("a int", 1, 1, 2, None), frame("b int", 1, 1, 1, None), ["a"], ["b"]
    )
    assert collect_rows(overlap) == [(1, 6)]


def test_imputation_preserves_existing_values_and_reports_audit_metrics(
    frame, at_any_size
):
    df = frame(
        "name string, season int, born double, age double",
        ("Lee", 2020, None, nan),
        ("Lee", 2020, 1990.0, 24.0),
        ("Kim", 2020, None, None),
    )
    lookup_df = frame("name string, exact int, guess int", ("Lee", None, 1995))
    marked_df = imputation.mark_missing(df, ["born", "age"])
    born_imputed_df = imputation.impute_from_reference(
        marked_df, measure(lookup_df), ["name"], {"born": ["exact", "guess"]}
    )
    imputed_df = imputation.impute_age(born_imputed_df)
    assert_same_rows(
        imputed_df.select("born", "age"), [(1995.0, 25.0), (1990.0, 24.0), (None, None)]
    )
    audit = imputed_df.agg(
        *imputation.fill_audit_metrics(["born", "age"], ["born"])
    ).first()
    assert (audit.rows_in, audit.rows_dropped, tuple(audit.cells["age"])) == (
        3,
        1,
        (2, 1, 0, 1),
    )


def test_last_value_map_uses_last_non_null_value_over_most_frequent(frame):
    rows = [
        ("X", "Asia", 1, 8),
        ("X", "Asia", 1, 9),
        ("X", "Europe", 2, 1),
        ("X", None, 3, 1),
        ("Y", None, 1, 1),
    ]
    df = frame("country string, continent string, file int, line int", *rows)
    mapping_df = imputation.build_last_value_map(
        df, "country", "continent", ["file", "line"]
    )
    assert collect_rows(mapping_df) == [("X", "Europe", 3, 1, 2)]
    imputed_df = imputation.impute_from_learned_map(
        df, measure(mapping_df), "country", "continent"
    )
    assert_same_rows(
        imputed_df.select("continent"),
        [("Asia",), ("Asia",), ("Europe",), ("Europe",), (None,)],
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_dedup_keeps_first_or_last_row_intact(frame, kind):
    rows = [(None, 2, 5, 5), (None, 1, None, 6), (None, 3, 7, None), (1, 4, 8, 8)]
    df = (
        frame("k int, line int, a int, b int", *rows)
        .withColumn("b", col("b").cast(kind))
        .repartition(3)
    )
    select_exprs = ["k", "line", "a", "int(b)"]
    assert_same_rows(
        ranking.dedup_keep_first(df, ["k"], ["line"]).selectExpr(*select_exprs),
        [rows[1], rows[3]],
    )
    assert_same_rows(
        ranking.dedup_keep_last(df, ["k"], ["line"]).selectExpr(*select_exprs),
        [rows[2], rows[3]],
    )


def test_top_n_rankings_break_ties_by_name(frame):
    df = frame("name string, null_score int", ("b", 1), ("Z", 1), ("c", 0), ("n", None))
    assert collect_rows(ranking.top_complete_keys(df, ["name"], 2)) == [
        ("c", 0, 1),
        ("Z", 1, 2),
    ]
    sorted_df = ranking.sort_limit(
        df, ["null_score", "name"], descending=["null_score"]
    )
    assert [row.name for row in sorted_df.collect()] == ["Z", "b", "c", "n"]
    assert collect_rows(
        ranking.top_categories(frame("c string", "b", "a", None, None), "c", [], 1)
    ) == [("a", 1)]


def test_row_in_small_group_can_be_both_overvalued_and_undervalued(frame):
    extremes = ranking.residual_extremes(
        frame("r double", -1.0, 0.5, 2.0, None), "r", [], n=2
    )
    over, under = "Over-valued", "Under-valued"
    assert_same_rows(
        extremes, [(2.0, 1, over), (0.5, 2, over), (-1.0, 1, under), (0.5, 2, under)]
    )


def test_missing_value_profiling(frame):
    df = frame(
        "line int, `half.full` double, blank string, void string",
        (2, 24.0, "", None),
        (1, nan, "", None),
    )
    tables = {"t": df, "empty": df.limit(0)}
    counts = profiling.missing_counts(tables, example_order="line")
    report_cols = ["column_name", "missing_pct", "example_non_null", "missing_rank"]
    report = profiling.most_incomplete_columns(counts).select(report_cols)
    assert_same_rows(report, [("void", 100.0, "", 1), ("half.full", 50.0, "24.0", 2)])
    completeness = profiling.column_completeness(counts).select(
        "column_name", "is_complete", "missing_rank"
    )
    assert_same_rows(
        completeness, [("half.full", False, 1), ("blank", True, 2), ("line", True, 3)]
    )
    stacked_df = stack_tables(
        tables, lambda table: ["blank", profiling.row_null_count_sql(table)]
    )
    assert_same_rows(
        profiling.missing_cell_totals(stacked_df, tables),
        [("t", 2, 3, 0), ("empty", 0, 0, 0)],
    )
    assert collect_rows(profiling.key_null_score(stacked_df, ["blank"])) == [
        ("", 3, 2, 2, 1)
    ]


def test_unions_deduplicate_keys_across_tables(frame):
    tables = {
        "one": frame("k string, line int", ("a", 9), (None, 3)),
        "two": frame("k string, line int", ("a", 1)),
    }
    lookup_df = union_distinct_lookup(tables, ["k"], "line")
    assert_same_rows(
        lookup_df.select("k", "table_count", "first_seen.*"),
        [("a", 2, 0, 9), (None, 1, 0, 3)],
    )
    assert_same_rows(
        union_entities({**tables, "three": frame("other string", "b")}, ["k", "other"]),
        [("a",), ("b",)],
    )


def test_transform_stacked_preserves_each_table_schema(frame):
    tables = {
        "one": frame("v int, k int", (5, 1), (6, 2)),
        "two": frame("k int, v string, `a b` int", (1, "x", None)),
    }
    result = transform_stacked(
        tables,
        ["k"],
        lambda stacked_df: stacked_df.where("k = 1").withColumn("new", lit(0)),
    )
    assert [df.columns for df in result.values()] == [
        ["new", "v", "k"],
        ["new", "k", "v", "a b"],
    ]
    assert [collect_rows(df) for df in result.values()] == [
        [(0, 5, 1)],
        [(0, 1, "x", None)],
    ]


def test_value_overlap(frame):
    diff_df = sets.value_differences(
        frame("a string", "x", "x", "", None), "a", frame("b string", "x", "z"), "b"
    )
    assert_same_rows(diff_df, [("x", "both"), ("", "left"), ("z", "right")])
    assert [
        sets.value_overlap(df).first()[0]
        for df in (diff_df, diff_df.where("side = 'right'"))
    ] == [50.0, 0.0]


def test_compare_keysets_counts_missing_and_extra_keys(frame):
    tables = {
        "same": frame("k int", 1, 2, 2),
        "off": frame("k int", 2, 3, 4),
        "empty": frame("k int"),
    }
    expected = [
        ("same", 2, 0, 0, True),
        ("off", 3, 1, 2, False),
        ("empty", 0, 2, 0, False),
    ]
    checks = sets.compare_keysets(frame("k int", 1, 2), tables, ["k"], size=2)
    assert_same_rows(
        checks, [(name, 2, True, *counts, False) for name, *counts in expected]
    )


def test_wide_merge_fans_out_duplicate_keys_and_matches_null_keys(frame, at_any_size):
    tables = {
        "base": frame("k int, a int", (None, 1), (None, 1), (1, 2)),
        "left": frame(
            "k int, a int, x int",
            *[(None, 0, x) for x in (3, 3, 3, 4, None)],
            (2, 0, 5),
        ),
        "right": frame("k int, x int", (None, 6), (None, 7)),
    }
    merged_df, row_count = wide_outer_merge(tables, ["k"])
    expected = [
        *product([None], [1, 1], [3, 3, 3, 4, None], [6, 7]),
        (1, 2, None, None),
        (2, None, 5, None),
    ]
    assert (merged_df.columns, row_count) == (["k", "a", "x_left", "x_right"], 22)
    assert_same_rows(merged_df, expected)
    null_counts = [
        (name, 22, column.count(None))
        for name, column in zip(merged_df.columns, zip(*expected))
    ]
    assert_same_rows(merged_missing_counts(tables, ["k"]), null_counts)


def test_constant_columns_have_null_zscore_and_correlation(frame):
    df = frame(
        "period int, a double, b double", (1, 1.0, 0.1), (1, 3.0, 0.1), (2, None, 0.1)
    )
    assert_same_rows(
        zscore(df, ["a", "b"]).select("a_z", "b_z"),
        [(-1.0, None), (1.0, None), (None, None)],
    )
    assert collect_rows(pairwise_correlations(df, ["a", "b"])) == [(0, 1, 2, None)]
    assert collect_rows(group_mean_trend(df, "period", "a")) == [(1, 2, 2.0, 2.0)]


def test_exact_quantiles_match_numpy(frame, at_any_size):
    rng = np.random.default_rng(0)
    groups = {
        None: rng.normal(size=200),
        "ties": rng.integers(4, size=50),
        "narrow": 1e6 + rng.random(37),
        "one": [5],
    }
    df = frame(
        "g string, v double",
        ("one", None),
        *[(g, float(v)) for g, values in groups.items() for v in values],
    )
    probabilities = {
        "least": Fraction(0),
        "third": Fraction(1, 3),
        "half": Fraction(1, 2),
        "most": Fraction(1),
    }
    expected = [
        (g, len(v), *np.quantile(v, list(map(float, probabilities.values()))))
        for g, v in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(value_counts(df, "v", ["g"]), probabilities, ["g"]),
        expected,
        tolerance=1e-13,
    )


def test_quantile_bins_match_pandas_and_duplicate_edges_leave_empty_bins(
    frame, at_any_size
):
    values = np.random.default_rng(1).normal(size=103).round(1).tolist()
    groups = {"drawn": values, "seven": range(1, 8), "ties": [1, 1, 1, 1, 2]}
    bins = {
        "drawn": pd.qcut(values, 5, labels=False).tolist(),
        "seven": [0, 0, 1, 2, 3, 4, 4],
        "ties": [0, 0, 0, 0, 4],
    }
    expected = [
        (g, float(v), q) for g in groups for v, q in zip(groups[g], bins[g])
    ] + [("seven", None, None)]
    df = frame("g string, v double", *[row[:2] for row in expected])
    assert_same_rows(quantile_bins(df, "v", "bin", 5, ["g"]), expected)


def test_box_summary_whisker_bounds_are_inclusive(frame):
    df = frame(
        "g int, v long",
        *[(max_value, v) for max_value in (7, 100) for v in (1, 2, 3, 4, max_value)],
    )
    assert_same_rows(
        box_summary(df, "v", ["g"]),
        [(7, 5, 2.0, 3.0, 4.0, 1, 7, 0), (100, 5, 2.0, 3.0, 4.0, 1, 4, 1)],
    )


def test_nearest_join_matches_brute_force(frame, at_any_size):
    rng = np.random.default_rng(2)
    points = np.concatenate(
        [rng.integers(-15, 15, 80), 10**6 + rng.integers(-40, 40, 80)]
    ).tolist()
    rows = [([None, "a"][i % 2], point, f"p{i}") for i, point in enumerate(points)]
    left = [*rows, ("alone", 1, "x")]
    right = [(g, v + 1, name) for g, v, name in rows[::3]]
    schema = "g string, v long, name string"
    matches = nearest_join(
        frame(schema, *left), frame(schema, *right), "v", ["g"], "name"
    )
    expected = [
        (name, min((abs(v - w), right_name) for h, w, right_name in right if h == g)[1])
        for g, v, name in rows
    ]
    assert_same_rows(matches.select("name", "nearest.name"), expected)


def test_nearest_neighbours_are_exact_across_cells_with_many_duplicate_points(spark):
    points = np.random.default_rng(0).exponential(size=(240, 3)).round(1)
    points[::3] = 0
    rows = [(None, f"n{i:03}", *point) for i, point in enumerate(points.tolist())]
    rows += [
        ("pair", "a", 0.0, 0.0, -0.0),
        ("pair", "b", 3.0, 4.0, 0.0),
        ("alone", "c", 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "g string, name string, x double, y double, z double"
    )
    expected = []
    for group, name, *point in rows:
        candidates = [
            (dist(point, peer_point), peer)
            for peer_group, peer, *peer_point in rows
            if peer_group == group and peer != name
        ]
        nearest = sorted(candidates, key=lambda pair: (round(pair[0], 6), pair[1]))[:4]
        expected += [
            (name, rank, peer, distance)
            for rank, (distance, peer) in enumerate(nearest, 1)
        ]
    neighbours_df = nearest_neighbours(
        df, "name", ["x", "y", "z"], ["g"], 4, cell_points=12
    )
    assert_same_rows(
        neighbours_df.select("name", "peer_rank", "peer.name", "distance"), expected
    )


@pytest.mark.parametrize("cell_points", [400, 10_000])
def test_nearest_neighbours_are_exact_in_large_cells_without_shuffling_pairs(
    spark, cell_points
):
    points = np.random.default_rng(2).exponential(size=(1500, 4)).round(1)
    rows = [(0, i, *point) for i, point in enumerate(points.tolist())]
    df = spark.createDataFrame(
        rows, "g int, name int, w double, x double, y double, z double"
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    nearest = distances.round(6).argsort(kind="stable")[:, :3].tolist()
    expected = [
        (n, rank, peer)
        for n, peers in enumerate(nearest)
        for rank, peer in enumerate(peers, 1)
    ]
    neighbours_df = nearest_neighbours(df, "name", list("wxyz"), ["g"], 3, cell_points)
    assert_same_rows(neighbours_df.select("name", "peer_rank", "peer.name"), expected)
    assert (
        get_executed_plan(neighbours_df).count("Exchange") == 1
    ), "only the rows, on their way to their cells"


def test_skewed_buckets_are_split_recursively(spark, as_if_large):
    values = (1000 + np.random.default_rng(1).random(60) ** 9).tolist()
    df = spark.createDataFrame(
        [("g", n, value) for n, value in enumerate(values)], "g string, n int, v double"
    )
    quantiles = exact_quantiles(
        value_counts(df, "v", ["g"]), {"q": Fraction(1, 8), "r": Fraction(3, 4)}, ["g"]
    )
    assert_same_rows(
        quantiles, [("g", 60, *np.quantile(values, [1 / 8, 3 / 4]))], tolerance=1e-15
    )
    assert "_bucket_2" in get_executed_plan(quantiles)
    nearest = nearest_join(
        df.where("n < 40"), df.where("n >= 40"), "v", ["g"], "n"
    ).select("n", "nearest.n")
    assert_same_rows(
        nearest,
        [
            (n, 40 + int(np.abs(np.array(values[40:]) - values[n]).argmin()))
            for n in range(40)
        ],
    )
