"""Tests for query plan shape: predicate pushdown, broadcast joins and data skew handling."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    expr,
    spark_partition_id,
)

from tests.compare import get_executed_plan
from tests.tables import player, spell, valuation, write_sources
from touchline.functions.similarity import weighted_ratio
from touchline.operators.bloom import BLOOM_BYTES, BloomFilter
from touchline.operators.family import stack_tables, union_distinct_lookup
from touchline.operators.joins import (
    KeySet,
    attach_entity_id,
    lookup_join,
    semi_join_keys,
    skewed_lookup_join,
)
from touchline.operators.matching.blocks import signature_join
from touchline.operators.prefix_sums import with_ordinals
from touchline.operators.profiling import key_null_score
from touchline.operators.ranking import (
    dedup_keep_first,
    lowest_rows,
    residual_extremes,
    top_complete_keys,
)
from touchline.operators.wide_merge import wide_outer_merge
from touchline.plans.load.valuations import conformed_valuations
from touchline.plans.mart.build import build_mart_from_sources
from touchline.plans.quality.keys import duplicate_key_audit
from touchline.runtime import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    prepare_lookup_table,
    materialize,
    measure,
)
from touchline.sources.catalog import Sources
from touchline.sources.schemas import STATISTICS_TABLES

ROWS = 60_000


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(0, ROWS, 1, 8)
    return df.selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS name",
        "id AS line",
        "md5(string(id)) AS text",
    )


def largest_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_output_rows(plan, node_name):
    """Sum numOutputRows over all nodes with the given name in an executed plan."""
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == node_name
        else 0
    )
    return node_rows + sum(
        count_output_rows(plan.children().apply(i), node_name)
        for i in range(plan.children().size())
    )


def test_mart_avoids_extra_join_shuffles_and_pushes_down_filters(spark, small_dir):
    plan = get_executed_plan(build_mart_from_sources(Sources.at(spark, small_dir)))
    assert (
        plan.count("Exchange hashpartitioning(player#") == 6
    ), "once for each of the six sides"
    assert (
        plan.count("Exchange hashpartitioning") == 7
    ), "and once to reduce the valuations by id"
    assert "GreaterThanOrEqual(date,2018-01-01)" in plan


def test_mart_prunes_scans_of_unused_statistics_tables(spark, small_dir):
    plan = get_executed_plan(
        build_mart_from_sources(Sources.at(spark, small_dir)).select(
            "role", "season", "market_value_m"
        )
    )
    assert plan.count("FileScan") == 4 and "goals" not in plan


def test_lookup_is_broadcast_only_below_size_threshold(hot, configured):
    lookup_df = hot.limit(3).selectExpr("name", "repeat('x', 5000) AS note")
    for threshold, expect_broadcast in (("20000", True), ("10000", False)):
        with configured({BROADCAST_BYTES_KEY: threshold}):
            plan = get_executed_plan(
                lookup_join(hot, prepare_lookup_table(lookup_df), ["name"])
            )
            assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_dedup_and_top_n_reduce_rows_before_shuffle(hot):
    assert "partial_min_by" in get_executed_plan(
        dedup_keep_first(hot.drop("text"), ["name"], ["line"])
    )
    assert "row_number(), 1, Partial" in get_executed_plan(
        dedup_keep_first(hot, ["name"], ["line"])
    )
    assert (
        get_executed_plan(residual_extremes(hot, "line", [], 10, ["name"])).count(
            "row_number(), 10, Partial"
        )
        == 2
    )


def test_aqe_skew_join_applies_with_aggregated_lookup(spark, hot, configured):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    entities_df = spark.range(1000).selectExpr(
        "id", "IF(id < 300, 'hot', string(id)) AS name"
    )
    with configured(settings):
        assert "skew=true" in get_executed_plan(
            attach_entity_id(hot, entities_df, "name", "id")
        )


def test_pickled_function_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('Northbrigde', 'Northbridge'))"
    payload = cloudpickle.dumps(weighted_ratio)
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert float(worker.stdout) == 2000 / 22


def test_skewed_signature_and_merge_keys_are_spread_across_partitions(
    spark, hot, as_if_large, configured
):
    with configured({TASK_ROWS_KEY: "400", "spark.sql.shuffle.partitions": "16"}):
        block_df = spark.range(1000).selectExpr("0 AS signature", "id")
        assert (
            largest_share(
                signature_join(
                    block_df.toDF("signature", "other"), block_df, "id", 1000
                )
            )
            < 0.2
        )

        small_df = spark.createDataFrame([("hot", 1), ("hot", 2)], "name string, n int")
        tables = {"few": small_df, "many": hot.drop("text")}
        merged_df, row_count = wide_outer_merge(tables, ["name"])
        assert merged_df.count() == row_count == ROWS + ROWS // 3
        assert largest_share(merged_df) < 0.2


def test_wide_merge_bounds_partition_size_for_key_duplicated_in_every_table(
    spark, as_if_large, configured
):
    sizes = [4] * 7 + [5]
    tables = {
        f"t{n}": spark.range(0, sizes[n], 1, 1).selectExpr("'hot' AS k", f"id AS c{n}")
        for n in range(8)
    }
    with configured(
        {
            TASK_ROWS_KEY: "1000",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        merged_df, row_count = wide_outer_merge(tables, ["k"])
        result_df = merged_df.withColumn("task", spark_partition_id())
        rows = result_df.collect()
    assert len({row[:-1] for row in rows}) == len(rows) == row_count == 81_920
    assert max(Counter(row.task for row in rows).values()) < 0.1 * row_count
    assert (
        count_output_rows(
            result_df._jdf.queryExecution().executedPlan(), "SortMergeJoin"
        )
        < 2 * row_count
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_lookup_join_keeps_hot_keys_distributed(
    spark, hot, as_if_large, configured, how
):
    df = hot.union(hot.selectExpr("IF(line % 2 = 0, 'unknown', NULL)", "line", "text"))
    lookup_df = (
        hot.filter("line % 5 = 0").groupBy("name").agg(F.max("line").alias("last"))
    )
    with configured({BROADCAST_BYTES_KEY: "1000"}):
        joined_df = skewed_lookup_join(df, lookup_df, ["name"], how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "name", how).collect()
    )
    assert largest_share(joined_df) < 0.15


def test_with_ordinals_avoids_single_partition_for_skewed_group(
    spark, hot, as_if_large
):
    numbered_df = with_ordinals(
        hot.selectExpr("line % 7 = 0 AS rare", "line DIV 2 AS pair"),
        "place",
        ["pair"],
        ["rare"],
    )
    groups = {
        rare: [line // 2 for line in range(ROWS) if (line % 7 == 0) == rare]
        for rare in (False, True)
    }
    expected = [
        (rare, pair, ordinal)
        for rare, pairs in groups.items()
        for ordinal, pair in enumerate(pairs, 1)
    ]
    assert sorted(
        numbered_df.collect()
    ) == expected and "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("size, strangers", [(1 << 20, 0.01), (2048, 0.15), (8, 1)])
def test_bloom_filter_drops_rows_before_shuffle_when_keys_exceed_broadcast_limit(
    hot, as_if_large, configured, size, strangers
):
    df = hot.selectExpr("nullif(name, '20') AS name", "line % 2 AS side", "line")
    keys = measure(
        df.filter("line % 10 = 0").selectExpr("name", "int(side) AS side").distinct()
    )
    with configured({BLOOM_BYTES: str(size)}):
        prefiltered_df = KeySet(keys, ["name", "side"]).prefilter(df)
        matched_df = semi_join_keys(df, keys, ["name", "side"])
    expected = {
        line for line in range(ROWS) if (line % 10 == 0 or line % 6 == 0) and line != 20
    }
    assert sorted(row.line for row in matched_df.collect()) == sorted(expected)
    candidates = {row.line for row in prefiltered_df.collect()}
    assert expected <= candidates and len(candidates - expected) <= strangers * (
        ROWS - len(expected)
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(prefiltered_df)


@pytest.mark.parametrize("n", [5, 57, 1000])
def test_lowest_rows_matches_full_sort_for_large_n(spark, as_if_large, n):
    scores = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        1e308,
        -0.5,
        1e-9,
        *[float(k % 4) for k in range(90)],
    ]
    df = spark.createDataFrame(
        [(f"k{i}", score) for i, score in enumerate(scores)], "key string, x double"
    )
    expected = [
        (row.key, rank)
        for rank, row in enumerate(df.orderBy(asc_nulls_last("x"), "key").take(n), 1)
    ]
    assert sorted(
        lowest_rows(df, "x", ["key"], n, "rank").select("key", "rank").collect()
    ) == sorted(expected)


def test_large_cohort_is_ranked_across_partitions(spark):
    scores_df = spark.range(0, 4_000_000, 1, 8).selectExpr("id", "id % 4 AS null_score")
    cohort_df = top_complete_keys(scores_df, ["id"], 1_500_000)
    correct_rank_count = count_if(expr("rank = null_score * 1000000 + id DIV 4 + 1"))
    assert (
        cohort_df.agg(count("*"), correct_rank_count, F.max("rank")).first()
        == (1_500_000,) * 3
    )
    assert (
        "SinglePartition" not in get_executed_plan(cohort_df)
        and largest_share(cohort_df) < 0.7
    )


def test_multi_table_key_filter_avoids_shuffle_and_full_key_broadcast(hot, configured):
    df = hot.selectExpr("nullif(name, '22') AS name", "line")
    keys = measure(df.filter("line % 5 > 0").select("name").distinct())
    expected = [
        line for line in range(ROWS) if (line % 5 or line % 3 == 0) and line != 22
    ]
    with configured(
        {BROADCAST_BYTES_KEY: str(keys.size), "spark.sql.adaptive.enabled": "false"}
    ):
        tables = {str(parity): df.filter(f"line % 2 = {parity}") for parity in range(2)}
        for parity, filtered_df in (
            KeySet(keys, ["name"], len(tables)).keep_each(tables).items()
        ):
            assert sorted(row.line for row in filtered_df.collect()) == [
                line for line in expected if line % 2 == int(parity)
            ]
            plan = filtered_df._jdf.queryExecution().executedPlan()
            assert 0 < count_output_rows(plan, "BroadcastExchange") < keys.rows / 50
            assert "Exchange hashpartitioning" not in plan.toString()


@pytest.mark.parametrize("size", [8, 4096])
def test_multi_table_key_filter_is_exact_with_undersized_or_no_bloom_filter(
    hot, as_if_large, configured, size
):
    keys = measure(hot.filter("line % 5 > 0").select("name").distinct())
    with configured({BLOOM_BYTES: str(size)}):
        filtered_df = KeySet(keys, ["name"], 2).keep_each({"only": hot})["only"]
    assert sorted(row.line for row in filtered_df.collect()) == [
        line for line in range(ROWS) if line % 5 or line % 3 == 0
    ]


def test_total_size_of_bloom_filter_copies_stays_near_limit(hot, configured):
    with configured({BLOOM_BYTES: "80000"}):
        words = BloomFilter.of(hot.select("line"), ROWS, copies=8).words.collect()
    assert 8 * sum(100 + 8 * len(row["_words"]) for row in words) < 100_000


def test_duplicate_key_audit_uses_one_shuffle_for_all_tables(
    spark, tmp_path, monkeypatch
):
    rows = [
        spell(1, "Ana Lee", 2020),
        spell(2, "Ana Lee", 2020),
        spell(3, "Bo Ek", 2020, squad=None),
    ]
    gca_rows = [
        *rows,
        spell(4, "Bo Ek", 2020, squad=None, age=1.0),
        spell(5, "Ana Lee", 2020, squad="Qx"),
    ]
    folder = write_sources(
        tmp_path, {**dict.fromkeys(STATISTICS_TABLES, rows), "player_gca": gca_rows}
    )
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("touchline.plans.quality.keys.materialize", materialize_spy)
    audit = {
        row.table_name: row[1:] for row in duplicate_key_audit(spark, folder).collect()
    }
    assert audit == {
        **dict.fromkeys(STATISTICS_TABLES, (3, 2, 1, 0, 1, 2, 0)),
        "player_gca": (5, 3, 2, 1, 0, 2, 1),
    }
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_wide_merge_does_not_broadcast_based_on_file_size(spark, tmp_path):
    spark.range(1000).selectExpr("id AS k", "repeat('x', 1000) AS text").write.parquet(
        f"{tmp_path}/t"
    )
    tables = {
        name: spark.read.parquet(f"{tmp_path}/t").toDF("k", name) for name in "abc"
    }
    merged_df, row_count = wide_outer_merge(tables, ["k"])
    assert (
        "Broadcast" not in get_executed_plan(merged_df)
        and merged_df.count() == row_count == 1000
    )


def test_unioned_tables_are_shuffled_with_skew_handling_before_aggregation(
    hot, configured
):
    tables = {"one": hot, "other": hot}
    lookup_df = union_distinct_lookup(tables, ["name"], "line").select(
        "name", "table_count", "first_seen.*"
    )
    scores_df = key_null_score(
        stack_tables(tables, ["name", "line % 2 AS null_count"]), ["name"]
    )
    with configured({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        for grouped_df, expected_row in (
            (lookup_df, ("hot", 2, 0, 0)),
            (scores_df, ("hot", ROWS // 3, 1, 2 * ROWS // 3, 2)),
        ):
            assert (
                "skewed" in get_executed_plan(grouped_df).rpartition("HashAggregate")[2]
            )
            assert expected_row in grouped_df.collect()


def test_valuations_are_filtered_by_league_before_player_join(
    spark, tmp_path, configured
):
    valuation_rows = [
        valuation(i, 1, "2020-01-01", 5, competition="T2" if i else "T1")
        for i in range(100)
    ]
    leagues = [
        {"competition_id": "T1", "name": "serie-a"},
        {"competition_id": "T2", "name": "serie-b"},
    ]
    source_rows = {
        "players": [player(1, "Ana", "Lee")],
        "competitions": leagues,
        "player_valuations": valuation_rows,
    }
    crosswalk_df = spark.sql("SELECT 7L AS club_id, 'Westvale' AS resolved_name")
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        conformed_df = conformed_valuations(
            Sources.at(spark, write_sources(tmp_path, source_rows)),
            crosswalk=crosswalk_df,
        )
        assert [(row.row_order, row.player_name) for row in conformed_df.collect()] == [
            (0, "Ana Lee")
        ]
    assert (
        count_output_rows(
            conformed_df._jdf.queryExecution().executedPlan(), "SortMergeJoin"
        )
        < 10
    )
