"""Tests for reuse of persisted stages, club match review and release comparison."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.tables import player
from touchline.operators.changes import diff_rows
from touchline.plans.load.releases import compare_releases
from touchline.plans.load.review import club_review_republish
from touchline.sources.stored import CsvTable, ParquetTable


def rebuilt(warehouse):
    return {stage for stage, status in warehouse.stages.items() if status == "rebuilt"}


def test_diff_rows_treats_missing_values_as_equal_except_in_keys(spark):
    nan = float("nan")
    old = [
        ("a", "", nan, 1, None),
        ("", "x", 1.0, 1, 5),
        (None, "x", 0.0, 1, None),
        ("gone", "x", 1.0, 1, None),
    ]
    new = [
        ("a", None, None, "1"),
        ("", "X", 2.0, "1"),
        (None, "x", 0.0, "2"),
        ("A", None, None, None),
    ]
    old = spark.createDataFrame(
        old, "k string, text string, `Z.z` double, n int, dropped int"
    )
    new = spark.createDataFrame(new, "k string, text string, `Z.z` double, n string")
    expected = [
        ("a", "unchanged", None),
        ("", "update", ["Z.z", "dropped", "text"]),
        (None, "update", ["n"]),
    ]
    expected += [("gone", "delete", None), ("A", "insert", None)]
    assert_same_rows(diff_rows(old, new, ["k"]).drop("old", "new"), expected)


def test_compare_releases_reports_changes_per_table(spark, tmp_path, reports):
    def publish(
        release,
        table_name,
        rows,
        schema="player_id long, player string, season int, value long",
    ):
        CsvTable(spark, f"{tmp_path}/{release}", table_name).write(
            spark.createDataFrame(rows, schema)
        )

    publish(
        "old",
        "selected_valuations",
        [(1, "Ana", 2020, 5), (1, "Ana", 2021, 5), (2, "Bo", 2020, 5)],
    )
    publish(
        "new",
        "selected_valuations",
        [(1, "Ana", 2020, 5), (None, "Ana", 2021, 6), (3, "Cy", 2020, 5)],
    )
    publish("old", "selected_cleaned_player_gca", [(1, "Ana", 2020, 5)])
    publish(
        "new",
        "selected_players",
        [(3, "Aldoria")],
        "player_id long, country_of_birth string",
    )
    expected = [
        ("selected_valuations", None, "Ana", 2021, "update", "player_id,value"),
        ("selected_valuations", 2, "Bo", 2020, "delete", None),
        ("selected_valuations", 3, "Cy", 2020, "insert", None),
        ("selected_cleaned_player_gca", 1, "Ana", 2020, "delete", None),
        ("selected_players", 3, None, None, "insert", None),
    ]
    assert_same_rows(
        compare_releases(
            spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/changes"
        ),
        expected,
    )
    assert (
        "selected_valuations: 1 inserted, 1 deleted, 1 updated, 1 unchanged"
        in reports.text
    )
    changes_df = ParquetTable(
        spark, f"{tmp_path}/changes", "changes_selected_valuations"
    ).read()
    assert changes_df.filter("season = 2021").select("old", "new").first() == (
        (1, "Ana", 2021, 5),
        (None, "Ana", 2021, 6),
    )
    assert compare_releases(spark, f"{tmp_path}/new", f"{tmp_path}/new").count() == 0
