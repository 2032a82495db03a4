"""Tests for sketch error bounds and model behavior on a holdout season."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stated_frame,
)
from tests.tables import (
    EDGE_CASE_ROWS,
    player,
    read_table,
    spell,
    valuation,
    write_sources,
)
from touchline.plans.linking.players import approx_source_overlap
from touchline.plans.mart.reports import approx_value_distribution
from touchline.plans.mart.views import approx_performance_quintiles
from touchline.plans.models.forecasts import role_imputation_model, value_forecast
from touchline.sources.schemas import SCHEMAS


def test_approx_value_quantiles_are_within_rank_error_bound(spark, medium_dir):
    valuations = stated_frame(medium_dir, "dated_valuations").dropna(
        subset=["season", "market_value_in_eur"]
    )
    groups = valuations.groupby(
        [valuations.player_club_domestic_competition_id.fillna("?"), "season"]
    )
    result = approx_value_distribution(spark, medium_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group(
            (row.competition_id or "?", row.year)
        ).market_value_in_eur
        assert (row.n, row.min_eur, row.max_eur) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[4:8]):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_distinct_name_counts_are_within_tolerance(
    spark, awkward_dir, empty_dir
):
    tables = [
        stated_frame(awkward_dir, name)
        for name in ("statistics_rows", "dated_valuations")
    ]
    sources = [table[["player", "season"]].dropna() for table in tables]
    result = approx_source_overlap(spark, awkward_dir).collect()
    assert {row.season_label for row in result} == {
        "All",
        *[str(int(s)) for pdf in sources for s in pdf.season],
    }
    for label, *estimates in result:
        stats, market = (
            set((pdf if label == "All" else pdf[pdf.season == int(label)]).player)
            for pdf in sources
        )
        assert estimates == pytest.approx(
            [len(stats), len(market), len(stats | market), len(stats & market)],
            rel=0.02,
        )
    assert collect_rows(approx_source_overlap(spark, empty_dir)) == [
        ("All", 0, 0, 0, 0)
    ]
    assert "NestedLoop" not in get_executed_plan(
        approx_source_overlap(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job, table, change, predicted",
    [
        (
            value_forecast,
            "player_valuations",
            {"market_value_in_eur": 10**9},
            "predicted",
        ),
        (
            role_imputation_model,
            "player_standard_stats",
            {"general_position": "Forward"},
            "confidence",
        ),
    ],
    ids=["value", "role"],
)
def test_latest_season_does_not_leak_into_training(
    spark, small_dir, tmp_path, job, table, change, predicted
):
    rows = {name: read_table(small_dir, name).to_pylist() for name in SCHEMAS}
    for row in rows[table]:
        if str(row.get("date") or row.get("season")).startswith("2025"):
            row.update(change)
    folders = small_dir, write_sources(tmp_path, rows)
    assert_same_rows(
        *[
            job(spark, folder).select("player", "season", predicted)
            for folder in folders
        ],
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    "seasons, value, role", [([2020], None, None), ([2019, 2020], 3.0, "Forward")]
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, seasons, value, role
):
    rows = {
        "players": [player(1, "Ana", "Lee")],
        "competitions": EDGE_CASE_ROWS["competitions"],
        "player_valuations": [
            valuation(season, 1, f"{season}-06-01", 3_000_000) for season in seasons
        ],
        "player_standard_stats": [
            spell(season, "Ana Lee", season) for season in seasons
        ],
    }
    folder = write_sources(tmp_path, rows)
    assert_same_rows(value_forecast(spark, folder).select("predicted"), [(value,)])
    roles_df = role_imputation_model(spark, folder).select(
        "predicted_role", "confidence"
    )
    assert_same_rows(roles_df, [(role, role and 1.0)])
