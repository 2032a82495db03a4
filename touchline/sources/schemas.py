"""Explicit schemas for the twelve raw tables, with columns in source file order."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def _build_schema(*column_groups: tuple[str, DataType]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in column_groups
            for name in names.split()
        ]
    )


def _build_statistics_schema(
    count_cols: str, rate_cols: str, ranked: bool = True, positions: bool = False
) -> StructType:
    return _build_schema(
        ("row_order", LONG),
        ("rk" if ranked else "", INT),
        ("player", TEXT),
        ("season", INT),
        ("squad comp nation country continent born", TEXT),
        ("age", DOUBLE),
        ("position general_position age_range" if positions else "", TEXT),
        ("ninety_mins_played" if positions else "", DOUBLE),
        (count_cols, LONG),
        (rate_cols, DOUBLE),
    )


# This order defines "first" and "last" in operations that span multiple statistics tables.
STATISTICS_SCHEMAS = {
    "player_defense": _build_statistics_schema(
        "tackles interceptions clearances blocks", "tackle_pct"
    ),
    "player_gca": _build_statistics_schema(
        "shot_creating_actions goal_creating_actions",
        "sca_per_90 gca_per_90",
        ranked=False,
    ),
    "player_misc": _build_statistics_schema(
        "fouls yellow_cards aerials_won aerials_lost", "aerials_won_pct", ranked=False
    ),
    "player_shooting": _build_statistics_schema(
        "shots shots_on_target", "goals_per_shot avg_shot_distance xg"
    ),
    "player_possession": _build_statistics_schema(
        "touches carries take_ons_attempted take_ons_successful", "take_on_succ_pct"
    ),
    "player_passing_type": _build_statistics_schema(
        "passes_attempted live_ball_passes dead_ball_passes through_balls crosses", ""
    ),
    "player_passing": _build_statistics_schema(
        "passes_completed passes_attempted progressive_passes key_passes assists",
        "pass_completion_pct xag",
        positions=True,
    ),
    "player_standard_stats": _build_statistics_schema(
        "mp starts min goals assists",
        "goals_per_90 assists_per_90 non_penalty_xg_per_90 xg",
        positions=True,
    ),
}

MARKET_SCHEMAS = {
    "players": _build_schema(
        ("player_id", LONG),
        ("first_name last_name", TEXT),
        ("current_club_id", LONG),
        (
            "player_code country_of_birth country_of_citizenship date_of_birth sub_position position",
            TEXT,
        ),
        ("contract_expiration_date agent_name image_url url", TEXT),
        ("current_club_domestic_competition_id current_club_name", TEXT),
        ("market_value_in_eur", LONG),
    ),
    "clubs": _build_schema(("club_id", LONG), ("name", TEXT)),
    "competitions": _build_schema(
        ("competition_id competition_code name sub_type type", TEXT),
        ("country_id", LONG),
        ("country_name domestic_league_code confederation url", TEXT),
        ("is_major_national_league", BOOLEAN),
    ),
    "player_valuations": _build_schema(
        ("player_id", LONG),
        ("date", TEXT),
        ("market_value_in_eur current_club_id", LONG),
        ("player_club_domestic_competition_id", TEXT),
        ("row_order", LONG),
    ),
}

SCHEMAS = {**MARKET_SCHEMAS, **STATISTICS_SCHEMAS}
STATISTICS_TABLES = tuple(STATISTICS_SCHEMAS)


def project_schema(table_name: str, *column_names: str) -> StructType:
    """Return a raw table's schema restricted to `column_names`, in the order given."""
    return StructType([SCHEMAS[table_name][name] for name in column_names])
