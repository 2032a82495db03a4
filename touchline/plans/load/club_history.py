"""Maintain each player's club history as effective-dated spells, updated by late-arriving or corrected valuations."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from touchline.operators.joins import KeySet, lookup_join
from touchline.operators.ranking import dedup_keep_last
from touchline.plans.market import parse_valuation_dates
from touchline.runtime import materialize, measure
from touchline.sources.stored import MergeOnReadTable

log = logging.getLogger(__name__)

HISTORY_TABLE = "player_club_history"
PLAYER_DAY_KEY = ["player_id", "day"]


class ClubHistory:
    """History table with one row per player and valuation date. The first row of a spell holds its `spell` summary.

    Daily rows are kept because a late-arriving valuation can split a spell. With both in one table, each delivery
    is a single commit of only the changed rows, so applying deliveries is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergeOnReadTable(spark, folder, HISTORY_TABLE, PLAYER_DAY_KEY)

    def apply(self, delivery: DataFrame) -> None:
        """Upsert raw valuations that have a club, keeping the highest `row_order` per player and day."""
        daily_valuations = parse_valuation_dates(delivery).selectExpr(
            *PLAYER_DAY_KEY,
            "current_club_id AS club_id",
            "market_value_in_eur",
            "row_order"
        )
        daily_valuations = measure(
            dedup_keep_last(
                daily_valuations.filter("club_id IS NOT NULL"),
                PLAYER_DAY_KEY,
                ["row_order"],
            )
        )
        if not self.table.exists():
            self.table.upsert(_with_spells(daily_valuations.table))
            return
        existing = materialize(
            self.table.read(KeySet(daily_valuations, ["player_id"]).keep)
        )
        merged = dedup_keep_last(
            existing.drop("spell").unionByName(daily_valuations.table),
            PLAYER_DAY_KEY,
            ["row_order"],
        )
        changes = measure(_with_spells(merged).exceptAll(existing))
        if changes.rows:
            self.table.upsert(changes.table)
        log.info("%s: the delivery changed %d rows", HISTORY_TABLE, changes.rows)

    def spells(self, clubs: DataFrame) -> DataFrame:
        """Return one row per spell, valid until the player's next spell starts. The latest spell is open-ended."""
        spells = self.table.read().filter("spell IS NOT NULL")
        with_club_names = lookup_join(
            spells, clubs.selectExpr("club_id", "name AS club_name"), ["club_id"]
        )
        return with_club_names.selectExpr(
            "player_id", "club_id", "club_name", "day AS valid_from", "spell.*"
        )


def _with_spells(daily_valuations: DataFrame) -> DataFrame:
    # With one row per day, a window partition is bounded by the date range, however many valuations a player has.
    player_window = Window.partitionBy("player_id").orderBy("day")
    is_spell_start = ~col("club_id").eqNullSafe(lag("club_id").over(player_window))
    flagged = daily_valuations.withColumns(
        {"opens": is_spell_start, "next_day": lead("day").over(player_window)}
    )
    numbered = flagged.withColumn("spell_no", count_if("opens").over(player_window))

    spell_window = Window.partitionBy("player_id", "spell_no")
    summary = struct(
        max_by("next_day", "day").over(spell_window).alias("valid_to"),
        count("*").over(spell_window).alias("valuations"),
        min_by("market_value_in_eur", "day").over(spell_window).alias("first_value"),
        max_by("market_value_in_eur", "day").over(spell_window).alias("last_value"),
    )
    return numbered.select(
        *daily_valuations.columns, when(col("opens"), summary).alias("spell")
    )
