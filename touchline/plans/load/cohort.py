"""Select the cohort of player-seasons that have a valuation and the most complete statistics."""

import logging
import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, expr, lit

from touchline.football import CLUB_ALIASES, COHORT_SIZE, PLAYER_SEASON_KEY, SPELL_KEY
from touchline.functions.arithmetic import percent
from touchline.functions.casts import season_label
from touchline.operators.columns import drop_null_rows, unpivot_values
from touchline.operators.family import TableFamily, stack_tables, transform_stacked
from touchline.operators.joins import (
    KeySet,
    join_group_summary,
    lookup_join,
    semi_join_keys,
)
from touchline.operators.profiling import key_null_score, row_null_count_sql
from touchline.operators.ranking import dedup_keep_first, top_complete_keys
from touchline.plans.load.cleaning import (
    CLEANED_PREFIX,
    DETAIL_COLUMNS,
    REQUIRED_COLUMNS,
    Cleaner,
)
from touchline.plans.load.valuations import conform, build_club_lookup
from touchline.plans.market import named_players, get_valued_player_seasons
from touchline.plans.mart.build import build_mart_from_sources
from touchline.runtime import (
    MaterializedTable,
    run_concurrently,
    run_per_table,
    materialize,
    measure,
    resolve_output_folder,
)
from touchline.sources.catalog import Sources
from touchline.sources.stored import (
    CsvTable,
    ParquetTable,
    drop_stale_tables,
    write_tables,
)

log = logging.getLogger(__name__)

SELECTED_PREFIX = "selected_" + CLEANED_PREFIX
SELECTED_VALUATIONS = "selected_valuations"
VALUED_PREFIX = "valued_"


def compute_completeness_scores(
    cleaned_rows: DataFrame, valued_keys: DataFrame
) -> DataFrame:
    """Compute `null_count` for the distinct player-seasons in `valued_keys`, using rows with a country and continent."""
    scores = key_null_score(
        drop_null_rows(cleaned_rows, ["country", "continent"]), PLAYER_SEASON_KEY
    )
    return scores.join(valued_keys, list(PLAYER_SEASON_KEY))


def select_most_complete(scores: DataFrame, size: int) -> DataFrame:
    """Return the `size` player-seasons with the fewest missing values, numbered by `cohort_rank`."""
    return top_complete_keys(scores, PLAYER_SEASON_KEY, size, "cohort_rank")


def deduplicate_statistics(cleaned: DataFrame) -> DataFrame:
    """Keep the first row per player-season in each stacked table, even if a later row has more minutes."""
    return dedup_keep_first(cleaned, [*PLAYER_SEASON_KEY, "table_no"], ["row_order"])


def within(tables: TableFamily, player_seasons: KeySet) -> TableFamily:
    """Filter each table to `player_seasons` at scan time."""
    return {name: player_seasons.keep(df) for name, df in tables.items()}


def deduplicate_valuations(
    conformed: DataFrame, player_seasons: KeySet, squads: DataFrame | None = None
) -> DataFrame:
    """Filter conformed valuations to `player_seasons`, keeping the first valuation per key with its first squad.

    If the valuations lack `first_seen`, it is joined from `squads`, the `get_season_squads` output for those keys.
    """
    key = ["player_name", "year"]
    filtered = player_seasons.keep(conformed, key)
    if squads is not None:
        squad_order = squads.select(*PLAYER_SEASON_KEY, "squad", "first_seen").toDF(
            *key, "squad", "first_seen"
        )
        filtered = join_group_summary(filtered, squad_order, [*key, "squad"], "left")
    return dedup_keep_first(filtered, key, ["row_order", "first_seen"]).drop(
        "first_seen"
    )


def cleaned_null_counts(statistics: TableFamily, cleaner: Cleaner) -> DataFrame:
    """Return the keys, player details and `null_count` of each cleaned row without building the full cleaned tables.

    Cleaning only changes the player details. Nulls in the other columns are counted at scan time, so joins
    and shuffles process narrow rows regardless of table width.
    """
    rows = cleaner.clean(
        stack_tables(
            statistics,
            lambda df: [
                *PLAYER_SEASON_KEY,
                *DETAIL_COLUMNS,
                row_null_count_sql(df, DETAIL_COLUMNS),
            ],
        )
    )
    return rows.selectExpr(
        "* EXCEPT (null_count)",
        f"null_count + {row_null_count_sql(rows.select(*DETAIL_COLUMNS), REQUIRED_COLUMNS)}",
    )


class Cohort(NamedTuple):
    """The selected player-seasons, together with the inputs and scores used to select them."""

    sources: Sources
    statistics: TableFamily
    cleaner: Cleaner
    scores: MaterializedTable
    pairs: MaterializedTable

    @classmethod
    def select(
        cls, sources: Sources, size: int | Callable[[int], int] = COHORT_SIZE
    ) -> "Cohort":
        """Clean and score the statistics, then select the `size` most complete player-seasons that have a valuation.

        `size` may be a callable that takes the number of eligible player-seasons.
        """
        statistics, cleaner, valued_keys = run_concurrently(
            sources.spark,
            lambda: sources.statistics(full_width=True),
            lambda: Cleaner.learn(sources),
            lambda: get_valued_player_seasons(sources),
        )
        scores = measure(
            compute_completeness_scores(
                cleaned_null_counts(statistics, cleaner), valued_keys
            )
        )
        size = size(scores.rows) if callable(size) else size
        return cls(
            sources,
            statistics,
            cleaner,
            scores,
            measure(select_most_complete(scores.table, size)),
        )

    def selected_statistics(
        self, then: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> TableFamily:
        """Return the cohort's cleaned, deduplicated statistics tables, with `then` applied to their stacked rows."""
        return transform_stacked(
            within(self.statistics, KeySet(self.pairs, PLAYER_SEASON_KEY)),
            ["row_order", *PLAYER_SEASON_KEY, *DETAIL_COLUMNS],
            lambda df: then(deduplicate_statistics(self.cleaner.clean(df))),
        )

    def selected_tables(self, clubs: MaterializedTable) -> dict[str, DataFrame]:
        """Return the cohort's statistics and one conformed valuation per player-season, keyed by output table name.

        The statistics are filtered once to get both the first rows and each player-season's first squad. `clubs` is
        the output of `build_club_lookup`.
        """
        player_seasons = KeySet(self.pairs, PLAYER_SEASON_KEY)
        shared_columns = ["row_order", *PLAYER_SEASON_KEY, "squad", *DETAIL_COLUMNS]
        cohort_players = semi_join_keys(
            named_players(self.sources["players"]), self.pairs, ["player"]
        )
        statistics, player_ids = run_concurrently(
            self.sources.spark,
            lambda: transform_stacked(
                within(self.statistics, player_seasons),
                shared_columns,
                self._first_rows_and_squads,
            ),
            lambda: measure(cohort_players.select("player_id")),
        )
        squads = (
            stack_tables(statistics, [*PLAYER_SEASON_KEY, "first_squad.*"])
            .drop("table_name", "table_no")
            .distinct()
        )
        cohort_valuations = semi_join_keys(
            self.sources["player_valuations"], player_ids, ["player_id"]
        )
        conformed = conform(cohort_valuations, self.sources, clubs, squads)
        tables = {
            SELECTED_PREFIX + name: df.drop("first_squad")
            for name, df in statistics.items()
        }
        return {
            **tables,
            SELECTED_VALUATIONS: deduplicate_valuations(conformed, player_seasons),
        }

    def _first_rows_and_squads(self, rows: DataFrame) -> DataFrame:
        # The first squad may come from a row that cleaning drops, so keep each table's first valid and first
        # invalid row. This limits each window partition to two rows per table.
        is_valid = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
        )
        # Imputation may read its input twice, so materialize it to avoid filtering the full tables twice.
        filled = self.cleaner.fill(materialize(rows)).withColumn("_usable", is_valid)
        first_rows = dedup_keep_first(
            filled, [*PLAYER_SEASON_KEY, "table_no", "_usable"], ["row_order"]
        )
        first_squad = expr(
            "min(struct(struct(table_no, row_order) AS first_seen, squad))"
        )
        first_rows = first_rows.withColumn(
            "first_squad", first_squad.over(Window.partitionBy(*PLAYER_SEASON_KEY))
        )
        return first_rows.filter("_usable").drop("_usable")


def select_tables(
    sources: Sources,
    size: int = COHORT_SIZE,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
) -> tuple[Cohort, dict[str, DataFrame]]:
    """Return the cohort and its statistics and valuations tables, keyed by output table name."""
    cohort, clubs = run_concurrently(
        sources.spark,
        lambda: Cohort.select(sources, size),
        lambda: build_club_lookup(sources, aliases, crosswalk),
    )
    log.info(
        "Cohort: %d player-seasons considered, %d selected",
        cohort.scores.rows,
        cohort.pairs.rows,
    )
    return cohort, cohort.selected_tables(clubs)


def write_csv_tables(spark: SparkSession, folder: str, tables: TableFamily) -> None:
    """Write the selected tables as CSV concurrently, replacing any previous selection, and log their row counts."""
    drop_stale_tables(spark, folder, SELECTED_PREFIX, tables)
    for name, version in write_tables(spark, folder, tables, CsvTable).items():
        log.info("%s: %d rows written", name, version.rows)


def select_cohort(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Select the valued player-seasons with the fewest missing values, and write each table filtered to them."""
    cohort, tables = select_tables(
        Sources.at(spark, source_dir), size, aliases, crosswalk
    )
    write_csv_tables(
        spark, resolve_output_folder(spark, "select_cohort", output_dir), tables
    )
    return cohort.pairs.table


def cohort_by_share(
    spark: SparkSession, source_dir: str, share: float = 0.5
) -> DataFrame:
    """Rank the most complete `share` of valued player-seasons, so the cohort size scales with the source data."""
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}")
    return Cohort.select(
        Sources.at(spark, source_dir),
        lambda eligible_count: math.ceil(share * eligible_count),
    ).pairs.table


def valued_statistics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each statistics table filtered to player-seasons that have a valuation. Return the keys of all rows."""
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "valued_statistics", output_dir)
    tables = sources.statistics(full_width=True)
    filtered = KeySet(
        measure(get_valued_player_seasons(sources)),
        PLAYER_SEASON_KEY,
        readers=len(tables),
    ).keep_each(tables)
    drop_stale_tables(
        spark, folder, VALUED_PREFIX, [VALUED_PREFIX + name for name in filtered]
    )
    stored = run_per_table(
        spark,
        filtered,
        lambda name: ParquetTable(spark, folder, VALUED_PREFIX + name).store(
            filtered[name]
        ),
    )
    return stack_tables(stored, ["row_order", *SPELL_KEY]).drop("table_no")


def strict_cohort(
    spark: SparkSession, source_dir: str, size: int = COHORT_SIZE
) -> DataFrame:
    """Select the most complete player-seasons among those present in every statistics table.

    The default cohort favours player-seasons that are missing from a table, since an absent row adds no nulls.
    """
    cohort = Cohort.select(Sources.at(spark, source_dir), size)
    strict_selection = select_most_complete(
        cohort.scores.table.filter(col("table_count") == len(cohort.statistics)), size
    )
    return _flag_members(strict_selection, cohort, "in_default_cohort")


def cohort_bias_audit(
    spark: SparkSession, source_dir: str, size: int = COHORT_SIZE
) -> DataFrame:
    """Report the cohort's selection bias in row counts and mean market value by role, league and season."""
    sources = Sources.at(spark, source_dir)
    mart = _flag_members(
        build_mart_from_sources(sources), Cohort.select(sources, size), "selected"
    )
    dimensions = {name: name for name in ("role", "competition", "season")}
    labelled = mart.withColumn("season", season_label("season"))
    return (
        unpivot_values(
            labelled,
            ["selected", "market_value_m"],
            dimensions,
            "dimension",
            "group_label",
        )
        .groupBy("dimension", "group_label")
        .agg(
            count("*").alias("total_rows"),
            count_if("selected").alias("selected_rows"),
            percent("selected_rows", "total_rows").alias("selected_pct"),
            expr("avg(IF(selected, market_value_m, NULL)) AS mean_selected"),
            expr("avg(IF(selected, NULL, market_value_m)) AS mean_other"),
        )
    )


def _flag_members(df: DataFrame, cohort: Cohort, flag_column: str) -> DataFrame:
    members = cohort.pairs.for_join().select(
        *PLAYER_SEASON_KEY, lit(True).alias(flag_column)
    )
    return lookup_join(df, members, PLAYER_SEASON_KEY).fillna({flag_column: False})
