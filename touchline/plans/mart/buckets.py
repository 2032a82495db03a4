"""Build the mart from bucketed statistics to avoid reshuffling them when new valuations arrive.

Valuations arrive all year, but statistics only once a season. Each statistics table is bucketed by player and season
once. Later builds use bucketed joins, so only the valuations are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.football import PLAYER_SEASON_KEY
from touchline.operators.family import TableFamily
from touchline.operators.ranking import dedup_keep_first
from touchline.plans.load.stages import is_current, label_of
from touchline.plans.market import first_valuations
from touchline.plans.mart.build import STAT_COLUMNS_BY_TABLE, MART_TABLE, build_mart
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.named import BucketedTable
from touchline.sources.stored import ParquetTable


def write_bucketed_first_rows(
    sources: Sources,
    folder: str,
    num_buckets: int,
    table_names: Iterable[str] = STAT_COLUMNS_BY_TABLE,
) -> TableFamily:
    """Write each table's first row per player-season to a bucketed table, skipping tables whose source is unchanged.

    Deduplicating to one row per key prevents bucket skew, however often a player is repeated in the source.
    """
    fingerprints = sources.fingerprints()

    def write_if_stale(name: str) -> DataFrame:
        table = BucketedTable(
            sources.spark, folder, name, PLAYER_SEASON_KEY, num_buckets
        )
        label = label_of(fingerprints.get(name))
        if not is_current(table, label):
            table.write(
                dedup_keep_first(sources[name], PLAYER_SEASON_KEY, ["row_order"]), label
            )
        return table.read()

    return run_per_table(sources.spark, table_names, write_if_stale)


def bucketed_mart(
    sources: Sources, folder: str, num_buckets: int | None = None
) -> DataFrame:
    """Build the mart from statistics bucketed in `folder`. `num_buckets` defaults to the shuffle partition count."""
    num_buckets = num_buckets or int(
        sources.spark.conf.get("spark.sql.shuffle.partitions")
    )
    market_values = first_valuations(sources).repartition(
        num_buckets, *PLAYER_SEASON_KEY
    )
    return build_mart(
        write_bucketed_first_rows(sources, folder, num_buckets), market_values
    )


def build_bucketed_player_season_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Build and write the mart from bucketed statistics, which later runs with the same output folder reuse."""
    folder = resolve_output_folder(spark, "bucketed_mart", output_dir)
    mart = bucketed_mart(Sources.at(spark, source_dir), folder, num_buckets)
    return ParquetTable(spark, folder, f"bucketed_{MART_TABLE}").store(mart)
