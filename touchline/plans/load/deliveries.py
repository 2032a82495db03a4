"""Incrementally upsert deliveries of new and corrected rows into a statistics table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from touchline.football import SPELL_KEY
from touchline.operators.columns import nan_as_null
from touchline.operators.ranking import dedup_keep_last
from touchline.sources.stored import SeasonPartitionedTable

log = logging.getLogger(__name__)


def merge_delivery(
    table: SeasonPartitionedTable, delivery_name: str, delivery: DataFrame
) -> None:
    """Upsert a delivery in a single commit that rewrites only the affected season partitions.

    For each player, season, squad and league, the entire row with the highest `row_order` is kept, so
    merging deliveries is idempotent and order-independent.
    """
    rows = nan_as_null(delivery)
    if table.exists():
        seasons = rows.agg(collect_set("season")).first()[0]
        rows = rows.unionByName(table.read(seasons))
    version = table.write(
        dedup_keep_last(rows, SPELL_KEY, ["row_order"]), label=delivery_name
    )
    log.info(
        "%s: merged %s; its seasons now hold %d rows",
        table.name,
        delivery_name,
        version.rows,
    )


def merge_deliveries(
    table: SeasonPartitionedTable, deliveries: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge the named deliveries in order and return the table. Already merged deliveries are skipped on restart."""
    merged_names = {version.label for version in table.history()}
    for name, delivery in deliveries.items():
        if name in merged_names:
            log.info("%s: %s is already merged", table.name, name)
        else:
            merge_delivery(table, name, delivery)
    return table.read()
