"""Apply manual corrections to incorrect club matches and republish without rerunning the rest of the load."""

from pyspark.sql import DataFrame, SparkSession

from touchline.football import COHORT_SIZE, PLAYER_SEASON_KEY
from touchline.operators.columns import rename_columns
from touchline.operators.joins import KeySet, lookup_join
from touchline.operators.ranking import dedup_keep_first
from touchline.plans.linking.clubs import compute_match_evidence
from touchline.plans.load.cohort import SELECTED_VALUATIONS
from touchline.plans.load.publishing import CONFORMED_NAMES
from touchline.plans.load.stages import Warehouse
from touchline.runtime import measure, resolve_output_folder
from touchline.sources.catalog import Sources


def suggest_corrections(sources: Sources, crosswalk: DataFrame) -> DataFrame:
    """Suggest corrections for clubs where most valued players appear for a squad other than the matched one."""
    evidence = compute_match_evidence(sources, crosswalk)
    return evidence.filter("NOT agrees AND 2 * top_votes > total_votes").selectExpr(
        "club_id", "top_squad AS name"
    )


def club_review_republish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    corrections: DataFrame | None = None,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Correct the stored club crosswalk, republish, and return each valuation with its previous and current club.

    `corrections` has `club_id` and `name` columns and defaults to the output of `suggest_corrections`. Stages already
    in `output_dir` are reused, and missing stages are run first. `reviewed` flags the valuations of corrected clubs.
    """
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "club_review", output_dir)
    old_valuations = Warehouse(sources, folder).run(size)[SELECTED_VALUATIONS]
    warehouse = Warehouse(sources, folder)
    if corrections is None:
        corrections = suggest_corrections(sources, warehouse.crosswalk())
    crosswalk = warehouse.review(corrections)
    new_valuations = warehouse.run(size)[SELECTED_VALUATIONS]

    join_keys = list(PLAYER_SEASON_KEY)
    previous_clubs = measure(
        old_valuations.selectExpr(*join_keys, "club_name AS previous_club_name")
    )
    conformed = rename_columns(warehouse.conform(), CONFORMED_NAMES)
    valuations = conformed.selectExpr(
        *join_keys, "row_order", "current_club_id AS club_id"
    )
    first_valuations = dedup_keep_first(
        KeySet(previous_clubs, join_keys).keep(valuations), join_keys, ["row_order"]
    )
    review_flags = lookup_join(
        first_valuations, crosswalk.select("club_id", "reviewed"), ["club_id"]
    ).fillna({"reviewed": False})
    comparison = new_valuations.join(previous_clubs.for_join(), join_keys).join(
        review_flags, join_keys
    )
    return comparison.select(*new_valuations.columns, "previous_club_name", "reviewed")
