"""Exact top-k search by inner product, with a KD-tree per shard."""

import math
import sys
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    transform,
    when,
    xxhash64,
)

from touchline.llm.batches import Batches, to_matrix, split_batches_by_key
from touchline.llm.frames import is_finite_vector
from touchline.llm.kd_tree import HIGHEST_ID, LOWEST_SCORE, SATURATED, KDTree
from touchline.runtime import materialize_iteration_state


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    shard_values: int = 1 << 19,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the `k` highest-scoring other rows for each (`vec_id`, `embedding`) row where `is_query` is true.

    Each component x is quantized to floor(scale * x) and the score is the integer inner product, so it is identical
    across machines. Rows are hash-partitioned into shards of about `shard_values` components. A query first searches
    its own shard. Its kth score there is the threshold for all other shards, whose trees prune bounding boxes that
    cannot beat it and return only results that do. In each phase a shard is shuffled and indexed once, and any number
    of queries then stream through its tree. Nothing is broadcast.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, with ties broken by the smaller id. A row is excluded
    if its id or vector is null, or if a component is null or non-finite. Finite vectors of any magnitude are
    accepted, and an error is raised only if a returned score overflows 64 bits. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. An empty input returns no rows, and other columns
    are ignored.
    """
    vectors = materialize_iteration_state(_quantize(embeddings, is_query, scale))
    n_rows, width = vectors.selectExpr("count(1)", "max(size(vector))").first()
    width = max(width or 0, 1)
    n_shards = max(1, math.ceil(n_rows * width / shard_values))
    points = vectors.select(
        "vec_id",
        "vector",
        "is_query",
        pmod(xxhash64("vec_id"), lit(n_shards)).alias("shard"),
    )

    def search_shards(batches: Batches) -> Batches:
        tree = None
        for (_, is_probe), keyed_batches in groupby(
            split_batches_by_key(batches, "shard", "is_visit"), itemgetter(0)
        ):
            if not is_probe:
                shard = pa.concat_batches([batch for _, batch in keyed_batches])
                tree = KDTree(
                    shard["vec_id"].to_numpy(),
                    to_matrix(shard["vector"], width),
                    leaf_size,
                )
                continue
            for _, query_batch in keyed_batches:
                bounds = query_batch["floor_score"].fill_null(
                    LOWEST_SCORE
                ), query_batch["floor_id"].fill_null(HIGHEST_ID)
                query_args = query_batch["vec_id"].to_numpy(), to_matrix(
                    query_batch["vector"], width
                )
                results = tree.search(
                    *query_args, k, *[bound.to_numpy() for bound in bounds]
                )
                yield pa.record_batch(
                    list(results), names=["query_id", "vec_id", "score"]
                )

    def search(probe_rows: DataFrame) -> DataFrame:
        index_rows = points.withColumn("is_visit", lit(False))
        rows = index_rows.unionByName(
            probe_rows.withColumn("is_visit", lit(True)), allowMissingColumns=True
        )
        sorted_rows = rows.repartition(n_shards, "shard").sortWithinPartitions(
            "shard", "is_visit"
        )
        return sorted_rows.mapInArrow(
            search_shards, "query_id long, vec_id long, score long"
        )

    queries = points.filter("is_query")
    null_long = lit(None).cast("long")
    local_results = materialize_iteration_state(
        search(queries.withColumns({"floor_score": null_long, "floor_id": null_long}))
    )
    kth_results = _rank_results(local_results).filter(col("rank") == k)
    thresholds = kth_results.selectExpr(
        "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
    )
    other_shards = explode(
        array_remove(points.agg(collect_set("shard")).scalar(), col("shard"))
    )
    cross_shard_results = search(
        queries.join(thresholds, "vec_id", "left").withColumn("shard", other_shards)
    )
    overflow = raise_error(
        format_string(
            "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
    )
    top_k = _rank_results(local_results.unionByName(cross_shard_results)).filter(
        col("rank") <= k
    )
    return top_k.withColumn(
        "score", when(col("score").isin(*SATURATED), overflow).otherwise(col("score"))
    )


def _quantize(embeddings: DataFrame, is_query: Column, scale: int) -> DataFrame:
    """Quantize valid embeddings to integer-valued doubles and deduplicate by `vec_id`.

    Doubles represent every floored value exactly. At magnitudes of 2 ** 52 and above they are already integers.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        max_float = lit(sys.float_info.max)
        return when(F.abs(scaled) < 2**52, floor(scaled)).otherwise(
            greatest(least(scaled, max_float), -max_float)
        )

    grouped = embeddings.filter(isnotnull("vec_id") & is_finite_vector()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vector = F.min(transform("embedding", quantize_component)).alias("vector")
    return grouped.agg(vector, F.max(is_query.eqNullSafe(True)).alias("is_query"))


def _rank_results(results: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
