"""Single-regressor OLS with two high-dimensional fixed effects, such as player and club.

The finer factor, the unit, is absorbed exactly by demeaning. That leaves a linear system in the
effects of the coarser factor, the host. Its matrix is the Laplacian of the graph in which hosts are
connected by units that move between them (Abowd, Creecy and Kramarz, 2002). The graph has at most
one edge per pair of hosts, regardless of row count. The system is solved exactly by elimination:
low-degree hosts first, in an order that preserves sparsity, then the remaining dense core in blocks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    pandas_udf,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from touchline.operators.columns import drop_null_rows
from touchline.operators.family import union_all
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.least_squares import R_SQUARED_SQL
from touchline.operators.regression.minimum_degree import (
    Graph,
    eliminate_low_degree_nodes,
)
from touchline.runtime import materialize

# A regressor counts as absorbed when the fixed effects leave less than this fraction of its variance.
ABSORPTION_TOLERANCE = 1e-10

# Eigenvalues up to this tolerance are treated as zero. Assumes the Laplacian is scaled to a unit diagonal.
NULL_SPACE_TOLERANCE = 1e-11

PRODUCTS = {"xx": ("x", "x"), "xy": ("x", "y"), "yy": ("y", "y")}


def two_way_fixed_effects(
    df: DataFrame,
    y: str,
    x: str,
    unit: str,
    host: str,
    by: Sequence[str],
    tile_size: int = 512,
) -> DataFrame:
    """Regress `y` on `x` per group, with `unit` and `host` fixed effects.

    Returns `n`, `unit_count`, `host_count`, `slope`, `r_squared` and `iterations`. The slope is null
    when the fixed effects fully explain `x`. Each unit should have few hosts; a player, for example,
    has at most one club per season. Each iteration eliminates a fraction of the low-degree hosts or
    about `tile_size` core hosts. A task holds at most four tiles of about `tile_size` by `tile_size`.
    """
    observations = drop_null_rows(df, [y, x, unit, host]).select(
        *by,
        col(unit).alias("unit"),
        col(host).alias("host"),
        col(x).alias("x"),
        col(y).alias("y"),
    )
    unit_stats = observations.groupBy(*by, "unit").agg(
        expr("count(1) AS unit_rows"), *[expr(f"avg({v}) AS u{v}") for v in "xy"]
    )
    unit_host_stats = materialize(
        join_group_summary(observations, unit_stats, [*by, "unit"])
        .groupBy(*by, "unit", "host", "unit_rows")
        .agg(
            expr("count(1) AS spell_rows"),
            *[expr(f"sum({v} - u{v}) AS {v}") for v in "xy"],
            *[
                expr(f"sum(({a} - u{a}) * ({b} - u{b})) AS {name}")
                for name, (a, b) in PRODUCTS.items()
            ],
        )
    )
    # Units with a single host do not help identify the host effects.
    movers = unit_host_stats.where("spell_rows < unit_rows")
    hosts = materialize(
        movers.groupBy(*by, "host").agg(
            expr("sum(spell_rows * (1 - spell_rows / unit_rows)) AS degree"),
            *[F.sum(v).alias(v) for v in "xy"],
        )
    )
    edges = (
        join_group_summary(
            movers,
            movers.selectExpr(*by, "unit", "host AS other", "spell_rows AS other_rows"),
            [*by, "unit"],
        )
        .where("host <> other")
        .groupBy(*by, "host", "other")
        .agg(expr("sum(spell_rows * other_rows / unit_rows) AS weight"))
    )
    core, eliminated_batches = eliminate_low_degree_nodes(
        Graph(hosts, edges, by), tile_size
    )
    core_contributions, num_blocks = _eliminate_hosts(core, tile_size)
    explained_exprs = [
        f"{a} * {b} / degree AS host_{name}" for name, (a, b) in PRODUCTS.items()
    ]
    contributions = union_all(
        [
            core_contributions,
            *[batch.selectExpr(*by, *explained_exprs) for batch in eliminated_batches],
        ]
    )
    absorbed = contributions.groupBy(*by).agg(
        *[F.sum(f"host_{name}").alias(f"host_{name}") for name in PRODUCTS]
    )
    iterations = len(eliminated_batches) + num_blocks

    totals = observations.groupBy(*by).agg(
        expr("count(1) AS n"),
        expr("IF(min(x) < max(x), var_pop(x) * count(1), NULL) AS sxx"),
        expr("IF(min(y) < max(y), var_pop(y) * count(1), 0) AS sst"),
    )
    within_stats = unit_host_stats.groupBy(*by).agg(
        count_distinct("unit").alias("unit_count"),
        count_distinct("host").alias("host_count"),
        *[F.sum(name).alias(name) for name in PRODUCTS],
    )
    return (
        join_group_summary(
            join_group_summary(totals, within_stats, by), absorbed, by, "left"
        )
        .withColumns(
            {name: expr(f"{name} - coalesce(host_{name}, 0)") for name in PRODUCTS}
        )
        .selectExpr(
            "*", f"IF(xx > {ABSORPTION_TOLERANCE} * sxx, xy / xx, NULL) AS slope"
        )
        .selectExpr("*", "greatest(yy - coalesce(slope * xy, 0), 0) AS sse")
        .select(
            *by,
            "n",
            "unit_count",
            "host_count",
            "slope",
            expr(R_SQUARED_SQL),
            lit(iterations).alias("iterations"),
        )
    )


def _eliminate_hosts(core: Graph, tile_size: int) -> tuple[DataFrame, int]:
    """Compute the part of the within-unit cross products explained by the core hosts, by block elimination.

    The Laplacian is bordered with the sums of x and y as its last block. After all host blocks are
    eliminated, the corner tile (the Schur complement) holds the negated explained products.
    Returns a DataFrame of `host_xx`, `host_xy` and `host_yy`, and the number of blocks.
    """
    by = core.by
    num_blocks = max(1, math.ceil(core.size() / tile_size))
    tiles = _tiles(core.hosts, core.links, by, num_blocks)

    def update_tile(key: tuple, tiles_pdf: pd.DataFrame) -> pd.DataFrame:
        """Apply the pivot block's Schur complement update to one tile."""
        *_, row, column, pivot = key
        matrices = {
            (record.row, record.col): np.frombuffer(record.cells).reshape(
                record.height, -1
            )
            for record in tiles_pdf.itertuples()
        }
        tile = matrices.get((row, column))
        if (pivot, row) in matrices and (pivot, column) in matrices:
            eigvals, eigvecs = np.linalg.eigh(matrices[pivot, pivot])
            inv_sqrt = (
                eigvecs[:, eigvals > NULL_SPACE_TOLERANCE]
                / np.sqrt(eigvals[eigvals > NULL_SPACE_TOLERANCE])
            ).T
            tile = (0 if tile is None else tile) - (
                inv_sqrt @ matrices[pivot, row]
            ).T @ (inv_sqrt @ matrices[pivot, column])
        return pd.DataFrame(
            [] if tile is None else [(*key[:-1], len(tile), tile.tobytes())]
        )

    for pivot in range(num_blocks):
        # Replicate tile (pivot, j) to the remaining tiles in row and column j, and the pivot tile to all remaining tiles.
        remaining_sql = f"sequence({pivot + 1}, {num_blocks})"
        replicated = tiles.selectExpr(
            "*", f"explode(IF(row = {pivot}, {remaining_sql}, array(row))) AS one"
        )
        replicated = replicated.selectExpr(
            "*",
            f"explode(IF(col = {pivot}, sequence(one, {num_blocks}), array(col))) AS other",
        )
        replicated = replicated.selectExpr(
            "*",
            "least(one, other) AS to_row",
            "greatest(one, other) AS to_col",
            f"{pivot} AS step",
        )
        tiles = materialize(
            replicated.groupBy(*by, "to_row", "to_col", "step").applyInPandas(
                update_tile, tiles.schema
            )
        )

    @pandas_udf("host_xx double, host_xy double, host_yy double")
    def extract_explained_products(corners: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([-np.frombuffer(cells)[[0, 1, 3]] for cells in corners])

    return (
        tiles.select(*by, extract_explained_products("cells").alias("parts")).select(
            *by, "parts.*"
        ),
        num_blocks,
    )


def _tiles(
    hosts: DataFrame, edges: DataFrame, by: Sequence[str], num_blocks: int
) -> DataFrame:
    """Build the upper triangle of the bordered Laplacian, scaled to a unit diagonal, as dense `cells` per `row` and `col`."""
    block_window = Window.partitionBy(*by, "block")
    hosts = hosts.withColumn(
        "block", pmod(xxhash64("host"), lit(num_blocks)).cast("int")
    )
    offset = row_number().over(block_window.orderBy("host")) - 1
    block_size = count("*").over(block_window).cast("int")
    hosts = hosts.withColumn(
        "seat",
        struct("block", offset.alias("place"), block_size.alias("size"), "degree"),
    )

    neighbors = hosts.selectExpr(*by, "host AS other", "seat AS other_seat")
    indexed_edges = join_group_summary(
        join_group_summary(edges, hosts, [*by, "host"]), neighbors, [*by, "other"]
    )
    border = [
        f"struct({num_blocks} AS block, {offset} AS place, 2 AS size, 1D AS degree)"
        for offset in (0, 1)
    ]
    entries = indexed_edges.where("seat.block <= other_seat.block").selectExpr(
        *by, "seat", "other_seat", "-weight AS entry"
    )
    host_entries_sql = (
        f"inline(arrays_zip(array(seat, {', '.join(border)}), array(degree, x, y)))"
    )
    entries = entries.union(hosts.selectExpr(*by, "seat", host_entries_sql))
    entries = entries.selectExpr(
        *by,
        "seat.block AS row",
        "other_seat.block AS col",
        "seat.size AS height",
        "other_seat.size AS width",
        "seat.place * other_seat.size + other_seat.place AS cell",
        "entry / sqrt(seat.degree * other_seat.degree) AS entry",
    )

    def assemble_tile(key: tuple, entries_pdf: pd.DataFrame) -> pd.DataFrame:
        *tile_key, height, width = key
        return pd.DataFrame(
            [
                (
                    *tile_key,
                    height,
                    np.bincount(
                        entries_pdf["cell"], entries_pdf["entry"], height * width
                    ).tobytes(),
                )
            ]
        )

    schema = entries.selectExpr(
        *by, "row", "col", "height", "binary(NULL) AS cells"
    ).schema
    return entries.groupBy(*by, "row", "col", "height", "width").applyInPandas(
        assemble_tile, schema
    )
