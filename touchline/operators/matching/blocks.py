"""The many-to-many blocking join on signatures that underlies all name matching."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.runtime import measure, get_max_rows_per_task


def signature_join(
    left: DataFrame, right: DataFrame, right_id: str, right_name_count: int
) -> DataFrame:
    """Join two tables on `signature`, salting skewed signatures to spread them across tasks.

    Adaptive execution splits partitions by input size, but a block of a few megabytes can produce
    billions of pairs. The right rows of a skewed block are therefore hashed into tiles, and its left
    rows are replicated to every tile. `right_name_count`, the number of names on the right, is an upper
    bound on block size. Neither side is broadcast, since Spark underestimates the size of exploded tables.
    """
    rows_per_tile = isqrt(get_max_rows_per_task(left.sparkSession))
    tile_counts_df = right.groupBy("signature").agg(
        expr(f"int(ceil(count(1) / {rows_per_tile})) AS _tiles")
    )
    if (
        right_name_count <= rows_per_tile
        or not (skewed_blocks := measure(tile_counts_df.filter("_tiles > 1"))).rows
    ):
        return left.join(right.hint("merge"), "signature")

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(skewed_blocks.for_join(), "signature", "left").fillna(
            {"_tiles": 1}
        )
        return joined_df.withColumn("_tile", expr(salt_sql)).drop("_tiles")

    replicated_left = add_salt(left, "explode(sequence(0, _tiles - 1))")
    salted_right = add_salt(right, f"int(pmod(xxhash64({right_id}), _tiles))")
    return replicated_left.join(
        salted_right.hint("merge"), ["signature", "_tile"]
    ).drop("_tile")
