"""Box plot statistics of market value, shared by the studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.arithmetic import to_millions
from touchline.operators.quantiles import box_summary

BOX_VALUE_COLUMNS = ("q1", "median", "q3", "whisker_low", "whisker_high")
BOX_PLOT_COLUMNS = (*BOX_VALUE_COLUMNS, "outliers")


def compute_value_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics on exact euro values, then convert the amounts to millions."""
    return box_summary(df, value_col, by).withColumns(
        {name: to_millions(name) for name in BOX_VALUE_COLUMNS}
    )
