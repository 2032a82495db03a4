"""Study results and their persistence."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.runtime import resolve_output_folder
from touchline.sources.stored import ParquetTable, write_tables


class StudyResult(NamedTuple):
    """A study's output `tables` and fitted `models`. The table named after the study is its primary result."""

    study: str
    tables: Mapping[str, DataFrame]
    models: DataFrame

    def store(self, spark: SparkSession, output_dir: str | None = None) -> DataFrame:
        """Write all tables, overwriting any previous run, and read back the primary result."""
        folder = resolve_output_folder(spark, self.study, output_dir)
        write_tables(spark, folder, self.tables)
        return ParquetTable(spark, folder, self.study).read()


def format_model_summaries(
    fits: DataFrame, role: str = "role", model: Column | None = None
) -> DataFrame:
    """Convert `fits` to the model summary schema used by the study suite."""
    model_name = lit("main") if model is None else model
    return fits.select(
        col(role).alias("role_label"), model_name.alias("model"), "n", "r_squared"
    )
