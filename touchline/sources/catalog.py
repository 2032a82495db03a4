"""Catalog of the raw tables from both data sources, stored in a single folder."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor
from pyspark.sql.types import StructType

from touchline.operators.family import stack_tables
from touchline.runtime import Result, run_per_table
from touchline.sources.folders import Folder, find_missing_parquet_columns
from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES

log = logging.getLogger(__name__)


def find_tables(
    spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
) -> dict[str, str]:
    """Map each table name in `folder` to its path. A table is a file or folder, with or without `suffix`."""
    directory = Folder(spark, folder)
    entries = [
        entry
        for entry in directory.names()
        if entry.startswith(prefix) and not entry.startswith("_")
    ]
    table_paths = {
        entry.removesuffix(suffix): f"{directory.path}/{entry}" for entry in entries
    }
    return {name: path for name, path in table_paths.items() if "." not in name}


def open_expected_tables(
    spark: SparkSession,
    expected: Iterable[str],
    available: Iterable[str],
    read_table: Callable[[str], Result],
) -> dict[str, Result]:
    """Read the `expected` tables that are `available`. Missing tables are skipped with a warning; other errors propagate."""
    expected, available = list(expected), set(available)
    for name in expected:
        if name not in available:
            log.warning("%s is absent and is skipped", name)
    return run_per_table(
        spark, [name for name in expected if name in available], read_table
    )


def fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, int]:
    """Hash each table's file paths, sizes and modification times without reading the file contents."""
    files = run_per_table(
        spark, paths, lambda name: spark.read.format("binaryFile").load(paths[name])
    )
    file_hashes = stack_tables(
        files, ["xxhash64(path, length, modificationTime) AS mark"]
    )
    return dict.fromkeys(paths, 0) | dict(
        file_hashes.groupBy("table_name").agg(bit_xor("mark")).take(len(paths))
    )


def require_columns(table: str, missing_cols: Sequence[str]) -> None:
    """Raise a ValueError listing the table's missing columns, if there are any."""
    if missing_cols:
        raise ValueError(
            f"The table {table} lacks the needed columns: {', '.join(missing_cols)}"
        )


class Sources:
    """Catalog of the twelve raw Parquet tables, each at its own path.

    `conditions` maps table names to SQL predicates applied on read, e.g. to include only rows up to a given batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        schemas: Mapping[str, StructType] = SCHEMAS,
        conditions: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._paths = paths
        self._schemas = schemas
        self._conditions = conditions or {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create a catalog of the tables stored in `folder` as NAME.parquet."""
        return cls(spark, find_tables(spark, folder, suffix=".parquet"))

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table and validate that it has all declared columns. The explicit schema avoids a schema inference job."""
        if name not in self:
            raise FileNotFoundError(f"The source table {name} is absent")
        if name not in self._opened:
            df = self.spark.read.schema(self._schemas[name]).parquet(self._paths[name])
            require_columns(name, find_missing_parquet_columns(df))
            self._opened[name] = self._held(name, df)
        return self._opened[name]

    def fingerprints(self) -> dict[str, int]:
        """Return a fingerprint for each available table that changes whenever its files or filter condition change."""
        file_fingerprints = fingerprints(
            self.spark,
            {name: path for name, path in self._paths.items() if name in self._schemas},
        )
        return {
            name: fingerprint ^ crc32(self._conditions.get(name, "").encode())
            for name, fingerprint in file_fingerprints.items()
        }

    def statistics(self, full_width: bool = False) -> dict[str, DataFrame]:
        """Read the available statistics tables. If `full_width` is set, include columns outside the declared schema."""

        def read_table(name: str) -> DataFrame:
            return (
                self._held(name, self.spark.read.parquet(self._paths[name]))
                if full_width
                else self[name]
            )

        tables = open_expected_tables(
            self.spark, STATISTICS_TABLES, self._paths, read_table
        )
        if not tables:
            raise FileNotFoundError("None of the statistics tables is present")
        return tables

    def _held(self, name: str, df: DataFrame) -> DataFrame:
        return df.filter(self._conditions[name]) if name in self._conditions else df
