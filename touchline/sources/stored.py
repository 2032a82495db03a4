"""Versioned tables with atomic overwrites, backed by plain CSV or Parquet directories.

Each write goes to a new directory (NAME/v000001, NAME/v000002, ...) and becomes visible only once its
commit file exists. A crash at any point leaves the previous version intact, a plan can read the
version it is about to replace, and nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from touchline.operators.family import union_all
from touchline.operators.ranking import dedup_keep_last
from touchline.runtime import run_per_table
from touchline.sources.csv_files import csv_reader, write_csv_folder, text_sink
from touchline.sources.folders import Folder

COMMIT_FILE = "_commit.json"


class TableVersion(NamedTuple):
    """Metadata for a committed write. `label` is a writer-defined tag, such as the delivery it merged."""

    number: int
    path: str
    rows: int
    label: str
    schema: StructType


class StoredTable(ABC):
    """A versioned table under `base_dir` where every write is a full overwrite."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, f"{base_dir.rstrip('/')}/{name}")

    def history(self) -> Iterator[TableVersion]:
        """Yield the versions committed since the last tombstone, newest first."""
        for version_number in sorted(self._started(), reverse=True):
            commit_file = f"{_version_name(version_number)}/{COMMIT_FILE}"
            if self._folder.has(commit_file):
                metadata = json.loads(self._folder.read_note(commit_file))
                if metadata.get("withdrawn"):
                    return
                schema = StructType.fromJson(metadata["schema"])
                yield TableVersion(
                    version_number,
                    self._path(version_number),
                    metadata["rows"],
                    metadata["label"],
                    schema,
                )

    def exists(self) -> bool:
        """Return whether the table has a visible committed version."""
        return any(self.history())

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"{self._folder.path} holds no finished table")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._load(self.current())

    def write(self, df: DataFrame, label: str = "") -> TableVersion:
        """Write `df` as the next version, counting its rows in the same pass."""
        version_number = max(self._started(), default=0) + 1
        observation = Observation()
        self._save(
            df.observe(observation, expr("count(1) AS rows")),
            self._path(version_number),
        )
        version = TableVersion(
            version_number,
            self._path(version_number),
            observation.get["rows"],
            label,
            df.schema,
        )
        metadata = {
            "rows": version.rows,
            "label": label,
            "schema": df.schema.jsonValue(),
        }
        self._folder.write_note(
            f"{_version_name(version_number)}/{COMMIT_FILE}", json.dumps(metadata)
        )
        return version

    def store(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write `df` and read it back so that downstream steps do not recompute it."""
        self.write(df, label)
        return self.read()

    def withdraw(self) -> None:
        """Soft-delete the table with a tombstone, hiding it until the next write."""
        if self.exists():
            commit_file = f"{_version_name(max(self._started()) + 1)}/{COMMIT_FILE}"
            self._folder.write_note(commit_file, json.dumps({"withdrawn": True}))

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write the data files for a new version."""

    @abstractmethod
    def _load(self, version: TableVersion) -> DataFrame:
        """Read the data files for `version`."""

    def _started(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._folder.names()
            if name[0] == "v" and name[1:].isdecimal()
        ]

    def _path(self, version_number: int) -> str:
        return f"{self._folder.path}/{_version_name(version_number)}"


class ParquetTable(StoredTable):
    """A versioned table stored as Parquet."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _load(self, version: TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.path)


class ZstdParquetTable(ParquetTable):
    """A Parquet table with delta encodings and Zstandard compression, trading write speed for smaller files."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.option("parquet.writer.version", "v2").parquet(
            path, compression="zstd"
        )


class CsvTable(StoredTable):
    """A versioned table stored as CSV with headers. Reads preserve types and distinguish empty strings from nulls."""

    def header(self) -> list[str]:
        """Return the column names from the CSV header."""
        return csv_reader(self.spark).csv(self.current().path).columns

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv_folder(df, path)

    def _load(self, version: TableVersion) -> DataFrame:
        return csv_reader(self.spark).schema(version.schema).csv(version.path)


class GzipCsvTable(CsvTable):
    """A gzip-compressed CSV table, for tables that grow with the source data."""

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv_folder(df, path, "gzip")


class TextTable(StoredTable):
    """A versioned table with a single string column, stored as sorted UTF-8 lines."""

    def write(self, df: DataFrame, label: str = "") -> TableVersion:
        return super().write(df.orderBy(*df.columns), label)

    def _save(self, df: DataFrame, path: str) -> None:
        text_sink(df, path)

    def _load(self, version: TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).text(version.path)


class SeasonPartitionedTable(ParquetTable):
    """A Parquet table partitioned by season, with atomic dynamic partition overwrite.

    A write labelled WHOLE is a full overwrite, which also drops seasons absent from the new data.
    """

    WHOLE = "whole"

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `seasons`."""
        seasons_by_path: dict[str, list[int]] = {}
        for season, path in self.season_paths().items():
            if seasons is None or season in seasons:
                seasons_by_path.setdefault(path, []).append(season)
        schema = self.current().schema
        reader = self.spark.read.schema(schema)
        version_dfs = [
            reader.parquet(path).filter(col("season").isin(path_seasons))
            for path, path_seasons in seasons_by_path.items()
        ]
        return union_all(version_dfs or [super().read().limit(0)]).select(schema.names)

    def season_paths(self) -> dict[int, str]:
        """Map each season to the version directory that contains its current partition."""
        paths: dict[int, str] = {}
        for version in self.history():
            for entry in self._folder.names(_version_name(version.number)):
                if entry.startswith("season="):
                    paths.setdefault(int(entry.removeprefix("season=")), version.path)
            if version.label == self.WHOLE:
                break
        return paths

    def write(self, df: DataFrame, label: str = "") -> TableVersion:
        # Rebalance so that small seasons get one file and large ones get many, regardless of input partitioning.
        return super().write(df.hint("rebalance", "season"), label)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy("season").parquet(path)


class MergeOnReadTable(ParquetTable):
    """A Parquet table for frequent upserts, each of which writes only the changed rows.

    Each upsert is stored as a delta version, and reads keep the latest row per key. Periodic
    compaction rewrites the full table to limit the number of versions a reader must merge.
    """

    CHANGES = "changes"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        keys: Sequence[str],
        max_versions: int = 16,
    ):
        super().__init__(spark, base_dir, name)
        self.keys = keys
        self.max_versions = max_versions

    def upsert(self, changes_df: DataFrame) -> None:
        """Idempotently upsert `changes_df`, which must contain one row per changed key."""
        self.write(changes_df, self.CHANGES)
        if len(self._live()) > self.max_versions:
            self.write(self.read())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key, applying `key_filter` before deduplicating across versions."""
        version_dfs = [
            self._load(version).withColumn("_version", lit(version.number))
            for version in self._live()
        ]
        return dedup_keep_last(
            key_filter(union_all(version_dfs)), self.keys, ["_version"]
        ).drop("_version")

    def _live(self) -> list[TableVersion]:
        """Return the latest full snapshot and the delta versions committed after it."""
        active_versions = []
        for version in self.history():
            active_versions.append(version)
            if version.label != self.CHANGES:
                break
        return active_versions or [self.current()]


def rewrite_table(
    table: StoredTable, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to a stored table, overwrite the table and return its new contents."""
    return table.store(transform(table.read()))


def write_tables(
    spark: SparkSession,
    base_dir: str,
    tables: Mapping[str, DataFrame],
    table_cls: type[StoredTable] = ParquetTable,
) -> dict[str, TableVersion]:
    """Write multiple tables under `base_dir` concurrently."""
    return run_per_table(
        spark, tables, lambda name: table_cls(spark, base_dir, name).write(tables[name])
    )


def drop_stale_tables(
    spark: SparkSession, base_dir: str, prefix: str, active_tables: Collection[str]
) -> None:
    """Soft-delete tables left in `base_dir` by earlier runs that match `prefix` and are not in `active_tables`."""
    for name in Folder(spark, base_dir).names():
        if name.startswith(prefix) and name not in active_tables:
            ParquetTable(spark, base_dir, name).withdraw()


def _version_name(version_number: int) -> str:
    return f"v{version_number:06d}"
