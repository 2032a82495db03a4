"""Runtime utilities for all jobs: shared storage, size-checked broadcasts and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from touchline.functions.text import quoted
from touchline.sources.folders import Folder

Result = TypeVar("Result")

BROADCAST_BYTES_KEY = "spark.touchline.broadcastBytes"
TASK_ROWS_KEY = "spark.touchline.taskRows"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 12
TASKS_PER_CORE = 4
# Per-row overhead in a broadcast hash table: a copy of the key, headers and empty slots.
HASHED_ROW_BYTES = 100

_TEMPORARY_FOLDERS: dict[int, str] = {}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the soft limit on rows per task. Operators split groups that exceed it."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the folder for all of this application's intermediate results. It should be deleted after the application ends."""
    get_shared_folder(spark)
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so it can be reused without recomputation, even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_iteration_state(df: DataFrame) -> DataFrame:
    """Materialize iteration state by writing it to the shared folder as Parquet and reading it back.

    A checkpoint inherits its plan's size estimate. Joins multiply that estimate in every iteration,
    until computing it stalls the planner. Reading from files resets it to the actual size.
    """
    folder = _TEMPORARY_FOLDERS.get(threading.get_ident()) or get_scratch_folder(
        df.sparkSession
    )
    path = f"{folder}/table-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Store this thread's iteration state in a temporary folder that is deleted on exit."""
    with Folder(spark, get_scratch_folder(spark)).temporary() as folder:
        _TEMPORARY_FOLDERS[threading.get_ident()] = folder
        try:
            yield
        finally:
            _TEMPORARY_FOLDERS.pop(threading.get_ident(), None)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session already configures it."""
    existing_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    if existing_setting is None:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if existing_setting is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)


class MaterializedTable(NamedTuple):
    """A materialized table with its row count and its size in bytes."""

    table: DataFrame
    rows: int
    size: int

    def fits_broadcast(self) -> bool:
        """Return whether the table is within the broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.table.sparkSession)

    def fits_broadcasts(self, num_copies: int) -> bool:
        """Return whether `num_copies` hash tables together fit the broadcast threshold. Each action that joins the table builds its own."""
        return num_copies * (
            self.size + HASHED_ROW_BYTES * self.rows
        ) <= get_broadcast_threshold(self.table.sparkSession)

    def join_strategy(self) -> str:
        """Return the join hint for this table or an aggregate of it: broadcast if small enough, otherwise sort-merge."""
        return "broadcast" if self.fits_broadcast() else "merge"

    def for_join(self) -> DataFrame:
        """Return the table with its join hint applied."""
        return self.table.hint(self.join_strategy())

    def fits_one_task(self) -> bool:
        """Return whether the total row count is within the per-task limit."""
        return self.rows <= get_max_rows_per_task(self.table.sparkSession)

    def spread(self, fan_out: int) -> DataFrame:
        """Repartition the table, if needed, for a step that multiplies the work per row by `fan_out`.

        Spark sizes partitions by input bytes, so it would otherwise run such a step with too few tasks.
        """
        num_tasks = math.ceil(
            self.rows * fan_out / get_max_rows_per_task(self.table.sparkSession)
        )
        num_cores = self.table.sparkSession.sparkContext.defaultParallelism
        return (
            self.table.repartition(min(num_tasks, TASKS_PER_CORE * num_cores))
            if num_tasks > 1
            else self.table
        )


def measure(df: DataFrame) -> MaterializedTable:
    """Materialize `df`, counting its rows and bytes in the same pass."""
    row_size_sql = " + ".join(_cell_size_sql(field) for field in df.schema)
    observation = Observation()
    table = materialize(
        df.observe(
            observation, expr("count(1) AS rows"), expr(f"sum({row_size_sql}) AS size")
        )
    )
    totals = observation.get
    return MaterializedTable(table, totals["rows"], totals["size"] or 0)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize `df` for the right side of joins, with a broadcast hint only if its measured size is within the threshold."""
    return measure(df).for_join()


def _cell_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType, DateType)):
        return "8"
    return f"8 + coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_per_table(
    spark: SparkSession, table_names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `action` on every table name concurrently and return the results keyed by name, in input order."""
    table_names = list(table_names)
    return dict(
        zip(
            table_names,
            run_concurrently(spark, *[partial(action, name) for name in table_names]),
        )
    )
