"""Directory listing and small metadata file I/O on any file system that Spark can read."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(self._settings)

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(subdir))
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path on this file system, as required by a catalog."""
        return self._files.makeQualified(self._hadoop_path(path)).toString()

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small file atomically, so a crash leaves it either complete or absent."""
        staging_path = self._locate(f"{name}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(staging_path, self._locate(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._locate(name), True)

    def replace_file(self, name: str, write_parts: Callable[[str], None]) -> None:
        """Atomically create or replace the file `name`.

        `write_parts` receives the path of a new hidden staging directory and writes part files there, ordered by name.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_parts(f"{self.path}/{staging_dir}")
        source = self._joined_parts(staging_dir)
        target = self._locate(name)
        # A local rename overwrites atomically if no checksum file has to move too. HDFS needs an explicit OVERWRITE.
        fs = (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
        if not fs.rename(source, target):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = SparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context.getFileContext(fs.getUri(), self._settings).rename(
                source, target, options
            )
        self._files.delete(self._locate(staging_dir), True)

    def _joined_parts(self, staging_dir: str):
        """Concatenate the staged part files using a small buffer and return the resulting file's path."""
        part_paths = [
            self._locate(f"{staging_dir}/{entry}")
            for entry in self.names(staging_dir)
            if entry.startswith("part-")
        ]
        if len(part_paths) == 1:
            return part_paths[0]
        merged_path = self._locate(f"{staging_dir}/whole")
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(self._files.create(merged_path, False)) as target:
            for part_path in part_paths:
                with closing(self._files.open(part_path)) as source:
                    io_utils.copyBytes(source, target, COPY_BUFFER_BYTES)
        return merged_path

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def find_missing_parquet_columns(df: DataFrame) -> list[str]:
    """Return the columns in a Parquet scan's schema that its first file lacks. Spark would read them as null."""
    path, hadoop_conf = _get_first_file(df)
    if path is None:
        return []
    reader = getattr(
        df.sparkSession._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    file_schema = reader.readFooter(hadoop_conf, path).getFileMetaData().getSchema()
    return [name for name in df.columns if not file_schema.containsField(name)]


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the assignment of file splits to partitions, which Spark would otherwise recompute for every action."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def read_first_bytes(df: DataFrame, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of the first input file, decompressing it if needed."""
    path, hadoop_conf = _get_first_file(df)
    if path is None:
        return b""
    codec_factory = getattr(
        df.sparkSession._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    stream = path.getFileSystem(hadoop_conf).open(path)
    codec = codec_factory.getCodec(path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def _get_first_file(df: DataFrame) -> tuple:
    """Return the first input file's Hadoop path (or None) and the Hadoop configuration needed to open it."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    uri = (
        getattr(spark._jvm, "java.net.URI")(input_files[0])
        if len(input_files)
        else None
    )
    path = uri and getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path, spark._jsparkSession.sessionState().newHadoopConf()
