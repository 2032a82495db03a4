"""Lossless I/O for UTF-8 CSV files with headers (RFC 4180) and plain text files."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    expr,
    from_csv,
    inline,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from touchline.functions.text import literal, quoted
from touchline.runtime import materialize_iteration_state, prepare_lookup_table
from touchline.sources.csv_records import (
    ENDS_IN_QUOTES,
    FILE_NAME,
    PIECE,
    QUOTED_TEXT,
    csv_records,
)
from touchline.sources.csv_types import infer_schema
from touchline.sources.folders import Folder

# Null markers that spreadsheets, databases and pandas write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Using a Unicode non-character as the null marker lets Spark distinguish unquoted empty fields from quoted ones.
FIELD_OPTIONS = {"escape": '"', "nullValue": "\uffff"}
FILE_OPTIONS = {
    **FIELD_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
UNSPLITTABLE_EXTENSIONS = (".gz", ".snappy", ".lz4", ".deflate")
STRICT_FIELD_PATTERN = rf'(?:{QUOTED_TEXT}"|[^",]*+)'
# In a pruned column, the parser can miss the end of a field after two quotes and continue into the next line.
SKIPPABLE_FIELD_PATTERN = r'(?:"[^"]++"|[^",]*+)'


def write_csv_folder(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings are quoted."""
    writer = df.write.options(
        **FAST_GZIP_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.csv(path, header=True, escape='"', compression=compression)


def write_single_csv_file(
    df: DataFrame, order_by: str, output_dir: str, file_name: str
) -> None:
    """Overwrite a single CSV file with a header and the rows of `df`, sorted by `order_by`.

    The sort column is omitted and nulls become empty fields. Range partitions are sorted and written
    in parallel, then the part files are concatenated.
    """
    column_names = [column for column in df.columns if column != order_by]
    fields = [col(quoted(column)).cast("string") for column in column_names]
    records_df = df.select(
        lit(1).alias("section"), col(order_by).alias("place"), format_csv_line(fields)
    )
    header_df = df.sparkSession.range(0, 1, 1, 1).select(
        lit(0), lit(None), format_csv_line(list(map(lit, column_names)))
    )
    lines_df = records_df.union(header_df).orderBy("section", "place").select("line")
    Folder(df.sparkSession, output_dir).replace_file(
        file_name, lambda path: text_sink(lines_df, path)
    )


def format_csv_line(values: Sequence[Column]) -> Column:
    """Format string columns as a CSV record aliased `line`, quoting as needed. Nulls become empty fields."""
    escaped_values = [
        concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        for value in values
    ]
    quoting_flags = [reduce(or_, map(value.contains, '",\r\n')) for value in values]
    fields = [
        when(needs_quotes, escaped).otherwise(value)
        for value, escaped, needs_quotes in zip(values, escaped_values, quoting_flags)
    ]
    return array_join(array(*fields), ",", "").alias("line")


def text_sink(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write one string column as UTF-8 lines to a new directory. Part files sorted by name preserve row order."""
    df.write.text(path, compression, lineSep="\n")


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a reader that validates each file's header against the schema and fails on malformed records.

    Multiline mode reads each file in a single task, which suits Spark output with many part files.
    """
    return spark.read.options(**FILE_OPTIONS).option("multiLine", multiline)


def read_csv_as_strings(
    spark: SparkSession, path: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Read all fields as strings, splitting large files across tasks even when quoted fields span lines."""
    return _read_strings_by_split(spark, path, column_names).drop("_piece", "_id")


def read_data_records(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Return `csv_records` without header rows, validating each header against `column_names`."""

    def build_name_pattern(index: int, name: str) -> str:
        unquoted_pattern, quoted_pattern = (
            re.escape(text) for text in (name, name.replace('"', '""'))
        )
        # Spark assigns positional names to unnamed columns.
        return f'(?:{unquoted_pattern}|"{quoted_pattern}"' + (
            '|""|)' if name == f"_c{index}" else ")"
        )

    is_valid_header = col("record").rlike(
        rf"(?iu)\A{','.join(starmap(build_name_pattern, enumerate(column_names)))}\z"
    )
    header_error = raise_error(
        concat(lit("CSV header does not conform to the schema in "), "file")
    )
    is_data = (
        when(~col("is_header"), True)
        .when(is_valid_header, False)
        .otherwise(header_error)
    )
    return csv_records(spark, path).where(is_data).drop("is_header")


def parse_fields(num_fields: int, corrupt_record_col: str | None = None) -> Column:
    """Parse the `record` column into a struct of string fields named _c0, _c1 and so on.

    A field count mismatch is an error unless `corrupt_record_col` names an extra field to capture the record in.
    """
    schema = _text_schema(num_fields)
    options = {**FIELD_OPTIONS, "mode": "FAILFAST"}
    if corrupt_record_col:
        schema = schema.add(corrupt_record_col, "string")
        options = {**FIELD_OPTIONS, "columnNameOfCorruptRecord": corrupt_record_col}
    return from_csv("record", schema.simpleString(), options)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV, treating `null_values` as null. If `schema` is omitted, infer it with an extra scan.

    Null markers are replaced before casting because Spark supports only one and would reject
    'N/A' in a numeric column.
    """
    raw_df = read_csv_as_strings(spark, path, schema and schema.names)
    return raw_df.selectExpr(
        *build_cast_exprs(schema or infer_schema(raw_df, null_values), null_values)
    )


def scan_csv_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read only the columns in `schema`, matching them by header name regardless of position."""
    return _read_strings_by_split(spark, path, pruned=True).selectExpr(
        *build_cast_exprs(schema, null_values)
    )


def scan_csv_with_row_numbers(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_values: Sequence[str] = MISSING_TOKENS,
    number: str = "line_no",
) -> DataFrame:
    """Read like `scan_csv_columns`, adding 1-based row numbers in column `number`, with files ordered by name.

    Each task numbers its own records as it reads them. Split offsets are computed by sorting just one
    row per file split, which avoids a global sort of the records.
    """
    records_df = materialize_iteration_state(
        _read_strings_by_split(spark, path).selectExpr(
            *build_cast_exprs(schema, null_values), "_piece", "_id"
        )
    )
    split_window = Window.orderBy(expr(FILE_NAME), "_piece.file_block_start")
    splits_df = records_df.groupBy("_piece").agg(
        count("*").alias("size"), F.max("_id").alias("last")
    )
    offsets_df = splits_df.select(
        "_piece", (F.sum("size").over(split_window) - col("last")).alias("_shift")
    )
    joined_df = records_df.join(prepare_lookup_table(offsets_df), "_piece")
    return joined_df.selectExpr(
        f"_id + _shift AS {quoted(number)}", *map(quoted, schema.names)
    )


def build_cast_exprs(schema: StructType, null_values: Sequence[str] = ()) -> list[str]:
    """Build SQL expressions that cast string columns to the types in `schema`."""
    null_literals = ", ".join(map(literal, null_values))
    cast_exprs = []
    for field in schema:
        name = quoted(field.name)
        # Writers without nullable integer types emit 12 as 12.0.
        integer_expr = (
            f"IF(endswith({name}, '.0'), substring_index({name}, '.', 1), {name})"
        )
        value_expr = integer_expr if isinstance(field.dataType, IntegralType) else name
        if null_literals:
            value_expr = f"IF({name} IN ({null_literals}), NULL, {value_expr})"
        cast_exprs.append(
            f"CAST({value_expr} AS {field.dataType.simpleString()}) AS {name}"
        )
    return cast_exprs


def _read_strings_by_split(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    pruned: bool = False,
) -> DataFrame:
    """Read all fields as strings, adding the file split (`_piece`) and a sequential `_id` within it.

    Each task first scans its raw lines for one that ends inside quotes. If there is none, Spark can split the files.
    Set `pruned` to require column pruning of unused columns.
    """
    column_names = column_names or csv_reader(spark).csv(path).columns
    if reader := _whole_file_reader(spark, path, pruned) or _line_reader(spark, path):
        raw_df = reader.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        ).csv(path)
        return raw_df.selectExpr("*", PIECE, "monotonically_increasing_id() AS _id")
    # The generator blocks predicate pushdown, which would parse every record again, including headers.
    fields = inline(array(parse_fields(len(column_names))))
    return (
        read_data_records(spark, path, column_names)
        .select(fields, "_piece", "_id")
        .toDF(*column_names, "_piece", "_id")
    )


def _whole_file_reader(
    spark: SparkSession, path: str, pruned: bool
) -> DataFrameReader | None:
    """Return a whole-file reader if no file is splittable and line-by-line parsing would give the same records.

    Restarting the parser for every line can cost more than parsing the line's fields.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    line = col("value")
    if not all(
        file.endswith(UNSPLITTABLE_EXTENSIONS) for file in lines_df.inputFiles()
    ):
        return None
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]*\z")
    field_pattern = SKIPPABLE_FIELD_PATTERN if pruned else STRICT_FIELD_PATTERN
    has_unsafe_quotes = line.contains('"') & ~line.rlike(
        rf"\A(?:{field_pattern},)*+{field_pattern}\z"
    )
    if (
        lines_df.where(is_blank | line.contains("\r") | has_unsafe_quotes)
        .limit(1)
        .count()
    ):
        return None
    return csv_reader(spark).options(lineSep="\n", columnPruning=pruned)


def _line_reader(spark: SparkSession, path: str) -> DataFrameReader | None:
    """Return a reader that parses one record per line, or None if any line ends inside quotes."""
    line = col("value")
    unclosed_quotes_df = spark.read.text(path).where(
        line.contains('"') & line.rlike(ENDS_IN_QUOTES)
    )
    return (
        None
        if unclosed_quotes_df.limit(1).count()
        else csv_reader(spark, multiline=False)
    )


def _text_schema(num_fields: int) -> StructType:
    return StructType(
        [StructField(f"_c{index}", StringType()) for index in range(num_fields)]
    )
