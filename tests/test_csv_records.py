"""Tests for splitting multiline CSV files and reading malformed ones. All malformed data is synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.tables import read_table, spell, write_sources
from touchline.plans.load.cleaning import clean_stats
from touchline.runtime import get_scratch_folder, temporary_tables
from touchline.sources.csv_files import (
    write_single_csv_file,
    scan_csv,
    scan_csv_columns,
    scan_csv_with_row_numbers,
    read_csv_as_strings,
    text_sink,
)
from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES

TEXT_SCHEMA = StructType().add("a", "string").add("b", "string")
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def to_csv_text(rows, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    return buffer.getvalue()


def generate_edge_case_records(seed, num_records):
    rng = random.Random(seed)
    tokens = [
        "x",
        "é𝒜",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        '",',
        '\n"',
        "a,b\n",
    ]
    return [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "ab")
        for _ in range(num_records)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_multiline_file_is_split_across_partitions_in_order(
    spark, tmp_path, configured, ending
):
    records = [
        *generate_edge_case_records(1, 300),
        ("spans pieces", "line\n" * 900),
        *generate_edge_case_records(2, 300),
    ]
    (tmp_path / "t.csv").write_bytes(
        to_csv_text([TEXT_SCHEMA.names, *records], ending).encode("utf-8-sig")
    )
    with configured(SMALL_PARTITION_CONF):
        df = read_csv_as_strings(spark, f"{tmp_path}/t.csv")
        assert collect_rows(
            df
        ) == records and "Exchange hashpartitioning" not in get_executed_plan(df)
        assert df.select(spark_partition_id()).distinct().count() > 10


def test_multiline_records_are_numbered_consecutively_across_files(
    spark, tmp_path, configured, at_any_size
):
    files = {
        "a b.csv": generate_edge_case_records(3, 90),
        "a!.csv": [],
        "b.csv": generate_edge_case_records(4, 150),
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(
            to_csv_text([TEXT_SCHEMA.names, *records]).encode()
        )
    with configured({**SMALL_PARTITION_CONF, "spark.sql.files.openCostInBytes": "0"}):
        numbered_df = scan_csv_with_row_numbers(spark, str(tmp_path), TEXT_SCHEMA, ())
        assert_same_rows(
            numbered_df,
            [(n, *record) for n, record in enumerate(sum(files.values(), []), 1)],
        )


@pytest.mark.parametrize(
    "other, error",
    [("b,a\n1,2\n", "header does not conform"), ("a,b\n1,2,3\n", "MALFORMED")],
)
def test_multiline_read_validates_header_and_field_count(spark, tmp_path, other, error):
    (tmp_path / "a.csv").write_text('"a",B\n"two\nlines",\n')
    assert collect_rows(
        read_csv_as_strings(spark, str(tmp_path), TEXT_SCHEMA.names)
    ) == [("two\nlines", None)]
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(Exception, match=error):
        read_csv_as_strings(spark, str(tmp_path), TEXT_SCHEMA.names).collect()


def is_multiline_scan(df):
    options = (
        df._jdf.queryExecution().sparkPlan().collectLeaves().head().relation().options()
    )
    return options.contains("multiLine") and options.apply("multiLine") == "true"


def test_compressed_file_is_parsed_as_single_stream(spark, tmp_path):
    records = [
        record
        for record in generate_edge_case_records(5, 3000)
        if not set("\r\n") & set("".join(record))
    ]
    text = to_csv_text([TEXT_SCHEMA.names, *records]) + '"",\n,last'
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    df = read_csv_as_strings(spark, str(tmp_path))
    assert collect_rows(df) == [
        *records,
        ("", None),
        (None, "last"),
    ] and is_multiline_scan(df)


@pytest.mark.parametrize(
    "first, streamed", [('"w"', True), ('""', False), ('"w"""', False)]
)
def test_column_pruning_avoids_stream_parsing_with_doubled_quotes(
    spark, tmp_path, first, streamed
):
    (tmp_path / "t.csv.gz").write_bytes(
        gzip.compress(f'a,b\n{first},1\nx,2\n"y,z","3,4"\n'.encode())
    )
    columns_df = scan_csv_columns(spark, str(tmp_path), TEXT_SCHEMA)
    assert is_multiline_scan(columns_df) == streamed
    for df in (columns_df, read_csv_as_strings(spark, str(tmp_path))):
        assert (
            collect_rows(df.select("b")) == [("1",), ("2",), ("3,4",)]
            and df.count() == 3
        )


@pytest.mark.parametrize(
    "odd",
    ["x,y\r\n", "x,y\r", " \t\n", '"x" "y,z\n', "5'11\",y\n", '"two\r\nlines",y\n'],
)
def test_irregular_lines_parse_identically_with_and_without_compression(
    spark, tmp_path, odd
):
    content = f'a,b\n1,2\n{odd}3,"4"\n'.encode()
    (tmp_path / "t.csv").write_bytes(content)
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(content))
    plain_df, gzip_df = (
        scan_csv_columns(spark, f"{tmp_path}/{name}", TEXT_SCHEMA[1:])
        for name in ("t.csv", "t.csv.gz")
    )
    assert collect_rows(gzip_df) == collect_rows(plain_df) and gzip_df.count() == (
        3 if odd.strip() else 2
    )


@pytest.mark.parametrize(
    "other, error",
    [(b"b,a\n1,2\n", "header does not conform"), (b"a,b\n1,2,3\n", "MALFORMED")],
)
def test_compressed_read_validates_header_and_field_count(
    spark, tmp_path, other, error
):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(other))
    with pytest.raises(Exception, match=error):
        read_csv_as_strings(spark, str(tmp_path), TEXT_SCHEMA.names).collect()


def test_numeric_filter_is_not_applied_to_header_row(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,text\n1,"two\nlines"\n2,plain\n')
    assert collect_rows(scan_csv(spark, f"{tmp_path}/t.csv").filter("n > 1")) == [
        (2, "plain")
    ]


def test_single_file_is_sorted_in_parallel_and_numbered_without_leftover_copy(
    spark, tmp_path, configured, monkeypatch
):
    part_files = []
    scratch_dir = Path(get_scratch_folder(spark).removeprefix("file:"))

    def text_sink_spy(lines, path):
        text_sink(lines, path)
        part_files.extend(Path(path).glob("part-*"))

    monkeypatch.setattr("touchline.sources.csv_files.text_sink", text_sink_spy)
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS place", "string(id) AS a", "sha2(string(id), 256) AS b"
    )
    expected = collect_rows(df.orderBy("place").drop("place"))
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_single_csv_file(df, "place", str(tmp_path), "t.csv")
    assert len(part_files) > 1 and (tmp_path / "t.csv").read_text() == to_csv_text(
        [TEXT_SCHEMA.names, *expected]
    )

    existing_files = set(scratch_dir.rglob("part-*"))
    with temporary_tables(spark):
        numbered_df = scan_csv_with_row_numbers(spark, f"{tmp_path}/t.csv", TEXT_SCHEMA)
        assert_same_rows(numbered_df, [(n, *row) for n, row in enumerate(expected, 1)])
    assert (
        sum(
            file.stat().st_size
            for file in set(scratch_dir.rglob("part-*")) - existing_files
        )
        < 10_000
    )


def test_cleaned_tables_are_gzip_csv_with_header_and_all_columns(spark, tmp_path):
    name, *other_tables = STATISTICS_TABLES
    source_dir = write_sources(
        tmp_path / "in",
        {name: [spell(1, "Ana Lee", 2020, squad='two\n"lines"')]},
        without=other_tables,
    )
    assert collect_rows(
        clean_stats(spark, source_dir, str(tmp_path)).select("squad")
    ) == [('two\n"lines"',)]
    (file,) = tmp_path.glob(f"cleaned_{name}/*/*.csv.gz")
    with gzip.open(file, "rt", newline="") as csv_file:
        (record,) = csv.DictReader(csv_file)
    assert list(record) == SCHEMAS[name].names and record["squad"] == 'two\n"lines"'
