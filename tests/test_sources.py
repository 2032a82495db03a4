"""Tests for file sources, stored tables and database views. The malformed strings and password are synthetic."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_table, write_sources
from touchline.plans.ingest.files import (
    first_lines,
    import_csv_sources,
    infer_folder_types,
    read_players,
    scan_family,
)
from touchline.runtime import materialize, resolve_output_folder, get_shared_folder
from touchline.sources.catalog import Sources
from touchline.sources.csv_files import (
    MISSING_TOKENS,
    write_single_csv_file,
    scan_csv,
    scan_csv_with_row_numbers,
    write_csv_folder,
)
from touchline.sources.stored import (
    CsvTable,
    MergeOnReadTable,
    ParquetTable,
    SeasonPartitionedTable,
    TextTable,
    rewrite_table,
)

TEXTS = [
    "",
    None,
    " NA",
    "none",
    "a,b",
    '"',
    '\\"',
    "a\r\nb",
    "a\nb",
    "\r",
    "\t x ",
    "#x",
    "é𝒜",
    "x" * 50_000,
    "\\",
]


def write_csv(path, *rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def failing(df):
    return df.filter(raise_error("stopped").isNull())


def test_csv_table_round_trips_and_writes_standard_csv(spark, tmp_path):
    rows = [(text, i, i / 7) for i, text in enumerate([*TEXTS, "NA"])] + [
        ("nan", None, float("nan"))
    ]
    table = CsvTable(spark, str(tmp_path), "t")
    assert_same_rows(
        table.store(
            spark.createDataFrame(rows, "text string, n long, x double").coalesce(1)
        ),
        rows,
    )
    (csv_path,) = Path(table.current().path).glob("*.csv")
    with open(csv_path, newline="", encoding="utf-8") as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            row[0] or "" for row in rows
        ]
    assert table.header() == ["text", "n", "x"]


def test_read_players_preserves_quoted_values_and_parses_null_tokens(spark, tmp_path):
    agents = [*TEXTS, *MISSING_TOKENS]
    folder = write_sources(
        tmp_path,
        {"players": [{"player_id": n, "agent_name": a} for n, a in enumerate(agents)]},
    )
    write_csv_folder(Sources.at(spark, folder)["players"], f"{tmp_path}/new/players")
    players_df = read_players(spark, f"{tmp_path}/new/players").select(
        "player_id", "agent_name"
    )
    assert_same_rows(
        players_df,
        [
            (n, None if agent in MISSING_TOKENS else agent)
            for n, agent in enumerate(agents)
        ],
    )


def test_explicit_schema_parses_null_tokens_and_rejects_bad_header_or_short_record(
    spark, tmp_path
):
    schema = StructType().add("a", "long").add("b", "double")
    valid_path = write_csv(
        tmp_path / "good.csv", ["a", "b"], ["N/A", "nan"], ["12.0", "1e3"]
    )
    assert collect_rows(scan_csv(spark, valid_path, schema)) == [
        (None, None),
        (12, 1000.0),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(
            spark, write_csv(tmp_path / "swapped.csv", ["b", "a"], [1, 2]), schema
        ).collect()
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(
            spark, write_csv(tmp_path / "short.csv", ["a", "b"], [1]), schema
        ).collect()


def test_scan_csv_handles_utf8_bom(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("a,b\r\n1,é\r\n".encode("utf-8-sig"))
    explicit_schema = StructType().add("a", "long").add("b", "string")
    for schema in (explicit_schema, None):
        df = scan_csv(spark, f"{tmp_path}/t.csv", schema)
        assert (df.columns, collect_rows(df)) == (["a", "b"], [(1, "é")])


def test_schema_inference_uses_all_non_null_values(spark, tmp_path):
    columns = {
        "nothing": (["", "NA", "null"], 0, "empty"),
        "flag": (["TRUE", " false ", ""], 2, "boolean"),
        "whole": ([" +7", "None", str(2**63 - 1)], 2, "integer"),
        "huge": (["1", "2", str(2**63)], 3, "float"),
        "real": (["1", "-.5", "1.0E10"], 3, "float"),
        "suffixed": (["1995", "1995d", "1"], 3, "text"),
        "mixed": (["1", "true", "0"], 3, "text"),
        "day": (["2020-01-01"] * 3, 3, "text"),
    }
    path = write_csv(
        tmp_path / "t.csv",
        list(columns),
        *zip(*[values for values, _, _ in columns.values()]),
    )
    write_csv(tmp_path / "bare.csv", ["only"])
    expected = [
        ("t", name, position, *columns[name][1:])
        for position, name in enumerate(columns, 1)
    ]
    assert_same_rows(
        infer_folder_types(spark, str(tmp_path)),
        [*expected, ("bare", "only", 1, 0, "empty")],
    )
    assert scan_csv(spark, path).first()[:6] == (None, True, 7, 1.0, 1.0, "1995")


def test_first_lines_orders_files_by_name_not_size(spark, tmp_path):
    header = ["player", "season", "squad", "min"]
    write_csv(tmp_path / "a b.csv", header, ["None", 2020, "", 5])
    write_csv(tmp_path / "a!.csv", header)
    write_csv(
        tmp_path / "a$.csv",
        header,
        ["Lee", 2020, "two\nlines", ""],
        *[["None", 2020, "Vale", 900]] * 50,
    )
    expected = [("None", 2020, None, 5, 1, 51), ("Lee", 2020, "two\nlines", None, 2, 1)]
    assert_same_rows(first_lines(spark, str(tmp_path)), expected)


def test_row_numbers_are_consecutive_across_file_splits(spark, tmp_path, configured):
    path = write_csv(tmp_path / "t.csv", ["n"], *[[n] for n in range(1, 2001)])
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = scan_csv_with_row_numbers(
            spark, path, StructType().add("n", "long")
        )
        assert_same_rows(numbered_df, [(n, n) for n in range(1, 2001)])


@pytest.mark.parametrize("last", ['say "hi", then go', "two\nlines", "two\rlines"])
def test_large_csv_is_read_in_multiple_partitions(spark, tmp_path, configured, last):
    records = [(n, "a,b") for n in range(1000)] + [(1000, last)]
    path = write_csv(tmp_path / "t.csv", ["n", "text"], *records)
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        df = scan_csv(spark, path, StructType().add("n", "long").add("text", "string"))
        assert df.rdd.getNumPartitions() > 10
        assert_same_rows(df, records)


def test_source_missing_required_column_raises(spark, small_dir, tmp_path):
    renamed = read_table(small_dir, "player_defense").rename_columns({"tackles": "tkl"})
    (tmp_path / "a b").mkdir()
    pq.write_table(renamed, tmp_path / "a b" / "player_defense.parquet")
    with pytest.raises(
        ValueError, match="player_defense lacks the needed columns: tackles$"
    ):
        Sources.at(spark, f"{tmp_path}/a b")["player_defense"]


def test_single_csv_file_is_standard_sorted_and_preserved_on_failed_write(
    spark, tmp_path
):
    def read_records():
        with open(tmp_path / "new" / "t.csv", newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    df = spark.createDataFrame(
        [(-n, text, n) for n, text in enumerate(TEXTS)],
        "place int, `a,b` string, n int",
    )
    expected = [
        ["a,b", "n"],
        *[[text or "", str(n)] for n, text in enumerate(TEXTS)][::-1],
    ]
    write_single_csv_file(df, "place", f"{tmp_path}/new", "t.csv")
    assert read_records() == expected and [
        entry.name for entry in (tmp_path / "new").iterdir()
    ] == ["t.csv"]
    with pytest.raises(Exception, match="stopped"):
        write_single_csv_file(failing(df), "place", f"{tmp_path}/new", "t.csv")
    assert read_records() == expected
    write_single_csv_file(df.limit(0), "place", f"{tmp_path}/new", "t.csv")
    assert read_records() == expected[:1]


def test_csv_import_keeps_extra_columns_and_adds_row_order(spark, tmp_path):
    records = [["Lee", 2020, "1.5", 1995, "3.0"], ["Kim", 2021, "N/A", "", ""]]
    write_csv(
        tmp_path / "csv" / "player_misc.csv",
        ["player", "season", "own.goals", "born", "fouls"],
        *records,
    )
    write_csv(tmp_path / "csv" / "clubs.csv", ["name", "club_id"], ["Vale", 7])
    report_df = import_csv_sources(spark, f"{tmp_path}/csv", f"{tmp_path}/raw").drop(
        "path"
    )
    assert_same_rows(report_df, [("clubs", 1, 0), ("player_misc", 2, 1)])
    sources = Sources.at(spark, f"{tmp_path}/raw")
    assert collect_rows(sources["clubs"]) == [(7, "Vale")]
    expected = [(1, "Lee", 2020, 1.5, "1995", 3), (2, "Kim", 2021, None, None, None)]
    assert_same_rows(sources.statistics(full_width=True)["player_misc"], expected)


def test_scan_family_reports_missing_tables_and_raises_on_invalid_schema(
    spark, tmp_path, reports
):
    write_csv(
        tmp_path / "player_a.csv",
        ["squad", "x", "season", "player"],
        ["", 1, 2019, "Lee"],
        ["", 2, 2019, "Lee"],
    )
    write_csv(tmp_path / "player_extra" / "part.csv", ["player", "season", "squad"])
    write_csv(tmp_path / "clubs.csv", ["name"], ["Vale"])
    expected = [
        ("player_a", "loaded", 2, 1, 2019, 2019),
        ("player_extra", "loaded", 0, 0, None, None),
        ("player_keeper", "absent", None, None, None, None),
    ]
    assert_same_rows(
        scan_family(spark, str(tmp_path), expected=["player_a", "player_keeper"]),
        expected,
    )
    assert "player_keeper is absent" in reports.text
    write_csv(tmp_path / "player_broken.csv", ["player"], ["Lee"])
    with pytest.raises(Exception, match="season"):
        scan_family(spark, str(tmp_path))


@pytest.mark.parametrize("kind", [ParquetTable, CsvTable, SeasonPartitionedTable])
def test_failed_rewrite_preserves_previous_version(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "t")
    assert not table.exists()
    original_df = table.store(spark.createDataFrame([(2020, 1)], "season int, n int"))
    with pytest.raises(Exception, match="stopped"):
        rewrite_table(table, failing)
    assert collect_rows(kind(spark, str(tmp_path), "t").read()) == [(2020, 1)]
    assert collect_rows(
        rewrite_table(table, lambda df: df.withColumn("n", col("n") + 1))
    ) == [(2020, 2)]
    assert collect_rows(original_df) == [(2020, 1)]


def test_season_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    table = SeasonPartitionedTable(spark, str(tmp_path), "t")
    schema = "season int, n int"
    assert collect_rows(table.store(spark.createDataFrame([], schema))) == []
    table.write(spark.createDataFrame([(2019, 1), (2020, 2), (2020, 3)], schema))
    unchanged_path = table.season_paths()[2019]
    table.write(spark.createDataFrame([(2020, 4), (2021, 5)], schema))
    assert_same_rows(table.read(), [(2019, 1), (2020, 4), (2021, 5)])
    assert (collect_rows(table.read([2020, 1999])), table.season_paths()[2019]) == (
        [(2020, 4)],
        unchanged_path,
    )


def test_upserts_survive_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "t", ["k"], max_versions=2)
    for changes in ([(1, 1), (2, 2)], [(2, None)], [(3, 3)], [(1, 9)]):
        table.upsert(spark.createDataFrame(changes, "k int, v int"))
    assert_same_rows(table.read(), [(1, 9), (2, None), (3, 3)])
    assert [version.rows for version in table.history()] == [1, 3, 1, 1, 2]


def test_text_table_writes_sorted_lines(spark, tmp_path):
    version = TextTable(spark, str(tmp_path), "t").write(
        spark.createDataFrame([("é",), ("b",), ("B",)], "name string")
    )
    files = sorted(Path(version.path).glob("*.txt"))
    assert (
        "".join(file.read_text(encoding="utf-8") for file in files),
        version.rows,
    ) == ("B\nb\né\n", 3)


def test_temporary_data_is_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert (
        folder
        in resolve_output_folder(spark, "job")
        != resolve_output_folder(spark, "job")
    )
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
