"""Tests for load outputs, reporting, failure recovery and idempotency."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import lit, raise_error

from tests.compare import assert_same_rows, collect_rows, run_reference_sql
from tests.tables import (
    make_arrow_table,
    player,
    read_table,
    spell,
    valuation,
    write_sources,
)
from touchline.cli import jobs, main
from touchline.plans.load import cleaning
from touchline.plans.load.cleaning import Cleaner, clean_stats
from touchline.plans.load.club_history import ClubHistory
from touchline.plans.load.deliveries import merge_deliveries, merge_delivery
from touchline.plans.load.export import published_csv_export
from touchline.plans.load.publishing import (
    conform_stored_valuations,
    publish_folder,
    publish_sources,
    publish_tables,
)
from touchline.plans.load.star import TABLE_KEYS, load_star, warehouse_star_load
from touchline.plans.load.valuations import conform_valuations
from touchline.plans.mart.build import player_season_mart
from touchline.plans.quality.missing import missing_value_report, null_profile
from touchline.plans.quality.published import check_keysets, write_column_catalog
from touchline.sources.catalog import Sources
from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES
from touchline.sources.stored import (
    CsvTable,
    ParquetTable,
    SeasonPartitionedTable,
    TextTable,
)

SIZE = 300


def read_csv_tables(spark, folder):
    """Return the header and sorted records of each published CSV table in a folder, parsed without Spark."""
    tables = {}
    stored_tables = [
        CsvTable(spark, str(folder), path.name)
        for path in Path(folder).glob("selected_*")
    ]
    for table in filter(CsvTable.exists, stored_tables):
        records = []
        for file in Path(table.current().path).glob("*.csv"):
            with open(file, newline="", encoding="utf-8") as csv_file:
                header, *data_rows = csv.reader(csv_file)
            records += data_rows
        tables[table.name] = header, sorted(records)
    return tables


@pytest.fixture(scope="module")
def irregular_dir(awkward_dir, tmp_path_factory):
    """Return a source folder with one statistics table missing and an undeclared column in another."""
    folder = write_sources(
        tmp_path_factory.mktemp("irregular"),
        {},
        base=awkward_dir,
        without=["player_misc"],
    )
    gca = read_table(folder, "player_gca")
    pq.write_table(
        gca.append_column("sca.dead", pa.array([1] * len(gca))),
        f"{folder}/player_gca.parquet",
    )
    return folder


@pytest.fixture(scope="module")
def published_dir(spark, irregular_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    publish_tables(spark, irregular_dir, folder, SIZE)
    return folder


def test_audits_report_no_missing_values_for_complete_data(spark, tmp_path, reports):
    complete_row = spell(
        1,
        "Ana Lee",
        2020,
        fouls=1,
        yellow_cards=0,
        aerials_won=1,
        aerials_lost=1,
        aerials_won_pct=50.0,
    )
    missing_tables = [name for name in STATISTICS_TABLES if name != "player_misc"]
    folder = write_sources(
        tmp_path / "raw", {"player_misc": [complete_row]}, without=missing_tables
    )
    assert null_profile(spark, folder).isEmpty()
    assert "cleaned_player_misc has no missing values" in reports.text
    assert "valuations_with_season_club is skipped" in reports.text

    assert missing_value_report(spark, folder, str(tmp_path)).isEmpty()
    file_contents = [
        file.read_text() for file in tmp_path.glob("missing_value_report_*/*/*.csv")
    ]
    assert file_contents == ["file,column,rows,missing,%missing,example_non_null\n"] * 2


def test_cleaning_skips_missing_table_and_preserves_all_columns(
    spark, irregular_dir, tmp_path, reports
):
    result = clean_stats(spark, irregular_dir, str(tmp_path))
    stored_df = CsvTable(spark, str(tmp_path), "cleaned_player_gca").read()
    raw_table = pq.read_table(f"{irregular_dir}/player_gca.parquet")
    assert stored_df.columns == raw_table.column_names
    assert_same_rows(
        stored_df.select(result.columns[1:]),
        result.where("table_name = 'player_gca'").drop("table_name"),
    )
    assert len(list(tmp_path.glob("cleaned_*"))) == 7
    assert "player_misc is absent" in reports.text
    assert (
        f"dropped {len(raw_table) - stored_df.count()} of {len(raw_table)} rows"
        in reports.text
    )


@pytest.mark.parametrize(
    "gaps, report",
    [
        ([], "0 nation, 0 country, 0 continent, 0 born, 0 age; dropped 1 of 21 rows"),
        (
            [
                {"age": None},
                {"born": None, "age": None},
                {"country": None, "continent": None},
                {"nation": None},
            ],
            "1 nation, 1 country, 1 continent, 1 born, 2 age; dropped 1 of 25 rows",
        ),
        (
            [
                {"player": "Bo Ek", "born": None, "continent": None},
                {"born": "unknown", "age": None},
            ],
            "0 nation, 0 country, 1 continent, 0 born, 0 age; dropped 3 of 23 rows",
        ),
    ],
)
def test_cleaning_large_table_observes_only_incomplete_rows_and_reports_totals(
    spark, tmp_path, monkeypatch, as_if_large, reports, gaps, report
):
    rows = [
        spell(i, "Ana Lee", 2020, **overrides)
        for i, overrides in enumerate([*[{}] * 20, {"born": "unknown"}, *gaps])
    ]
    players = [
        player(1, "Ana", "Lee", country_of_birth="Aldoria", date_of_birth="1996-02-03")
    ]
    sources = Sources.at(
        spark, write_sources(tmp_path / "raw", {"player_gca": rows, "players": players})
    )
    cleaner = Cleaner.learn(sources)
    table = ParquetTable(spark, str(tmp_path), "cleaned")
    observation = Observation()
    monkeypatch.setattr(cleaning, "Observation", lambda: observation)
    cleaner.write(sources["player_gca"], table)
    assert_same_rows(table.read(), cleaner.clean(sources["player_gca"]))
    assert f"cleaned: filled {report}" in reports.text
    assert observation.get["rows_in"] == len(gaps)


def test_publishing_puts_player_id_first_and_is_idempotent(
    spark, irregular_dir, published_dir
):
    before = read_csv_tables(spark, published_dir)
    assert len(before) == 9 and len(before["selected_valuations"][1]) == SIZE
    assert all(
        header[0] == "player_id" and not {"rk", "row_order"} & set(header)
        for header, _ in before.values()
    )
    assert not any(
        "NaN" in record for _, records in before.values() for record in records
    )
    publish_folder(spark, published_dir, Sources.at(spark, irregular_dir)["players"])
    assert read_csv_tables(spark, published_dir) == before


def test_publication_checks_skip_missing_table(spark, published_dir, reports):
    checks = check_keysets(spark, published_dir, SIZE).collect()
    assert len(checks) == 7 and all(
        check.size_ok and not check.extra_pairs for check in checks
    )
    column_names = sorted(
        row.column_name for row in write_column_catalog(spark, published_dir).collect()
    )
    assert "sca.dead" in column_names and "fouls" not in column_names
    assert [
        line
        for (line,) in TextTable(spark, published_dir, "all_unique_columns")
        .read()
        .collect()
    ] == column_names
    assert "player_misc is absent" in reports.text


def test_star_schema_has_valid_keys_and_reload_writes_only_changed_tables(
    spark, published_dir, tmp_path
):
    star = {
        name: df.toPandas()
        for name, df in load_star(spark, published_dir, str(tmp_path)).items()
    }
    assert not any(
        star[name].duplicated(keys).any() for name, keys in TABLE_KEYS.items()
    )
    for fact in (star["fact_valuation"], star["fact_performance"]):
        assert len(fact) == SIZE
        for dimension in ("dim_player", "dim_club", "dim_league", "dim_season"):
            (key,) = TABLE_KEYS[dimension]
            assert fact[key].isin(star[dimension][key]).all()

    fact_table = ParquetTable(spark, str(tmp_path), "fact_valuation")
    loaded_df = fact_table.read()
    historical_df = loaded_df.where("season = 2020").withColumn("season", lit(2001))
    fact_table.write(
        loaded_df.where("season <> 2019")
        .withColumn("market_value_in_eur", lit(-1).cast("long"))
        .union(historical_df)
    )
    assert_same_rows(
        load_star(spark, published_dir, str(tmp_path))["fact_valuation"],
        loaded_df.union(historical_df),
    )
    assert [path.parent.name for path in tmp_path.glob("*/v000002")] == [
        "fact_valuation"
    ]


def test_republishing_fewer_tables_matches_fresh_publish(
    spark, awkward_dir, irregular_dir, published_dir, tmp_path
):
    publish_sources(Sources.at(spark, awkward_dir), str(tmp_path))
    publish_tables(spark, irregular_dir, str(tmp_path), SIZE)
    assert read_csv_tables(spark, tmp_path) == read_csv_tables(spark, published_dir)


def test_club_history_splits_on_late_valuations_and_merges_on_corrections(
    spark, tmp_path
):
    history = ClubHistory(spark, str(tmp_path))
    clubs_df = spark.createDataFrame([(7, "Vale")], SCHEMAS["clubs"])

    def apply_and_collect(*rows):
        history.apply(
            spark.createDataFrame(make_arrow_table("player_valuations", rows))
        )
        spells_df = history.spells(clubs_df).orderBy("valid_from")
        return collect_rows(
            spells_df.selectExpr(
                "club_name",
                "year(valid_from)",
                "year(valid_to)",
                *spells_df.columns[-3:],
            )
        )

    initial_rows = valuation(1, 1, "2019-06-01", None, 7), valuation(
        2, 1, "2021-06-01", 30, 7
    )
    invalid_rows = valuation(3, 1, "2020-02-30", 5, 8), valuation(4, 1, "2020-06-01", 5)
    assert apply_and_collect(*initial_rows, *invalid_rows) == [
        ("Vale", 2019, None, 2, None, 30)
    ]
    split_spells = [
        ("Vale", 2019, 2020, 1, None, None),
        (None, 2020, 2021, 1, 20, 20),
        ("Vale", 2021, None, 1, 30, 30),
    ]
    assert apply_and_collect(valuation(5, 1, "2020-06-01", 20, 8)) == split_spells
    assert apply_and_collect(valuation(6, 1, "2020-06-01", 25, 7)) == [
        ("Vale", 2019, None, 3, None, 30)
    ]
    assert apply_and_collect(*initial_rows, valuation(5, 1, "2020-06-01", 20, 8)) == [
        ("Vale", 2019, None, 3, None, 30)
    ]
    assert history.table.current().number == 3


def test_conforming_stored_valuations_in_place_is_idempotent(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), "valuations")
    schema = "market_value_in_eur long, player_name string, year int, club_in_year string, player_id long"
    table.write(spark.createDataFrame([(5, "None", None, "", 1)] * 2, schema))
    for _ in range(2):
        assert (
            collect_rows(conform_stored_valuations(table))
            == [(1, 5, "None", None, None)] * 2
        )
        assert table.header() == [
            "player_id",
            "market_value_in_eur",
            "player",
            "season",
            "club_in_season",
        ]


def test_deliveries_merge_in_any_order_and_resume_after_failure(
    spark, awkward_dir, tmp_path
):
    df = Sources.at(spark, awkward_dir)["player_standard_stats"]
    deliveries = {
        f"part {n}": df.where(f"pmod(hash(row_order), 3) = {n}") for n in (2, 0, 1)
    }
    table = SeasonPartitionedTable(spark, str(tmp_path), "standard")
    with pytest.raises(Exception, match="stopped"):
        merge_deliveries(
            table,
            {
                **deliveries,
                "part 0": deliveries["part 0"].withColumn(
                    "goals", raise_error("stopped")
                ),
            },
        )
    merge_deliveries(table, deliveries)
    assert [version.label for version in table.history()] == [
        "part 1",
        "part 0",
        "part 2",
    ]

    unchanged_partition = table.season_paths()[2019]
    merge_delivery(table, "again", df.where("season = 2020"))
    source_pdf = (
        read_table(awkward_dir, "player_standard_stats")
        .to_pandas()
        .sort_values("row_order")
    )
    latest_pdf = source_pdf.drop_duplicates(
        ["player", "season", "squad", "comp"], keep="last"
    )
    assert_same_rows(
        table.read().select("row_order", "squad", "xg"),
        latest_pdf[["row_order", "squad", "xg"]],
    )
    assert (table.read().columns, table.season_paths()[2019]) == (
        df.columns,
        unchanged_partition,
    )


def test_cli_runs_job_and_writes_result(spark, awkward_dir, tmp_path, capsys, reports):
    assert {"build_warehouse", "study_suite", "scan_family"} <= set(jobs())
    main(["valuation_rejects", awkward_dir, "--output", str(tmp_path), "--show", "1"])
    expected = run_reference_sql(awkward_dir, "valuation_rejects")
    assert_same_rows(
        ParquetTable(spark, f"{tmp_path}/results", "valuation_rejects").read(), expected
    )
    quarantine = ParquetTable(spark, str(tmp_path), "valuation_quarantine").current()
    assert quarantine.schema.names == [*SCHEMAS["player_valuations"].names, "reason"]
    assert quarantine.rows == sum(row[-1] for row in expected)
    assert (
        f"{sum(row_count for *_, dropped, row_count in expected if dropped)} dropped"
        in reports.text
    )
    assert "date_text" in capsys.readouterr().out
