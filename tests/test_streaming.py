"""Tests that streaming jobs match their batch equivalents despite out-of-order input and restarts."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, stated_frame
from tests.tables import player, read_table, spell, valuation, write_sources
from touchline.runtime import measure
from touchline.sources.catalog import Sources
from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES
from touchline.sources.stored import MergeOnReadTable
from touchline.streaming import packs, statistics, valuations
from touchline.streaming.feeds import STATE_STORE_SETTINGS, StreamOutput, read_feed
from touchline.streaming.hot_keys import SpreadFeed

VALUATIONS = "player_valuations"
STANDARD = "player_standard_stats"
VALUE_COLUMN = "market_value_in_eur"


class SourceFeeds:
    """File stream sources that receive each source table in two randomly ordered batches."""

    def __init__(self, spark, source_dir, folder):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder
        self.sources = Sources.at(spark, source_dir)
        self.output = StreamOutput(str(folder / "output"))

    def deliver(self, table_name, batch_id):
        table = read_table(self.source_dir, table_name)
        indices = np.random.default_rng(0).permutation(len(table))
        # Redeliver some valuation rows from the first batch in the second.
        duplicate_indices = (
            indices[:200] if table_name == VALUATIONS and batch_id else indices[:0]
        )
        (self.folder / table_name).mkdir(exist_ok=True)
        batch = pa.concat_tables(
            [table.take(indices[batch_id::2]), table.take(duplicate_indices)]
        )
        pq.write_table(batch, self.folder / table_name / f"{batch_id}.parquet")
        return read_feed(self.spark, table_name, str(self.folder / table_name))

    def run(self, start_job, *table_names):
        """Run the job on each batch, restarting in between, and return its final output."""
        return [
            start_job(*[self.deliver(name, batch_id) for name in table_names]).finish()
            for batch_id in (0, 1)
        ][-1]

    def stated(self, query_name):
        """Return the deduplicated result of a reference batch query, with nullable integer columns."""
        pdf = stated_frame(self.source_dir, query_name).drop_duplicates()
        return pdf.astype(
            {column: "Int64" for column in ("season", VALUE_COLUMN) if column in pdf}
        )


@pytest.fixture
def feeds(spark, awkward_dir, tmp_path):
    return SourceFeeds(spark, awkward_dir, tmp_path)


def test_first_and_latest_valuations_recover_from_crash_between_write_and_commit(
    feeds, monkeypatch
):
    original_upsert = MergeOnReadTable.upsert
    call_counter = count()

    def crash_once(table, changes_df):
        original_upsert(table, changes_df)
        if next(call_counter) == 0:
            raise InterruptedError

    monkeypatch.setattr(MergeOnReadTable, "upsert", crash_once)
    with pytest.raises(Exception, match="InterruptedError"):
        valuations.start_first_valuations(
            feeds.deliver(VALUATIONS, 0), feeds.output
        ).finish()
    result_df = valuations.start_first_valuations(
        feeds.deliver(VALUATIONS, 1), feeds.output
    ).finish()
    valuations_pdf = feeds.stated("dated_valuations").dropna(subset="day")
    keys = ["player_id", "season"]
    first_pdf = (
        valuations_pdf[valuations_pdf.season >= 2018]
        .sort_values("row_order")
        .drop_duplicates(keys)
    )
    latest_pdf = valuations_pdf.sort_values(["day", "row_order"]).drop_duplicates(
        keys, keep="last"
    )
    assert_same_rows(
        result_df,
        first_pdf[[*keys, "row_order", VALUE_COLUMN]].merge(
            latest_pdf[[*keys, "day", VALUE_COLUMN]], on=keys
        ),
    )


def test_late_records_are_aggregated_by_event_month(feeds):
    competitions_df = feeds.sources["competitions"]
    result_df = feeds.run(
        lambda stream: valuations.start_value_trend(
            stream, competitions_df, feeds.output
        ),
        VALUATIONS,
    )
    valuations_pdf = feeds.stated("league_valuations")
    by_month = valuations_pdf.groupby(
        ["competition_name", valuations_pdf.day.map(lambda day: day.replace(day=1))]
    )[VALUE_COLUMN]
    expected = by_month.agg(["size", "count", "sum", "max"])
    assert_same_rows(
        result_df,
        expected.assign(
            sum=by_month.sum(min_count=1), mean=by_month.mean() / 1e6
        ).reset_index(),
    )
    assert (
        "RocksDB"
        in (feeds.folder / "output/_progress/value_trend/offsets/0").read_text()
    )
    assert not any(feeds.spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)


def test_null_profile_counts_all_rows_in_all_streams(feeds):
    def start_job(*streams):
        return statistics.start_null_profile(
            dict(zip(STATISTICS_TABLES, streams)), feeds.output
        )

    expected = []
    for name in STATISTICS_TABLES:
        for season, pdf in (
            read_table(feeds.source_dir, name).to_pandas().groupby("season")
        ):
            null_counts = (
                pdf.drop(columns=["row_order", "player", "season"]).isna().sum()
            )
            expected += [
                (name, season, column, len(pdf), n, 100 * n / len(pdf))
                for column, n in null_counts.items()
            ]
    assert_same_rows(feeds.run(start_job, *STATISTICS_TABLES), expected)


def test_rows_without_birth_year_are_quarantined(feeds):
    result_df = feeds.run(
        lambda stream: statistics.start_imputation(
            stream, feeds.sources["players"], feeds.output
        ),
        STANDARD,
    )
    assert result_df.columns == [*SCHEMAS[STANDARD].names, "status"]
    imputed_pdf = feeds.stated("filled_statistics").query("table_name == @STANDARD")
    expected = imputed_pdf.assign(
        status=np.where(imputed_pdf.born.isna(), "quarantined", "cleaned")
    )
    columns = ["row_order", "nation", "country", "born", "age", "status"]
    assert_same_rows(result_df.select(columns), expected[columns])


def test_stream_stream_join_is_independent_of_arrival_order(feeds):
    def start_job(stats_stream, valuations_stream):
        return statistics.start_statistics_valuations_join(
            stats_stream, valuations_stream, feeds.sources, feeds.output
        )

    stats_pdf = read_table(feeds.source_dir, STANDARD).to_pandas()
    expected = stats_pdf.merge(
        feeds.stated("dated_valuations"), on=["player", "season"]
    )
    columns = [
        "row_order_x",
        "row_order_y",
        "player",
        "season",
        "squad",
        "day",
        VALUE_COLUMN,
    ]
    assert_same_rows(feeds.run(start_job, STANDARD, VALUATIONS), expected[columns])


def test_stream_stream_join_packs_state_rows_without_losing_matches(spark, tmp_path):
    values = [None if i % 7 == 0 else 2**60 + i for i in range(3000)]
    source_rows = {
        "players": [
            player(player_id, "Ana", f"Lee{player_id}") for player_id in range(50)
        ],
        STANDARD: [
            spell(player_id, f"Ana Lee{player_id}", 2020) for player_id in range(50)
        ],
        VALUATIONS: [
            valuation(i, i % 50, "2020-03-01", value) for i, value in enumerate(values)
        ],
    }
    feeds = SourceFeeds(spark, write_sources(tmp_path / "raw", source_rows), tmp_path)
    jobs = []

    def start_job(*streams):
        jobs.append(
            statistics.start_statistics_valuations_join(
                *streams, feeds.sources, feeds.output
            )
        )
        return jobs[-1]

    result_df = feeds.run(start_job, STANDARD, VALUATIONS).select(
        "stats_row", "valuation_row", VALUE_COLUMN
    )
    assert_same_rows(result_df, [(i % 50, i, value) for i, value in enumerate(values)])
    state_operators = [
        op
        for job in jobs
        for progress in job.queries[0].recentProgress
        for op in progress.stateOperators
    ]
    assert (
        0
        < sum(
            op.numRowsUpdated
            for op in state_operators
            if op.operatorName == "symmetricHashJoin"
        )
        <= 150
    )


@pytest.mark.parametrize("buckets", [0, 3])
def test_packed_join_matches_inner_join_with_hot_null_and_colliding_keys(
    spark, configured, monkeypatch, buckets
):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN string(id % 40) ELSE 'hot' END AS k"
    )
    left_df = spark.range(60).selectExpr(key_expr, "id % 2 AS year", "id DIV 20 AS a")
    right_df = spark.range(2000).selectExpr(key_expr, "id % 3 AS year", "id AS b")
    monkeypatch.setattr(packs, "HELD_BYTES", 20_000)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        joined_df = packs.packed_join(
            left_df, right_df, ["k", "year"], "year", buckets, 2
        )
        assert_same_rows(joined_df, left_df.join(right_df, ["k", "year"]))


def test_empty_stream_produces_empty_table(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    stream = read_feed(spark, VALUATIONS, str(tmp_path / "feed"))
    output = StreamOutput(str(tmp_path / "output"))
    assert valuations.start_first_valuations(stream, output).finish().isEmpty()
    assert output.append(stream, "lines").finish().isEmpty()


def test_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, configured
):
    skewed_df = spark.range(9000).selectExpr(
        "id AS row_order", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup = measure(spark.range(5000).selectExpr("id AS k", "-id AS v"))
    with configured({"spark.sql.shuffle.partitions": "32"}):
        joined_df = SpreadFeed(skewed_df, skewed_df, 32).look_up(lookup, ["k"]).lines
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        skewed_df.join(lookup.table, "k", "left").select(joined_df.columns),
    )
    assert np.bincount([row.task for row in rows]).max() < 0.08 * len(rows)
