from collections import Counter, defaultdict
from math import floor, log2
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    reference_split_words,
    read_sample_rows,
)
from touchline.llm.frames import uniform
from touchline.llm.jobs import read_table, source_mix, build_weighted_mix
from touchline.llm.source_mixing import STUB_WORDS, SourceMix, assign_cyclic_weights


def make_sizes_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, source string, size long")


def reference_targets(sizes):
    """Compute targets for cyclic weights 5, 2, 1, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= over_cap


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= 0.005 * target + max(row.size for row in group) / 2
        )
        assert all(
            abs(row.taken / row.size - target / sizes[source]) < 1
            for row in group
            if row.size
        )
        assert all(row.taken <= 3 * row.size for row in group)


def test_sample_corpus_meets_targets(spark, medium_dir):
    rows = sorted(source_mix(spark, medium_dir).collect())
    assert [row.size for row in rows] == [
        len(reference_split_words(row["text"])) for row in read_sample_rows(medium_dir)
    ]
    assert_meets_targets(rows)


def test_capped_empty_null_and_skewed_sources_meet_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rng = Random(2)
    counts = {"B": 3, "a": 300, "c": 1500, "z": 200, "é": 40, None: 100}
    rows = [
        (source, rng.randint(0, 400))
        for source, count in counts.items()
        for _ in range(count)
    ]
    sizes_df = make_sizes_df(spark, [*rows, ("d", 0)])
    baseline, repartitioned = (
        sorted(
            SourceMix(df, assign_cyclic_weights(df, (5, 2, 1))).allocation().collect()
        )
        for df in (sizes_df, sizes_df.repartition(7))
    )
    assert baseline == repartitioned
    assert_meets_targets(baseline)


def test_many_sources_are_weighted_and_capped_across_partitions(spark, as_if_large):
    rng = Random(3)
    rows = [
        (f"host{i}", int(rng.paretovariate(1) * 10))
        for i in range(600)
        for _ in range(3)
    ]
    sizes_df = make_sizes_df(spark, [*rows, (None, 70)])
    weights_df = assign_cyclic_weights(sizes_df, (5, 2, 1))
    assert (
        max(
            Counter(
                row[0]
                for row in weights_df.selectExpr(
                    "spark_partition_id()", "weight"
                ).collect()
            ).values()
        )
        < 600
    )
    assert_meets_targets(SourceMix(sizes_df, weights_df).allocation().collect())


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    sizes_df = make_sizes_df(spark, [("web", 25), ("web", 400)] * 2000)
    rows = (
        SourceMix(sizes_df, assign_cyclic_weights(sizes_df, [1]), share=1.3)
        .allocation()
        .collect()
    )
    weights = {size: size / (size + STUB_WORDS) for size in (25, 400)}
    scale = 0.3 * 425 / sum(size * weight for size, weight in weights.items())
    sampled = Counter(row.size for row in rows if row.copies == 2)
    assert sampled[400] == round(2000 * scale * weights[400])
    assert sampled[25] == round((0.3 * 2000 * 425 - 400 * sampled[400]) / 25)
    assert all(
        sampled[size] / 2000 == pytest.approx(scale * weight, abs=0.02)
        for size, weight in weights.items()
    )


def test_each_size_class_fills_its_quota_by_pareto_sampling(spark, medium_dir):
    mix = build_weighted_mix(read_table(spark, medium_dir, "documents"))
    rows = (
        mix.allocation()
        .withColumn("drawn", uniform(lit(0), "doc_id", "source", "size"))
        .collect()
    )
    sample_sizes = mix.sample_sizes().collect()
    assert sum(0 < quota < count for *_, count, quota in sample_sizes) > 100
    for source, size_class, count, quota in sample_sizes:
        group = [row for row in rows if row.source == source]
        base_copies, fraction = divmod(group[0].target / group[0].source_size, 1)
        mean = (
            sum(row.size**2 / (row.size + STUB_WORDS) for row in group)
            / group[0].source_size
        )

        def odds_ratio(row):
            weight = row.size / (row.size + STUB_WORDS)
            prob = (
                fraction * weight / mean
                if fraction <= mean
                else 1 - (1 - fraction) * (1 - weight) / (1 - mean)
            )
            return prob and row.drawn / (1 - row.drawn) * (1 - prob) / prob

        stratum = sorted(
            (row for row in group if floor(4 * log2(row.size + 0.5)) == size_class),
            key=odds_ratio,
        )
        assert [row.copies - base_copies for row in stratum] == [1] * quota + [0] * (
            count - quota
        )


def test_source_with_zero_or_missing_weight_gets_no_allocation(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("gone", 9.0)], "source string, weight double"
    )
    rows = (
        SourceMix(make_sizes_df(spark, [("a", 10), ("b", 50), ("c", 50)]), weights_df)
        .allocation()
        .collect()
    )
    assert {row.source: (row.target, row.taken) for row in rows} == {
        "a": (30, 30),
        "b": (0, 0),
        "c": (0, 0),
    }


def test_edge_case_rows_are_mixed_as_allocated(spark):
    df = make_edge_case_documents(spark)
    mix = build_weighted_mix(df)
    allocation = mix.allocation().collect()
    mixed_df = mix.apply(df)
    assert len(allocation) == df.count() and {
        row.copies for row in allocation if row.size == 0
    } == {0}
    expected = Counter(
        (row.doc_id, copy + 1) for row in allocation for copy in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "copy_").collect())) == expected
        and expected[None, 3] == 1
    )
    assert mixed_df.columns == [*df.columns, "copy_"] and "copy" in CONFLICTING_COLUMNS


def test_empty_input_returns_empty_allocation(spark):
    assert build_weighted_mix(documents(spark, [])).allocation().collect() == []
