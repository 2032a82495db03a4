"""Mix sources to target weights using whole-copy replication and Pareto order sampling (Rosén, 1997)."""

from collections.abc import Mapping, Sequence
from math import ceil, floor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    pandas_udf,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType

from touchline.functions.text import quoted
from touchline.llm.frames import uniform
from touchline.llm.words import word_count
from touchline.operators.joins import join_group_summary
from touchline.operators.prefix_sums import with_prefix_sums
from touchline.runtime import (
    materialize_iteration_state,
    prepare_lookup_table,
    materialize,
    measure,
)

# A document with this many words has half the sampling weight of a very long one.
STUB_WORDS = 100
# Document sizes within a size class differ by less than 20%.
CLASSES_PER_DOUBLING = 4

_CLASS_KEYS = ("source", "size_class")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id`, `source` and `size` in words. Null text has size 0."""
    return materialize_iteration_state(
        documents.select("doc_id", "source", word_count().alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` to the sources round-robin, in code point order with nulls last."""
    sources = _running_sums(
        sizes.select("source").distinct(),
        [asc_nulls_last("source")],
        {"sources": lit(1)},
    )
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    return sources.select(
        "source", weights[col("sources_before") % len(weight_cycle)].alias("weight")
    )


class SourceMix:
    """A sampling plan of copies per document, built from `compute_document_sizes` output and per-source weights.

    The word budget is `share` times the corpus size, allocated by weight. Each target is capped at `max_copies` times
    its source's size, and the excess is redistributed by weight. Sources without a positive weight are excluded.

    Each document first gets the whole copies guaranteed by its source's target. The remainder is sampled with
    inclusion probabilities that favour longer documents, scaled so that the expected word count meets the
    target. Documents are stratified into size classes, and `quotas` fixes each class's sample size up front.
    Exactly that many documents are selected, taking those with the lowest ratio of random odds to inclusion odds.
    Sizes within a class are similar, so the word count is close to the target whichever documents are selected.

    A null source is treated as a regular source. Documents without words are never selected, and long documents
    are never split. Rows with the same `doc_id`, `source` and size, including null ids, tie and are sampled together.
    The random draw depends only on those values and `seed`. Empty input produces no rows.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ):
        self._sizes = sizes.withColumn("size_class", _size_class(col("size")))
        self._seed = seed
        source_targets = measure(
            _compute_source_targets(sizes, weights, share, max_copies)
        )
        classes = prepare_lookup_table(
            _compute_class_quotas(self._sizes, source_targets.for_join())
        )
        cutoffs = self._cuts(join_group_summary(self._sizes, classes, _CLASS_KEYS))
        self._plan = prepare_lookup_table(
            join_group_summary(classes, cutoffs, _CLASS_KEYS, "left")
        )

    def sample_sizes(self) -> DataFrame:
        """Return the document count (`documents`) and sample size (`quota`) for each `source` and `size_class`."""
        return self._plan.select(*_CLASS_KEYS, "documents", "quota")

    def allocation(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `copies`."""
        rows = join_group_summary(self._sizes, self._plan, _CLASS_KEYS).withColumn(
            "copies", self._copies(col("size"))
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per planned copy of each document, with all input columns and a `copy` number.

        Underscores are appended to `copy` if the column already exists. Rows are sampled by comparing their ranking
        with the class cutoff, so the text only needs to be joined to the per-class plan.
        """
        prefix = "plan" + "_" * max(map(len, documents.columns))
        copy_col = "copy"
        while copy_col in map(str.lower, documents.columns):
            copy_col += "_"
        plan = self._plan.toDF(*[prefix + name for name in self._plan.columns])
        size = col(f"{prefix}size")
        join_conditions = [
            key.eqNullSafe(col(prefix + name))
            for name, key in zip(_CLASS_KEYS, (col("source"), _size_class(size)))
        ]
        rows = documents.withColumn(f"{prefix}size", word_count()).join(
            plan, join_conditions
        )
        copy_numbers = array_remove(sequence(lit(0), self._copies(size, prefix)), 0)
        return rows.select(
            *map(quoted, documents.columns), explode(copy_numbers).alias(copy_col)
        )

    def _cuts(self, rows: DataFrame) -> DataFrame:
        """Compute each class's cutoff (`cut`), the highest ranking value included in its sample."""
        rows = rows.where("quota > 0").withColumn("ranking", self._ranking(col("size")))
        # Ranking values are roughly uniform, so a class of n rows gets √n buckets of about √n rows.
        bucket = F.floor(col("ranking") * sqrt("documents"))
        rows = with_prefix_sums(
            rows, _CLASS_KEYS, bucket, ["ranking"], {"rows": lit(1)}
        )
        return (
            rows.where("rows_before < quota")
            .groupBy(*_CLASS_KEYS)
            .agg(F.max("ranking").alias("cut"))
        )

    def _ranking(self, size: Column, prefix: str = "") -> Column:
        """Return the ratio of random odds to inclusion odds, mapped to [0, 1] while preserving order within a class."""
        random_value = uniform(lit(self._seed), "doc_id", "source", size)
        ratio = (
            _odds(random_value)
            / _odds(_inclusion_probability(size, prefix))
            * _odds(col(f"{prefix}rate"))
        )
        return 1 - 1 / (1 + ratio)

    def _copies(self, size: Column, prefix: str = "") -> Column:
        cutoff = col(f"{prefix}cut")
        sampled = when(
            cutoff.isNotNull(), (self._ranking(size, prefix) <= cutoff).cast("int")
        ).otherwise(0)
        return when(size > 0, col(f"{prefix}certain") + sampled).otherwise(0)


def quotas(classes: Sequence[Mapping[str, float]]) -> list[int]:
    """Compute sample sizes for a source's classes, longest first, from their `documents`, `words` and `expected` words.

    Each quota is the rounded expected document count. The rounding error, in words, carries over to the shorter
    classes, and the rounding direction is reversed if they could not absorb it.
    """
    remaining_target, remaining_words = (
        sum(stats[name] for stats in classes) for name in ("expected", "words")
    )
    sample_sizes, word_deficit = [], 0.0
    for stats in classes:
        mean_size, word_deficit, remaining_words = (
            stats["words"] / stats["documents"],
            word_deficit + stats["expected"],
            remaining_words - stats["words"],
        )
        exact_quota = (
            min(max(word_deficit / mean_size, 0), stats["documents"])
            if mean_size
            else 0
        )
        errors = {
            n: max(
                n * mean_size - remaining_target,
                remaining_target - n * mean_size - remaining_words,
                0,
            )
            for n in (floor(exact_quota), ceil(exact_quota))
        }
        sample_sizes.append(
            min(errors, key=lambda n: (errors[n], abs(n - exact_quota)))
        )
        word_deficit, remaining_target = (
            word_deficit - sample_sizes[-1] * mean_size,
            remaining_target - sample_sizes[-1] * mean_size,
        )
    return sample_sizes


def _compute_class_quotas(sizes: DataFrame, source_targets: DataFrame) -> DataFrame:
    """Compute each class's `documents` count, inclusion `rate` and `quota`, joined with its source's columns."""

    @pandas_udf(ArrayType(LongType()))
    def compute_source_quotas(classes_by_source: pd.Series) -> pd.Series:
        return classes_by_source.map(quotas)

    size = col("size")
    expected_words = F.sum(
        _to_decimal(when(size > 0, size * _inclusion_probability(size)).otherwise(0))
    ).cast("double")
    agg_exprs = (
        count("*").alias("documents"),
        F.sum(size).alias("words"),
        expected_words.alias("expected"),
    )
    classes = (
        join_group_summary(sizes, source_targets, ["source"])
        .groupBy(*_CLASS_KEYS)
        .agg(*agg_exprs)
    )
    longest_first = sort_array(
        collect_list(struct("size_class", "documents", "words", "expected")), asc=False
    )
    classes_by_source = (
        classes.groupBy("source")
        .agg(longest_first.alias("class"))
        .withColumn("quota", compute_source_quotas("class"))
    )
    class_quotas = classes_by_source.select(
        "source", inline(arrays_zip("class", "quota"))
    ).selectExpr(
        "source",
        "class.size_class",
        "class.documents",
        "try_divide(class.expected, class.words) AS rate",
        "quota",
    )
    return join_group_summary(class_quotas, source_targets, ["source"])


def _size_class(size: Column) -> Column:
    return F.floor(CLASSES_PER_DOUBLING * log2(size + 0.5))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, split into guaranteed whole copies (`certain`) and a `fraction` to sample."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(_to_decimal(col("size") * _length_weight(col("size"))))
        .cast("double")
        .alias("preferred_size"),
    )
    weights = weights.groupBy("source").agg(
        F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources = join_group_summary(sources, weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = sources.withColumn(
        "cap", expr(f"IF(weight > 0, {max_copies} * source_size, 0)")
    )

    # Water-filling: sources reach their caps in this order. Assuming only the preceding sources are capped gives a
    # lower bound on the words per unit of weight, and the largest of these bounds is the exact value.
    amounts = {
        "caps": col("cap"),
        "weights": col("weight"),
        "words": col("source_size"),
    }
    sources = _running_sums(sources, [try_divide("cap", "weight"), "source"], amounts)
    words_per_weight = try_divide(
        share * col("words_total") - col("caps_before"),
        expr("weights_total - weights_before"),
    )
    sources = sources.withColumn(
        "target",
        least("cap", col("weight") * sources.agg(F.max(words_per_weight)).scalar()),
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    return sources.select(
        "source",
        "source_size",
        "target",
        F.floor(rate).cast("int").alias("certain"),
        (rate - F.floor(rate)).alias("fraction"),
        try_divide("preferred_size", "source_size").alias("mean_preference"),
    )


def _running_sums(
    sources: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute prefix sums over all sources, range-partitioned because there may be one source per web host."""
    partitioned = materialize(
        sources.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    return with_prefix_sums(partitioned, [], col("range"), order_by, amounts)


def _length_weight(size: Column) -> Column:
    return size / (size + STUB_WORDS)


def _inclusion_probability(size: Column, prefix: str = "") -> Column:
    """Return a probability that increases with length and whose word-weighted mean equals the source's `fraction`."""
    fraction = col(f"{prefix}fraction")
    mean_weight = col(f"{prefix}mean_preference")
    weight = _length_weight(size)
    return when(fraction <= mean_weight, fraction * weight / mean_weight).otherwise(
        1 - (1 - fraction) * (1 - weight) / (1 - mean_weight)
    )


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(1e-18))


def _to_decimal(amount: Column) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return amount.cast("decimal(18, 8)")
