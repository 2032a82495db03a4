from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    reference_split_words,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from touchline.llm import near_duplicates as grouping
from touchline.llm.jobs import near_duplicates
from touchline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from touchline.llm.superminhash import hashed_shingle_sets, compute_signatures
from touchline.llm.union_find import find_component_roots
from touchline.llm.words import GOLDEN_RATIO, mix64
from touchline.runtime import BROADCAST_BYTES_KEY, measure

FRAGMENTS = ["a", "A", "É", "é", " ", "\v", "\xa0", "\0", "long" * 9]


def shingles(text, width):
    words = reference_split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts, width):
    sets, roots = [shingles(text, width) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots = [new_root if root == old_root else root for root in roots]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def groups(spark, texts, similarity):
    return sorted(
        map(
            tuple,
            find_near_duplicate_groups(documents(spark, texts), similarity).collect(),
        )
    )


def reference_signature(elements, n_slots):
    signature = [2**63 - 1] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        draws = mix64(
            element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_RATIO
        ).tolist()
        for rank, draw in enumerate(draws):
            high_bits, fraction = divmod(draw >> 1, 1 << 40)
            swap_index = rank + (high_bits * (n_slots - rank) >> 23)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 40) + fraction
            )
    return signature


@pytest.mark.parametrize("slots", [24, 300])
def test_early_stopping_preserves_signatures(slots):
    sizes = np.array([1, 0, 3, 40, 200])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    expected = [
        reference_signature(part, slots)
        for part in np.split(elements, np.cumsum(sizes)[:-1])
    ]
    assert compute_signatures(elements, sizes, slots).tolist() == expected
    assert compute_signatures(elements, sizes, slots, chunk=7).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        compute_signatures(part.ravel(), np.full(2000, 30), 64)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / 64
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_cardinality(texts, width):
    hashes, sizes = hashed_shingle_sets(pa.array(texts), width)
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]
    assert len(set(hashes)) == len(
        set().union(*[shingles(text, width) for text in texts])
    )


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_groups(
        [row["text"] for row in read_sample_rows(small_dir)], 2
    )
    assert sorted(map(tuple, near_duplicates(spark, small_dir).collect())) == expected


def test_skewed_buckets_chains_and_near_misses_match_brute_force(spark, configured):
    rng = Random(5)
    base_text = generate_text(rng, 60)
    passage = generate_text(rng, 50)
    chain = generate_text(rng, 200).split()
    texts = [
        replace_random_words(rng, base_text, rng.uniform(0, 0.12)) for _ in range(250)
    ] + [base_text] * 50
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 14))}" for _ in range(80)]
    texts += [" ".join(chain[start : start + 50]) for start in range(0, 150, 5)]
    rng.shuffle(texts)
    with configured({BROADCAST_BYTES_KEY: "-1"}):
        assert groups(
            spark, texts, SimilarityConfig(2, block_shingles=1500)
        ) == brute_force_groups(texts, 2)


def test_prunes_template_only_candidates_without_missing_duplicates(spark, monkeypatch):
    rng = Random(6)
    visit_counts = []
    original_visit = grouping._visit
    template = generate_text(rng, 90)
    texts = [f"{template} {generate_text(rng, 30)}" for _ in range(4000)]

    def visit_spy(stored, members, planned, similarity):
        visit_counts.append(planned.distinct().count())
        return original_visit(stored, members, planned, similarity)

    monkeypatch.setattr(grouping, "_visit", visit_spy)
    actual = groups(
        spark, texts + [f"{text} again" for text in texts[:20]], SimilarityConfig(2)
    )
    assert [row[2] for row in actual] == [*range(4000), *range(20)] and sum(
        visit_counts
    ) < 400


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "SHORT",
        "short\n",
        "É",
        "é",
    ]
    assert [row[2] for row in groups(spark, texts, SimilarityConfig(2))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_connected_components_merge_across_partitions(spark, as_if_large):
    edges = [(node + 1, node) for node in range(12) if node != 6]
    roots = dict(
        find_component_roots(
            measure(spark.createDataFrame(edges, "node long, root long"))
        ).collect()
    )
    assert roots == {
        node: 0 if node < 7 else 7 for node in range(13) if node not in (0, 7)
    }


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    assert sorted(
        map(tuple, find_near_duplicate_groups(df).collect())
    ) == brute_force_groups(EDGE_CASE_TEXTS, 5)
    duplicates_df = df.filter("doc_id IN (1, 9)").withColumn("doc_id", df.doc_id + 100)
    deduped_df = drop_near_duplicates(df.unionByName(duplicates_df))
    assert deduped_df.columns == df.columns
    assert [
        row.doc_id for row in deduped_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, *range(10), 101]


def test_empty_input_returns_no_groups(spark):
    assert groups(spark, [], SimilarityConfig()) == []
