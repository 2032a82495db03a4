"""Compare the prefix trie with a reference built one turn at a time. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_split_words,
    read_sample_rows,
    with_conflicting_columns,
)
from touchline.llm.jobs import conversation_trie
from touchline.llm.prefix_trie import build_trie, build_turn_sequences


def reference_sequences(rows):
    """Return each conversation's (role, text) pairs in turn order."""
    sequences = defaultdict(list)
    valid = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(
        valid, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        sequences[conv_id].append((role, text))
    return sequences


def reference_trie(sequences):
    """Insert each conversation into an in-memory trie and return one row per node."""
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(sequences.items()):
        parent_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (parent_id, turn) not in node_ids:
                node_ids[parent_id, turn] = len(nodes)
                nodes.append(
                    {
                        "parent": parent_id,
                        "depth": depth,
                        "words": len(reference_split_words(turn[1])),
                    }
                )
                nodes[-1] |= {
                    "members": [],
                    "ends": [],
                    "children": 0,
                    "leaves": 0,
                    "saved": 0,
                }
            parent_id = node_ids[parent_id, turn]
            nodes[parent_id]["members"].append(conv_id)
        nodes[parent_id]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        leaves = node["leaves"] or 1
        saved = node["saved"] + (len(node["members"]) - 1) * node["words"]
        parent = None if node["parent"] is None else nodes[node["parent"]]
        if parent:
            parent.update(
                children=parent["children"] + 1,
                leaves=parent["leaves"] + leaves,
                saved=parent["saved"] + saved,
            )
        counts = len(node["members"]), node["children"], leaves, saved
        digest = sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append(
            (
                node["members"][0],
                node["depth"],
                parent and parent["members"][0],
                *counts,
                digest,
            )
        )
    return rows


def make_trie(spark, rows, **options):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return build_trie(
        build_turn_sequences(
            with_conflicting_columns(df.selectExpr("*", "1 AS depth"))
        ),
        **options,
    )


def assert_matches_reference(trie, rows):
    assert_same_rows(
        trie.nodes.drop("node", "parent"), reference_trie(reference_sequences(rows))
    )


def test_sample_conversations_match_reference(spark, medium_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(medium_dir, "conversations")
    ]
    assert_same_rows(
        conversation_trie(spark, medium_dir).drop("node", "parent"),
        reference_trie(reference_sequences(rows)),
    )


@pytest.mark.parametrize("run_length", [4, 512])
def test_handles_branching_at_every_depth(spark, as_if_large, run_length):
    rng = Random(run_length)
    sequences = [["a b"] * 63, ["a b"] * 64]
    for _ in range(80):
        base = rng.choice(sequences)
        suffix = rng.choices(["a b", "c", "d e f"], k=rng.choice([0, 1, 2, 9]))
        sequences.append(base[: rng.randint(1, len(base))] + suffix)
    rows = [
        (7 * n - 99, 3 * turn, "user", text)
        for n, seq in enumerate(sequences)
        for turn, text in enumerate(seq)
    ]
    assert_matches_reference(
        make_trie(spark, rng.sample(rows, len(rows)), run_length=run_length), rows
    )


def test_handles_edge_case_turns(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, None, None),
        (4, 5, "", ""),
        (None, 0, "user", "lost"),
        (5, 0, "a", "b"),
        (6, 0, "ab", ""),
    ]
    rows += [
        (7, 0, "user", "z"),
        (7, 0, "user", "y"),
        (7, 0, "user", "y"),
        (7, None, "user", "first"),
    ]
    rows += [
        (8, turn, "user", text) for turn, text in enumerate(["first", "y", "y", "z"])
    ]
    trie = make_trie(spark, rows)
    assert_matches_reference(trie, rows)
    assert_same_rows(
        trie.paths.groupBy("node").count(), trie.nodes.select("node", "n_convs")
    )


def test_handles_very_long_and_heavily_duplicated_conversations(spark):
    rows = [(0, turn, "user", "again") for turn in range(5_000)] + [
        (1, turn, "user", "again") for turn in range(700)
    ]
    rows += [(-(i**3), 0, "user", "again") for i in range(1, 3_000)]
    assert_matches_reference(make_trie(spark, rows), rows)


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    assert make_trie(spark, []).nodes.count() == 0
    df = spark.sql(
        "SELECT * FROM VALUES (9, 0, 'user', 'a'), (10, 0, 'user', 'b') AS t(conv_id, turn, role, text)"
    )
    nodes_df = build_trie(build_turn_sequences(df).filter("depth = 0")).nodes
    assert_same_rows(nodes_df.drop("node", "parent"), reference_trie({9: [], 10: []}))
