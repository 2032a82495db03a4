"""Name matching tests against a brute-force all-pairs reference. All names and misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import player, read_table, spell, valuation, write_sources
from touchline.functions.similarity import ratio, weighted_ratio, weighted_score
from touchline.operators.matching.components import connected_components
from touchline.operators.matching.resolution import (
    prepare_choices,
    fuzzy_best_match,
    resolve_names,
    find_weighted_matches,
)
from touchline.operators.matching.segments import Gap, cuts
from touchline.operators.matching.vocabulary import Vocabulary
from touchline.operators.matching.weighted_candidates import (
    Sides,
    join_name_forms,
    build_name_forms,
    generate_weighted_candidates,
)
from touchline.plans.linking.clubs import resolve_club_names
from touchline.plans.linking.spellings import (
    approx_player_name_match,
    player_name_clusters,
    player_name_match,
)
from touchline.plans.load.valuations import conform_valuations

LETTERS = "abcdeABéš𝒜 "
names = st.lists(st.text("abcé𝒜", min_size=1, max_size=9), min_size=1, max_size=4).map(
    " ".join
)


def add_typos(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + name[pos + rng.randrange(2) :]
        )
    return name


def generate_name_variants(seed, lengths):
    """Generate variants of random names of the given lengths, scoring above and below the usual thresholds."""
    rng = random.Random(seed)
    originals = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    variants = {
        add_typos(rng, name, rng.randrange(2 + len(name) // 4))
        for name in originals
        for _ in range(5)
    }
    return sorted(variants - {""})


def generate_word(rng):
    return "".join(
        rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(3, 5))
    ).title()


def make_names_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "place int, name string")


@settings(max_examples=500, deadline=None)
@given(names, names)
def test_similarity_scores_match_brute_force(a, b):
    expected = brute_force.weighted_ratio(a, b)
    assert ratio(a, b) == float(brute_force.ratio(a, b))
    assert weighted_ratio(a, b, -1) == float(expected)
    assert weighted_ratio(a, b, 85) == (float(expected) if expected > 85 else None)


def test_score_threshold_is_exclusive():
    assert weighted_ratio("Northbrigde", "Northbridge") == 2000 / 22
    assert weighted_ratio("a" * 17 + "xyz", "a" * 17 + "uvw") == 85
    assert weighted_ratio("a" * 17 + "xyz", "a" * 17 + "uvw", 85) is None


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.text("ab", min_size=1, max_size=9),
    st.integers(0, 1),
)
def test_cuts_yield_full_alignment_iff_lcs_is_long_enough(a, b, extra):
    def can_align(gaps):
        matching_cuts = (
            cut
            for cut in cuts(gaps)
            if a[cut.left :][: cut.width] == b[cut.right :][: cut.width]
        )
        return any(not cut.gaps or can_align(cut.gaps) for cut in matching_cuts)

    lcs_length = int(brute_force.ratio(a, b) * (len(a) + len(b)) / 200)
    for min_lcs in {
        max(lcs_length - 1, 1),
        min(max(lcs_length + extra, 1), len(a), len(b)),
    }:
        assert can_align((Gap(0, 0, len(a) - min_lcs, len(b) - min_lcs, min_lcs),)) == (
            min_lcs <= lcs_length
        )


def test_false_positive_candidates_grow_under_20x_for_10x_clubs(spark):
    def count_false_positives(num_clubs):
        rng = random.Random(num_clubs)
        clubs = {
            f"{generate_word(rng)} {rng.choice(['United', 'City', 'Athletic', 'Rovers'])}"
            for _ in range(num_clubs)
        }
        official_names = {
            f"{add_typos(rng, club, 1)}{rng.choice(['', ' Football 1900'])}"
            for club in sorted(clubs)
        }
        choices = prepare_choices(make_names_df(spark, clubs), "name", "place", ())
        sides = Sides.of(make_names_df(spark, official_names).drop("place"), choices)
        candidates = sides.named(join_name_forms(sides, 85))
        matches = candidates.filter("may_match").filter(
            weighted_score("name", "choice", 85).isNotNull()
        )
        return candidates.count() - matches.count()

    assert count_false_positives(10_000) < 20 * count_false_positives(1_000)


@pytest.mark.parametrize("threshold", [85, 80, 67, 55])
def test_weighted_matches_are_exactly_the_pairs_above_threshold(spark, threshold):
    spellings = {
        " ".join(name.split())
        for name in generate_name_variants(4, [1, 2, 2, 3, 5, 8, 8, 12, 17, 26])
    } - {""}
    spellings = sorted(spellings | {"b a c", "c b a a", "ab ba"})
    scores = {
        pair: brute_force.weighted_ratio(*pair) for pair in product(spellings, repeat=2)
    }
    df = make_names_df(spark, [*spellings, None, ""])
    matches = find_weighted_matches(
        df, "name", prepare_choices(df, "name", "place", ()), threshold
    )
    assert_same_rows(
        matches,
        [(*pair, float(score)) for pair, score in scores.items() if score > threshold],
    )


@pytest.mark.parametrize("threshold", [85, 55])
def test_finds_all_and_best_matches_for_names_with_frequent_tokens(spark, threshold):
    rng = random.Random(6)
    words = [
        "United",
        "City",
        "Real",
        "1900",
        "SV",
        "Wanderers",
        *[generate_word(rng) for _ in range(8)],
    ]
    sampled_names = (
        " ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(160)
    )
    sampled_names = [
        *sampled_names,
        *(" ".join(rng.sample(words[:11], rng.randint(8, 10))) for _ in range(12)),
    ]
    spellings = {
        " ".join(add_typos(rng, name, rng.randrange(3)).split())
        for name in sampled_names
    }
    spellings = rng.sample(sorted(spellings - {""}), len(spellings - {""}))
    official_df = make_names_df(spark, spellings[::2])
    squads = spellings[1::2]
    choices = prepare_choices(make_names_df(spark, squads), "name", "place", ())
    scored_pairs = [
        (a, b, float(brute_force.weighted_ratio(a, b)))
        for a, b in product(spellings[::2], squads)
    ]
    expected_matches = [row for row in scored_pairs if row[2] > threshold]
    assert_same_rows(
        find_weighted_matches(official_df, "name", choices, threshold), expected_matches
    )
    best_by_name = {
        row[0]: row
        for row in reversed(sorted(expected_matches, key=lambda row: -row[2]))
    }
    assert_same_rows(
        fuzzy_best_match(official_df, "name", choices, threshold).drop("spelling"),
        best_by_name.values(),
    )


@pytest.mark.parametrize("most_bits", [64, 1 << 20])
def test_vocabulary_has_no_false_negatives_even_when_saturated(spark, most_bits):
    rng = random.Random(3)
    spellings = [
        [f"{generate_word(rng)} {generate_word(rng)}" for _ in range(200)]
        for _ in range(2)
    ]
    spellings[0] += ["z\x1fa\xa0 b", " 𝒜 \uffee é "]
    left, right = (make_names_df(spark, side) for side in spellings)
    sides = Sides.of(left.drop("place"), prepare_choices(right, "name", "place", ()))
    for vocabulary, own_names, other_names in zip(
        Vocabulary.by_side(sides.names, most_bits), spellings, spellings[::-1]
    ):
        assert all(
            text in vocabulary
            for name in own_names
            for text in (name, " ".join(sorted(name.split())), *name.split())
        )
        assert most_bits == 64 or sum(name in vocabulary for name in other_names) < 5


def test_windows_and_tokens_absent_from_other_side_are_not_indexed(spark):
    rng = random.Random(5)
    squads = sorted(
        {
            f"{generate_word(rng)} {generate_word(rng)}"[: rng.randint(12, 17)]
            for _ in range(100)
        }
    )
    official_names = [
        f"{generate_word(rng)} {generate_word(rng)} {squad} {generate_word(rng)}"
        for squad in squads
    ]
    df = make_names_df(spark, official_names)
    choices = prepare_choices(make_names_df(spark, squads), "name", "place", ())
    # Without pruning, each official name has about 300 substring windows and 32 token subsets.
    assert build_name_forms(Sides.of(df.drop("place"), choices), 85).count() < 60 * len(
        official_names
    )
    expected = [
        (a, b, float(brute_force.weighted_ratio(a, b)))
        for a, b in zip(official_names, squads)
    ]
    assert_same_rows(
        fuzzy_best_match(df, "name", choices, 85).drop("spelling"), expected
    )


def test_exact_match_skips_fuzzy_search_but_its_choice_can_match_other_names(spark):
    choices = prepare_choices(
        make_names_df(spark, ["Westvale Town", "Westvale", "FC Westvale"]),
        "name",
        "place",
        ["FC"],
    )
    official_df = make_names_df(spark, ["Westvale", "Westvales"]).drop("place")
    candidates = generate_weighted_candidates(
        Sides.of(official_df, choices), 85, best_only=True
    )
    assert [row.choice for row in candidates.filter("name = 'Westvale'").collect()] == [
        "Westvale"
    ]
    expected = [
        ("Westvale", "Westvale", "Westvale", 100.0),
        ("Westvales", "Westvale", "Westvale", 1600 / 17),
    ]
    assert_same_rows(fuzzy_best_match(official_df, "name", choices, 85), expected)


def test_load_applies_only_default_aliases_unless_overridden(spark, tmp_path):
    rows = {
        "players": [player(1, "Ana", "Lee")],
        "clubs": [{"club_id": 1, "name": "FC Bayern München"}],
        "competitions": [{"competition_id": "T1", "name": "bundesliga"}],
        "player_valuations": [valuation(1, 1, "2020-06-01", 5, club=1)],
        "player_possession": [spell(1, "Bo Kim", 2020, squad="Bayern München")],
    }
    source_dir = write_sources(tmp_path, rows)
    assert_same_rows(
        resolve_club_names(spark, source_dir),
        [(1, "Bayern München", "Bayern München", "fuzzy", 100.0)],
    )
    assert (
        conform_valuations(spark, source_dir, aliases={"Bayern München": "Munich"})
        .first()
        .club_name
        == "Munich"
    )


def test_alias_overrides_exact_match_and_ties_use_first_seen_choice(spark):
    squads_df = make_names_df(spark, ["Westvale", "FC Eastmoor Z", "Eastmoor A", None])
    choices = prepare_choices(squads_df, "name", "place", ["FC"])
    official_df = make_names_df(
        spark, ["Westvale FC", "Eastmoor", "Quiburg fc", "FC", None]
    )
    resolved_df = resolve_names(
        official_df, "name", choices, {"Westvale": "The 'Vale'"}, ["FC"], 85
    )
    expected = [
        (0, "The 'Vale'", "alias", None, None),
        (1, "Eastmoor Z", "fuzzy", 95.0, "FC Eastmoor Z"),
        (2, "Quiburg", "none", None, None),
        (3, "", "none", None, None),
        (4, None, "none", None, None),
    ]
    assert_same_rows(
        resolved_df.select("place", "resolved_name", "method", "score", "spelling"),
        expected,
    )


def test_connected_components_handle_chains_and_hubs_without_crossing_blocks(spark):
    chain_nodes = random.Random(5).sample(range(300), 300)
    edges = [("chain", a, b) for a, b in zip(chain_nodes, chain_nodes[1:])]
    edges += [("hub", 99, leaf) for leaf in range(10, 30)] + [
        ("hub", 1, 2),
        ("hub", 2, 1),
        ("hub", 3, 3),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "block string, a int, b int"), "a", "b", ["block"]
    )
    expected = [("chain", node, 0) for node in range(1, 300)] + [
        ("hub", node, 10) for node in [*range(11, 30), 99]
    ]
    assert_same_rows(roots, [*expected, ("hub", 2, 1)])


@pytest.fixture(scope="module")
def market(awkward_dir):
    return run_reference_sql(
        awkward_dir,
        "named_players",
        "SELECT player_id, player, country_of_citizenship FROM result",
    )


def test_player_name_match_returns_best_match_within_country(
    spark, awkward_dir, market
):
    first_country_sql = "arg_min(country, row_order) FILTER (country IS NOT NULL)"
    query = f"SELECT player, {first_country_sql} FROM player_standard_stats ANTI JOIN result USING (player) GROUP BY 1"
    expected = []
    for name, country in run_reference_sql(awkward_dir, "named_players", query):
        candidates = [
            (-brute_force.ratio(name, choice), player_id, choice)
            for player_id, choice, citizenship in market
            if citizenship == country
        ]
        neg_score, player_id, choice = min(candidates, default=(0, None, None))
        is_match = country is not None and -neg_score > 85
        expected.append(
            (name, country, player_id, choice, float(-neg_score))
            if is_match
            else (name, country, None, None, None)
        )
    assert any(row[2] for row in expected)
    assert_same_rows(player_name_match(spark, awkward_dir), expected)


def test_approx_player_name_match_searches_all_players(spark, awkward_dir, market):
    unmatched_names = {
        row[0]
        for row in run_reference_sql(
            awkward_dir, "statistics_rows", "SELECT player FROM result"
        )
    }
    unmatched_names -= {name for _, name, _ in market}
    scored_pairs = [
        (name, player_id, choice, float(brute_force.ratio(name, choice)))
        for name in unmatched_names
        for player_id, choice, _ in market
    ]
    assert_same_rows(
        approx_player_name_match(spark, awkward_dir),
        [row for row in scored_pairs if row[3] > 85],
    )


def test_player_name_clusters_match_brute_force(spark, awkward_dir, market):
    stats_players = run_reference_sql(
        awkward_dir,
        "named_players",
        "SELECT player, country FROM player_standard_stats",
    )
    nodes = {
        node
        for node in [*stats_players, *[row[1:] for row in market]]
        if node[0] and node[1] is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if a[1] == b[1] and brute_force.ratio(a[0], b[0]) > 85
    ]
    root_by_node = brute_force.min_node_by_component(nodes, edges)
    sizes = Counter(root_by_node.values())
    assert edges
    assert_same_rows(
        player_name_clusters(spark, awkward_dir),
        [(*n, root_by_node[n][0], sizes[root_by_node[n]]) for n in nodes],
    )
