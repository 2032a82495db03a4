"""Test reports on four synthetic players against hand-calculated results."""

import pytest

from tests.compare import assert_same_rows
from tests.tables import player, spell, valuation, write_sources
from touchline.plans.linking.clubs import club_match_evidence
from touchline.plans.load.cohort import cohort_bias_audit
from touchline.plans.mart.reports import league_move_effects, value_cube
from touchline.plans.mart.squads import squad_value_snapshots
from touchline.plans.quality.keys import valuation_choice_audit

MILLION = 1_000_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the source tables and return their directory.

    Ana changes league and rises from 2 to 10 million. Bo stays and rises from 4 to 5. Cy's first valuation is null.
    """
    spells = [
        spell(1, "Ana Lee", 2020),
        spell(2, "Ana Lee", 2021, comp="La Liga", squad="Eastmoor"),
        spell(3, "Bo Kim", 2020, general_position=None),
        spell(4, "Bo Kim", 2021, general_position=None),
        spell(5, "Cy Ode", 2020, squad="Zell"),
    ]
    tables = {
        "players": [
            player(1, "Ana", "Lee"),
            player(2, "Bo", "Kim"),
            player(3, "Cy", "Ode"),
            player(4, "Cy", "Ode"),
        ],
        "clubs": [
            {"club_id": 1, "name": "Northbridge FC"},
            {"club_id": 2, "name": "Quiburg"},
        ],
        "competitions": [{"competition_id": "T1", "name": "serie-a"}],
        "player_valuations": [
            valuation(1, 1, "2020-12-01", 2 * MILLION, club=1),
            valuation(2, 1, "2020-06-01", 1 * MILLION, club=1),
            valuation(3, 1, "2021-06-01", 10 * MILLION, club=2),
            valuation(4, 2, "2020-06-01", 4 * MILLION, club=1),
            valuation(5, 2, "2020-12-01", 1 * MILLION, club=1),
            *[valuation(6, 2, "2021-06-01", 5 * MILLION, club=1)] * 2,
            valuation(7, 3, "2020-06-01", None, club=2),
            valuation(8, 4, "2020-07-01", 7 * MILLION, club=1),
        ],
        "player_standard_stats": spells,
        "player_possession": spells,
    }
    return write_sources(tmp_path_factory.mktemp("worked"), tables)


def test_league_move_effects_compare_movers_with_stayers(spark, folder):
    expected = [
        ("Serie A", "La Liga", 1, 1, 8.0, 7.0),
        ("Serie A", "Serie A", 1, 1, 1.0, 0.0),
    ]
    assert_same_rows(league_move_effects(spark, folder), expected)


def test_valuation_audit_measures_impact_of_using_first_valuation(spark, folder):
    expected = [(2020, 3, 3, 1, 1, 1, -1.5, 1.5), (2021, 2, 0, 0, 0, 0, 0.0, 0.0)]
    assert_same_rows(valuation_choice_audit(spark, folder), expected)


def test_cohort_selection_breaks_ties_by_name(spark, folder):
    expected = [
        ("role", "Forward", 3, 2, 200 / 3, 6.0, None),
        ("role", None, 2, 0, 0.0, None, 4.5),
        ("competition", "Serie A", 4, 1, 25.0, 2.0, 4.5),
        ("competition", "La Liga", 1, 1, 100.0, 10.0, None),
        ("season", "2020", 3, 1, 100 / 3, 2.0, 4.0),
        ("season", "2021", 2, 1, 50.0, 10.0, 5.0),
    ]
    assert_same_rows(cohort_bias_audit(spark, folder, size=2), expected)


def test_value_cube_distinguishes_null_role_from_subtotal(spark, folder):
    cube = value_cube(spark, folder).collect()
    expected = [
        (3, "Forward", None, None, 2, 1, 12 * MILLION, 10 * MILLION, 6.0, 6.0),
        (3, None, None, None, 2, 1, 9 * MILLION, 5 * MILLION, 4.5, 4.5),
        (5, None, "Serie A", None, 3, 2, 11 * MILLION, 5 * MILLION, 11 / 3, 4.0),
        (5, None, "La Liga", None, 1, 1, 10 * MILLION, 10 * MILLION, 10.0, 10.0),
        (7, None, None, None, 4, 2, 21 * MILLION, 10 * MILLION, 5.25, 4.5),
    ]
    assert_same_rows([row for row in cube if row.rolled_up in (3, 5, 7)], expected)
    assert len(cube) == 4 + 3 + 4 + 2 + 3 + 2 + 2 + 1


def test_club_match_evidence_reports_majority_and_tied_votes(spark, folder):
    expected = [
        (1, "Northbridge", "fuzzy", "Northbridge", 3, 4, True),
        (2, "Quiburg", "none", "Eastmoor", 1, 2, False),
    ]
    assert_same_rows(club_match_evidence(spark, folder), expected)


def test_valuation_expires_after_configured_months(spark, tmp_path):
    updates = [
        (1, "2020-01-31", 10, 7),
        (1, "2020-03-01", 14, 7),
        (1, "2020-06-09", 20, 7),
        (2, "2020-06-01", None, 8),
    ]
    tables = {
        "player_valuations": [
            valuation(line, *update) for line, update in enumerate(updates)
        ]
    }
    snapshots = squad_value_snapshots(spark, write_sources(tmp_path, tables), months=2)
    expected = [
        (7, 1, 1, 10, 10, 0, 0),
        (7, 2, 1, 10, 0, 0, 0),
        (7, 3, 1, 14, 0, 0, 4),
        (7, 4, 1, 14, 0, 0, 0),
    ]
    expected += [(7, 5, 0, 0, 0, 14, 0), (7, 6, 1, 20, 20, 0, 0), (8, 6, 1, 0, 0, 0, 0)]
    assert_same_rows(
        [(row.club_id, row.month_end.month, *row[3:]) for row in snapshots.collect()],
        expected,
    )
