"""Helpers for building source folders. All players, clubs and malformed values are synthetic test data."""

from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using a raw table's schema. Extra keys are ignored; missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").cast(
        to_arrow_schema(SCHEMAS[name])
    )


def write_sources(folder, rows, base=None, without=()):
    """Write all raw tables not in `without`, appending `rows` (by table name) to the data in folder `base`, if any."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - set(without):
        base_tables = [read_table(base, name)] if base else []
        pq.write_table(
            pa.concat_tables(
                [*base_tables, make_arrow_table(name, rows.get(name, []))]
            ),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def player(player_id, first, last, **overrides):
    return {"player_id": player_id, "first_name": first, "last_name": last, **overrides}


def valuation(row_order, player_id, date, market_value, club=None, competition="T1"):
    return {
        "row_order": row_order,
        "player_id": player_id,
        "date": date,
        "market_value_in_eur": market_value,
        "current_club_id": club,
        "player_club_domestic_competition_id": competition,
    }


def spell(row_order, name, season, **overrides):
    demographics = {
        "nation": "ALD",
        "country": "Aldoria",
        "continent": "Norra",
        "born": "1995",
        "age": 25.0,
    }
    squad_fields = {
        "squad": "Northbridge",
        "comp": "Serie A",
        "general_position": "Forward",
    }
    return {
        "row_order": row_order,
        "player": name,
        "season": season,
        **demographics,
        **squad_fields,
        **overrides,
    }


BASE_ID = 1 << 40
ROW_ORDER_COUNTER = count(1 << 41)

EDGE_CASE_SPELLS = [
    spell(
        -5,
        "Ana Lee",
        2020,
        squad=None,
        comp=None,
        age=nan,
        born=None,
        country=None,
        continent=None,
        nation=None,
    ),
    spell(next(ROW_ORDER_COUNTER), "Ana Lee", 2020, squad=None, comp=None, xg=nan),
    spell(
        next(ROW_ORDER_COUNTER),
        "Ana Lee",
        2020,
        squad="",
        ninety_mins_played=0.0,
        goals=1,
        shots=0,
        tackles=3,
    ),
    spell(
        next(ROW_ORDER_COUNTER),
        "Ana Lee",
        2021,
        born=" +1996.50 ",
        goals_per_90=inf,
        continent="Suda",
        comp="ÿ League",
    ),
    spell(next(ROW_ORDER_COUNTER), "Ana Lee", 2022, born="1996\n"),
    spell(next(ROW_ORDER_COUNTER), "", 2020, squad="Z", general_position="forward"),
    spell(
        next(ROW_ORDER_COUNTER),
        "None",
        2020,
        squad='Ab, "the" \\ Reds\r\n',
        nation="NA",
        age=None,
    ),
    spell(
        next(ROW_ORDER_COUNTER),
        "Solo",
        2020,
        country="Nowhere",
        continent=None,
        squad="Qx",
    ),
    spell(next(ROW_ORDER_COUNTER), "𝒜da 𝒵ed", 2020, age=19.5),
    spell(next(ROW_ORDER_COUNTER), "Ａda Zed", 2020, age=35.0),
    spell(next(ROW_ORDER_COUNTER), " Ana Lee", 1900, born="1e3"),
]

EDGE_CASE_ROWS = {
    "players": [
        player(
            BASE_ID + 2,
            "\tAna",
            "Lee\xa0",
            country_of_birth="Borea",
            date_of_birth="1990-01-01",
        ),
        player(
            BASE_ID + 1,
            "Ana",
            "Lee",
            country_of_birth="Aldoria",
            date_of_birth="1996-02-29",
        ),
        player(
            BASE_ID + 3,
            None,
            "",
            date_of_birth="1995-02-30",
            agent_name='"a"\r\n\\"b\\',
        ),
        player(
            BASE_ID + 4,
            "Solo",
            None,
            country_of_citizenship="Aldoria",
            agent_name=" NA",
        ),
        player(BASE_ID + 5, None, "None", agent_name="NULL"),
        player(BASE_ID + 6, "𝒜da", "𝒵ed", country_of_citizenship="Aldoria"),
        player(-7, "Ａda", "Zed", country_of_citizenship="", country_of_birth=""),
    ],
    "clubs": [
        {"club_id": BASE_ID + 1, "name": "fc  DE Northbrigde\xa0Club"},
        {"club_id": BASE_ID + 2, "name": "Royal FC"},
        {"club_id": BASE_ID + 3, "name": "Deé FC_1 de-Qx"},
        {"club_id": BASE_ID + 4, "name": "AZb"},
    ],
    "competitions": [
        {"competition_id": "T1", "name": "serie-a"},
        {"competition_id": "T2", "name": None},
    ],
    "player_valuations": [
        *[valuation(-1, BASE_ID + 1, "2020-12-31", None, BASE_ID + 1)] * 2,
        valuation(
            next(ROW_ORDER_COUNTER), BASE_ID + 2, "2020-01-01", 900_000_000, BASE_ID + 2
        ),
        valuation(
            next(ROW_ORDER_COUNTER), BASE_ID + 2, "2021-01-01", 1_234_567, BASE_ID + 2
        ),
        valuation(next(ROW_ORDER_COUNTER), BASE_ID + 2, "2018-01-01", 0, BASE_ID + 2),
        valuation(
            next(ROW_ORDER_COUNTER), BASE_ID + 2, "2020-06-01", 5, BASE_ID + 3, "T2"
        ),
        valuation(
            next(ROW_ORDER_COUNTER), BASE_ID + 2, "2020-06-01", 5, BASE_ID + 3, "t1"
        ),
        *[
            valuation(next(ROW_ORDER_COUNTER), BASE_ID + 1, date, 7, BASE_ID + 4)
            for date in (
                "2017-12-31",
                "2022-1-01",
                "2022-01-01 ",
                "2022-01-01\n",
                "2022-01-01T00:00",
                "2022-02-29",
            )
        ],
        *[
            valuation(
                next(ROW_ORDER_COUNTER), player_id, "2020-02-29", 2_000_001, BASE_ID + 3
            )
            for player_id in (BASE_ID + 3, BASE_ID + 4, BASE_ID + 5, BASE_ID + 6, -7)
        ],
    ],
    **{
        name: EDGE_CASE_SPELLS[: len(EDGE_CASE_SPELLS) - index % 3]
        for index, name in enumerate(STATISTICS_TABLES)
    },
}
