"""Month-end snapshots of each club's squad value, with a breakdown of the changes.

Instead of being exploded into every month in which it is valid, a valuation emits at most two events: one when it
takes effect and one when it ends. A squad's value is the running sum of its events. After deduplicating to one row
per player and month, no window partition has more rows than there are months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, struct

from touchline.operators.joins import lookup_join
from touchline.operators.ranking import dedup_keep_last
from touchline.plans.market import parse_valuation_dates
from touchline.sources.catalog import Sources

VALUATION_VALIDITY_MONTHS = 12
MOVEMENT_COLUMNS = ("arrivals_eur", "departures_eur", "revaluation_eur")


def compute_squad_movements(valuations: DataFrame, months: int) -> DataFrame:
    """Sum MOVEMENT_COLUMNS and the net change in squad size (`grows`) for each `club_id` and `month` with events.

    `valuations` must have a sequential `month` index. A player's latest valuation in a month is valid for `months`
    months or until the next valuation, whichever comes first.
    """
    value_exprs = [
        "current_club_id AS club_id",
        "coalesce(market_value_in_eur, 0) AS worth",
    ]
    player_values = valuations.selectExpr(
        "player_id", "month", "day", "row_order", *value_exprs
    )
    player_window = Window.partitionBy("player_id").orderBy("month")
    valuation_struct = struct("month", "club_id", "worth")
    monthly_valuations = (
        dedup_keep_last(player_values, ["player_id", "month"], ["day", "row_order"])
        .withColumns(
            {
                "previous": lag(valuation_struct).over(player_window),
                "next": lead(valuation_struct).over(player_window),
            }
        )
        .filter("club_id IS NOT NULL")
    )
    continues_from_previous = (
        f"previous.club_id = club_id AND month - previous.month <= {months}"
    )
    continues_to_next = f"next.club_id = club_id AND next.month - month <= {months}"

    def build_event_sql(
        month: str, size_delta: int, movement_column: str, amount: str
    ) -> str:
        amounts = ", ".join(
            f"{amount if name == movement_column else '0L'} AS {name}"
            for name in MOVEMENT_COLUMNS
        )
        return f"struct({month} AS month, {size_delta} AS grows, {amounts})"

    revaluation_event = build_event_sql(
        "month", 0, "revaluation_eur", "worth - previous.worth"
    )
    start_event = f"IF({continues_from_previous}, {revaluation_event}, {build_event_sql('month', 1, 'arrivals_eur', 'worth')})"
    end_event = f"IF({continues_to_next}, NULL, {build_event_sql(f'least(next.month, month + {months})', -1, 'departures_eur', 'worth')})"
    events = monthly_valuations.selectExpr(
        "club_id", f"inline(array({start_event}, {end_event}))"
    ).filter("month IS NOT NULL")
    return events.groupBy("club_id", "month").agg(
        *[F.sum(name).alias(name) for name in ("grows", *MOVEMENT_COLUMNS)]
    )


def squad_value_snapshots(
    spark: SparkSession, source_dir: str, months: int = VALUATION_VALIDITY_MONTHS
) -> DataFrame:
    """Compute each squad's month-end value, and split the change into arrivals, departures and revaluations."""
    if months < 1:
        raise ValueError(f"A valuation must stand for at least a month, not {months}")
    sources = Sources.at(spark, source_dir)
    valuations = parse_valuation_dates(sources["player_valuations"]).withColumn(
        "month", expr("12 * year(day) + month(day) - 1")
    )
    last_month = lit(valuations.agg(F.max("month")).first()[0] or 0)

    club_window = Window.partitionBy("club_id").orderBy("month")
    window_columns = {
        "squad_size": F.sum("grows").over(club_window),
        "total_eur": F.sum(
            expr("arrivals_eur - departures_eur + revaluation_eur")
        ).over(club_window),
        "until": coalesce(lead("month").over(club_window) - 1, last_month),
    }
    squads = (
        compute_squad_movements(valuations, months)
        .filter(col("month") <= last_month)
        .withColumns(window_columns)
    )
    snapshots = squads.withColumn(
        "shown", expr("explode(sequence(month, IF(squad_size > 0, until, month)))")
    )
    return lookup_join(snapshots, sources["clubs"], ["club_id"]).selectExpr(
        "club_id",
        "last_day(make_date(int(shown DIV 12), shown % 12 + 1, 1)) AS month_end",
        "name AS club_name",
        "squad_size",
        "total_eur",
        *[f"IF(shown = month, {name}, 0) AS {name}" for name in MOVEMENT_COLUMNS],
    )
