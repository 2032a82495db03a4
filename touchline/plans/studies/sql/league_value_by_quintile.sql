-- uses: player_season_mart, performance_scores
SELECT role, perf_q, competition, count(*) AS league_rows, count(euros) AS n,
    any_value(q1) / 1e6 AS q1,
    any_value(q2) / 1e6 AS median,
    any_value(q3) / 1e6 AS q3,
    min(euros) FILTER (inside) / 1e6 AS whisker_low,
    max(euros) FILTER (inside) / 1e6 AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT s.role, s.perf_q, s.competition, m.market_value_in_eur AS euros,
        quantile_cont(euros::DOUBLE, 0.25) OVER box AS q1,
        quantile_cont(euros::DOUBLE, 0.5) OVER box AS q2,
        quantile_cont(euros::DOUBLE, 0.75) OVER box AS q3,
        euros BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM performance_scores s JOIN player_season_mart m USING (player, season)
    WHERE s.competition IS NOT NULL
    WINDOW box AS (PARTITION BY s.role, s.perf_q, s.competition)
)
GROUP BY role, perf_q, competition
QUALIFY row_number() OVER (PARTITION BY role, perf_q ORDER BY count(*) DESC, competition) <= 5
