-- uses: age_pair_view
SELECT role, player_type, count(*) AS n,
    any_value(q1) / 1e6 AS q1,
    any_value(q2) / 1e6 AS median,
    any_value(q3) / 1e6 AS q3,
    min(euros) FILTER (inside) / 1e6 AS whisker_low,
    max(euros) FILTER (inside) / 1e6 AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *,
        quantile_cont(euros::DOUBLE, 0.25) OVER box AS q1,
        quantile_cont(euros::DOUBLE, 0.5) OVER box AS q2,
        quantile_cont(euros::DOUBLE, 0.75) OVER box AS q3,
        euros BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT role, unnest(['Young', 'Old']) AS player_type, unnest([young_mv, older_mv]) AS euros FROM age_pair_view)
    WINDOW box AS (PARTITION BY role, player_type)
)
GROUP BY role, player_type
