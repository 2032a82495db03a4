-- uses: player_season_mart, own_metrics
SELECT role_label, season, count(*) AS n, avg(euros) / 1e6 AS mean_value,
    any_value(q1) / 1e6 AS q1,
    any_value(q2) / 1e6 AS median,
    any_value(q3) / 1e6 AS q3,
    min(euros) FILTER (inside) / 1e6 AS whisker_low,
    max(euros) FILTER (inside) / 1e6 AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers,
    (avg(euros) - first_value(avg(euros)) OVER (PARTITION BY role_label ORDER BY season)) / 1e6 AS effect
FROM (
    SELECT *,
        quantile_cont(euros::DOUBLE, 0.25) OVER box AS q1,
        quantile_cont(euros::DOUBLE, 0.5) OVER box AS q2,
        quantile_cont(euros::DOUBLE, 0.75) OVER box AS q3,
        euros BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (
        SELECT 'All Players' AS role_label, season, market_value_in_eur AS euros FROM player_season_mart
        UNION ALL
        SELECT role, season, market_value_in_eur FROM own_metrics
    )
    WHERE euros IS NOT NULL
    WINDOW box AS (PARTITION BY role_label, season)
)
GROUP BY role_label, season
