-- uses: own_metrics
WITH standardized AS (
    SELECT player, season,
        CASE WHEN min(x) OVER metric < max(x) OVER metric THEN (x - avg(x) OVER metric) / stddev_pop(x) OVER metric END AS z
    FROM (SELECT player, season, role, unnest(own_names) AS name, unnest(own) AS x FROM own_metrics)
    WINDOW metric AS (PARTITION BY role, name)
), scores AS (
    SELECT player, season, role, competition, market_value_m, round(coalesce(sum(z), 0), 6) + 0 AS perf_score
    FROM own_metrics JOIN standardized USING (player, season)
    GROUP BY ALL
), edges AS (
    SELECT role, [
        sorted[k * (n - 1) // 5 + 1]
            + k * (n - 1) % 5 / 5 * coalesce(sorted[k * (n - 1) // 5 + 2] - sorted[k * (n - 1) // 5 + 1], 0)
        FOR k IN [1, 2, 3, 4]] AS cuts
    FROM (SELECT role, list(perf_score ORDER BY perf_score) AS sorted, count(*) AS n FROM scores GROUP BY role)
)
SELECT scores.*, len([cut FOR cut IN cuts IF cut < perf_score])::INT AS perf_q FROM scores JOIN edges USING (role)
