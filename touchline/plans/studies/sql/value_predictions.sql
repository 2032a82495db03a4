-- uses: own_metrics
-- The value is freed of its mean and then of one metric after another. What is left is its residual.
WITH freed_0 AS (
    SELECT player, season, role, market_value_m - avg(market_value_m) OVER w AS y,
        own[1] - avg(own[1]) OVER w AS x1,
        own[2] - avg(own[2]) OVER w AS x2,
        own[3] - avg(own[3]) OVER w AS x3,
        own[4] - avg(own[4]) OVER w AS x4,
        own[5] - avg(own[5]) OVER w AS x5
    FROM own_metrics WHERE is_complete WINDOW w AS (PARTITION BY role)
), freed_1 AS (
    SELECT player, season, role,
        y - x1 * coalesce(sum(y * x1) OVER w / nullif(sum(x1 * x1) OVER w, 0), 0) AS y,
        x2 - x1 * coalesce(sum(x2 * x1) OVER w / nullif(sum(x1 * x1) OVER w, 0), 0) AS x2,
        x3 - x1 * coalesce(sum(x3 * x1) OVER w / nullif(sum(x1 * x1) OVER w, 0), 0) AS x3,
        x4 - x1 * coalesce(sum(x4 * x1) OVER w / nullif(sum(x1 * x1) OVER w, 0), 0) AS x4,
        x5 - x1 * coalesce(sum(x5 * x1) OVER w / nullif(sum(x1 * x1) OVER w, 0), 0) AS x5
    FROM freed_0 WINDOW w AS (PARTITION BY role)
), freed_2 AS (
    SELECT player, season, role,
        y - x2 * coalesce(sum(y * x2) OVER w / nullif(sum(x2 * x2) OVER w, 0), 0) AS y,
        x3 - x2 * coalesce(sum(x3 * x2) OVER w / nullif(sum(x2 * x2) OVER w, 0), 0) AS x3,
        x4 - x2 * coalesce(sum(x4 * x2) OVER w / nullif(sum(x2 * x2) OVER w, 0), 0) AS x4,
        x5 - x2 * coalesce(sum(x5 * x2) OVER w / nullif(sum(x2 * x2) OVER w, 0), 0) AS x5
    FROM freed_1 WINDOW w AS (PARTITION BY role)
), freed_3 AS (
    SELECT player, season, role,
        y - x3 * coalesce(sum(y * x3) OVER w / nullif(sum(x3 * x3) OVER w, 0), 0) AS y,
        x4 - x3 * coalesce(sum(x4 * x3) OVER w / nullif(sum(x3 * x3) OVER w, 0), 0) AS x4,
        x5 - x3 * coalesce(sum(x5 * x3) OVER w / nullif(sum(x3 * x3) OVER w, 0), 0) AS x5
    FROM freed_2 WINDOW w AS (PARTITION BY role)
), freed_4 AS (
    SELECT player, season, role,
        y - x4 * coalesce(sum(y * x4) OVER w / nullif(sum(x4 * x4) OVER w, 0), 0) AS y,
        x5 - x4 * coalesce(sum(x5 * x4) OVER w / nullif(sum(x4 * x4) OVER w, 0), 0) AS x5
    FROM freed_3 WINDOW w AS (PARTITION BY role)
), freed_5 AS (
    SELECT player, season, role,
        y - x5 * coalesce(sum(y * x5) OVER w / nullif(sum(x5 * x5) OVER w, 0), 0) AS y
    FROM freed_4 WINDOW w AS (PARTITION BY role)
)
SELECT player, season, role, club_name, market_value_m, market_value_m - y AS predicted, y AS residual,
    min(predicted) OVER (PARTITION BY role) AS predicted_min, max(predicted) OVER (PARTITION BY role) AS predicted_max
FROM own_metrics JOIN freed_5 USING (player, season, role)
