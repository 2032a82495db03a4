-- uses: own_metrics
WITH cells AS (
    SELECT player, season, role, unnest(own_names || ['market_value_m']) AS name, unnest(own || [market_value_m]) AS x
    FROM own_metrics
)
SELECT role, a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'nan') AS correlation
FROM cells a JOIN cells b USING (player, season, role)
WHERE a.name < b.name
GROUP BY ALL
