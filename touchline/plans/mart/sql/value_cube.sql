-- uses: player_season_mart
SELECT grouping(role, competition, season)::INT AS rolled_up, role, competition, season, count(*) AS n,
    count(DISTINCT player) AS player_count, sum(market_value_in_eur)::BIGINT AS total_eur,
    max(market_value_in_eur) AS max_eur, avg(market_value_in_eur) / 1e6 AS mean_value_m,
    median(market_value_in_eur::DOUBLE) / 1e6 AS median_value_m
FROM player_season_mart
WHERE market_value_in_eur IS NOT NULL
GROUP BY CUBE (role, competition, season)
HAVING count(*) > 0
