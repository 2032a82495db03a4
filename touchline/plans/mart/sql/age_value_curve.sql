-- uses: player_season_mart, own_metrics
SELECT m.role, floor(m.age)::BIGINT AS age_years, count(*) AS n, avg(m.market_value_in_eur) / 1e6 AS mean_value_m,
    count(later.market_value_in_eur) AS followed,
    count(*) FILTER (later.market_value_in_eur > m.market_value_in_eur) AS risers,
    avg(later.market_value_in_eur - m.market_value_in_eur) / 1e6 AS mean_change_m
FROM own_metrics m LEFT JOIN player_season_mart later ON later.player = m.player AND later.season = m.season + 1
WHERE m.age IS NOT NULL AND m.market_value_in_eur IS NOT NULL
GROUP BY ALL
