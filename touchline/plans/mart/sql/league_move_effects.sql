-- uses: player_season_mart
WITH routes AS (
    SELECT m.competition AS from_league, later.competition AS to_league, count(*) AS n,
        count(*) FILTER (later.market_value_in_eur > m.market_value_in_eur) AS risers,
        avg(later.market_value_in_eur - m.market_value_in_eur) / 1e6 AS mean_change_m
    FROM player_season_mart m JOIN player_season_mart later ON later.player = m.player AND later.season = m.season + 1
    WHERE m.competition || later.competition IS NOT NULL
        AND m.market_value_in_eur + later.market_value_in_eur IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, r.mean_change_m - stay.mean_change_m AS excess_change_m
FROM routes r LEFT JOIN routes stay ON stay.from_league = r.from_league AND stay.to_league = r.from_league
