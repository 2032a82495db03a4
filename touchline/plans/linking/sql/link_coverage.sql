-- uses: attach_player_ids, player_season_mart
SELECT comp, season, count(*) AS player_seasons, count(*) FILTER (candidates > 0) AS named,
    count(*) FILTER (candidates > 1) AS ambiguous, count(m.player) AS valued, 100 * valued / player_seasons AS valued_pct
FROM (
    SELECT player, season, comp, candidates
    FROM player_standard_stats JOIN attach_player_ids USING (row_order, player, season)
    QUALIFY row_number() OVER (PARTITION BY player, season ORDER BY row_order) = 1
)
LEFT JOIN player_season_mart m USING (player, season)
GROUP BY comp, season
