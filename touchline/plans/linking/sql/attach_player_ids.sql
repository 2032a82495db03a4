-- uses: named_players
SELECT max(player_id) AS player_id, row_order, player, season, count(player_id) AS candidates
FROM player_standard_stats LEFT JOIN named_players USING (player)
GROUP BY row_order, player, season
