-- uses: league_valuations
SELECT coalesce(season::VARCHAR, 'All') AS season_label, count(*) AS joined_rows,
    count(DISTINCT (player, season)) AS common_pairs
FROM league_valuations JOIN player_possession USING (player, season)
GROUP BY ROLLUP (season)
