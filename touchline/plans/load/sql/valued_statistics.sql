-- uses: statistics_rows, league_valuations
SELECT table_name, row_order, player, season, squad, comp
FROM statistics_rows SEMI JOIN league_valuations USING (player, season)
