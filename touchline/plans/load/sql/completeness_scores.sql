-- uses: league_valuations, clean_stats, filled_cells
-- The missing cells of each valued player-season, over its cleaned rows with a country and a continent.
SELECT s.player, s.season, count(*) FILTER (c.value IS NULL) AS null_score, count(DISTINCT s.table_name) AS table_count
FROM clean_stats s
JOIN filled_cells c ON c.table_name = s.table_name AND c.row_id = s.row_order
SEMI JOIN league_valuations USING (player, season)
WHERE s.country IS NOT NULL AND s.continent IS NOT NULL
GROUP BY ALL
