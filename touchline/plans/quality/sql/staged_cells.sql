-- uses: statistics_cells, filled_cells, publish_stats
-- Every statistics cell at each stage of the load.
SELECT 'raw' AS stage, table_name, row_id, column_name, value FROM statistics_cells
UNION ALL
SELECT 'cleaned', table_name, row_id, column_name, value FROM filled_cells WHERE kept
UNION ALL
SELECT 'published', c.table_name, row_id, column_name, value
FROM filled_cells c SEMI JOIN publish_stats p ON p.table_name = c.table_name AND p.source_row = c.row_id
WHERE column_name NOT IN ('rk', 'row_order')
UNION ALL
SELECT 'published', table_name, source_row, 'player_id', player_id::VARCHAR FROM publish_stats
