-- uses: statistics_cells, filled_statistics
-- Every statistics cell before and after filling, and whether its row is kept.
SELECT c.table_name, c.row_id, c.column_name, c.value AS raw_value, f.born IS NOT NULL AS kept,
    CASE c.column_name
        WHEN 'nation' THEN f.nation
        WHEN 'country' THEN f.country
        WHEN 'continent' THEN f.continent
        WHEN 'born' THEN f.born::VARCHAR
        WHEN 'age' THEN f.age::VARCHAR
        ELSE c.value
    END AS value
FROM statistics_cells c JOIN filled_statistics f ON f.table_name = c.table_name AND f.row_order = c.row_id
