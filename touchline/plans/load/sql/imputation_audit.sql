-- uses: statistics_columns, filled_cells
SELECT table_name, column_name, count(row_id) AS rows_in,
    count(row_id) FILTER (raw_value IS NULL) AS missing_before,
    count(value) FILTER (raw_value IS NULL) AS filled,
    count(raw_value) FILTER (value IS NULL) AS unreadable,
    count(row_id) FILTER (value IS NULL) AS missing_after,
    count(row_id) FILTER (NOT kept) AS rows_dropped
FROM statistics_columns LEFT JOIN filled_cells USING (table_name, column_name)
WHERE column_name IN ('nation', 'country', 'born', 'age', 'continent')
GROUP BY ALL
