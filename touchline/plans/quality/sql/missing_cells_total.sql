-- uses: statistics_columns, staged_cells
SELECT stage, table_name, count(gaps) AS total_rows, coalesce(sum(gaps), 0)::BIGINT AS missing_cells,
    count(*) FILTER (gaps = 0) AS complete_rows
FROM (SELECT DISTINCT table_name, unnest(['raw', 'cleaned', 'published']) AS stage FROM statistics_columns)
LEFT JOIN (SELECT stage, table_name, row_id, count(*) - count(value) AS gaps FROM staged_cells GROUP BY ALL)
    USING (stage, table_name)
GROUP BY ALL
