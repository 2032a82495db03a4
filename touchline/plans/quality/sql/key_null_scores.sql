-- uses: statistics_rows, statistics_cells
SELECT player, season, sum(gaps)::BIGINT AS null_score, max(gaps)::INT AS worst_row, count(*) AS row_count,
    count(DISTINCT table_name)::INT AS table_count
FROM statistics_rows
JOIN (SELECT table_name, row_id AS row_order, count(*) - count(value) AS gaps FROM statistics_cells GROUP BY ALL)
    USING (table_name, row_order)
GROUP BY ALL
