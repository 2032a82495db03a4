-- uses: staged_cells
SELECT stage, table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS missing,
    (10000 * missing // total_rows
        + (2 * (10000 * missing % total_rows) + 10000 * missing // total_rows % 2 > total_rows)::INT) / 100 AS missing_pct,
    coalesce(arg_min(value, row_id) FILTER (value IS NOT NULL), '') AS example_non_null
FROM staged_cells
WHERE stage <> 'cleaned'
GROUP BY stage, table_name, column_name
HAVING missing > 0
