-- uses: conform_valuations, filled_cells
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name))::INT AS missing_rank,
    total_rows, missing,
    (10000 * missing // total_rows
        + (2 * (10000 * missing % total_rows) + 10000 * missing // total_rows % 2 > total_rows)::INT) / 100 AS missing_pct,
    (count(*) OVER (PARTITION BY table_name))::INT AS affected_columns
FROM (
    SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS missing
    FROM (
        SELECT 'cleaned_' || table_name AS table_name, column_name, value FROM filled_cells WHERE kept
        UNION ALL
        SELECT 'valuations_with_season_club', column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM conform_valuations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )
    GROUP BY ALL
)
WHERE missing > 0
QUALIFY missing_rank <= 10
