-- uses: wide_stats_merge
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS missing,
    100 * missing / total_rows AS missing_pct, missing = 0 AS is_complete,
    (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS missing_rank
FROM (SELECT COLUMNS(*)::VARCHAR FROM wide_stats_merge) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
HAVING count(value) > 0
