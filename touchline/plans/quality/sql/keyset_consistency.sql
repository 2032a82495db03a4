-- uses: statistics_columns, publish_stats, publish_tables
SELECT table_name, reference_pairs, reference_pairs = 8000 AS size_ok, table_pairs,
    reference_pairs - common AS missing_pairs, table_pairs - common AS extra_pairs,
    missing_pairs = 0 AND extra_pairs = 0 AS table_ok, bool_and(table_ok) OVER () AS all_ok
FROM (
    SELECT table_name, (SELECT count(*) FROM publish_tables) AS reference_pairs,
        count(s.player) AS table_pairs, count(v.player) AS common
    FROM (SELECT DISTINCT table_name FROM statistics_columns)
    LEFT JOIN publish_stats s USING (table_name)
    LEFT JOIN publish_tables v ON v.player = s.player AND v.season = s.season
    GROUP BY table_name
)
