-- uses: statistics_rows
SELECT player, season, squad, comp, column_name, count(*)::INT AS distinct_values,
    sum(votes)::INT AS tables_with_value, max(votes)::INT AS majority_tables
FROM (
    SELECT player, season, squad, comp, column_name, value, count(*) AS votes
    FROM (
        SELECT player, season, squad, comp, nation, country, continent, born,
            (COLUMNS('^(age|assists|passes_attempted|xg)$') + 0)::VARCHAR
        FROM statistics_rows
        QUALIFY row_number() OVER (PARTITION BY table_no, player, season, squad, comp ORDER BY row_order) = 1
    ) UNPIVOT (value FOR column_name IN (nation, country, continent, born, age, assists, passes_attempted, xg))
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
