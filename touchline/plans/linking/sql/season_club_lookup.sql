-- uses: statistics_rows
SELECT player, season, squad, count(DISTINCT table_no)::INT AS table_count,
    (count(*) OVER (PARTITION BY player, season))::INT AS squad_count,
    (row_number() OVER (PARTITION BY player, season ORDER BY min((table_no, row_order))))::INT AS squad_no
FROM statistics_rows
GROUP BY player, season, squad
