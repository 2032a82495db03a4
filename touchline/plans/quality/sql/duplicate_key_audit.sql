-- uses: statistics_rows, statistics_cells, statistics_columns
WITH contents AS (
    SELECT table_name, row_id AS row_order, list(value ORDER BY column_name) AS content
    FROM statistics_cells
    WHERE column_name <> 'row_order'
    GROUP BY ALL
), keyed AS (
    SELECT table_name, player, season, squad, comp, count(*) AS copies, count(DISTINCT content) AS variants,
        count(DISTINCT squad) OVER (PARTITION BY table_name, player, season) AS squads
    FROM statistics_rows JOIN contents USING (table_name, row_order)
    GROUP BY table_name, player, season, squad, comp
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    (SELECT count(DISTINCT (player, season, squad, comp)) FROM keyed) - count(copies) AS absent_keys,
    count(DISTINCT (player, season)) FILTER (copies > 0) AS pair_count,
    count(DISTINCT (player, season)) FILTER (squads > 1) AS multi_squad_pairs
FROM (SELECT DISTINCT table_name FROM statistics_columns) LEFT JOIN keyed USING (table_name)
GROUP BY table_name
