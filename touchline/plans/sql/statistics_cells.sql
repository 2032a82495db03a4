-- uses: statistics_columns
-- Every cell of the eight statistics tables as text, with NaN as null.
WITH texts AS (
    SELECT table_name, row_order AS row_id,
        CASE WHEN typeof(COLUMNS(* EXCLUDE table_name)) <> 'DOUBLE'
            OR COLUMNS(* EXCLUDE table_name)::VARCHAR NOT IN ('nan', '-nan')
        THEN COLUMNS(* EXCLUDE table_name)::VARCHAR END
    FROM (
        SELECT 'player_defense' AS table_name, * FROM player_defense
        UNION ALL BY NAME
        SELECT 'player_gca' AS table_name, * FROM player_gca
        UNION ALL BY NAME
        SELECT 'player_misc' AS table_name, * FROM player_misc
        UNION ALL BY NAME
        SELECT 'player_shooting' AS table_name, * FROM player_shooting
        UNION ALL BY NAME
        SELECT 'player_possession' AS table_name, * FROM player_possession
        UNION ALL BY NAME
        SELECT 'player_passing_type' AS table_name, * FROM player_passing_type
        UNION ALL BY NAME
        SELECT 'player_passing' AS table_name, * FROM player_passing
        UNION ALL BY NAME
        SELECT 'player_standard_stats' AS table_name, * FROM player_standard_stats
    )
)
SELECT *
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
SEMI JOIN statistics_columns USING (table_name, column_name)
