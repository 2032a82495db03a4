-- The column names of the eight statistics tables.
SELECT 'player_defense' AS table_name, column_name FROM (DESCRIBE player_defense)
UNION ALL
SELECT 'player_gca' AS table_name, column_name FROM (DESCRIBE player_gca)
UNION ALL
SELECT 'player_misc' AS table_name, column_name FROM (DESCRIBE player_misc)
UNION ALL
SELECT 'player_shooting' AS table_name, column_name FROM (DESCRIBE player_shooting)
UNION ALL
SELECT 'player_possession' AS table_name, column_name FROM (DESCRIBE player_possession)
UNION ALL
SELECT 'player_passing_type' AS table_name, column_name FROM (DESCRIBE player_passing_type)
UNION ALL
SELECT 'player_passing' AS table_name, column_name FROM (DESCRIBE player_passing)
UNION ALL
SELECT 'player_standard_stats' AS table_name, column_name FROM (DESCRIBE player_standard_stats)
