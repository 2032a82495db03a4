-- The keys and personal details of all eight statistics tables.
SELECT table_no, table_name, row_order, player, season, squad, comp, nation, country, continent, born,
    if(isnan(age), NULL, age) AS age, assists, passes_attempted, if(isnan(xg), NULL, xg) AS xg
FROM (
    SELECT 0 AS table_no, 'player_defense' AS table_name, * FROM player_defense
    UNION ALL BY NAME
    SELECT 1 AS table_no, 'player_gca' AS table_name, * FROM player_gca
    UNION ALL BY NAME
    SELECT 2 AS table_no, 'player_misc' AS table_name, * FROM player_misc
    UNION ALL BY NAME
    SELECT 3 AS table_no, 'player_shooting' AS table_name, * FROM player_shooting
    UNION ALL BY NAME
    SELECT 4 AS table_no, 'player_possession' AS table_name, * FROM player_possession
    UNION ALL BY NAME
    SELECT 5 AS table_no, 'player_passing_type' AS table_name, * FROM player_passing_type
    UNION ALL BY NAME
    SELECT 6 AS table_no, 'player_passing' AS table_name, * FROM player_passing
    UNION ALL BY NAME
    SELECT 7 AS table_no, 'player_standard_stats' AS table_name, * FROM player_standard_stats
)
