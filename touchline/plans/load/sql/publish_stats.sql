-- uses: named_players, clean_stats, select_cohort
SELECT table_name, (SELECT max(player_id) FROM named_players p WHERE p.player = s.player) AS player_id,
    player, season, row_order AS source_row, squad, comp, nation, country, continent, born, age
FROM clean_stats s SEMI JOIN select_cohort USING (player, season)
QUALIFY row_number() OVER (PARTITION BY table_name, player, season ORDER BY row_order) = 1
