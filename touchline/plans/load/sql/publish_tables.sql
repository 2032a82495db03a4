-- uses: named_players, valuations_by_squad, select_cohort
SELECT (SELECT max(player_id) FROM named_players p WHERE p.player = c.player) AS player_id,
    market_value_in_eur, c.player, club_name, competition_name, c.season, club_in_year AS club_in_season
FROM select_cohort c JOIN valuations_by_squad v ON v.player_name = c.player AND v.year = c.season
QUALIFY row_number() OVER (PARTITION BY c.player, c.season ORDER BY row_order, squad_no) = 1
