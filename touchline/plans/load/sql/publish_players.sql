-- uses: named_players, select_cohort
SELECT player_id, country_of_birth, country_of_citizenship FROM named_players SEMI JOIN select_cohort USING (player)
