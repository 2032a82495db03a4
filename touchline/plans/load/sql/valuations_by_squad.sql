-- uses: league_valuations, resolve_club_names, season_club_lookup
-- The conformed valuations, each with the number of its squad within the player-season.
SELECT v.row_order, v.market_value_in_eur, v.player AS player_name, k.resolved_name AS club_name,
    v.competition_name, v.season AS year, coalesce(s.squad, k.resolved_name) AS club_in_year, s.squad_no
FROM league_valuations v
LEFT JOIN resolve_club_names k ON k.club_id = v.current_club_id
LEFT JOIN season_club_lookup s USING (player, season)
