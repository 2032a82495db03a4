-- uses: named_players
SELECT v.row_order, v.date AS date_text, v.market_value_in_eur,
    p.valued_name AS player_name, k.name AS club_name, c.name AS competition_name
FROM player_valuations v
LEFT JOIN named_players p USING (player_id)
LEFT JOIN clubs k ON k.club_id = v.current_club_id
LEFT JOIN competitions c ON c.competition_id = v.player_club_domestic_competition_id
