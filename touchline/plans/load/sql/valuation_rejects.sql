-- uses: dated_valuations
SELECT row_order, player_id, date_text, reason,
    reason IN ('unknown_competition', 'other_league', 'bad_date', 'before_2018') AS dropped, count(*) AS copies
FROM (
    SELECT v.row_order, v.player_id, v.date AS date_text,
        CASE
            WHEN c.competition_id IS NULL THEN 'unknown_competition'
            WHEN v.competition_name IS NULL THEN 'other_league'
            WHEN v.day IS NULL THEN 'bad_date'
            WHEN v.season < 2018 THEN 'before_2018'
            WHEN p.player_id IS NULL THEN 'unknown_player'
            WHEN p.last_name IS NULL THEN 'no_last_name'
            WHEN k.name IS NULL THEN 'unknown_club'
            WHEN v.market_value_in_eur IS NULL THEN 'no_value'
        END AS reason
    FROM dated_valuations v
    LEFT JOIN players p ON p.player_id = v.player_id
    LEFT JOIN clubs k ON k.club_id = v.current_club_id
    LEFT JOIN competitions c ON c.competition_id = v.player_club_domestic_competition_id
)
WHERE reason IS NOT NULL
GROUP BY ALL
