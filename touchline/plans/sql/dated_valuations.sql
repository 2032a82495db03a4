-- uses: named_players
-- Every valuation with its day, its season, its player's name and, for a major league, that league's name.
SELECT v.*,
    CASE WHEN regexp_full_match(v.date, '\d{4}-\d{2}-\d{2}') AND v.date >= '0001' THEN try_cast(v.date AS DATE) END AS day,
    year(day)::INT AS season,
    p.valued_name AS player,
    CASE c.name
        WHEN 'premier-league' THEN 'Premier League'
        WHEN 'serie-a' THEN 'Serie A'
        WHEN 'laliga' THEN 'La Liga'
        WHEN 'bundesliga' THEN 'Bundesliga'
        WHEN 'ligue-1' THEN 'Ligue 1'
    END AS competition_name
FROM player_valuations v
LEFT JOIN named_players p USING (player_id)
LEFT JOIN competitions c ON c.competition_id = v.player_club_domestic_competition_id
