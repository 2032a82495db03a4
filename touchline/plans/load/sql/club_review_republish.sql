-- uses: publish_tables, club_match_evidence, league_valuations, season_club_lookup
WITH corrections AS (
    SELECT club_id, top_squad FROM club_match_evidence WHERE NOT agrees AND 2 * top_votes > total_votes
),
chosen AS (
    SELECT player, season, current_club_id AS club_id FROM league_valuations
    QUALIFY row_number() OVER (PARTITION BY player, season ORDER BY row_order) = 1
)
SELECT player_id, market_value_in_eur, player, coalesce(top_squad, p.club_name) AS club_name, competition_name, season,
    coalesce(squad, top_squad, p.club_name) AS club_in_season, p.club_name AS previous_club_name,
    top_squad IS NOT NULL AS reviewed
FROM publish_tables p
JOIN chosen USING (player, season)
LEFT JOIN corrections USING (club_id)
LEFT JOIN (SELECT * FROM season_club_lookup WHERE squad_no = 1) USING (player, season)
