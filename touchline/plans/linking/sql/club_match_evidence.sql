-- uses: league_valuations, cleaned_club_names, resolve_club_names
WITH votes AS (
    SELECT v.current_club_id AS club_id, p.squad, count(DISTINCT (player, season)) AS squad_votes
    FROM league_valuations v JOIN player_possession p USING (player, season)
    WHERE p.squad IS NOT NULL
    GROUP BY ALL
), squads AS (
    SELECT squad, cleaned FROM player_possession JOIN cleaned_club_names ON source = 'squad' AND id = row_order
)
SELECT club_id, resolved_name, method, squad AS top_squad, squad_votes AS top_votes,
    (sum(squad_votes) OVER (PARTITION BY club_id))::BIGINT AS total_votes,
    coalesce(resolved_name IN (squad, cleaned), false) AS agrees
FROM votes JOIN resolve_club_names USING (club_id) JOIN squads USING (squad)
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY squad_votes DESC, squad) = 1
