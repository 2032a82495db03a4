-- uses: league_valuations, resolve_club_names
SELECT coalesce(resolved_name, squad) AS club_name,
    CASE WHEN squad IS NULL THEN 'valuations_only' WHEN resolved_name IS NULL THEN 'stats_only' ELSE 'both' END AS side,
    coalesce(100 * count(resolved_name || squad) OVER () / nullif(count(resolved_name) OVER (), 0), 0) AS common_pct
FROM (
    SELECT DISTINCT resolved_name
    FROM league_valuations JOIN resolve_club_names ON club_id = current_club_id
    WHERE resolved_name IS NOT NULL
)
FULL JOIN (SELECT DISTINCT squad FROM player_possession WHERE squad IS NOT NULL) ON squad = resolved_name
