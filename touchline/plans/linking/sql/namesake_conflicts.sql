-- uses: named_players
SELECT *,
    (SELECT count(*) FROM player_valuations JOIN named_players p USING (player_id)
        WHERE p.player = player_name) AS valuation_rows,
    (SELECT count(*) FROM player_valuations JOIN named_players p USING (player_id)
        WHERE p.player = player_name AND player_id <> last_id) AS misattributed_rows,
    (SELECT count(*) FROM player_standard_stats s WHERE s.player = player_name) AS stats_rows
FROM (
    SELECT player AS player_name, count(*) AS namesakes, min(player_id) AS first_id, max(player_id) AS last_id,
        count(DISTINCT date_of_birth) AS birth_dates, count(DISTINCT country_of_citizenship) AS citizenships
    FROM named_players
    WHERE player <> ''
    GROUP BY player
    HAVING count(*) > 1
)
