-- uses: statistics_rows, named_players
SELECT player AS player_name,
    CASE WHEN s.n IS NULL THEN 'market_only' WHEN m.n IS NULL THEN 'stats_only' ELSE 'both' END AS side,
    coalesce(m.n, 0) AS market_players, coalesce(s.n, 0) AS stats_rows, coalesce(s.holders, 0)::INT AS stats_tables
FROM (SELECT player, count(*) AS n FROM named_players WHERE player <> '' GROUP BY player) m
FULL JOIN (SELECT player, count(*) AS n, count(DISTINCT table_no) AS holders FROM statistics_rows GROUP BY player) s
    USING (player)
