-- uses: statistics_columns
SELECT column_name, (row_number() OVER (ORDER BY column_name))::INT AS line_no, count(*)::INT AS table_count
FROM (
    SELECT replace(column_name, 'row_order', 'player_id') AS column_name FROM statistics_columns WHERE column_name <> 'rk'
    UNION ALL
    SELECT unnest([
        'player_id', 'market_value_in_eur', 'player', 'club_name', 'competition_name', 'season', 'club_in_season'])
)
GROUP BY column_name
