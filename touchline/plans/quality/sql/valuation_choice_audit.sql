-- uses: league_valuations
SELECT season, count(*) AS player_seasons, count(*) FILTER (lines > 1) AS with_several,
    count(*) FILTER (first_day <> earliest_day) AS first_not_earliest,
    count(closing) FILTER (chosen IS NULL) AS value_lost, count(*) FILTER (people > 1) AS with_namesakes,
    avg(closing - chosen) / 1e6 AS mean_gap_m, avg(abs(closing - chosen)) / 1e6 AS mean_abs_gap_m
FROM (
    SELECT season, count(DISTINCT row_order) AS lines, count(DISTINCT player_id) AS people,
        first(day ORDER BY row_order) AS first_day, min(day) AS earliest_day,
        first(market_value_in_eur ORDER BY row_order) AS chosen,
        last(market_value_in_eur ORDER BY day, row_order) FILTER (market_value_in_eur IS NOT NULL) AS closing
    FROM league_valuations
    WHERE player IS NOT NULL
    GROUP BY player, season
)
GROUP BY season
