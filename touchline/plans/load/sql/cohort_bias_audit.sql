-- uses: select_cohort, player_season_mart
SELECT dimension, group_label, count(*) AS total_rows, count(cohort_rank) AS selected_rows,
    100 * selected_rows / total_rows AS selected_pct,
    avg(market_value_m) FILTER (cohort_rank IS NOT NULL) AS mean_selected,
    avg(market_value_m) FILTER (cohort_rank IS NULL) AS mean_other
FROM (
    SELECT unnest(['role', 'competition', 'season']) AS dimension,
        unnest([role, competition, season::VARCHAR]) AS group_label, market_value_m, cohort_rank
    FROM player_season_mart LEFT JOIN select_cohort USING (player, season)
)
GROUP BY dimension, group_label
