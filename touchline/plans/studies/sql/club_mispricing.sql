-- uses: value_predictions
SELECT club_name, season, count(*) AS n, sum(market_value_m) AS total_value, sum(predicted) AS total_predicted,
    avg(residual) AS mean_residual, count(*) FILTER (residual > 0) AS over_valued,
    first(player ORDER BY residual DESC, player) AS top_player,
    (row_number() OVER (PARTITION BY season ORDER BY avg(residual) DESC, club_name))::INT AS club_rank
FROM value_predictions
WHERE club_name IS NOT NULL
GROUP BY club_name, season
