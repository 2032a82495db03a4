-- uses: player_season_mart, performance_scores
WITH aged AS (
    SELECT s.*, m.age, m.market_value_in_eur AS mv, round(perf_score * 1e6)::BIGINT AS points
    FROM performance_scores s JOIN player_season_mart m USING (player, season)
    WHERE m.market_value_in_eur IS NOT NULL
)
SELECT role, season, y.player AS young_player, o.player AS older_player, perf_q, y.age AS young_age,
    o.age AS older_age, y.mv AS young_mv, o.mv AS older_mv, abs(y.points - o.points) / 1e6 AS score_gap
FROM aged y JOIN aged o USING (role, season, perf_q)
WHERE y.age <= 23 AND o.age >= 30
QUALIFY row_number() OVER (PARTITION BY y.player, season ORDER BY abs(y.points - o.points), o.player) = 1
