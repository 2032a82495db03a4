-- uses: value_predictions
SELECT role, verdict,
    (row_number() OVER (PARTITION BY role, verdict ORDER BY direction * residual, player, season))::INT AS extreme_rank,
    player, season, player || ' (' || season || ')' AS label, market_value_m, predicted, residual
FROM (SELECT *, unnest(['Over-valued', 'Under-valued']) AS verdict, unnest([-1, 1]) AS direction FROM value_predictions)
QUALIFY extreme_rank <= 10
