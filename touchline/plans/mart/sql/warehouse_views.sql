-- uses: player_season_mart, own_metrics, age_pair_view
-- The columns of those views that have rows, from one row per cell.
WITH study_rows AS (
    SELECT 'vw_' || lower(role) || '_' || study AS view_name, *
    FROM own_metrics, unnest(['metric_importance', 'perf_league_bias', 'multivar', 'position_model']) AS studies(study)
),
view_rows AS (
    SELECT 'vw_market_value_evolution' AS view_name, ['role'] AS text_names, [role] AS texts,
        ['season_year', 'market_value_m'] AS number_names, [season, market_value_m] AS numbers
    FROM player_season_mart
    UNION ALL
    SELECT 'vw_age_value_comparison_' || lower(role), ['role', 'young_player', 'older_player'],
        [role, young_player, older_player],
        ['season', 'perf_q', 'young_age', 'older_age', 'young_mv', 'older_mv', 'score_gap'],
        [season, perf_q, young_age, older_age, young_mv, older_mv, score_gap]
    FROM age_pair_view
    UNION ALL
    SELECT view_name, ['player_name', 'season_text', 'club_name', 'competition'],
        [player, season::TEXT, club_name, competition], ['market_value_m'] || own_names, [market_value_m] || own
    FROM study_rows
),
view_cells AS (
    SELECT view_name, unnest(text_names) AS column_name, true AS is_text, unnest(texts) AS text, NULL::DOUBLE AS number
    FROM view_rows
    UNION ALL
    SELECT view_name, unnest(number_names), false, NULL, unnest(numbers) FROM view_rows
)
SELECT view_name, column_name, count(*) AS row_count, count(text) + count(number) AS present,
    if(is_text, count(DISTINCT text), NULL) AS distinct_texts, sum(number) AS total
FROM view_cells
WHERE (view_name, column_name) <> ('vw_forward_position_model', 'conv_rate')
GROUP BY view_name, column_name, is_text
