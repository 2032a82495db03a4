WITH figures AS (
    SELECT 1 AS origin, player, season, squad, comp, row_order, mp, starts, min AS minutes, goals, assists,
        if(isfinite(non_penalty_xg_per_90), non_penalty_xg_per_90, NULL) AS npxg FROM player_standard_stats
    UNION ALL BY NAME SELECT 2 AS origin, player, season, squad, comp, row_order, shots FROM player_shooting
    UNION ALL BY NAME SELECT 3 AS origin, player, season, squad, comp, row_order,
        passes_completed, passes_attempted, progressive_passes FROM player_passing
    UNION ALL BY NAME SELECT 4 AS origin, player, season, squad, comp, row_order, crosses FROM player_passing_type
    UNION ALL BY NAME SELECT 5 AS origin, player, season, squad, comp, row_order, touches FROM player_possession
    UNION ALL BY NAME SELECT 6 AS origin, player, season, squad, comp, row_order, shot_creating_actions FROM player_gca
    UNION ALL BY NAME SELECT 7 AS origin, player, season, squad, comp, row_order,
        tackles, interceptions, clearances, blocks FROM player_defense
    UNION ALL BY NAME SELECT 8 AS origin, player, season, squad, comp, row_order, fouls FROM player_misc
),
latest AS (
    SELECT * FROM figures QUALIFY row_order = max(row_order) OVER (PARTITION BY origin, player, season, squad, comp)
),
spell_figures AS (
    SELECT player, season, max(COLUMNS(* EXCLUDE (origin, player, season, squad, comp, row_order)))
    FROM latest GROUP BY player, season, squad, comp
)
SELECT player, season, count(*) AS spells, sum(COLUMNS(* EXCLUDE (player, season, npxg)))::BIGINT,
    90 * sum(goals) FILTER (minutes NOT NULL) / nullif(sum(minutes) FILTER (goals NOT NULL), 0) AS goals_per_90,
    90 * sum(assists) FILTER (minutes NOT NULL) / nullif(sum(minutes) FILTER (assists NOT NULL), 0) AS assists_per_90,
    sum(npxg * minutes) / nullif(sum(minutes) FILTER (npxg NOT NULL), 0) AS npxg_per90,
    sum(goals) FILTER (shots NOT NULL) / nullif(sum(shots) FILTER (goals NOT NULL), 0) AS conv_rate,
    90 * sum(shot_creating_actions) FILTER (minutes NOT NULL)
        / nullif(sum(minutes) FILTER (shot_creating_actions NOT NULL), 0) AS sca_per90,
    90 * sum(progressive_passes) FILTER (minutes NOT NULL)
        / nullif(sum(minutes) FILTER (progressive_passes NOT NULL), 0) AS progressive_passes_per90,
    100 * sum(passes_completed) FILTER (passes_attempted NOT NULL)
        / nullif(sum(passes_attempted) FILTER (passes_completed NOT NULL), 0) AS pass_accuracy,
    90 * sum(tackles) FILTER (minutes NOT NULL) / nullif(sum(minutes) FILTER (tackles NOT NULL), 0) AS tackles_per90,
    90 * sum(interceptions) FILTER (minutes NOT NULL)
        / nullif(sum(minutes) FILTER (interceptions NOT NULL), 0) AS interceptions_per90,
    90 * sum(clearances) FILTER (minutes NOT NULL)
        / nullif(sum(minutes) FILTER (clearances NOT NULL), 0) AS clearances_per90,
    90 * sum(blocks) FILTER (minutes NOT NULL) / nullif(sum(minutes) FILTER (blocks NOT NULL), 0) AS blocks_per90
FROM spell_figures
GROUP BY player, season
