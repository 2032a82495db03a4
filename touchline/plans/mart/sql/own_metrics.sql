-- uses: player_season_mart
-- The outfield rows of the mart with all eleven metrics, and the names and values of their role's five.
SELECT player, season, role, club_name, competition, age, market_value_in_eur, market_value_m,
    goals_per_90, assists_per_90, non_penalty_xg_per_90 AS npxg_per90, goals / nullif(shots, 0) AS conv_rate,
    sca_per_90 AS sca_per90, progressive_passes / nullif(ninety_mins_played, 0) AS progressive_passes_per90,
    pass_completion_pct AS pass_accuracy, tackles / nullif(ninety_mins_played, 0) AS tackles_per90,
    interceptions / nullif(ninety_mins_played, 0) AS interceptions_per90,
    clearances / nullif(ninety_mins_played, 0) AS clearances_per90,
    blocks / nullif(ninety_mins_played, 0) AS blocks_per90,
    CASE role
        WHEN 'Forward' THEN [goals_per_90, assists_per_90, npxg_per90, conv_rate, sca_per90]
        WHEN 'Midfielder' THEN [assists_per_90, progressive_passes_per90, pass_accuracy, sca_per90, tackles_per90]
        ELSE [tackles_per90, interceptions_per90, clearances_per90, blocks_per90, pass_accuracy]
    END AS own,
    CASE role
        WHEN 'Forward' THEN ['goals_per_90', 'assists_per_90', 'npxg_per90', 'conv_rate', 'sca_per90']
        WHEN 'Midfielder'
            THEN ['assists_per_90', 'progressive_passes_per90', 'pass_accuracy', 'sca_per90', 'tackles_per90']
        ELSE ['tackles_per90', 'interceptions_per90', 'clearances_per90', 'blocks_per90', 'pass_accuracy']
    END AS own_names,
    market_value_m IS NOT NULL AND list_count(own) = 5 AS is_complete
FROM player_season_mart
WHERE role IN ('Forward', 'Midfielder', 'Defender')
