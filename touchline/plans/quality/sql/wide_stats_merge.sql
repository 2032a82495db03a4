-- uses: statistics_rows
SELECT k.player, k.season, k.squad, k.comp, passing.rk, passing.nation, passing.country, passing.continent,
    passing.born, if(isnan(passing.age), NULL, passing.age) AS age, passing.position, passing.general_position,
    passing.age_range, if(isnan(passing.ninety_mins_played), NULL, passing.ninety_mins_played) AS ninety_mins_played,
    passes_completed, passing.passes_attempted, progressive_passes, key_passes, passing.assists,
    if(isnan(pass_completion_pct), NULL, pass_completion_pct) AS pass_completion_pct,
    if(isnan(xag), NULL, xag) AS xag, live_ball_passes, dead_ball_passes, through_balls, crosses, touches, carries,
    take_ons_attempted, take_ons_successful, if(isnan(take_on_succ_pct), NULL, take_on_succ_pct) AS take_on_succ_pct,
    shots, shots_on_target, if(isnan(goals_per_shot), NULL, goals_per_shot) AS goals_per_shot,
    if(isnan(avg_shot_distance), NULL, avg_shot_distance) AS avg_shot_distance,
    if(isnan(shooting.xg), NULL, shooting.xg) AS xg_shooting, mp, starts, min, goals,
    if(isnan(goals_per_90), NULL, goals_per_90) AS goals_per_90,
    if(isnan(assists_per_90), NULL, assists_per_90) AS assists_per_90,
    if(isnan(non_penalty_xg_per_90), NULL, non_penalty_xg_per_90) AS non_penalty_xg_per_90,
    if(isnan(standard_stats.xg), NULL, standard_stats.xg) AS xg_standard_stats, tackles, interceptions, clearances,
    blocks, if(isnan(tackle_pct), NULL, tackle_pct) AS tackle_pct, shot_creating_actions, goal_creating_actions,
    if(isnan(sca_per_90), NULL, sca_per_90) AS sca_per_90, if(isnan(gca_per_90), NULL, gca_per_90) AS gca_per_90,
    fouls, yellow_cards, aerials_won, aerials_lost,
    if(isnan(aerials_won_pct), NULL, aerials_won_pct) AS aerials_won_pct
FROM (SELECT DISTINCT player, season, squad, comp, (player, season, squad, comp) AS spell FROM statistics_rows) k
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_defense) defense
    ON defense.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_gca) gca
    ON gca.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_misc) misc
    ON misc.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_shooting) shooting
    ON shooting.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_possession) possession
    ON possession.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_passing_type) passing_type
    ON passing_type.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_passing) "passing"
    ON passing.spell IS NOT DISTINCT FROM k.spell
LEFT JOIN (SELECT *, (player, season, squad, comp) AS spell FROM player_standard_stats) standard_stats
    ON standard_stats.spell IS NOT DISTINCT FROM k.spell
