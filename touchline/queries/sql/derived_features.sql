SELECT *,
       wins / nullif(played, 0) AS wins_perc,
       goals / nullif(xg, 0) AS attack_eff,
       goals / nullif(sot, 0) AS shot_conv,
       sot / nullif(shots, 0) AS shot_eff,
       xg / nullif(poss_, 0) AS poss_eff,
       goals / nullif(prgp_, 0) AS progresive_eff,
       goals / nullif(cpa, 0) AS carries_eff,
       if(abs(xg - xga) < 1e-9, 0, xg - xga) AS xg_balance,
       poss_ AS possession,
       pts / nullif(xg_balance, 0) AS points_eff,
       tackles_att_3rd / nullif(tackles_win, 0) AS off_tackles_eff,
       att_style * poss_eff AS att_style_eff,
       xga / nullif(goals_against, 0) AS def_eff,
       1 / nullif(ppda, 0) AS ppda_eff,
       1 / nullif(deep_allowed, 0) / nullif(played, 0) AS deep_allowed_per_game,
       tackles / nullif(goals_against, 0) AS tackles_goals_eff,
       tackles_win / nullif(tackles, 0) AS tackles_eff,
       deep_completions / nullif(deep_allowed, 0) AS deep_eff,
       deep_completions / nullif(poss_, 0) AS deep_comp_pos_eff,
       challenges_tkl_pct AS challenge_eff,
       clr_ / nullif(deep_allowed + tackles_def_3rd, 0) AS box_efficiency,
       interceptions_ / nullif(blocks, 0) AS def_style,
       1 / nullif(err_, 0) AS goal_leading_error
FROM {settled_teams}
