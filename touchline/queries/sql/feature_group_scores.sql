SELECT league, season, team, wins_perc AS overall_score,
       list_avg([attack_eff, shot_conv, shot_eff, poss_eff, progresive_eff, carries_eff, off_tackles_eff,
                 att_style_eff]) AS offensive_score,
       list_avg([def_eff, ppda_eff, deep_allowed_per_game, tackles_goals_eff, tackles_eff, challenge_eff,
                 box_efficiency, goal_leading_error]) AS defensive_score,
       list_avg([xg_balance, possession, points_eff, deep_eff, deep_comp_pos_eff, def_style]) AS tactical_score
FROM {standardize_features}
