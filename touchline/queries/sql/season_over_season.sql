WITH changes AS (
    SELECT *, score - earlier_score AS change,
           list_position(
               ['wins_perc', 'attack_eff', 'shot_conv', 'shot_eff', 'poss_eff', 'progresive_eff', 'carries_eff',
                'xg_balance', 'possession', 'points_eff', 'off_tackles_eff', 'att_style_eff', 'def_eff', 'ppda_eff',
                'deep_allowed_per_game', 'tackles_goals_eff', 'tackles_eff', 'deep_eff', 'deep_comp_pos_eff',
                'challenge_eff', 'box_efficiency', 'def_style', 'goal_leading_error'],
               feature
           ) AS column_no
    FROM {score_pairs}
)
SELECT league, season, team, sqrt(sum(change * change)) AS distance,
       first(feature ORDER BY round(abs(change), 9) DESC, column_no) AS top_feature,
       first(change ORDER BY round(abs(change), 9) DESC, column_no) AS top_change
FROM changes
GROUP BY league, season, team
