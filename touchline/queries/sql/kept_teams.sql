SELECT * FROM {derived_features} WHERE attack_eff IS NOT NULL
