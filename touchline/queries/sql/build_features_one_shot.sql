SELECT * FROM {standardize_features with build_raw as merged_in_stats_spelling}
