SELECT * FROM {build_features with match_stats as stream_match_upsert}
