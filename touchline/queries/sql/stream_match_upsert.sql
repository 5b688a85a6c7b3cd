SELECT * EXCLUDE (outcome) FROM {upsert_matches}
