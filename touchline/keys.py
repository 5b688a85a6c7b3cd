"""Key columns shared by all tables."""

# A cohort is one league in one season. Teams are compared within their cohort.
COHORT_KEY = ["league", "season"]
TEAM_KEY = [*COHORT_KEY, "team"]

DEFAULT_SEASONS = (2020, 2021, 2022, 2023, 2024)
DEFAULT_SEASON = 2024
