"""Building the feature tables from the provider tables in one run, without storing intermediate tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.keys import COHORT_KEY
from touchline.operators.features import (
    compute_team_features,
    build_feature_table,
    build_full_table,
    standardize,
)
from touchline.operators.groups import union_by_name
from touchline.operators.merge import merge_and_deduplicate_in_stats_spelling
from touchline.operators.quality import get_distinct_match_counts
from touchline.operators.selection import EVERYTHING, Selection
from touchline.plans.stages import feature_result
from touchline.plans.store import StageResult, Store
from touchline.session import materialize
from touchline.sources.files import export_csv
from touchline.sources.tables import Providers


class TeamFeatures(NamedTuple):
    """The scaled and unscaled features, and the full table with every source and derived column."""

    scaled: DataFrame
    unscaled: DataFrame
    full: DataFrame


def build_team_features(providers: Providers) -> TeamFeatures:
    """Build features for all leagues without a store, using the statistics provider's team names."""
    team_features = materialize(
        compute_team_features(merge_and_deduplicate_in_stats_spelling(providers))
    )
    unscaled = build_feature_table(team_features)
    return TeamFeatures(
        standardize(unscaled), unscaled, build_full_table(team_features)
    )


def run_one_shot(
    store: Store, providers: Providers, selection: Selection = EVERYTHING
) -> DataFrame:
    """Write the ``build_team_features`` tables to the store, exporting the full table as a CSV report.

    This replaces the first two stages, so the profile stage can run next.
    """
    providers = providers.restrict(selection.apply)

    def build_stage_result(cohorts: DataFrame, run_id: int) -> StageResult:
        team_features = materialize(
            compute_team_features(merge_and_deduplicate_in_stats_spelling(providers))
        )
        result = feature_result(store, team_features, cohorts)
        full_table = build_full_table(team_features)
        export = partial(
            export_csv, full_table, store.report_path("features", "full_csv", run_id)
        )
        reports = {
            **result.reports,
            "match_counts": get_distinct_match_counts(full_table),
        }
        return replace(result, reports=reports, writes=[*result.writes, export])

    input_cohorts = union_by_name(
        table.select(*COHORT_KEY)
        for table in (providers.stats["standard"], providers.matches)
    )
    return store.run_stage("features", input_cohorts.distinct(), build_stage_result)
