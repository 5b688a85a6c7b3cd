"""Deriving, cleaning and scaling the features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.expressions import (
    finite_or_null,
    quoted,
    string_array,
    array_of_columns,
    z_score,
)
from touchline.functions.formulas import (
    FEATURE_CATALOGUE,
    REQUIRED_FEATURE,
    FEATURE_GROUPS,
    FEATURES,
    HELPER_EXPRESSIONS,
)
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import aggregate, join_group_summary
from touchline.operators.merge import merge_and_deduplicate
from touchline.sources import schemas
from touchline.sources.tables import Providers

FEATURE_TABLE_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS, **dict.fromkeys(FEATURES, schemas.NUMBER)
)


def compute_team_features(settled: DataFrame) -> DataFrame:
    """Give each settled team its features, null where undefined, and its ``outcome``.

    The outcome is ``set_aside`` if the team had rows that differ, since nothing tells which is
    right; ``dropped`` if its finishing is undefined; else ``kept``.
    """
    outcome = f"""CASE
        WHEN conflicting THEN 'set_aside'
        WHEN {REQUIRED_FEATURE} IS NULL THEN 'dropped'
        ELSE 'kept'
    END"""
    return (
        settled.selectExpr(
            "*",
            *(f"{formula} AS {name}" for name, formula in HELPER_EXPRESSIONS.items()),
        )
        .selectExpr(
            "*",
            *(
                f"{finite_or_null(feature.formula)} AS {feature.name}"
                for feature in FEATURE_CATALOGUE
            ),
        )
        .selectExpr("* EXCEPT (conflicting)", f"{outcome} AS outcome")
    )


def compute_provider_features(providers: Providers, leagues: DataFrame) -> DataFrame:
    """``assess_teams`` straight from the providers' tables, for the supported leagues."""
    return compute_team_features(merge_and_deduplicate(providers, leagues))


def build_full_table(assessed: DataFrame) -> DataFrame:
    """The kept teams with all source and derived columns, and 0 for every missing number."""
    kept = assessed.filter("outcome = 'kept'").drop("outcome")
    return kept.fillna(
        0, [quoted(name) for name in kept.columns if name not in TEAM_KEY]
    )


def build_feature_table(assessed: DataFrame) -> DataFrame:
    """The kept teams with their unscaled features."""
    return build_full_table(assessed.selectExpr(*TEAM_KEY, *FEATURES, "outcome"))


def get_excluded_teams(assessed: DataFrame) -> DataFrame:
    """The teams that get no features, with the reason."""
    return assessed.filter("outcome != 'kept'").select(*TEAM_KEY, "outcome")


def standardize(
    rows: DataFrame, by: Sequence[str] = COHORT_KEY, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace ``columns`` by z-scores within each group, using the population deviation.

    The columns must hold no nulls. ``rows`` is read twice, so materialize it if it is costly.
    """
    # Sharing one count keeps the aggregate narrow enough for whole-stage code generation.
    means = ", ".join(f"sum({quoted(name)}) / count(*)" for name in columns)
    deviations = ", ".join(f"stddev_pop({quoted(name)})" for name in columns)
    moments = aggregate(
        rows, by, f"array({means}) AS means", f"array({deviations}) AS deviations"
    )
    scores = {
        name: z_score(quoted(name), f"means[{at}]", f"deviations[{at}]")
        for at, name in enumerate(columns)
    }
    # Every row has moments. A left join only rules out that the rows are the side to broadcast.
    return join_group_summary(rows, moments, by, "left").selectExpr(
        *(
            f"{scores.get(name, quoted(name))} AS {quoted(name)}"
            for name in rows.columns
        )
    )


def unpivot_features(
    rows: DataFrame, keep: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """One row per input row and feature: ``keep``, ``feature`` and ``value``."""
    return rows.selectExpr(
        *keep, f"posexplode({array_of_columns(features)}) AS (position, value)"
    ).selectExpr(*keep, f"{string_array(features)}[position] AS feature", "value")


def compute_feature_group_scores(scores: DataFrame) -> DataFrame:
    """Each team's mean score in the overall, offensive, defensive and tactical features."""
    means = (
        f"({' + '.join(names)}) / {len(names)} AS {group}_score"
        for group, names in FEATURE_GROUPS.items()
    )
    return scores.selectExpr(*TEAM_KEY, *means)
