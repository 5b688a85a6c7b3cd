"""The 23 efficiency and style features: their order, groups and formulas."""

from __future__ import annotations

from typing import NamedTuple

from touchline.functions.expressions import EPSILON


class Feature(NamedTuple):
    """A feature defined by a nullable SQL expression over the merged table and ``HELPER_EXPRESSIONS``."""

    name: str
    group: str
    formula: str


# Derived columns included in the full table alongside the features.
HELPER_EXPRESSIONS = {
    "played": "wins + draws + losses",
    "att_style": "try_divide(prgc, prgp_)",
}

_XG_BALANCE = f"if(abs(xg - xga) < {EPSILON}, 0D, xg - xga)"

# Three features behave differently than their names suggest. points_eff is unstable and changes sign
# near a zero xG balance. deep_allowed_per_game decreases as more is conceded and is not a per-game
# rate. goal_leading_error is undefined, and therefore filled with 0, for a team with no errors.
FEATURE_CATALOGUE = (
    Feature("wins_perc", "overall", "try_divide(wins, played)"),
    Feature("attack_eff", "offensive", "try_divide(goals, xg)"),
    Feature("shot_conv", "offensive", "try_divide(goals, sot)"),
    Feature("shot_eff", "offensive", "try_divide(sot, shots)"),
    Feature("poss_eff", "offensive", "try_divide(xg, poss_)"),
    Feature("progresive_eff", "offensive", "try_divide(goals, prgp_)"),
    Feature("carries_eff", "offensive", "try_divide(goals, cpa)"),
    Feature("xg_balance", "tactical", _XG_BALANCE),
    Feature("possession", "tactical", "poss_"),
    Feature("points_eff", "tactical", f"try_divide(pts, {_XG_BALANCE})"),
    Feature("off_tackles_eff", "offensive", "try_divide(tackles_att_3rd, tackles_win)"),
    Feature("att_style_eff", "offensive", "att_style * try_divide(xg, poss_)"),
    Feature("def_eff", "defensive", "try_divide(xga, goals_against)"),
    Feature("ppda_eff", "defensive", "try_divide(1, ppda)"),
    Feature(
        "deep_allowed_per_game",
        "defensive",
        "try_divide(try_divide(1, deep_allowed), played)",
    ),
    Feature("tackles_goals_eff", "defensive", "try_divide(tackles, goals_against)"),
    Feature("tackles_eff", "defensive", "try_divide(tackles_win, tackles)"),
    Feature("deep_eff", "tactical", "try_divide(deep_completions, deep_allowed)"),
    Feature("deep_comp_pos_eff", "tactical", "try_divide(deep_completions, poss_)"),
    Feature("challenge_eff", "defensive", "challenges_tkl_pct"),
    Feature(
        "box_efficiency",
        "defensive",
        "try_divide(clr_, double(deep_allowed) + tackles_def_3rd)",
    ),
    Feature("def_style", "tactical", "try_divide(interceptions_, blocks)"),
    Feature("goal_leading_error", "defensive", "try_divide(1, err_)"),
)

FEATURES = [feature.name for feature in FEATURE_CATALOGUE]
FEATURE_GROUPS = {
    group: [feature.name for feature in FEATURE_CATALOGUE if feature.group == group]
    for group in ("overall", "offensive", "defensive", "tactical")
}

# A team for which this feature is undefined is dropped instead of filled with zeros.
REQUIRED_FEATURE = "attack_eff"

# Features for the attacking and defending axes are selected by position, not by group; def_eff is in neither.
OFFENSE_FEATURES = FEATURES[:12]
DEFENSE_FEATURES = FEATURES[-10:]
