"""Ridge regression team ratings for one cohort's games."""

from __future__ import annotations

import numpy as np

from touchline.kernels.geometry import codes


def solve(
    game_ids: np.ndarray,
    home_teams: np.ndarray,
    away_teams: np.ndarray,
    margins: np.ndarray,
    *,
    precision: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return team names, distinct game counts and ratings, solved by preconditioned conjugate gradients."""
    unique_idx = np.unique(game_ids, return_index=True)[1]
    team_names = np.concatenate([home_teams[unique_idx], away_teams[unique_idx]])
    team_codes = codes(team_names)
    opponent_codes = np.roll(team_codes, len(unique_idx))
    game_counts = np.bincount(team_codes)
    residual = np.bincount(
        team_codes, np.concatenate([margins[unique_idx], -margins[unique_idx]])
    )
    tolerance = precision * np.abs(residual).max()
    ratings = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    prev_rho = np.inf
    while np.abs(residual).max() > tolerance:
        preconditioned_residual = residual / (game_counts + 1)
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / prev_rho * direction
        matvec = (game_counts + 1) * direction - np.bincount(
            team_codes, direction[opponent_codes]
        )
        step_size = rho / (direction @ matvec)
        ratings += step_size * direction
        residual -= step_size * matvec
        prev_rho = rho
    return team_names[np.unique(team_codes, return_index=True)[1]], game_counts, ratings
