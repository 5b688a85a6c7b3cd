"""Deduplicating team rows and detecting conflicting duplicates.

Rows are compared by a 64-bit fingerprint of all non-key columns, computed at scan time. This
allows column pruning, so only the columns that a query uses downstream are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.expressions import quoted
from touchline.keys import TEAM_KEY
from touchline.operators.groups import aggregate


def with_fingerprint(df: DataFrame, output_col: str = "version") -> DataFrame:
    """Add a fingerprint of the non-key columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_inputs = (
        f"{quoted(column)}, {quoted(column)} IS NULL"
        for column in df.columns
        if column not in TEAM_KEY
    )
    return df.selectExpr("*", f"xxhash64({', '.join(hash_inputs)}) AS {output_col}")


def null_row_fingerprint(df: DataFrame) -> str:
    """Return the SQL expression for the fingerprint of a ``df`` row whose non-key columns are all null."""
    return f"xxhash64({', '.join('true' for column in df.columns if column not in TEAM_KEY)})"


def deduplicate_teams(
    df: DataFrame, version_cols: Sequence[str] = ("version",)
) -> DataFrame:
    """Return one row per team with a ``conflicting`` flag. The values of flagged rows are not meaningful.

    A team is flagged if any of the ``version_cols`` has multiple values, or if it was already flagged.
    """
    conflict_conditions = [
        f"NOT min({version_col}) <=> max({version_col})" for version_col in version_cols
    ]
    if "conflicting" in df.columns:
        conflict_conditions.append("max(conflicting)")
    value_cols = (
        quoted(column)
        for column in df.columns
        if column not in (*TEAM_KEY, "conflicting")
    )
    return aggregate(
        df,
        TEAM_KEY,
        *(f"max({column}) AS {column}" for column in value_cols),
        f"{' OR '.join(conflict_conditions)} AS conflicting",
    )
