"""Flattening and merging the five season statistics tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from touchline.functions.expressions import finite_or_null, column_list, quoted
from touchline.keys import TEAM_KEY
from touchline.operators.groups import aggregate, join_group_summary, union_by_name
from touchline.operators.versions import (
    null_row_fingerprint,
    deduplicate_teams,
    with_fingerprint,
)
from touchline.session import materialize
from touchline.sources.schemas import flatten_column_path, leaves

# Maps the provider's flattened column names to the short names used in the formulas.
SHORT_NAMES = {
    "standard_sh": "shots",
    "standard_sot": "sot",
    "total_cmp": "cmp",
    "carries_prgc": "prgc",
    "carries_cpa": "cpa",
    "tackles_tkl": "tackles",
    "tackles_tklw": "tackles_win",
    "blocks_blocks": "blocks",
}

# The tables in merge order, each with the suffix added to column names that collide with an earlier table's.
COLLISION_SUFFIXES = {
    "standard": "",
    "shooting": "_shooting",
    "passing": "_pass",
    "possession": "_poss",
    "defense": "_defense",
}

MAX_ROWS_PER_KEY = 100


class FlatColumn(NamedTuple):
    """A column of the merged table and its path in the provider's table."""

    name: str
    path: tuple[str, ...]
    kind: DataType

    def sql(self) -> str:
        """Return the SQL expression that selects the column, replacing NaN and infinity with null."""
        column_expr = ".".join(map(quoted, self.path))
        if isinstance(self.kind, (DoubleType, FloatType)):
            column_expr = finite_or_null(column_expr)
        return f"{column_expr} AS {quoted(self.name)}"


def get_flat_columns(schema: StructType) -> list[FlatColumn]:
    """Return the non-key columns with flattened, short names. A schema without structs is already flat."""
    is_nested = any(isinstance(field.dataType, StructType) for field in schema)
    columns = []
    for path, data_type in leaves(schema):
        if path[0] not in TEAM_KEY:
            name = flatten_column_path(path) if is_nested else path[0]
            columns.append(FlatColumn(SHORT_NAMES.get(name, name), path, data_type))
    return columns


def resolve_name_collisions(
    names: Iterable[str], existing_names: Iterable[str], suffix: str
) -> dict[str, str]:
    """Map colliding non-key column names to suffixed names. Matching is case-insensitive, as in Spark."""
    used_names = {name.lower() for name in existing_names} - set(TEAM_KEY)
    return {name: name + suffix for name in names if name.lower() in used_names}


def get_merged_columns(
    schemas: Mapping[str, StructType],
) -> dict[str, list[FlatColumn]]:
    """Return the columns that each statistics table contributes to the merged table."""
    columns_by_table: dict[str, list[FlatColumn]] = {}
    for stat_type, suffix in COLLISION_SUFFIXES.items():
        columns = get_flat_columns(schemas[stat_type])
        existing_names = [
            column.name
            for table_columns in columns_by_table.values()
            for column in table_columns
        ]
        renames = resolve_name_collisions(
            (column.name for column in columns), existing_names, suffix
        )
        columns_by_table[stat_type] = [
            column._replace(name=renames.get(column.name, column.name))
            for column in columns
        ]
    return columns_by_table


def flatten_headers(table: DataFrame) -> DataFrame:
    """Flatten a statistics table's nested columns and apply the short names."""
    return table.selectExpr(
        *TEAM_KEY, *(column.sql() for column in get_flat_columns(table.schema))
    )


def merge_stat_tables(
    stats: Mapping[str, DataFrame], key_rows: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Left-join the standard table with the other four tables. Duplicate join keys multiply rows.

    The joins share one shuffle per table, which keeps each team in one task. If a team has more
    than ``key_rows`` rows, the joins run one at a time instead, so that its skewed partition can
    be split. The skew check shuffles only hashes of the keys.
    """
    merged, *other_tables = tables = list(_flatten_stats_tables(stats).values())
    key_hashes = union_by_name(
        table.selectExpr(f"hash({column_list(TEAM_KEY)}) AS key") for table in tables
    )
    is_skewed = (
        not aggregate(key_hashes, ["key"], "count(*) AS size")
        .filter(f"size > {key_rows}")
        .isEmpty()
    )
    for table in other_tables:
        merged = (
            _skew_safe_left_join(merged, table)
            if is_skewed
            else merged.join(table, TEAM_KEY, "left")
        )
    return merged


def _skew_safe_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute a left join as the union of an inner join and an anti join.

    Spark splits skewed partitions on both sides of an inner join, but only on the left of a left join.
    """
    unmatched = join_group_summary(
        left, right.select(*TEAM_KEY).distinct(), TEAM_KEY, "left_anti"
    )
    return materialize(
        union_by_name([join_group_summary(left, right, TEAM_KEY), unmatched])
    )


def settle_stat_tables(stats: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the statistics tables into one row per team, with a ``version`` and a ``conflicting`` flag.

    This is sufficient for computing features. Unlike ``merge_stat_tables``, it takes one shuffle
    instead of five, and duplicates are combined before that shuffle instead of multiplying after it.
    """
    tables = {
        f"{stat_type}_version": table
        for stat_type, table in _flatten_stats_tables(stats).items()
    }
    teams = deduplicate_teams(
        union_by_name(
            with_fingerprint(table, version_col)
            for version_col, table in tables.items()
        ),
        list(tables),
    )
    # A missing row and an all-null row produce the same merged values, so they get the same version.
    version_exprs = ", ".join(
        f"coalesce({version_col}, {null_row_fingerprint(table)})"
        for version_col, table in tables.items()
    )
    return teams.filter("standard_version IS NOT NULL").selectExpr(
        f"* EXCEPT ({column_list(tables)})", f"xxhash64({version_exprs}) AS version"
    )


def _flatten_stats_tables(stats: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    columns_by_table = get_merged_columns(
        {stat_type: table.schema for stat_type, table in stats.items()}
    )
    return {
        stat_type: stats[stat_type]
        .filter("team IS NOT NULL")
        .selectExpr(*TEAM_KEY, *(column.sql() for column in columns))
        for stat_type, columns in columns_by_table.items()
    }
