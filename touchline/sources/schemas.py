"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
INSTANT = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


COHORT_COLUMNS = {"league": TEXT, "season": IntegerType()}
TEAM_COLUMNS = {**COHORT_COLUMNS, "team": TEXT}

MATCH_MEASURES = {
    "home_points": COUNT,
    "away_points": COUNT,
    "home_goals": COUNT,
    "away_goals": COUNT,
    "home_xg": NUMBER,
    "away_xg": NUMBER,
    "home_ppda": NUMBER,
    "away_ppda": NUMBER,
    "home_deep_completions": COUNT,
    "away_deep_completions": COUNT,
}

MATCHES_SCHEMA = columns(
    game_id=COUNT,
    **COHORT_COLUMNS,
    kickoff=INSTANT,
    home_team=TEXT,
    away_team=TEXT,
    **MATCH_MEASURES,
    fetched_at=INSTANT,
)

# Schemas of the statistics provider's five tables. Each struct corresponds to a header group.
STATS_SCHEMAS = {
    "standard": columns(
        **TEAM_COLUMNS,
        players_used=COUNT,
        age=NUMBER,
        poss=NUMBER,
        playing_time=columns(mp=COUNT, minutes=COUNT),
        performance=columns(gls=COUNT, ast=COUNT),
        url=TEXT,
    ),
    "shooting": columns(
        **TEAM_COLUMNS,
        players_used=COUNT,
        standard=columns(gls=COUNT, sh=COUNT, sot=COUNT, dist=NUMBER),
    ),
    "passing": columns(
        **TEAM_COLUMNS,
        players_used=COUNT,
        total=columns(cmp=COUNT, att=COUNT),
        prgp=COUNT,
    ),
    "possession": columns(
        **TEAM_COLUMNS,
        players_used=COUNT,
        poss=NUMBER,
        carries=columns(carries=COUNT, prgc=COUNT, cpa=COUNT),
    ),
    "defense": columns(
        **TEAM_COLUMNS,
        players_used=COUNT,
        tackles=columns(
            tkl=COUNT, tklw=COUNT, def_3rd=COUNT, mid_3rd=COUNT, att_3rd=COUNT
        ),
        challenges=columns(tkl=COUNT, att=COUNT, tkl_pct=NUMBER),
        blocks=columns(blocks=COUNT, sh=COUNT),
        interceptions=COUNT,
        clr=COUNT,
        err=COUNT,
    ),
}

TABLE_SCHEMAS = {
    "match_stats": MATCHES_SCHEMA,
    "match_updates": MATCHES_SCHEMA,
    **{f"stats_{stat_type}": schema for stat_type, schema in STATS_SCHEMAS.items()},
    "landed_files": columns(
        file_id=COUNT,
        **COHORT_COLUMNS,
        stat_type=TEXT,
        fetched_at=INSTANT,
        payload=TEXT,
    ),
    "leagues": columns(league=TEXT),
    "team_aliases": columns(league=TEXT, alias=TEXT, canonical=TEXT),
    "style_tags": columns(**TEAM_COLUMNS, style_tag=TEXT),
}

# Rejected files and lines. Line number 0 means the whole file was rejected.
QUARANTINE_SCHEMA = columns(
    file_id=COUNT,
    line_no=IntegerType(),
    **COHORT_COLUMNS,
    stat_type=TEXT,
    reason=TEXT,
    text=TEXT,
)


def leaves(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of every leaf (non-struct) field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in leaves(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def flatten_column_path(path: tuple[str, ...]) -> str:
    """Join header levels with ``_``, keeping the separator even if the second level is empty."""
    return f"{path[0]}_{'_'.join(path[1:])}".strip()


def require_columns(
    df: DataFrame, required_schema: StructType, table_name: str
) -> DataFrame:
    """Validate required columns and types, including nested fields, and return ``df``. Extra columns are allowed."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"{table_name} must be a DataFrame, not {type(df).__name__}")
    actual_types = dict(leaves(df.schema))
    errors = []
    for path, expected_type in leaves(required_schema):
        if path not in actual_types:
            errors.append(f"{'.'.join(path)} is missing")
        elif actual_types[path] != expected_type:
            actual_type = actual_types[path].simpleString()
            errors.append(
                f"{'.'.join(path)} is {actual_type}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
