"""Parse downloaded match files in JSON Lines format with strict type validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from touchline.functions.expressions import optimizer_barrier
from touchline.functions.text import split_lines
from touchline.keys import COHORT_KEY
from touchline.sources import schemas

# The league, season and fetched_at columns come from the file's metadata.
FIELD_TYPES = {
    field.name: field.dataType
    for field in schemas.MATCHES_SCHEMA
    if field.name not in (*COHORT_KEY, "fetched_at")
}
REQUIRED_FIELDS = ("game_id", "kickoff")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_lines(landed_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into a ``status`` and either match columns or a rejection ``reason``.

    Values are read as variants to preserve their JSON type. Spark would otherwise coerce a quoted
    number to a number, or a number to a team name.
    """
    lines_df = (
        landed_df.filter("stat_type = 'match'")
        .selectExpr(
            "file_id",
            *COHORT_KEY,
            "stat_type",
            "fetched_at",
            f"posexplode({split_lines('payload')}) AS (at, text)",
        )
        .filter("text != ''")
        .selectExpr("* EXCEPT (at)", "at + 1 AS line_no")
    )
    # The parser ignores trailing text after a value. Parse the line inside both an array and an
    # object to detect it, since no trailing text is valid in both.
    variant_schema = (
        f"line struct<{', '.join(f'{name}: variant' for name in FIELD_TYPES)}>"
    )
    from_json_expr = f"""from_json('{{"line":' || text || '}}', '{variant_schema}', {_STRICT_JSON_OPTIONS}).line"""
    parse_expr = (
        f"if(json_array_length('[' || text || ']') = 1, {from_json_expr}, NULL)"
    )

    typed_fields = ", ".join(
        f"{_cast_variant_expr(f'json.{name}', data_type)} AS {name}"
        for name, data_type in FIELD_TYPES.items()
    )
    rejection_clauses = [
        "WHEN json IS NULL THEN 'not_one_json_object'",
        *(
            f"WHEN typed.{name} IS NULL AND {_has_value_expr(name)} THEN 'wrong_{name}'"
            for name in FIELD_TYPES
        ),
        *(f"WHEN typed.{name} IS NULL THEN 'no_{name}'" for name in REQUIRED_FIELDS),
    ]
    return (
        lines_df.selectExpr("*", f"{optimizer_barrier(parse_expr)} AS json")
        .selectExpr("*", f"{optimizer_barrier(f'struct({typed_fields})')} AS typed")
        .selectExpr("*", f"CASE {' '.join(rejection_clauses)} END AS reason")
        .selectExpr(
            *lines_df.columns,
            "reason",
            "CASE WHEN json IS NULL THEN 'malformed' WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status",
            *(
                f"if(reason IS NULL, typed.{name}, NULL) AS {name}"
                for name in FIELD_TYPES
            ),
        )
    )


def _has_value_expr(field_name: str) -> str:
    """Build a SQL predicate that checks whether a JSON field is present and non-null.

    Falls back to the object's keys, because a value that is not a valid variant is read as missing.
    """
    return f"coalesce(schema_of_variant(json.{field_name}) != 'VOID', array_contains(json_object_keys(text), '{field_name}'))"


def _cast_variant_expr(variant_expr: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, returning null on a JSON type mismatch."""
    actual_type = f"schema_of_variant({variant_expr})"
    type_checks = {
        schemas.COUNT: f"{actual_type} = 'BIGINT'",
        schemas.NUMBER: f"substring_index({actual_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
        schemas.TEXT: f"{actual_type} = 'STRING'",
        schemas.INSTANT: f"string({variant_expr}) RLIKE r'{_TIMESTAMP_PATTERN}'",
    }
    return f"if({type_checks[data_type]}, try_cast({variant_expr} AS {data_type.simpleString()}), NULL)"


def build_line_report(lines_df: DataFrame) -> DataFrame:
    """Return each line's parse status, with the match columns populated for valid lines."""
    return lines_df.select("file_id", "line_no", *COHORT_KEY, "status", *FIELD_TYPES)


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return valid lines as match rows, with their source file ID and line number."""
    return lines_df.filter("reason IS NULL").select(
        *schemas.MATCHES_SCHEMA.names, "file_id", "line_no"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason."""
    return lines_df.filter("reason IS NOT NULL").select(schemas.QUARANTINE_SCHEMA.names)
