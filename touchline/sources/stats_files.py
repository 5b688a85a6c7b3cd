"""Parse downloaded statistics files: CSV with two header rows and the team in the first column.

Each file is parsed within its partition using built-in expressions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from touchline.functions.expressions import string_array
from touchline.functions.text import (
    split_csv_fields,
    decimal_number,
    split_lines,
    whole_number,
)
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.sources import schemas

# Lines are deduplicated per team and table, keeping the highest version.
LINE_KEY = [*COHORT_KEY, "stat_type", "team"]
LINE_VERSION = ["fetched_at", "file_id", "line_no"]

# Headers required to compute the features, by statistics type.
REQUIRED_HEADERS = {
    "standard": ["Poss_"],
    "shooting": ["Standard_Sh", "Standard_SoT"],
    "passing": ["PrgP_"],
    "possession": ["Carries_PrgC", "Carries_CPA"],
    "defense": [
        "Tackles_Tkl",
        "Tackles_TklW",
        "Tackles_Def 3rd",
        "Tackles_Att 3rd",
        "Challenges_Tkl%",
        "Blocks_Blocks",
        "Int_",
        "Clr_",
        "Err_",
    ],
}

_FILE_COLUMNS = ["file_id", *COHORT_KEY, "stat_type", "fetched_at"]


def parse_headers(landed_df: DataFrame) -> DataFrame:
    """Parse each statistics file into ``lines`` and flattened ``headers``, with a ``reason`` if rejected."""
    reason_expr = """CASE
        WHEN lines IS NULL THEN 'no_payload'
        WHEN size(lines) < 2 OR get(lines, 0) = '' OR get(lines, 1) = '' THEN 'no_headers'
        WHEN above IS NULL OR below IS NULL THEN 'broken_header_quoting'
        WHEN above[0] != 'team' THEN 'no_team_column'
        WHEN size(above) != size(below) THEN 'uneven_headers'
    END"""
    return (
        landed_df.filter("stat_type != 'match'")
        .selectExpr(*_FILE_COLUMNS, f"{split_lines('payload')} AS lines")
        .selectExpr(
            "*",
            f"{split_csv_fields('get(lines, 0)')} AS above",
            f"{split_csv_fields('get(lines, 1)')} AS below",
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "lines",
            "zip_with(above, below, (a, b) -> trim(a || '_' || b)) AS headers",
            f"{reason_expr} AS reason",
        )
    )


def parse_lines(landed_df: DataFrame) -> DataFrame:
    """Parse each data line into ``cells``, with a ``reason`` if rejected.

    A rejected file produces a single row with line number 0 and the full file text.
    """
    numbered_lines_expr = (
        "transform(lines, (text, at) -> struct(at + 1 AS line_no, text))"
    )
    data_lines_expr = (
        f"filter({numbered_lines_expr}, line -> line.line_no > 2 AND line.text != '')"
    )
    whole_file_expr = r"array(struct(0 AS line_no, array_join(lines, '\n') AS text))"
    line_struct_expr = (
        f"struct(line.line_no, line.text, {split_csv_fields('line.text')} AS cells)"
    )
    parsed_lines_expr = f"transform(if(reason IS NULL, {data_lines_expr}, {whole_file_expr}), line -> {line_struct_expr})"
    reason_expr = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN cells IS NULL THEN 'broken_quoting'
        WHEN size(cells) != size(headers) THEN 'wrong_width'
        WHEN cells[0] = '' THEN 'no_team'
    END"""
    return (
        parse_headers(landed_df)
        .selectExpr(
            *_FILE_COLUMNS,
            "headers",
            "reason",
            f"inline({parsed_lines_expr}) AS (line_no, text, cells)",
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "line_no",
            "text",
            "cells[0] AS team",
            "headers",
            "cells",
            f"{reason_expr} AS reason",
        )
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines_df.filter("reason IS NULL").drop("reason", "text")


def rejected(lines_df: DataFrame) -> DataFrame:
    """Return rejected files and lines with their raw text and rejection reason."""
    return lines_df.filter("reason IS NOT NULL").select(schemas.QUARANTINE_SCHEMA.names)


def explode_named_cells(lines_df: DataFrame, first_only: bool = False) -> DataFrame:
    """Explode accepted lines into one row per cell, excluding the team. ``first_only`` skips duplicate headers."""
    cells_df = lines_df.selectExpr("*", "posexplode(cells) AS (at, written)").filter(
        "at > 0"
    )
    if first_only:
        cells_df = cells_df.filter(
            "array_position(slice(headers, 2, at), headers[at]) = at"
        )
    return cells_df.selectExpr(
        "file_id",
        "line_no",
        "at + 1 AS column_no",
        *LINE_KEY,
        "headers[at] AS header",
        "nullif(written, '') AS cell",
        f"{decimal_number('written')} AS amount",
    )


def build_stats_tables(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Build the five statistics tables from accepted lines. Missing columns and invalid numbers become null."""
    normalized_header_expr = "replace(replace(lower(header), ' ', '_'), '%', '_pct')"
    normalized_df = lines_df.selectExpr(
        "*",
        f"transform(headers, header -> if({normalized_header_expr} = 'int_', 'interceptions_', {normalized_header_expr})) AS names",
    )
    return {
        stat_type: normalized_df.filter(f"stat_type = '{stat_type}'").selectExpr(
            *TEAM_KEY,
            *(
                _build_column_expr((field.name,), field.dataType)
                for field in schema
                if field.name not in TEAM_KEY
            ),
        )
        for stat_type, schema in schemas.STATS_SCHEMAS.items()
    }


def _build_column_expr(path: tuple[str, ...], data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        value_expr = f"struct({', '.join(_build_column_expr((*path, field.name), field.dataType) for field in data_type)})"
    else:
        cell_expr = f"get(cells, int(array_position(names, '{schemas.flatten_column_path(path)}')) - 1)"
        parsers = {schemas.COUNT: whole_number, schemas.NUMBER: decimal_number}
        value_expr = (
            parsers[data_type](cell_expr)
            if data_type in parsers
            else f"nullif({cell_expr}, '')"
        )
    return f"{value_expr} AS {path[-1]}"


def check_required_headers(landed_df: DataFrame) -> DataFrame:
    """Report whether each required header is present in each file, along with its column number."""
    map_entries = ", ".join(
        f"'{stat_type}', {string_array(headers)}"
        for stat_type, headers in REQUIRED_HEADERS.items()
    )
    status_expr = "CASE WHEN reason IS NOT NULL THEN 'unreadable' WHEN at > 0 THEN 'present' ELSE 'missing' END"
    return (
        parse_headers(landed_df)
        .selectExpr("*", f"explode(map({map_entries})[stat_type]) AS header")
        .selectExpr("*", "int(array_position(headers, header)) AS at")
        .selectExpr(
            "file_id",
            *COHORT_KEY,
            "stat_type",
            "header",
            f"{status_expr} AS status",
            "if(reason IS NULL, nullif(at, 0), NULL) AS column_no",
        )
    )
