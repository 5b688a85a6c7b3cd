"""Tests for parsing raw downloads. The malformed files and lines in this module are synthetic."""

import csv
import json
import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import make_landing_row, table
from tests.compare import assert_same_rows
from touchline.plans.downloads import load_match_files, load_stats_files
from touchline.queries import streams
from touchline.sources import match_files, schemas, stats_files
from touchline.sources.tables import read_table

NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
GAME_JSON_FIELDS = '"game_id":7,"kickoff":"2025-08-09T19:45:00Z"'


def numbered_lines(file: dict) -> list[tuple[int, str]]:
    return [
        (line_no, line)
        for line_no, line in enumerate(
            re.split("\r?\n", (file["payload"] or "").removeprefix("\N{BOM}")), 1
        )
        if line
    ]


def parse_csv_record(line: str) -> list[str]:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def parse_headers(file: dict) -> list[str] | None:
    top_header, sub_header = (
        parse_csv_record(dict(numbered_lines(file)).get(line_no, ""))
        for line_no in (1, 2)
    )
    if (
        file["stat_type"] != "match"
        and top_header[:1] == ["team"]
        and len(top_header) == len(sub_header)
    ):
        return [
            f"{top_name}_{sub_name}".strip(" ")
            for top_name, sub_name in zip(top_header, sub_header)
        ]
    return None


def parse_csv_lines(files: list[dict]):
    for file in files:
        headers = parse_headers(file)
        for line_no, line in numbered_lines(file)[2:] if headers else []:
            if len(cells := parse_csv_record(line)) == len(headers) and cells[0]:
                yield file, line_no, (
                    file["league"],
                    file["season"],
                    file["stat_type"],
                    cells[0],
                ), [*zip(headers, cells)][1:]


def figures(cell: str) -> tuple:
    return cell or None, float(cell) if NUMBER_PATTERN.fullmatch(cell) else None


def parse_json_line(line: str) -> tuple[str, dict]:
    try:
        values = {
            name: value
            for name, value in json.loads(line).items()
            if name in match_files.FIELD_TYPES and value is not None
        }
    except (ValueError, AttributeError):
        return "malformed", {}
    allowed_types = {schemas.COUNT: [int], schemas.NUMBER: [int, float]}
    if "game_id" not in values or any(
        type(values[name])
        not in allowed_types.get(match_files.FIELD_TYPES[name], [str])
        for name in values
    ):
        return "invalid", {}
    try:
        return "ok", values | {
            "kickoff": datetime.strptime(
                values["kickoff"], "%Y-%m-%dT%H:%M:%SZ"
            ).replace(tzinfo=UTC)
        }
    except (KeyError, ValueError):
        return "invalid", {}


def parse_json_lines(files: list[dict]) -> list[dict]:
    return [
        file | values | {"line_no": line_no, "status": status}
        for file in files
        if file["stat_type"] == "match"
        for line_no, line in numbered_lines(file)
        for status, values in [parse_json_line(line)]
    ]


@pytest.fixture(scope="module")
def files(small_dir) -> list[dict]:
    """Return the landed files sorted by fetch time, oldest first."""
    return (
        pq.read_table(f"{small_dir}/landed_files.parquet")
        .sort_by([("fetched_at", "ascending"), ("file_id", "ascending")])
        .to_pylist()
    )


def test_stream_keeps_latest_record_per_team(spark, small_dir, files):
    latest_by_key = {
        key: (file["file_id"], dict(reversed(cells)))
        for file, _, key, cells in parse_csv_lines(files)
    }
    expected = [
        (*key, header, *figures(cell), file_id)
        for key, (file_id, cells) in latest_by_key.items()
        for header, cell in cells.items()
    ]
    assert_same_rows(streams.stream_landed_files(spark, small_dir), expected)


def test_malformed_stats_files_and_lines_are_quarantined(spark, tmp_path):
    long_name = 'a, "b" ' * 5000
    lines = [
        "\N{BOM}team, Poss,Tackles",
        ", ,Att 3rd",
        "",
        '"A, ""B""",-1.50,',
        "short,1",
        '"open,1,2',
        '"x"y,1,2',
        ",1,2",
    ]
    lines += [
        ' C ,1e3,"\N{ARABIC-INDIC DIGIT ONE}"',
        '"' + long_name.replace('"', '""') + '",49.,7',
    ]
    payloads = [
        "\r\n".join(lines),
        None,
        "",
        "<html>\n</html>",
        "team,a\nb",
        'team,"a\n,',
    ]
    cells_df = load_stats_files(
        table(
            spark,
            "landed_files",
            [
                make_landing_row(file_id, "defense", payload)
                for file_id, payload in enumerate(payloads)
            ],
        ),
        str(tmp_path),
    )

    expected = [
        (4, 'A, "B"', "Poss_", "-1.50", -1.5),
        (4, 'A, "B"', "Tackles_Att 3rd", None, None),
        (9, " C ", "Poss_", "1e3", None),
        (9, " C ", "Tackles_Att 3rd", "\N{ARABIC-INDIC DIGIT ONE}", None),
        (10, long_name, "Poss_", "49.", None),
        (10, long_name, "Tackles_Att 3rd", "7", 7.0),
    ]
    assert_same_rows(
        cells_df.select("line_no", "team", "header", "cell", "amount"), expected
    )
    line_errors = [
        (0, 5, "wrong_width"),
        (0, 6, "broken_quoting"),
        (0, 7, "broken_quoting"),
        (0, 8, "no_team"),
    ]
    file_errors = [
        "no_payload",
        "no_headers",
        "no_team_column",
        "uneven_headers",
        "broken_header_quoting",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_id", "line_no", "reason"
    )
    assert_same_rows(
        quarantine_df,
        line_errors
        + [(file_id, 0, reason) for file_id, reason in enumerate(file_errors, 1)],
    )


def test_cells_are_cast_to_typed_columns(spark):
    payload = "team,Int,INT,Challenges,Clr,Err,New\n,,,Tkl%,,,\nA,9007199254740993,5,45.5,3.0,2.5,1"
    lines_df = stats_files.accepted(
        stats_files.parse_lines(
            table(spark, "landed_files", [make_landing_row(1, "defense", payload)])
        )
    )
    defense_df = stats_files.build_stats_tables(lines_df)["defense"].select(
        "interceptions", "challenges.tkl_pct", "clr", "err", "tackles.tkl"
    )
    assert_same_rows(defense_df, [(9007199254740993, 45.5, 3, None, None)])


def test_match_lines_are_strictly_validated_against_schema(spark, tmp_path):
    malformed = [
        " ",
        "null",
        "7",
        f"[{{{GAME_JSON_FIELDS}}}]",
        f"{{{GAME_JSON_FIELDS}",
        "{'game_id':7}",
        f'{{{GAME_JSON_FIELDS},"home_xg":NaN}}',
    ]
    malformed += [
        f"{{{GAME_JSON_FIELDS}}}{suffix}"
        for suffix in (" x", "]", "}", ",{}", ',"a":1', "{}")
    ]
    invalid_fields = [
        '"home_goals":1.0',
        '"home_goals":1e2',
        '"home_goals":"1"',
        '"home_goals":9223372036854775808',
    ]
    invalid_fields += [
        '"home_xg":"1.5"',
        '"home_xg":true',
        '"home_team":5',
        '"home_team":["A"]',
        '"away_ppda":{"a":1}',
    ]
    invalid_fields += [
        '"home_xg":{"a":1,"a":2}',
        '"away_team":[{"a":1,"a":2}],"home_goals":1',
    ]
    invalid_kickoffs = [
        '"2025-02-30T19:45:00Z"',
        '"2025-08-09 19:45:00"',
        '"2025-08-09T19:45:00+02:00"',
        "1754768700",
        "null",
    ]
    invalid = [
        "{}",
        f"{{{GAME_JSON_FIELDS.upper()}}}",
        *(f"{{{GAME_JSON_FIELDS},{field}}}" for field in invalid_fields),
        *(f'{{"game_id":7,"kickoff":{kickoff}}}' for kickoff in invalid_kickoffs),
    ]
    valid = [
        f' {{{GAME_JSON_FIELDS},"home_team":"K\\u00f6ln \\"FC\\"","home_xg":2,"away_xg":1e-1,"away_goals":null,"HOME_GOALS":"x"}} '
    ]
    lines_df = load_match_files(
        table(
            spark,
            "landed_files",
            [make_landing_row(1, "match", "\n".join(malformed + invalid + valid))],
        ),
        str(tmp_path),
    )

    expected_statuses = (
        ["malformed"] * len(malformed) + ["invalid"] * len(invalid) + ["ok"]
    )
    assert [
        row.status for row in lines_df.orderBy("line_no").collect()
    ] == expected_statuses
    stored_df = spark.read.parquet(f"{tmp_path}/matches").select(
        "kickoff", "home_team", "home_xg", "away_xg", "home_goals"
    )
    assert_same_rows(
        stored_df,
        [(datetime(2025, 8, 9, 19, 45, tzinfo=UTC), 'Köln "FC"', 2.0, 0.1, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("text"),
        [(line,) for line in malformed + invalid],
    )
