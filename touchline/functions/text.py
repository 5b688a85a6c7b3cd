"""Expressions for parsing downloaded text files and normalising names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from touchline.functions.udfs import register_pickle_by_value

# Possessive quantifiers prevent a stack overflow in the regex engine on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_lines(text: str) -> str:
    """Return SQL that strips the byte-order mark and splits the text on LF or CRLF."""
    return rf"split(regexp_replace({text}, r'\A\x{{FEFF}}', ''), r'\r?\n')"


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV record into unquoted fields, yielding null for malformed quoting."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), r',({_CSV_FIELD_PATTERN})', 1)"
    )
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z'
        THEN transform({raw_fields}, cell -> if(startswith(cell, '"'), {unquoted}, cell))
    END"""


def decimal_number(cell: str) -> str:
    """Return SQL that parses digits with an optional minus sign and fraction as a double, otherwise null."""
    return (
        rf"double(nullif(regexp_extract({cell}, r'\A-?[0-9]+(?:\.[0-9]+)?\z', 0), ''))"
    )


def whole_number(cell: str) -> str:
    """Return SQL that parses an integer-valued decimal, such as 3 or 3.0, as a bigint, otherwise null."""
    digits = rf"regexp_extract({cell}, r'\A(-?[0-9]+)(?:\.0+)?\z', 1)"
    return f"try_cast(nullif({digits}, '') AS bigint)"


def fold_name(name: str) -> str:
    """Normalise a name: strip accents, lowercase, convert no-break spaces to spaces, and trim."""
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return unaccented.lower().replace("\N{NO-BREAK SPACE}", " ").strip(" ")


def fold_name_column(column: str) -> Column:
    """Apply ``fold_name`` to a column. Uses a UDF because Spark has no built-in Unicode decomposition."""
    register_pickle_by_value()

    @pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        return names.map(fold_name, na_action="ignore")

    return fold_names(column)
