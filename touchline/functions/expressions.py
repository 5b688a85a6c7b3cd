"""Spark SQL expression builders shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

# Differences this small are floating-point error and are ignored when breaking ties or checking for variance.
EPSILON = 1e-9
TIE_DECIMALS = 9
# A column is treated as constant when its standard deviation is at most this fraction of its absolute mean.
CONSTANT_REL_TOLERANCE = 1e-12


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def is_finite(expr: str) -> str:
    """Build a predicate that is false for infinity and for NaN, which Spark orders above infinity."""
    return f"abs(double({expr})) < double('inf')"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinity with null."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, or 0 if the column is constant or its standard deviation is not finite."""
    has_variance = (
        f"{stddev} > {CONSTANT_REL_TOLERANCE} * abs({mean}) AND {is_finite(stddev)}"
    )
    return f"if({has_variance}, ({value} - {mean}) / {stddev}, 0D)"


def correlation(covariance: str, stddev_x: str, stddev_y: str) -> str:
    """Compute the Pearson correlation, or null if either variable is constant."""
    ratio = f"{covariance} / ({stddev_x} * {stddev_y})"
    return f"if(least({stddev_x}, {stddev_y}) > {EPSILON}, greatest(-1, least(1, {ratio})), NULL)"


def round_for_ranking(expr: str, decimals: int = TIE_DECIMALS) -> str:
    """Scale and round a value into a sort key so that floating-point error does not affect ranks."""
    return f"(rint(({expr}) * 1e{decimals}) + 0)"


def array_of_columns(columns: Iterable[str]) -> str:
    """Combine the columns into an array of doubles."""
    return f"CAST(array({column_list(columns)}) AS array<double>)"


def text(word: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'" + word.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\044") + "'"
    )


def string_array(words: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(text, words))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over the expressions in ``choices``, or ``false`` if there are none."""
    in_list = ", ".join(choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def array_sum(array_expr: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({array_expr}, 0D, (so_far, term) -> so_far + term)"


def squared_norm(vector: str) -> str:
    """Compute the squared Euclidean norm of an array."""
    return array_sum(f"transform({vector}, part -> part * part)")


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two arrays."""
    return array_sum(f"zip_with({left}, {right}, (l, r) -> (l - r) * (l - r))")


def hash_uniform(*columns: str) -> str:
    """Hash the given values to a deterministic pseudo-random number in [0, 1)."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D"


def optimizer_barrier(expr: str) -> str:
    """Wrap an expensive expression in a generator so that Catalyst cannot inline it into downstream filters."""
    return f"explode(array({expr}))"
