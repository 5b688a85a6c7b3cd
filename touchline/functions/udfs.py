"""The bridge between array columns and NumPy kernels."""

from collections.abc import Callable, Sequence
from typing import Any, Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import touchline

# Spark batches up to 10,000 rows, each of which may be a whole block. A kernel gets about this much at a time.
SLICE_BYTES = 4 * 2**20


def register_pickle_by_value() -> None:
    """Send this package's functions along with the tasks, so executors need not install it."""
    cloudpickle.register_pickle_by_value(touchline)


def call_kernel(
    kernel: Callable, returns: str, *inputs: str, **settings: Any
) -> Column:
    """A column that holds ``kernel(*inputs, **settings)`` for each row.

    ``inputs`` are SQL expressions. Arrays reach the kernel as NumPy vectors and arrays of
    arrays as matrices. For a struct type in ``returns`` the kernel gives a tuple or ``None``.
    """

    def each_row(*columns: list, **keywords: Any) -> list:
        return [kernel(*values, **keywords) for values in zip(*columns)]

    each_row.__name__ = kernel.__name__
    return call_batch_kernel(each_row, returns, *inputs, **settings)


def call_batch_kernel(
    kernel: Callable, returns: str, *inputs: str, **settings: Any
) -> Column:
    """Like ``call_kernel``, for a kernel that takes and returns one list entry per row."""

    def evaluate(result_type: pa.DataType, *columns: pa.Array) -> pa.Array:
        results = kernel(
            *([_to_numpy(cell) for cell in column] for column in columns), **settings
        )
        return pa.array([_to_lists(result) for result in results], result_type)

    return _apply_arrow_udf(evaluate, kernel.__name__, returns, inputs)


def call_matrix_kernel(
    kernel: Callable, returns: str, vector: str, **settings: Any
) -> Column:
    """For a kernel that takes many rows' vectors as a matrix and returns one array per field."""

    def evaluate(result_type: pa.DataType, vectors: pa.Array) -> pa.Array:
        result = kernel(_to_matrix(vectors), **settings)
        if not pa.types.is_struct(result_type):
            return pa.array(result, result_type)
        parts = [pa.array(part, field.type) for part, field in zip(result, result_type)]
        return pa.StructArray.from_arrays(parts, fields=list(result_type))

    return _apply_arrow_udf(evaluate, kernel.__name__, returns, [vector])


def _apply_arrow_udf(
    evaluate: Callable, name: str, returns: str, inputs: Sequence[str]
) -> Column:
    register_pickle_by_value()
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_columns(
                batch if isinstance(batch, tuple) else (batch,)
            ):
                yield evaluate(arrow_type, *columns)

    run.__name__ = name
    # The kernels are deterministic. The mark stops Catalyst from running one twice for a filter.
    return arrow_udf(run, spark_type).asNondeterministic()(*map(expr, inputs))


def _slice_columns(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    rows = len(columns[0])
    step = max(
        1, rows * SLICE_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    return (
        [column.slice(start, step) for column in columns]
        for start in range(0, rows, step)
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _to_numpy(cell: pa.Scalar) -> Any:
    if not (cell.is_valid and isinstance(cell, pa.ListScalar)):
        return cell.as_py()
    values = cell.values
    return (
        _to_matrix(values)
        if pa.types.is_list(values.type)
        else values.to_numpy(zero_copy_only=False)
    )


def _to_lists(result: Any) -> Any:
    if isinstance(result, tuple):
        return tuple(map(_to_lists, result))
    if isinstance(result, np.ndarray) and result.ndim > 1:
        return list(result)
    return result
