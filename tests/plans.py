"""Helpers for inspecting an operator's intermediate and final physical plans."""

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(monkeypatch, module, func_name: str) -> list[str]:
    """Patch ``func_name`` in ``module`` and return a list that collects the physical plan of each call's input DataFrame."""
    plans = []
    original_func = getattr(module, func_name)

    def wrapper(df: DataFrame, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, wrapper)
    return plans
