"""Joins: NULL-safe multi-column equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def attach_key(
    facts: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str],
    key_name: str,
) -> DataFrame:
    """Add the dimension key whose attributes equal the fact row's (NULL matches NULL).

    Adaptive execution picks the join from the dimension's size in bytes; every
    fact row keeps its position (inner join, one match per row when the dimension is
    distinct on ``attributes``).
    """
    dim = dimension.select(*[F.col(a).alias(f"_d_{a}") for a in attributes], F.col(key_name))
    cond = null_safe_condition(facts, dim, [(a, f"_d_{a}") for a in attributes])
    return facts.join(dim, cond, "inner").drop(*[f"_d_{a}" for a in attributes])
