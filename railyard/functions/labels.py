"""Label maps and bands as CASE expressions (first match wins)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_labels(key: Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Replace ``key`` values found in ``mapping``; other values become ``default``."""
    expr = None
    for source, target in mapping.items():
        cond = key == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def map_label_groups(key: Column, groups: Mapping[str, Iterable[str]], default: Column | None = None) -> Column:
    """Like ``map_labels`` with several source values per target label."""
    expr = None
    for target, sources in groups.items():
        cond = key.isin(list(sources))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(default) if default is not None else expr


def band(value: Column, bands: Sequence[tuple[Column | None, str]], default: str | None = None) -> Column:
    """First matching condition names the band; ``default`` otherwise (NULL too)."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr
