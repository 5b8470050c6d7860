"""Flattening nested records into top-level columns.

Payload games are nested objects (``players.white.user.name``). Stored raw
tables are flat, with nested names joined by a separator
(``players_white_user_name``). Flattening walks the declared schema once on
the driver and emits a single ``select`` of aliased field accesses, so it costs
nothing at run time beyond the projection itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _leaves(dtype: T.DataType, path: list[str], value: str, sep: str, max_items: int | None) -> list[tuple[str, str]]:
    """The name and SQL expression of every value inside ``value``."""
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out += _leaves(f.dataType, path + [f.name], f"{value}.{_quoted(f.name)}", sep, max_items)
        return out
    if isinstance(dtype, T.ArrayType) and max_items is not None:
        out = []
        for i in range(max_items):
            out += _leaves(dtype.elementType, path + [str(i)], f"get({value}, {i})", sep, max_items)
        return out
    return [(sep.join(path), value)]


def flatten_columns(
    df: DataFrame, sep: str = "_", max_items: int | None = None
) -> list[str]:
    """The flattened columns of ``df`` as SQL expressions, aliased by their joined path.

    Struct fields at any depth become columns named by their path joined with
    ``sep``. Arrays stay arrays unless ``max_items`` is given, in which case
    items ``0 .. max_items-1`` become columns ``name_0``, ``name_1``, ...
    Raises ``ValueError`` if two paths flatten to the same name.
    """
    pairs: list[tuple[str, str]] = []
    for f in df.schema.fields:
        pairs += _leaves(f.dataType, [f.name], _quoted(f.name), sep, max_items)
    seen: dict[str, int] = {}
    for name, _ in pairs:
        seen[name] = seen.get(name, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"flattening gives duplicate column names: {clashes}")
    return [f"{expr} AS {_quoted(name)}" for name, expr in pairs]


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift nested struct fields to top-level columns; lists stay lists."""
    return df.selectExpr(*flatten_columns(df, sep))


def _longest(dtype: T.DataType, value: Column) -> list[Column]:
    """The greatest lengths of the lists in ``value``, those inside other lists included."""
    if isinstance(dtype, T.StructType):
        return [n for f in dtype.fields for n in _longest(f.dataType, value.getField(f.name))]
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        within = F.transform(value, lambda x: F.greatest(*_longest(inner, x), F.lit(0), F.lit(0)))
        return [F.size(value), F.array_max(within)] if _longest(inner, F.lit(None).cast(inner)) else [F.size(value)]
    return []


def longest_list(df: DataFrame) -> int:
    """The number of items of the longest list in any row of ``df``; 0 without lists."""
    sizes = [n for f in df.schema.fields for n in _longest(f.dataType, F.col(f"`{f.name}`"))]
    if not sizes:
        return 0
    return max(0, df.agg(F.max(F.greatest(*sizes, F.lit(0), F.lit(0)))).first()[0] or 0)


def flatten_deep(df: DataFrame, max_items: int | None = None, sep: str = "_") -> DataFrame:
    """As :func:`flatten_structs`, also spreading list items into numbered columns.

    There are as many columns as the longest list of the data has items, which
    a first pass over ``df`` finds, or ``max_items``. Shorter lists leave NULLs.
    """
    return df.selectExpr(*flatten_columns(df, sep, longest_list(df) if max_items is None else max_items))


def _common_type(types: list[T.DataType]) -> T.DataType:
    """A type that holds the values of all ``types``: their own, double for numbers, or else text."""
    if all(t == types[0] for t in types):
        return types[0]
    return T.DoubleType() if all(isinstance(t, T.NumericType) for t in types) else T.StringType()


def union_ragged(*dfs: DataFrame) -> DataFrame:
    """Stack frames with different columns by name, filling gaps with NULL.

    A column whose type differs between frames gets one that holds all values.
    """
    types: dict[str, list[T.DataType]] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name, []).append(f.dataType)
    return reduce(DataFrame.unionByName, [df.select(*[
        (F.col(f"`{name}`") if name in df.columns else F.lit(None)).cast(_common_type(found)).alias(name)
        for name, found in types.items()]) for df in dfs])
