"""Source filtering, derived columns, sorting and heads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _match(path: str, pattern: str) -> bool:
    """Whether a pattern (``*``, ``a``, ``a.b`` or ``a.*``) covers a field."""
    if pattern.endswith("*"):
        return path.startswith(pattern[:-1])
    return path == pattern or path.startswith(pattern + ".")


def _kept(path: str, kind: T.DataType, includes: Sequence[str], excludes: Sequence[str]) -> bool | dict:
    """Whether all (True) or none (False) of a field stays, or what stays of each of its sub-fields."""
    element = kind.elementType if isinstance(kind, T.ArrayType) else kind
    if isinstance(element, T.ArrayType):
        return _kept(path, element, includes, excludes)
    if not isinstance(element, T.StructType):
        return any(_match(path, i) for i in includes) and not any(_match(path, e) for e in excludes)
    parts = {f.name: _kept(f"{path}.{f.name}", f.dataType, includes, excludes) for f in element.fields}
    return all(p is True for p in parts.values()) or (any(parts.values()) and parts)


def _pruned(value: Column, kind: T.DataType, kept: bool | dict) -> Column:
    if kept is True:
        return value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _pruned(element, kind.elementType, kept))
    fields = [_pruned(value[f.name], f.dataType, kept[f.name]).alias(f.name) for f in kind.fields if kept[f.name]]
    return F.when(value.isNotNull(), F.struct(*fields))


def select_source(df: DataFrame, includes: Sequence[str] = ("*",), excludes: Sequence[str] = ()) -> DataFrame:
    """Keep included fields (``a``, ``a.b``, ``a.*``) minus excluded ones.

    Structs, and structs in arrays at any depth, keep only those of their
    fields that are wanted.  Only the surviving columns are read from a
    columnar source.
    """
    kept = {f.name: _kept(f.name, f.dataType, includes, excludes) for f in df.schema.fields}
    return df.select(*(_pruned(F.col(f.name), f.dataType, kept[f.name]).alias(f.name)
                       for f in df.schema.fields if kept[f.name]))


def derive(df: DataFrame, columns: Mapping[str, Column] | None = None,
           renames: Mapping[str, str] | None = None, flatten: Sequence[str] = ()) -> DataFrame:
    """Add computed columns, rename columns and flatten struct columns into their fields."""
    out = df.withColumns(dict(columns or {})) if columns else df
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    for s in flatten:
        rest = [c for c in out.columns if c != s]
        out = out.select(*rest, f"{s}.*")
    return out


def sort_by(df: DataFrame, keys: Sequence[tuple[str, str]], tie: str | None = None) -> DataFrame:
    """Sort on several keys (``(column, 'asc'|'desc')``); missing values last in both directions."""
    order = [F.asc_nulls_last(k) if d == "asc" else F.desc_nulls_last(k) for k, d in keys]
    if tie:
        order.append(F.asc(tie))
    return df.orderBy(*order)


def head(df: DataFrame, n: int = 1, key: str | None = None) -> DataFrame:
    """The first ``n`` rows by a key (a per-task top-n, then a merge of at most n rows per task)."""
    return (df.orderBy(key) if key else df).limit(n)
