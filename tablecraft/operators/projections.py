"""Projection and cleaning operators. None of them shuffles; Catalyst collapses chains of
them into a single projection next to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.numbers import text_to_float, text_to_int


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Removes columns; unknown names are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by a map of old name to new name; unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def safe_column_name(name: str) -> str:
    """Every space and dot becomes '_'; case, digits, hyphens and other characters stay."""
    return name.replace(" ", "_").replace(".", "_")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Renames every column to its safe form, failing if two names would collide."""
    seen: dict[str, str] = {}
    for name in df.columns:
        safe = safe_column_name(name)
        if safe in seen:
            raise ValueError(
                f"columns {seen[safe]!r} and {name!r} would both be named {safe!r}"
            )
        seen[safe] = name
    return df.toDF(*[safe_column_name(c) for c in df.columns])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projects and orders columns."""
    return df.select(*cols)


INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts the named columns, leaving the others and the column order as they are.

    Casts never fail, with ANSI mode on or off: text that does not read as the target type
    becomes NULL. Integer targets read text as a decimal number and truncate toward zero
    ('12.7' gives 12, '1e2' gives 100); values outside the target type give NULL.
    """
    def convert(name: str, type_name: str) -> Column:
        c = F.col(name)
        if df.schema[name].dataType.typeName() == "string":
            if type_name in INTEGER_TYPES:
                return text_to_int(c, type_name).alias(name)
            if type_name in ("float", "double"):
                return text_to_float(c, type_name).alias(name)
        return c.try_cast(type_name).alias(name)

    return df.select(*[convert(c, types[c]) if c in types else F.col(c) for c in df.columns])


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULL per column; a text column may take a text default such as '0'."""
    return df.fillna(dict(defaults))


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where any of ``cols`` is NULL or not a number (NaN)."""
    return df.dropna(subset=list(cols)) if cols else df


def route_by_case(
    df: DataFrame, tag: str, routes: Mapping[str, Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Copies source columns into output columns chosen by the value of ``tag``.

    ``routes`` maps a tag value to {output column: source column}; an output column is NULL
    on rows whose tag is anything else (NULL included). ``keep`` columns pass through first.
    """
    outputs: list[Column] = [F.col(c) for c in keep]
    for value, targets in routes.items():
        for out, src in targets.items():
            outputs.append(F.when(F.col(tag) == F.lit(value), F.col(src)).alias(out))
    return df.select(*outputs)


@dataclass(frozen=True)
class Field:
    """One column of a curated table: where it comes from, its name and how it is typed."""

    name: str
    source: str
    convert: Callable[[Column], Column]

    def expr(self) -> Column:
        return self.convert(F.col(self.source)).alias(self.name)


def conform(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compiles a table declaration to one ``select``: rename, convert and order in one step."""
    return df.select(*[f.expr() for f in fields])
