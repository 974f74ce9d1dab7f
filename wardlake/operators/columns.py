"""Projections that tolerate schema drift by adapting to the columns present in a DataFrame."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import instant_to_utc, parse_time


class ColumnTransform(NamedTuple):
    """Set column `name` to `rule(*inputs)`. If `inputs` is empty, the rule is applied to the column itself."""

    name: str
    rule: Callable[..., Column]
    inputs: Sequence[str] = ()


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def apply_transforms(df: DataFrame, *transforms: ColumnTransform) -> DataFrame:
    """Apply transforms in order, skipping any with missing input columns. Other columns pass through."""
    available_cols, pending = set(df.columns), {}
    for name, rule, inputs in transforms:
        required_cols = inputs or [name]
        if not available_cols.issuperset(required_cols):
            continue
        if not pending.keys().isdisjoint(required_cols):
            df, pending = df.withColumns(pending), {}
        pending[name] = rule(*map(column, required_cols))
        available_cols.add(name)
    return df.withColumns(pending) if pending else df


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would get the same name: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def resolve_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename each aliased column to its canonical name, unless the canonical column already exists."""
    renames = {
        alias: name
        for alias, name in aliases.items()
        if alias in df.columns and name not in df.columns
    }
    return (
        df.withColumns({name: column(alias) for alias, name in renames.items()}).drop(
            *renames
        )
        if renames
        else df
    )


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    available_cols = set(df.columns)
    return df.select(*(column(name) for name in names if name in available_cols))


def parse_timestamp_columns(df: DataFrame, *names: str) -> DataFrame:
    """Convert the given string, date or timestamp columns to UTC timestamps, skipping any that do not exist."""

    def to_utc(value: Column, data_type: str) -> Column:
        if data_type == "timestamp":
            return instant_to_utc(value)
        if data_type in ("date", "timestamp_ntz"):
            return value.cast("timestamp_ntz")
        return parse_time(value.cast("string"))

    return df.withColumns(
        {
            name: to_utc(column(name), dtype)
            for name, dtype in df.dtypes
            if name in names
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns and block predicate pushdown, so that downstream filters and joins reuse the computed values.

    Spark pushes a filter below a projection by inlining the projected expression at every reference, which can
    parse the same timestamp string several times per row. It does not push filters through a generator.
    """
    return df.select(*columns).select(F.inline(F.array(F.struct("*"))))


def with_pushdown_barrier(df: DataFrame, name: str) -> DataFrame:
    """Block predicate pushdown for a single column, as in `select_with_pushdown_barrier`.

    Column pruning and predicate pushdown still apply to the other columns.
    """
    return df.withColumn(name, F.explode(F.array(name)))


def all_not_null(*names: str) -> Column:
    """Return a predicate that all given columns are non-null. Unlike `dropna`, it is pushed down to the file scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))
