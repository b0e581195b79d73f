"""Dimension lookups: left joins of flight facts to aircraft and airport tables.

A lookup table is broadcast only after its size is proven small: at most
`max_broadcast_rows` rows, by a count before the join. Above the bound the join is left to a shuffle join, where
adaptive execution splits skewed partitions. Keys are not deduplicated: a
key listed k times multiplies its fact rows by k, as a join should.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import normalize_key

# Largest lookup table broadcast to every task (about 50 bytes a row after projection).
MAX_BROADCAST_ROWS = 1_000_000


def is_bounded(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when `dim` has at most `max_rows` rows; each task counts its own."""
    return dim.count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a lookup table of proven size, the table itself otherwise."""
    return F.broadcast(dim) if is_bounded(dim, max_rows) else dim


def _left_join(facts: DataFrame, right: DataFrame, fact_key: Column, right_key: str,
               max_broadcast_rows: int, small: bool | None = None) -> DataFrame:
    """Left join on one key. A small lookup is broadcast. A large one is shuffle-joined
    only by the rows that can match: rows with a null key, which may be many, skip the
    shuffle and get null lookup columns, so they cannot pile up in one task.
    `small` passes an earlier size check of the same lookup."""
    if small is None:
        small = is_bounded(right, max_broadcast_rows)
    if small:
        return facts.join(F.broadcast(right), fact_key == right[right_key], "left")
    matched = facts.filter(fact_key.isNotNull()).join(right, fact_key == right[right_key], "left")
    nulls = facts.filter(fact_key.isNull()).select(
        *facts.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(nulls)


def prepare_dimension(dim: DataFrame, required: Sequence[str], rename: Mapping[str, str]) -> DataFrame:
    """Drop lookup rows missing any required column, then project and rename."""
    kept = dim
    for c in required:
        kept = kept.filter(F.col(c).isNotNull())
    return kept.select(*[F.col(src).alias(dst) for src, dst in rename.items()])


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           normalized: bool = False, how: str = "left",
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join lookup columns onto facts by key; the lookup key column is dropped.

    With `normalized`, both keys are trimmed and upper-cased first, so case
    and padding do not matter. A null key never matches.
    """
    fk: Column = normalize_key(fact_key) if normalized else F.col(fact_key)
    key_name = "__lookup_key"
    right = dim.withColumn(key_name, normalize_key(dim_key) if normalized else F.col(dim_key)).drop(dim_key)
    if how == "left":
        joined = _left_join(facts, right, fk, key_name, max_broadcast_rows)
    else:
        joined = facts.join(bounded_broadcast(right, max_broadcast_rows), fk == right[key_name], how)
    return joined.drop(key_name)


def enrich_roles(facts: DataFrame, dim: DataFrame, dim_key: str, roles: Mapping[str, str],
                 columns: Sequence[str], how: str = "left",
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join one lookup table once per role, prefixing its columns.

    roles maps a prefix to the fact column holding that role's key, for
    example {"Origin": "Origin", "Dest": "Dest"} adds Origin_City and
    Dest_City from an airports table. `columns` maps lookup column names to
    suffixes in order, e.g. {"city": "City"} via a sequence of (src, suffix).
    """
    out = facts
    small = is_bounded(dim, max_broadcast_rows)  # one size check serves every role
    for prefix, fact_key in roles.items():
        key_name = f"__{prefix}_key"
        right = dim.select(F.col(dim_key).alias(key_name),
                           *[F.col(src).alias(f"{prefix}_{suffix}") for src, suffix in columns])
        if how == "left":
            out = _left_join(out, right, F.col(fact_key), key_name, max_broadcast_rows, small).drop(key_name)
        else:
            out = out.join(F.broadcast(right) if small else right, F.col(fact_key) == right[key_name],
                           how).drop(key_name)
    return out


def join_coverage(df: DataFrame, probes: Mapping[str, str]) -> DataFrame:
    """Per lookup: total joined rows, rows without a match, and their share.

    probes maps a lookup name to a column that is null exactly when that
    lookup found no match. One aggregation pass computes all of them.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__miss_{i}") for i, c in enumerate(probes.values())]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `__miss_{i}`" for i, name in enumerate(probes))
    return (wide.select(F.col("__total").alias("total"),
                        F.expr(f"stack({len(probes)}, {stack}) as (lookup, unmatched)"))
            .select("lookup", "total", "unmatched",
                    F.try_divide(F.col("unmatched").cast("double"), F.col("total").cast("double"))
                    .alias("unmatched_share")))


def require_matches(df: DataFrame, probes: Sequence[str]) -> DataFrame:
    """Drop rows that any lookup missed; separate IS NOT NULL filters let Catalyst turn
    the left joins into inner joins."""
    for c in probes:
        df = df.filter(F.col(c).isNotNull())
    return df
