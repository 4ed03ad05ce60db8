"""Deduplication and one-row-per-key selection.

``first_per_key`` picks one whole row per key with a total order by taking the minimum of a
struct. Unlike a window it is a hash aggregate with a map-side partial step: each task keeps
one candidate per key before the shuffle, so a key that holds a third of all rows still
sends only one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort keys for ascending order with NULL after every value (for ``first_per_key``)."""
    c = _col(c)
    return [c.isNull(), c]


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Sort keys for descending order of a number with NULL after every value."""
    c = _col(c)
    return [c.isNull(), -c]


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct tuple of ``cols`` (all columns by default); NULL equals NULL."""
    return (df.select(*cols) if cols else df).distinct()


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """For each distinct ``keys`` tuple (NULL equal to NULL), the ``payload`` of its first row
    in ``order``: a list of ascending sort keys, e.g. from :func:`asc_nulls_last`.

    Returns ``keys`` followed by ``payload``.
    """
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(p) for p in payload]).alias("_p"),
    )
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p.{p}").alias(p) for p in payload])


def occurrence_counts(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def salted_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = 32
) -> DataFrame:
    """Equi-join a large table to a table with at most a few rows per key, spreading each
    key of the large side over ``salts`` shuffle partitions.

    Every large-side row gets a salt from a hash of the whole row; each small-side row is
    repeated once per salt. A key that holds a third of the large side is then split over
    ``salts`` tasks, while the small side grows only ``salts`` times. ``how`` is 'inner' or
    'left' (large side kept)."""
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
