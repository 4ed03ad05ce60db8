"""Top-k reports with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k in ``rank``.

    The limit runs as a distributed take-ordered: each task keeps its own best ``k`` and
    only those meet in the final step, so the full input is never sorted in one place.
    The rank is then numbered over the at most ``k`` surviving rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
