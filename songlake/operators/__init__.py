"""Reusable DataFrame operators: deduplication, top-1 and top-k, ordered sequences, keys."""

from songlake.operators.components import connected_components
from songlake.operators.dedup import (
    asc_nulls_last,
    desc_nulls_last,
    distinct_rows,
    first_per_key,
    occurrence_counts,
    salted_join,
)
from songlake.operators.topk import top_k

__all__ = [
    "asc_nulls_last",
    "connected_components",
    "desc_nulls_last",
    "distinct_rows",
    "first_per_key",
    "occurrence_counts",
    "salted_join",
    "top_k",
]
