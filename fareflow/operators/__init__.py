"""Relational building blocks shared by the jobs."""

from fareflow.operators.aggregates import (
    category_counts,
    group_argmax,
    group_avg,
    group_count,
    group_count_avg,
    group_max,
    group_sums,
)
from fareflow.operators.dedup import distinct_rows, row_counts
from fareflow.operators.joins import (
    bounded_broadcast,
    limited_lookup_join,
    lookup_join,
    lookup_join_with_strategy,
    origin_destination_join,
    rows_at_group_max,
)
from fareflow.operators.ranking import (
    rows_where,
    sort_by_key,
    sort_by_measure_desc,
    top_k_per_group,
    top_n,
    top_row_per_group,
)

__all__ = [
    "bounded_broadcast",
    "category_counts",
    "distinct_rows",
    "group_argmax",
    "group_avg",
    "group_count",
    "group_count_avg",
    "group_max",
    "group_sums",
    "limited_lookup_join",
    "lookup_join",
    "lookup_join_with_strategy",
    "origin_destination_join",
    "row_counts",
    "rows_at_group_max",
    "rows_where",
    "sort_by_key",
    "sort_by_measure_desc",
    "top_k_per_group",
    "top_n",
    "top_row_per_group",
]
