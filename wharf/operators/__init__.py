"""Reusable DataFrame -> DataFrame steps built from native Spark expressions."""

from wharf.operators.aggregates import (
    conditional_pivot,
    count_where,
    distinct_values,
    group_avg,
    rollup_counts,
)
from wharf.operators.columns import rename_columns
from wharf.operators.lookups import lookup_names
from wharf.operators.ranking import first_by, top_with_ties

__all__ = [
    "conditional_pivot",
    "count_where",
    "distinct_values",
    "first_by",
    "group_avg",
    "lookup_names",
    "rename_columns",
    "rollup_counts",
    "top_with_ties",
]
