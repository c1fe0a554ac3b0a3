"""Composable DataFrame operators: each takes and returns a DataFrame and never collects rows."""

from tablecraft.operators.aggregates import (
    approx_distinct_count,
    approx_quantile,
    avg_by,
    count_by,
    count_copies,
    count_rows,
    distinct_values,
    sum_by,
    sum_column,
)
from tablecraft.operators.filters import (
    drop_placeholders,
    exclude_value,
    filter_date_range,
    filter_equals,
    filter_in,
    filter_numeric_range,
)
from tablecraft.operators.graph import connected_components, hop_distance, node_importance, undirected_edges
from tablecraft.operators.joins import (
    enrich_with_lookup,
    full_outer_join,
)
from tablecraft.operators.projections import (
    Field,
    cast_columns,
    conform,
    drop_columns,
    drop_null_rows,
    fill_nulls,
    rename_columns,
    route_by_case,
    sanitize_column_names,
    select_columns,
)
from tablecraft.operators.sets import union_by_name

__all__ = [
    "Field",
    "approx_distinct_count",
    "approx_quantile",
    "avg_by",
    "cast_columns",
    "conform",
    "connected_components",
    "count_by",
    "count_copies",
    "count_rows",
    "distinct_values",
    "drop_columns",
    "drop_null_rows",
    "drop_placeholders",
    "enrich_with_lookup",
    "exclude_value",
    "fill_nulls",
    "filter_date_range",
    "filter_equals",
    "filter_in",
    "filter_numeric_range",
    "full_outer_join",
    "hop_distance",
    "node_importance",
    "rename_columns",
    "route_by_case",
    "sanitize_column_names",
    "select_columns",
    "sum_by",
    "sum_column",
    "undirected_edges",
    "union_by_name",
]
