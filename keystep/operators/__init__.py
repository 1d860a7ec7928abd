"""DataFrame operators of an index walk: filters, key ranges, ranking, joins, catalogue checks."""

from keystep.operators.catalog import (
    extension_index_steps,
    index_columns,
    leading_index_columns,
    require_extension,
    require_index_order,
    require_leading_column,
)
from keystep.operators.collation import collation_key_collisions
from keystep.operators.filters import filter_all, filter_number, filter_range, filter_time
from keystep.operators.joins import extend_keys, restrict_keys
from keystep.operators.keys import (
    bucket_keys,
    distinct_keys,
    key_bounds,
    key_quantile_ranges,
    key_ranges,
    range_key_counts,
)

__all__ = [
    "bucket_keys",
    "collation_key_collisions",
    "distinct_keys",
    "extend_keys",
    "extension_index_steps",
    "filter_all",
    "filter_number",
    "filter_range",
    "filter_time",
    "index_columns",
    "key_bounds",
    "key_quantile_ranges",
    "key_ranges",
    "leading_index_columns",
    "range_key_counts",
    "require_extension",
    "require_index_order",
    "require_leading_column",
    "restrict_keys",
]
