"""Reusable DataFrame operators for incremental warehouse loading and reporting."""

from starloom.operators.delta import new_rows
from starloom.operators.incremental import LoadResult, incremental_load
from starloom.operators.keys import (
    ConflictingKeys,
    assign_surrogate_keys,
    check_single_resolution,
    lookup_keys,
    materialize_ranged,
    partition_counts,
    repair_keys,
    stale_keys,
)
from starloom.operators.components import connected_groups
from starloom.operators.skew import skew_join
from starloom.operators.windows import previous_value, running_min, running_total, top_n_per_group

__all__ = [
    "ConflictingKeys",
    "LoadResult",
    "assign_surrogate_keys",
    "check_single_resolution",
    "connected_groups",
    "incremental_load",
    "lookup_keys",
    "materialize_ranged",
    "new_rows",
    "partition_counts",
    "previous_value",
    "repair_keys",
    "running_min",
    "running_total",
    "skew_join",
    "stale_keys",
    "top_n_per_group",
]
