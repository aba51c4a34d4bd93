"""Column expressions shared by the operators (all JVM-side built-ins)."""

from foldwise.functions.columns import (
    hash_order,
    nan_to_null,
    norm_lower,
    norm_upper,
    null_count,
)
