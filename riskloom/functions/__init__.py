"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from riskloom.functions.columns import (
    category_column_name,
    feature_family,
    late_flag,
    payment_delay,
    safe_ratio,
    uniform_hash,
)

__all__ = [
    "category_column_name",
    "feature_family",
    "late_flag",
    "payment_delay",
    "safe_ratio",
    "uniform_hash",
]
