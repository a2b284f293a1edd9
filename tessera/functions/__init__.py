"""Column-level building blocks: missing-value tests, percent labels, compound predicates."""

from tessera.functions.columns import (
    is_missing,
    missing_flags,
    percent_label,
    safe_share,
)

__all__ = ["is_missing", "missing_flags", "percent_label", "safe_share"]
