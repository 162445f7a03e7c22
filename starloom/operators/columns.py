"""Column-level operators: renaming, and dropping rows by their nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised before any transformation when required columns are absent."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"required columns missing: {', '.join(self.missing)}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, matching names exactly.

    ``withColumnsRenamed`` matches names case-insensitively and applies renames in
    sequence; here ``a->x, x->y`` renames only ``a``. Absent sources are ignored.
    Column order, types and values are untouched (a metadata-only projection).
    """
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def drop_null_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``columns`` is null (a dimension without a null member)."""
    return df.dropna(how="any", subset=list(columns))
