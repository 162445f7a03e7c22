"""Declarative description of a star schema built from one wide source table.

Nothing in the operators knows about freight permits: a :class:`StarModel` names the
columns, their cleaning, the dimensions and the fact, and the builders in
:mod:`starloom.plans.star` follow it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column


@dataclass(frozen=True)
class DerivedColumn:
    """A member column computed from another member column (``ANIO`` from a date)."""

    name: str
    source: str
    compute: Callable[[Column], Column]


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension table.

    ``key`` is the natural key (default: all attributes). When it is narrower than
    the attributes, each member takes its attributes whole from its first row.
    ``optional`` attributes may be absent from the input and only narrow the table;
    ``drop_null`` removes rows with a null key, so the table has no null member.
    """

    name: str
    id_col: str
    attributes: tuple[str, ...]
    key: tuple[str, ...] | None = None
    optional: bool = False
    drop_null: bool = False
    derived: tuple[DerivedColumn, ...] = ()

    @property
    def natural_key(self) -> tuple[str, ...]:
        return self.key if self.key is not None else self.attributes

    def present_attributes(self, columns: list[str]) -> tuple[str, ...]:
        if not self.optional:
            return self.attributes
        return tuple(a for a in self.attributes if a in columns)

    def present_key(self, columns: list[str]) -> tuple[str, ...]:
        if not self.optional:
            return self.natural_key
        return tuple(k for k in self.natural_key if k in columns)

    def output_columns(self, columns: list[str]) -> tuple[str, ...]:
        return (self.id_col, *self.present_attributes(columns), *(d.name for d in self.derived))


@dataclass(frozen=True)
class StarModel:
    """A wide source table, how to clean it, and the star built from it."""

    clean_name: Callable[[str], str]
    order_col: str
    text_columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    integer_columns: tuple[str, ...]
    double_columns: tuple[str, ...]
    sentinels: Mapping[str, tuple[int, ...]]
    drop_columns: tuple[str, ...]
    required: tuple[str, ...]
    dimensions: tuple[DimensionSpec, ...]
    fact_name: str
    fact_keys: tuple[str, ...]
    fact_attributes: tuple[str, ...]
    keep_columns: tuple[str, ...] = field(default_factory=tuple)

    def dimension(self, name: str) -> DimensionSpec:
        for spec in self.dimensions:
            if spec.name == name:
                return spec
        raise KeyError(name)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        return (*self.fact_keys, *self.fact_attributes)

    @property
    def optional_columns(self) -> tuple[str, ...]:
        return tuple(a for d in self.dimensions if d.optional for a in d.attributes)

    @property
    def load_order(self) -> tuple[str, ...]:
        return (*(d.name for d in self.dimensions), self.fact_name)
