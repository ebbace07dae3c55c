"""The declaration type for one table's standardization rules."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Column kinds and the silver type each produces.
KEY = "key"  # surrogate key or id: decimal text
TEXT = "text"  # free text, copied unchanged
INT = "int"  # numeric text, whole part, 32-bit
MONEY = "money"  # numeric text, decimal(18,2)
DOUBLE = "double"  # numeric text, double
DATE = "date"  # strict yyyy-MM-dd
LENIENT_DATE = "lenient_date"  # year[-month[-day]][ time]
BIRTH_DATE = "birth_date"  # built from day, month and year parts

SILVER_TYPES = {
    KEY: "string",
    TEXT: "string",
    INT: "int",
    MONEY: "decimal(18,2)",
    DOUBLE: "double",
    DATE: "date",
    LENIENT_DATE: "date",
    BIRTH_DATE: "date",
}


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: its name, how it is parsed, and where it is read from.

    ``sources`` lists input column names to try in order; by default the output
    name. A birth date reads three sources: day, month and year.
    """

    name: str
    kind: str
    sources: tuple[str, ...] = ()

    def input_names(self) -> tuple[str, ...]:
        return self.sources or (self.name,)

    @property
    def silver_type(self) -> str:
        return SILVER_TYPES[self.kind]


@dataclass(frozen=True)
class TableContract:
    """Standardization rules for one table, applied in a fixed order:

    project and cast, zero-fill, value rules, required keys, deduplication.
    """

    table: str
    source: str
    columns: tuple[ColumnSpec, ...]
    fill_zero: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lower_below_upper: tuple[str, str] | None = None
    start_not_after_end: tuple[str, str] | None = None
    open_end: bool = False
    dedup_keys: tuple[str, ...] = ()
    max_files: int | None = None
    notes: str = field(default="", compare=False)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema_ddl(self) -> str:
        return ", ".join(f"{c.name} {c.silver_type}" for c in self.columns)

    def columns_of(self, kind: str) -> list[str]:
        return [c.name for c in self.columns if c.kind == kind]

    def requiring(self, *columns: str) -> TableContract:
        """The same contract, which also drops rows where one of ``columns`` is NULL."""
        return self.with_changes(required=(*self.required, *columns))

    def with_changes(self, **changes) -> "TableContract":
        """A copy with some rules changed, e.g. ``open_end=True``."""
        return replace(self, **changes)


def keys(*names: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, KEY) for n in names)


def texts(*names: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, TEXT) for n in names)


def moneys(*names: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, MONEY) for n in names)
