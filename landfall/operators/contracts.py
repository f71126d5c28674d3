"""Table contracts: declared columns, types, roles and date formats.

A contract drives conforming (typing raw text), rejecting rows that miss a
required value, and checking file headers, so a new table needs a contract
and no new code. Contracts load from a ``column_specs`` table, or come from
the built-in definitions of the two warehouse tables below.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import (
    parse_boolean_text,
    parse_date_text,
    parse_decimal_text,
    parse_integer_text,
    parse_midnight_timestamp,
)

# Roles of columns that a landed file carries; all other roles (hash key,
# validity dates, flags, versions, audit times) are derived by the load.
INPUT_ROLES = ("business_key", "tracked", "primary_key", "attribute")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    spark_type: str
    required: bool
    role: str
    date_format: str | None = None


@dataclass(frozen=True)
class TableContract:
    table: str
    columns: tuple[ColumnSpec, ...]

    @property
    def input_columns(self) -> tuple[ColumnSpec, ...]:
        return tuple(c for c in self.columns if c.role in INPUT_ROLES)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def of_role(self, role: str) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.role == role)


def _spec(table, rows):
    cols = tuple(ColumnSpec(*r) for r in rows)
    return TableContract(table, tuple(sorted(cols, key=lambda c: c.position)))


# The two warehouse tables: (name, position, type, required, role, date format).
USERS = _spec(
    "users",
    [
        ("id", 1, "bigint", True, "surrogate"),
        ("user_id", 2, "string", True, "hash_key"),
        ("name", 3, "string", True, "tracked"),
        ("email", 4, "string", True, "business_key"),
        ("date_of_birth", 5, "date", True, "tracked", "dd/MM/yyyy"),
        ("effective_start_date", 6, "timestamp_ntz", True, "valid_from"),
        ("effective_end_date", 7, "timestamp_ntz", False, "valid_to"),
        ("is_current", 8, "boolean", True, "current_flag"),
        ("version_number", 9, "int", True, "version"),
    ],
)
TRANSACTIONS = _spec(
    "transactions",
    [
        ("id", 1, "bigint", True, "primary_key"),
        ("user_id", 2, "string", True, "attribute"),
        ("amount", 3, "double", True, "attribute"),
        ("transaction_date", 4, "timestamp_ntz", True, "attribute", "dd/MM/yyyy"),
        ("created_at", 5, "timestamp_ntz", True, "audit"),
        ("updated_at", 6, "timestamp_ntz", False, "audit"),
    ],
)
BUILT_IN = {USERS.table: USERS, TRANSACTIONS.table: TRANSACTIONS}


def contracts_from_specs(specs: DataFrame) -> dict[str, TableContract]:
    """Contracts from a ``column_specs`` table. The table is small and fixed,
    so it is collected; repeated copies of a row are ignored."""
    by_table: dict[str, dict[str, ColumnSpec]] = {}
    for r in specs.dropDuplicates(["table_name", "column_name"]).collect():
        by_table.setdefault(r["table_name"], {})[r["column_name"]] = ColumnSpec(
            r["column_name"],
            r["position"],
            r["spark_type"],
            bool(r["required"]),
            r["role"],
            r["date_format"],
        )
    return {
        t: TableContract(t, tuple(sorted(cols.values(), key=lambda c: c.position)))
        for t, cols in by_table.items()
    }


def typed_value(raw: Column, spec: ColumnSpec) -> Column:
    """Raw text typed as the contract declares; NULL when it does not fit."""
    t = spec.spark_type
    if t == "string":
        return raw
    if t in ("bigint", "int", "smallint", "tinyint"):
        return parse_integer_text(raw, t)
    if t == "double":
        return parse_decimal_text(raw)
    if t == "boolean":
        return parse_boolean_text(raw)
    if t == "date":
        return parse_date_text(raw, spec.date_format or "yyyy-MM-dd")
    if t == "timestamp_ntz":
        if spec.date_format:
            return parse_midnight_timestamp(raw, spec.date_format)
        return raw.try_cast("timestamp_ntz")
    return raw.try_cast(t)


def conform(lines: DataFrame, contract: TableContract, keep: Iterable[str] = ()) -> DataFrame:
    """The contract's input columns, typed, plus ``keep`` columns."""
    typed = [typed_value(F.col(c.name), c).alias(c.name) for c in contract.input_columns]
    return lines.select(*keep, *typed)


def missing_values(contract: TableContract, has_column: dict[str, Column] | None = None) -> Column:
    """Names of required input columns that are NULL after conforming, in
    position order. A primary key counts only where ``has_column`` says the
    file carries it; elsewhere ids are generated."""
    has_column = has_column or {}
    checks, missing = [], F.lit(False)
    for c in contract.input_columns:
        if not c.required:
            continue
        cond = F.col(c.name).isNull()
        if c.role == "primary_key":
            cond = cond & has_column.get(c.name, F.lit(False))
        checks.append(F.when(cond, F.lit(c.name)))
        missing = missing | cond
    none = F.array().cast("array<string>")
    # Most lines lack nothing, and building a list takes longer than parsing the line.
    return F.when(missing, F.array_compact(F.array(*checks))).otherwise(none) if checks else none
