"""The one executor for a table contract, and the load audit it reports.

``standardize`` is a lazy transform: one Project for parsing and zero-fill and
one Filter for every row rule, both inside a single whole-stage-codegen span,
plus a shuffle only when the contract deduplicates. ``standardize_to_parquet``
runs it as a job whose audit counts come from the write's own pass, through
``DataFrame.observe``, instead of separate counting scans.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    date_from_parts,
    key_text,
    parse_date_lenient,
    parse_date_strict,
    parse_double,
    parse_int,
    parse_money,
)
from tillroll.operators.cleansing import dedup_first, fill_zero
from tillroll.plans.contract import (
    BIRTH_DATE,
    DATE,
    DOUBLE,
    INT,
    KEY,
    LENIENT_DATE,
    MONEY,
    TEXT,
    ColumnSpec,
    TableContract,
)
from tillroll.sources.parquet import write_parquet

_PARSERS = {
    KEY: key_text,
    TEXT: key_text,
    INT: parse_int,
    MONEY: parse_money,
    DOUBLE: parse_double,
    DATE: parse_date_strict,
    LENIENT_DATE: parse_date_lenient,
}


class MissingColumnError(ValueError):
    """The input lacks a column that the contract reads."""


def _resolve(spec: ColumnSpec, available: set[str], table: str) -> list[str]:
    if spec.kind == BIRTH_DATE:
        missing = [s for s in spec.input_names() if s not in available]
        if missing:
            raise MissingColumnError(f"{table}: input lacks {missing} for {spec.name}")
        return list(spec.input_names())
    for name in spec.input_names():
        if name in available:
            return [name]
    raise MissingColumnError(f"{table}: input lacks any of {list(spec.input_names())} for {spec.name}")


def typed_column(spec: ColumnSpec, raw: DataFrame, table: str = "") -> Column:
    """The parse expression for one contract column over ``raw``."""
    names = _resolve(spec, set(raw.columns), table)
    if spec.kind == BIRTH_DATE:
        return date_from_parts(*[F.col(n) for n in names]).alias(spec.name)
    return _PARSERS[spec.kind](F.col(names[0])).alias(spec.name)


def typed(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Project and cast: the contract's columns only, parsed, nothing dropped."""
    return raw.select(*[typed_column(s, raw, contract.table) for s in contract.columns])


def value_rule(contract: TableContract, ref=F.col) -> Column | None:
    """The row rules on measures and intervals, evaluated after zero-fill.

    ``ref`` maps a contract column name to the column holding its value.
    """
    conditions = [ref(c) >= 0 for c in contract.non_negative]
    if contract.lower_below_upper:
        lo, hi = contract.lower_below_upper
        conditions.append(ref(lo) < ref(hi))
    if contract.start_not_after_end:
        start, end = contract.start_not_after_end
        ordered = ref(start) <= ref(end)
        if contract.open_end:
            ordered = ref(start).isNotNull() & (ref(end).isNull() | ordered)
        conditions.append(ordered)
    if not conditions:
        return None
    return reduce(lambda a, b: a & b, conditions)


def keys_present(contract: TableContract, ref=F.col) -> Column | None:
    """True when every required key is present."""
    conditions = [ref(c).isNotNull() for c in contract.required]
    return reduce(lambda a, b: a & b, conditions) if conditions else None


def keep_condition(contract: TableContract, ref=F.col) -> Column | None:
    """Value rules and required keys together: true exactly for kept rows."""
    parts = [c for c in (value_rule(contract, ref), keys_present(contract, ref)) if c is not None]
    if not parts:
        return None
    return reduce(lambda a, b: a & b, parts)


def with_reject_reason(raw: DataFrame, contract: TableContract, reason: str = "reject_reason") -> DataFrame:
    """The raw rows unchanged, plus why standardization would drop each one (NULL if kept).

    'missing_key' when a required key is NULL, else 'negative_value' when a
    value rule fails after parsing and zero-fill. Deduplication is not a
    rejection and is not reported here.
    """
    fill = set(contract.fill_zero)
    parsed = []
    for spec in contract.columns:
        c = typed_column(spec, raw, contract.table)
        if spec.name in fill:
            c = F.coalesce(c, F.lit(0).cast(spec.silver_type))
        parsed.append(c.alias(f"__parsed_{spec.name}"))
    frame = raw.select("*", *parsed)

    def ref(name: str) -> Column:
        return F.col(f"__parsed_{name}")

    has_keys = keys_present(contract, ref)
    values_ok = value_rule(contract, ref)
    why = F.lit(None).cast("string")
    if values_ok is not None:
        why = F.when(~values_ok, F.lit("negative_value")).otherwise(why)
    if has_keys is not None:
        why = F.when(~has_keys, F.lit("missing_key")).otherwise(why)
    return frame.select(*[F.col(c) for c in raw.columns], why.alias(reason))


def apply_rules(filled: DataFrame, contract: TableContract) -> DataFrame:
    """Value rules, required keys and deduplication on already parsed, filled rows."""
    cond = keep_condition(contract)
    kept = filled if cond is None else filled.where(cond)
    if contract.dedup_keys:
        kept = dedup_first(kept, list(contract.dedup_keys))
    return kept


def require_raw_keys(raw: DataFrame, contract: TableContract) -> tuple[DataFrame, list[str]]:
    """Drop rows missing a required text key, tested on the raw column so the test reaches the scan.

    A key is copied as text, so it is NULL exactly when its raw column is.
    Returns the filtered rows and the required columns still to test after parsing.
    """
    specs = {s.name: s for s in contract.columns}
    available = set(raw.columns)
    early, late = [], []
    for name in contract.required:
        spec = specs[name]
        if spec.kind in (KEY, TEXT):
            early.append(F.col(_resolve(spec, available, contract.table)[0]).isNotNull())
        else:
            late.append(name)
    present = raw if not early else raw.where(reduce(lambda a, b: a & b, early))
    return present, late


def parsed_once(df: DataFrame, contract: TableContract) -> DataFrame:
    """Count the parsed rows in an observed metric before the value rules.

    Catalyst would otherwise copy every parse expression into the filter above
    the projection, parsing each value twice; an observation point keeps the
    rules reading the parsed columns.
    """
    return df.observe(f"parsed_{contract.table}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def standardize(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Raw rows to silver rows: required keys, parse, zero-fill, value rules, dedup."""
    present, late_keys = require_raw_keys(raw, contract)
    filled = fill_zero(typed(present, contract), contract.fill_zero)
    rule = value_rule(contract)
    late = keys_present(contract.with_changes(required=tuple(late_keys)))
    conditions = [c for c in (rule, late) if c is not None]
    if conditions:
        filled = parsed_once(filled, contract).where(reduce(lambda a, b: a & b, conditions))
    if contract.dedup_keys:
        filled = dedup_first(filled, list(contract.dedup_keys))
    return filled


@dataclass(frozen=True)
class LoadAudit:
    """Rows read, dropped and written by one load; dropped = read - written."""

    table_name: str
    rows_read: int
    rows_dropped: int
    rows_written: int
    skipped: bool

    def as_row(self) -> dict:
        return asdict(self)


AUDIT_SCHEMA = "table_name string, rows_read bigint, rows_dropped bigint, rows_written bigint, skipped boolean"


def audit_frame(spark: SparkSession, audits: list[LoadAudit]) -> DataFrame:
    """The audits of a run as a small DataFrame, one row per load."""
    rows = [(a.table_name, a.rows_read, a.rows_dropped, a.rows_written, a.skipped) for a in audits]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def observed_write(
    source: DataFrame,
    transform,
    path: str,
    max_files: int | None = None,
    count_input_separately: bool = False,
) -> tuple[int, int]:
    """Write ``transform(source)`` as Parquet and count input and output rows.

    Both counts come from the write's own pass. When the transform shuffles,
    the input count would sit in a map stage, which a lost executor can make
    Spark run again and count twice; ``count_input_separately`` then takes it
    from its own count action instead, exact under retries.
    """
    seen_in, seen_out = Observation("rows_in"), Observation("rows_out")
    counted = source if count_input_separately else source.observe(seen_in, F.count(F.lit(1)).alias("n"))
    result = transform(counted)
    if max_files is not None:
        # Runs of neighbouring rows stay together, as they compress better.
        result = result.repartition(max_files, F.shiftright(F.monotonically_increasing_id(), 10))
    # Counted after any repartition, in the stage that writes, so each row counts once.
    result = result.observe(seen_out, F.count(F.lit(1)).alias("n"))
    rows_in = source.count() if count_input_separately else None
    write_parquet(result, path)
    if rows_in is None:
        rows_in = int(seen_in.get["n"])
    return rows_in, int(seen_out.get["n"])


def standardize_to_parquet(
    raw: DataFrame,
    contract: TableContract,
    path: str,
    table_name: str | None = None,
) -> LoadAudit:
    """Run one silver load: skip empty input, else standardize, write Parquet, audit.

    Empty input leaves any earlier output at ``path`` untouched; input whose
    rows are all rejected still replaces it with an empty table.
    """
    name = table_name or contract.table
    if raw.isEmpty():
        return LoadAudit(name, 0, 0, 0, True)
    rows_in, rows_out = observed_write(
        raw, lambda df: standardize(df, contract), path, contract.max_files,
        count_input_separately=bool(contract.dedup_keys or contract.max_files),
    )
    return LoadAudit(name, rows_in, rows_in - rows_out, rows_out, False)
