"""Data-quality checks that audit any table, and the report of the declared checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, with all columns; empty means the check passes."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring in more than one row, as text with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact, case-sensitive) with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _predicate(expr: Column | str) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def check_expression(df: DataFrame, expr: Column | str) -> DataFrame:
    """Rows where the predicate is false; a NULL predicate passes."""
    return df.where(~F.coalesce(_predicate(expr), F.lit(True)))


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique, accepted_values or expression."""

    table: str
    kind: str
    column: str
    severity: str = "error"
    values: tuple[str, ...] = ()
    expr: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}.{self.column}"


DEVICE_CATEGORIES = ("desktop", "mobile", "tablet")
ARMS = ("control", "treatment")

# The sixteen tests declared on the built layers.
DECLARED_CHECKS = [
    Check("staging_events", "not_null", "user_pseudo_id"),
    Check("staging_events", "not_null", "event_name"),
    Check("staging_events", "not_null", "event_timestamp"),
    Check("staging_events", "accepted_values", "device_category", "warn", DEVICE_CATEGORIES),
    Check("sessions", "not_null", "user_pseudo_id"),
    Check("sessions", "not_null", "session_id"),
    Check("funnel_flags", "not_null", "user_pseudo_id"),
    Check("funnel_flags", "not_null", "session_id"),
    Check("test_groups", "unique", "user_pseudo_id"),
    Check("test_groups", "not_null", "user_pseudo_id"),
    Check("test_groups", "accepted_values", "aa_group", "error", ARMS),
    Check("funnel_mart", "not_null", "aa_group"),
    Check("funnel_mart", "accepted_values", "aa_group", "error", ARMS),
    Check("funnel_mart", "expression", "n_purchase", "warn", expr="n_purchase <= n_begin_checkout"),
    Check("funnel_mart", "expression", "n_begin_checkout", "warn", expr="n_begin_checkout <= n_add_to_cart"),
    Check("funnel_mart", "expression", "overall_conversion_rate_pct", "error", expr="overall_conversion_rate_pct >= 0"),
]


def _row_failures(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "expression":
        return F.count_if(~F.coalesce(_predicate(check.expr), F.lit(True)))
    raise ValueError(check.kind)


def check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of ``checks`` on one table as rows (table_name, check_name, severity, failures).

    Row-level checks share one pass over the table; accepted-values and
    uniqueness checks group by the column first (partial aggregation), so
    only distinct values travel.
    """
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.kind in ("not_null", "expression")]
    if row_checks:
        counts = df.agg(*[_row_failures(c).alias(f"_{i}") for i, c in enumerate(row_checks)])
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c.table).alias("table_name"),
                                F.lit(c.name).alias("check_name"),
                                F.lit(c.severity).alias("severity"),
                                F.col(f"_{i}").cast("long").alias("failures"),
                            )
                            for i, c in enumerate(row_checks)
                        ]
                    )
                )
            )
        )
    for c in checks:
        if c.kind == "unique":
            bad = check_unique(df, c.column)
        elif c.kind == "accepted_values":
            bad = check_accepted_values(df, c.column, c.values)
        else:
            continue
        parts.append(
            bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.table).alias("table_name"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.severity).alias("severity"),
                F.col("failures").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def with_status(failures: DataFrame) -> DataFrame:
    """'pass' when a check has no failures, otherwise its severity."""
    return failures.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Every check on its table: table_name, check_name, severity, failures and status."""
    per_table = []
    for table, df in tables.items():
        mine = [c for c in checks if c.table == table]
        if mine:
            per_table.append(check_failures(df, mine))
    return with_status(reduce(DataFrame.unionByName, per_table))
