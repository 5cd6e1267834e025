"""Build one stored layer: write it, then run its declared checks against the stored table."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelkit.operators.quality import DECLARED_CHECKS, Check, check_failures, with_status
from funnelkit.sources.tables import Warehouse

LAYER_OF = {
    "staging_events": "staging",
    "sessions": "intermediate",
    "funnel_flags": "intermediate",
    "test_groups": "intermediate",
    "funnel_mart": "marts",
    "experiment_mart": "marts",
    "enriched_sessions": "intermediate",
}


@dataclass
class BuiltLayer:
    table: DataFrame
    checks: list  # rows of (table_name, check_name, severity, failures, status)

    @property
    def errors(self) -> list:
        return [r for r in self.checks if r["status"] == "error"]


def checks_for(name: str, checks: Sequence[Check] = DECLARED_CHECKS) -> list[Check]:
    return [c for c in checks if c.table == name]


def build_layer(warehouse: Warehouse, name: str, df: DataFrame, checks: Sequence[Check] | None = None) -> BuiltLayer:
    """Replace table ``name`` with ``df``, run its checks on the stored rows and record them.

    The check results (a handful of rows) are written beside the table as
    ``<name>__checks`` and returned; failures are reported as warnings, and the
    caller decides whether an error stops downstream work.
    """
    table = warehouse.write(df, LAYER_OF.get(name, "tables"), name)
    mine = checks_for(name) if checks is None else list(checks)
    rows = []
    if mine:
        results = with_status(check_failures(table, mine))
        stored = warehouse.write(results.coalesce(1), LAYER_OF.get(name, "tables"), f"{name}__checks")
        rows = [r.asDict() for r in stored.orderBy("check_name").collect()]
        for r in rows:
            if r["status"] != "pass":
                warnings.warn(f"{name}: {r['check_name']} has {r['failures']} failures ({r['status']})", stacklevel=2)
    return BuiltLayer(table, rows)
