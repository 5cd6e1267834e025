"""Build every layer in dependency order, test each right after it is built, stop on errors.

Layers: staging_events; then sessions, funnel_flags and test_groups from the
stored staging table; funnel_mart from those three; experiment_mart from the
flags and the assignment.  A test with failures and severity ``error`` skips
every descendant of its model (their tables keep their previous contents).
Run as ``python -m funnelkit.plans.build <data_dir> <warehouse>``; the exit
status is 1 when any test errors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators.assignment import assign_groups, distinct_users
from funnelkit.operators.experiment import experiment_mart_from_layers
from funnelkit.operators.funnel import funnel_mart_from_layers
from funnelkit.operators.quality import DECLARED_CHECKS, quality_report
from funnelkit.operators.sessions import build_sessions, funnel_flags
from funnelkit.operators.staging import stage_events
from funnelkit.plans.layers import build_layer, checks_for
from funnelkit.sources.tables import Warehouse

NODE_SCHEMA = "node_name string, node_type string, status string, failures bigint"


@dataclass
class Model:
    name: str
    parents: list[str]
    make: Callable[[dict[str, DataFrame]], DataFrame]


@dataclass
class BuildResult:
    nodes: list[tuple] = field(default_factory=list)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return any(n[1] == "test" and n[2] == "error" for n in self.nodes)


def models(raw: DataFrame) -> list[Model]:
    """The layers in build order with their parents and how each is computed."""
    return [
        Model("staging_events", [], lambda t: stage_events(raw)),
        Model("sessions", ["staging_events"], lambda t: build_sessions(t["staging_events"])),
        Model("funnel_flags", ["staging_events"], lambda t: funnel_flags(t["staging_events"])),
        Model("test_groups", ["staging_events"], lambda t: assign_groups(distinct_users(t["staging_events"]))),
        Model(
            "funnel_mart",
            ["sessions", "funnel_flags", "test_groups"],
            lambda t: funnel_mart_from_layers(t["funnel_flags"], t["test_groups"], t["sessions"]),
        ),
        Model(
            "experiment_mart",
            ["funnel_flags", "test_groups"],
            lambda t: experiment_mart_from_layers(t["funnel_flags"], t["test_groups"]),
        ),
    ]


def run_full_build(raw: DataFrame, warehouse: Warehouse) -> BuildResult:
    """Build and test each layer; a model whose ancestor failed an error test is skipped."""
    result = BuildResult()
    blocked: set[str] = set()
    for m in models(raw):
        if any(p in blocked for p in m.parents):
            blocked.add(m.name)
            result.nodes.append((m.name, "model", "skipped", None))
            result.nodes += [(f"{m.name}.{c.name}", "test", "skipped", None) for c in checks_for(m.name)]
            continue
        built = build_layer(warehouse, m.name, m.make(result.tables))
        result.tables[m.name] = built.table
        result.nodes.append((m.name, "model", "success", None))
        for r in built.checks:
            result.nodes.append((f"{m.name}.{r['check_name']}", "test", r["status"], int(r["failures"])))
        if built.errors:
            blocked.add(m.name)
    return result


def build_report(spark: SparkSession, result: BuildResult) -> DataFrame:
    """The per-node outcome of a build as a DataFrame."""
    return spark.createDataFrame(result.nodes, NODE_SCHEMA)


def layer_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The declared checks over whichever of the five tested layers are given."""
    return quality_report(tables, DECLARED_CHECKS)


def main(argv: list[str]) -> int:
    from funnelkit.sources.events import scan_event_shards

    data_dir, root = argv[0], argv[1]
    spark = SparkSession.builder.appName("funnelkit-build").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = scan_event_shards(spark, f"{data_dir.rstrip('/')}/web_events.parquet")
    result = run_full_build(raw, Warehouse(root))
    for node in result.nodes:
        print("\t".join("" if v is None else str(v) for v in node))
    return 1 if result.failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
