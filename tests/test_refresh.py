"""Refreshed layers against layers rebuilt from all hits; purchase estimates on made-up users."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelkit import jobs
from funnelkit.operators import experiment, funnel
from funnelkit.operators.assignment import assign_groups, distinct_users
from funnelkit.operators.latest import DAY_MICROS
from funnelkit.operators.propensity import micros, purchase_propensity
from funnelkit.operators.sessions import build_sessions, funnel_flags
from funnelkit.plans.refresh import RefreshedLayers
from funnelkit.plans.shards import merge_intraday
from funnelkit.sources.events import scan_event_shards
from funnelkit.sources.tables import Warehouse

from .conftest import assert_same_rows, sf_dir
from .hits import made_up_hits


@pytest.fixture(params=["made up", "odd"])
def exports(request, spark, tmp_path):
    folder = sf_dir("odd")
    if request.param == "made up":
        schema, folder = pq.read_schema(f"{folder}/web_events.parquet"), str(tmp_path)
        hits = made_up_hits(8, hits=500)
        late = [{**h, "event_date": "20260203"} for h in made_up_hits(9, users=15, hits=60)]
        pq.write_table(pa.Table.from_pylist(hits, schema=schema), f"{folder}/web_events.parquet")
        # Shards that the daily export has are left out of the intraday one.
        pq.write_table(pa.Table.from_pylist(hits[:50] + late, schema=schema), f"{folder}/intraday_events.parquet")
    return [scan_event_shards(spark, f"{folder}/{name}.parquet") for name in ("web_events", "intraday_events")]


def rows(df) -> dict:
    return {(r.user_pseudo_id, r.session_id): r for r in df.collect()}


def test_refreshed_layers_equal_rebuilt_ones(spark, exports, tmp_path):
    daily, intraday = exports
    wh = Warehouse(str(tmp_path / "warehouse"))
    layers = RefreshedLayers(wh, daily, "v1")
    changed = layers.refresh(intraday).toPandas()
    assert_same_rows(layers.refresh(intraday).toPandas(), changed)

    merged, before = merge_intraday(daily, intraday), merge_intraday(daily, daily)
    for found, make in ((layers.sessions(), build_sessions), (layers.funnel_flags(), funnel_flags)):
        assert_same_rows(found.toPandas(), make(merged).toPandas())
    assert_same_rows(layers.test_groups().toPandas(), assign_groups(distinct_users(merged)).toPandas())
    for name, make in (("funnel_mart", funnel.build_funnel_mart), ("experiment_mart", experiment.build_experiment_mart)):
        assert_same_rows(wh.read(spark, "marts", name).toPandas(), make(merged).toPandas())

    old, new = ([rows(make(events)) for make in (build_sessions, funnel_flags)] for events in (before, merged))
    expected = set()
    for key in new[0]:
        if key not in old[0] or any(a[key] != b[key] for a, b in zip(old, new)):
            bought = new[1][key].reached_purchase and not (key in old[1] and old[1][key].reached_purchase)
            expected.add((*key, "changed" if key in old[0] else "new", int(bought)))
    found = {(None if u != u else u, s, c, n) for u, s, c, n in changed.itertuples(index=False)}
    assert found == expected and expected


def test_purchases_are_foreseen_from_earlier_hits(spark):
    rng, at = random.Random(1), micros("2026-04-24")
    hits = []
    for i in range(2500):
        keen = rng.random() < 0.2
        for week in range(-4, 1):
            # Invented users: keen ones fill carts and often purchase.
            for _ in range(2):
                name = rng.choice(["add_to_cart", "view_item"] if keen else ["page_view", "view_item"])
                hits.append((f"u{i}", name, at + week * 7 * DAY_MICROS + rng.randrange(7 * DAY_MICROS)))
            if rng.random() < (0.4 if keen else 0.04):
                hits.append((f"u{i}", "purchase", at + week * 7 * DAY_MICROS + rng.randrange(7 * DAY_MICROS)))
    hits += [(None, "purchase", at - 1), ("later", "purchase", at), ("long ago", "view_item", at - 29 * DAY_MICROS), ("edge", "view_item", at - 28 * DAY_MICROS)]
    schema = "user_pseudo_id string, event_name string, event_timestamp long"
    found = purchase_propensity(spark.createDataFrame(hits, schema)).toPandas().set_index("user_pseudo_id")
    assert "edge" in found.index and not {"later", "long ago", None} & set(found.index)
    buyers = {u for u, name, t in hits if name == "purchase" and at <= t < at + 7 * DAY_MICROS}
    assert set(found.index[found.purchased == 1]) == buyers & set(found.index)
    ranks, bought = found.purchase_probability.rank(), found.purchased == 1
    n = bought.sum()
    assert (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(found) - n)) > 0.7
    assert 0.5 < found.purchase_probability.mean() / bought.mean() < 2

    earlier = purchase_propensity(spark.createDataFrame([h for h in hits if h[2] < at], schema)).toPandas().set_index("user_pseudo_id")
    assert set(earlier.index) == set(found.index)
    assert (earlier.purchase_probability - found.purchase_probability).abs().max() < 1e-9


def test_purchase_estimates_without_purchases(spark):
    schema = "user_pseudo_id string, event_name string, event_timestamp long"
    hits = [("a", "view_item", micros("2026-04-23"))]
    assert [tuple(r) for r in purchase_propensity(spark.createDataFrame(hits, schema)).collect()] == [("a", 0.5, 0)]
    assert purchase_propensity(spark.createDataFrame([], schema)).count() == 0


def test_refresh_job(spark):
    assert jobs.refresh_layers(spark, sf_dir("sf0.001")).columns == ["user_pseudo_id", "session_id", "change", "new_purchase"]
