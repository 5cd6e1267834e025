"""Acquisition, orders, pages, retention, carts and experiment tests against plain Python over the raw hits."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from urllib.parse import unquote_to_bytes, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelkit import jobs
from funnelkit.functions.farmhash import fingerprint64_text
from funnelkit.operators.channels import attribute_channels

from .conftest import sf_dir
from .hits import HOUR, in_sessions, made_up_hits, param, read_hits, write_made_up

DIRECT = ("(direct)", "(none)", "(direct)")


@pytest.fixture(scope="module", params=["made up", "one user", "empty", "odd", "sf0.01"])
def folder(request, tmp_path_factory):
    made_up = {"made up": made_up_hits, "one user": lambda: made_up_hits(5, users=1, hits=300), "empty": list}
    if request.param not in made_up:
        return sf_dir(request.param)
    return write_made_up(str(tmp_path_factory.mktemp("hits")), made_up[request.param]())


@pytest.fixture(scope="module")
def hits(folder):
    return read_hits(folder)


def text_order(row) -> tuple:
    """Sort key with NULL first and text in binary order."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in row)


def same(rows, expected: dict, keys: int = 1):
    """Rows are the expected ones, by their first columns; numbers may differ in the last bits."""
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, row in found.items():
        for a, b in zip(row, expected[key], strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else b), (key, row, expected[key])


def at(us: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=us)


# ---- acquisition and orders ----------------------------------------------------


def decoded(value: str) -> str:
    parts = value.split("%")[1:]
    if any(len(p) < 2 or not all(c in "0123456789abcdefABCDEF" for c in p[:2]) for p in parts):
        return value
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return value


def source_of(hit: dict) -> tuple | None:
    tags = {}
    for pair in (param(hit, "page_location") or "").split("#")[0].partition("?")[2].split("&"):
        name, _, value = pair.partition("=")
        tags.setdefault(name, decoded(value))
    if tags.get("utm_source"):
        return tags["utm_source"], tags.get("utm_medium") or "(not set)", tags.get("utm_campaign") or "(not set)"
    host = urlsplit(param(hit, "page_referrer") or "").hostname
    if host in (None, "", "shop.example") or param(hit, "ignore_referrer") == "true":
        return None
    return host, "referral", "(referral)"


def sources(hits) -> dict:
    found = {}
    for key, own in in_sessions(hits).items():
        told = [(h["event_timestamp"], source_of(h)) for h in own if source_of(h)]
        first = min((t for t, _ in told), default=None)
        found[key] = max((s for t, s in told if t == first), default=DIRECT, key=text_order)
    return found


def orders(hits) -> dict:
    groups = defaultdict(list)
    for h in hits:
        order = (h["ecommerce"] or {}).get("transaction_id")
        if h["event_name"] == "purchase" and order not in (None, "", "(not set)"):
            groups[order].append(h)

    def greatest(values):
        return max((v for v in values if v is not None), default=None)

    def total(hit, field):
        values = [i[field] for i in hit["items"] or [] if i[field] is not None]
        return sum(values) if values else None

    found = {}
    for order, own in groups.items():
        first = min(h["event_timestamp"] for h in own)
        pairs = [(h["user_pseudo_id"], param(h, "ga_session_id", "int_value")) for h in own if h["event_timestamp"] == first]
        revenue = greatest(h["ecommerce"]["purchase_revenue_in_usd"] for h in own)
        items = [greatest(total(h, f) for h in own) for f in ("quantity", "item_revenue_in_usd")]
        found[order,] = (at(first), *max(pairs, key=text_order), len(own), revenue, *items)
    return found


def test_session_acquisition(spark, folder, hits):
    same(jobs.session_acquisition(spark, folder).collect(), sources(hits), keys=2)


def test_build_orders(spark, folder, hits):
    same(jobs.build_orders(spark, folder).collect(), orders(hits))


def test_attribute_orders(spark, folder, hits):
    starts = {key: min(h["event_timestamp"] for h in own) for key, own in in_sessions(hits).items()}
    brought = defaultdict(list)
    for (user, session), source in sources(hits).items():
        if source[0] != "(direct)":
            brought[user].append((starts[user, session], session, source))
    expected = {}
    for key, (bought, user, _, _, revenue, *_) in orders(hits).items():
        before = [s for s in brought[user] if at(s[0]) <= bought] if user is not None else []
        _, session, source = max(before, default=(None, None, DIRECT))
        expected[key] = (session, *source, revenue)
    same(jobs.attribute_orders(spark, folder).collect(), expected)


def chance_to_purchase(steps: dict, removed=None) -> float:
    """Chance that a walk from the start purchases, with every step into a removed channel ending it."""
    states = [s for s in steps if s != removed]
    place = {s: i for i, s in enumerate(states)}
    onward, bought = np.eye(len(states)), np.zeros(len(states))
    for state in states:
        total = sum(steps[state].values())
        for to, n in steps[state].items():
            if to == "purchase":
                bought[place[state]] = n / total
            elif to in place:
                onward[place[state], place[to]] -= n / total
    return np.linalg.solve(onward, bought)[place["start"]]


def test_data_driven_attribution(spark, folder, hits):
    by_user = defaultdict(list)
    found = sources(hits)
    for (user, session), own in in_sessions(hits).items():
        if user is not None:
            bought = any(h["event_name"] == "purchase" for h in own)
            by_user[user].append((min(h["event_timestamp"] for h in own), session, found[user, session][:2], bought))
    steps, paid = defaultdict(Counter), 0
    for visits in by_user.values():
        state = "start"
        for _, _, channel, bought in sorted(visits):
            steps[state][channel] += 1
            state = channel
            if bought:
                steps[state]["purchase"] += 1
                state, paid = "start", paid + 1
        if state != "start":
            steps[state]["none"] += 1
    counts = Counter(channel for visits in by_user.values() for _, _, channel, _ in visits)
    whole = chance_to_purchase(steps) if paid else None
    effects = {c: 1 - chance_to_purchase(steps, c) / whole if paid else None for c in counts}
    expected = {c: (n, effects[c], paid * effects[c] / sum(effects.values()) if paid else None) for c, n in counts.items()}
    same(jobs.data_driven_attribution(spark, folder).collect(), expected, keys=2)


def test_attribution_without_purchases(spark):
    rows = [("u", 1, 5, False, "a", "x"), ("u", 2, 5, False, "a", "x"), (None, 1, 1, True, "b", "x")]
    sessions = spark.createDataFrame(rows, "user_pseudo_id string, session_id long, started long, purchased boolean, source string, medium string")
    assert [tuple(r) for r in attribute_channels(sessions).collect()] == [("a", "x", 2, None, None)]


# ---- pages, retention, carts -----------------------------------------------------


def path_of(url: str) -> str:
    plain = url.split("?")[0].split("#")[0]
    if "://" in plain:
        plain = "/" + plain.split("://", 1)[1].partition("/")[2]
    return plain or "/"


def test_page_exits(spark, folder, hits):
    counts = defaultdict(Counter)
    for own in in_sessions(hits).values():
        seen = [(h["event_timestamp"], path_of(url).encode(), h) for h in own if (url := param(h, "page_location")) is not None]
        for page in {p for _, p, _ in seen}:
            counts[page]["sessions"] += 1
            counts[page]["views"] += sum(p == page and h["event_name"] == "page_view" for _, p, h in seen)
        if seen:
            counts[min(s[:2] for s in seen)[1]]["in"] += 1
            last = counts[max(s[:2] for s in seen)[1]]
            last["out"] += 1
            last["unseen"] += all(h["event_name"] != "view_item" for h in own)
    expected = {
        (p.decode(),): (c["views"], c["sessions"], c["in"], c["out"], c["unseen"], c["out"] / c["sessions"] * 100) for p, c in counts.items()
    }
    rows = jobs.page_exits(spark, folder).collect()
    same(rows, expected)
    assert sum(r.entrances for r in rows) == sum(r.exits for r in rows)


def test_weekly_retention(spark, folder, hits):
    weeks = defaultdict(set)
    for (user, _), own in in_sessions(hits).items():
        if user is not None:
            day = at(min(h["event_timestamp"] for h in own)).date()
            weeks[user].add(day - timedelta(days=day.weekday()))
    cohorts = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    expected = {(c, n): (cohorts[c], users, users / cohorts[c] * 100) for (c, n), users in active.items()}
    same(jobs.weekly_retention(spark, folder).collect(), expected, keys=2)


def lines(hits, *names):
    return [(h, i) for h in hits if h["event_name"] in names for i in h["items"] or [] if i["item_id"] is not None]


def test_abandoned_carts(spark, folder, hits):
    times = defaultdict(lambda: defaultdict(list))
    for h, i in lines(hits, "add_to_cart", "begin_checkout", "purchase"):
        if h["user_pseudo_id"] is not None:
            times[h["user_pseudo_id"], i["item_id"]][h["event_name"]].append((h["event_timestamp"], i["price_in_usd"]))
    expected = {}
    for key, steps in times.items():
        added = max((t for t, _ in steps["add_to_cart"]), default=None)
        if added is not None and all(t < added for t, _ in steps["purchase"]):
            step = "begin_checkout" if any(t >= added for t, _ in steps["begin_checkout"]) else "add_to_cart"
            prices = [p for t, p in steps["add_to_cart"] if t == added and p is not None]
            expected[key] = (at(added), step, max(prices, default=None))
    same(jobs.abandoned_carts(spark, folder).collect(), expected, keys=2)


def test_bought_together(spark, folder, hits):
    products = defaultdict(set)
    for h, i in lines(hits, "purchase"):
        order = (h["ecommerce"] or {}).get("transaction_id")
        if order not in (None, "", "(not set)"):
            products[order].add(i["item_id"])
    each = Counter(p for own in products.values() for p in own)
    pairs = Counter(pair for own in products.values() for pair in combinations(sorted(own), 2))
    expected = {(a, b): (n, each[a], each[b], n * len(products) / (each[a] * each[b])) for (a, b), n in pairs.items()}
    same(jobs.bought_together(spark, folder).collect(), expected, keys=2)


# ---- experiment -------------------------------------------------------------------


def divided(a, b):
    return None if a is None or b is None or b == 0 else a / b


def p_of(z):
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def users_of(hits) -> dict:
    """Per known user the conversion of each session, 0 or 1."""
    found = defaultdict(list)
    for (user, _), own in in_sessions(hits).items():
        if user is not None:
            found[user].append(int(any(h["event_name"] == "purchase" for h in own)))
    return found


def plain_z(arms) -> float | None:
    """Pooled z of (sessions, conversions) of control and treatment."""
    (n, x), (m, y) = arms
    if not n or not m or x + y in (0, n + m):
        return None
    q = (x + y) / (n + m)
    return (y / m - x / n) / math.sqrt(q * (1 - q) * (1 / n + 1 / m))


def clustered(arms: list[list[list[int]]]) -> dict:
    """The comparison of two lists of users from its definition."""
    rates, variances, independent = [], [], []
    for users in arms:
        m, n = len(users), sum(map(len, users))
        p = divided(sum(map(sum, users)), n)
        rates.append(p)
        uneven = m > 1 and len({sum(u) / len(u) for u in users}) > 1
        variances.append(m / (m - 1) * sum((sum(u) - p * len(u)) ** 2 for u in users) / n**2 if uneven else None if m < 2 else 0.0)
        independent.append(None if p is None else p * (1 - p) / n)
    lift = None if None in rates else rates[1] - rates[0]
    variance = None if None in variances else sum(variances)
    error = None if variance is None else math.sqrt(variance)
    ratio = divided(variance, None if None in independent else sum(independent))
    return {"rates": rates, "lift": lift, "error": error, "z": divided(lift, error), "ratio": ratio}


def arms_of(users: dict, salt: str = "") -> list:
    control = {u for u in users if fingerprint64_text(salt + u) % 2 == 0}
    return [[c for u, c in users.items() if (u in control) == arm] for arm in (True, False)]


def percent(x):
    return None if x is None else x * 100


def test_clustered_experiment(spark, folder, hits):
    arms = arms_of(users_of(hits))
    want = clustered(arms)
    sizes = [n for users in arms for n in (len(users), sum(map(len, users)))]
    expected = (*sizes, *map(percent, want["rates"]), percent(want["lift"]), percent(want["error"]), want["z"], p_of(want["z"]), want["ratio"])
    same([(0, *r) for r in jobs.clustered_experiment(spark, folder).collect()], {(0,): expected})


def test_repeated_aa_tests(spark, folder, hits):
    users, expected = users_of(hits), {}
    for k in range(1, 8):
        arms = arms_of(users, f"{k}:")
        counts = [(sum(map(len, own)), sum(map(sum, own))) for own in arms]
        expected[k,] = (*counts[0], *counts[1], plain_z(counts), clustered(arms)["z"])
    same(jobs.repeated_aa_tests(spark, folder, splits=7).collect(), expected)
    shares = spark.read.parquet(jobs.Warehouse.for_input(spark, folder).path("marts", "false_positive_shares")).collect()
    for r in shares:
        scores = [abs(z) for row in expected.values() if (z := row[4 if r.score == "z_score" else 5]) is not None]
        limit = {90: 1.645, 95: 1.96, 99: 2.576}[r.level]
        assert r.splits == len(scores)
        assert r.significant_share == (pytest.approx(sum(z > limit for z in scores) / len(scores)) if scores else None)
    assert len(shares) == 6


def test_experiment_by_country(spark, folder, hits):
    countries = defaultdict(lambda: [[0, 0], [0, 0]])
    for (user, _), own in in_sessions(hits).items():
        if user is not None:
            country = max(((h["geo"] or {}).get("country") for h in own), key=lambda c: text_order([c]))
            arm = countries[country,][int(fingerprint64_text(user) % 2 != 0)]
            arm[0] += 1
            arm[1] += any(h["event_name"] == "purchase" for h in own)
    expected = {}
    for country, ((n, x), (m, y)) in countries.items():
        z = plain_z([(n, x), (m, y)])
        expected[country] = (n, x, m, y, (y / m - x / n) * 100 if n and m else None, z, p_of(z))
    same(jobs.experiment_by_country(spark, folder).collect(), expected)


def test_revenue_distribution_test(spark, folder, hits):
    arms = {"control": [], "treatment": []}
    for (user, _), own in in_sessions(hits).items():
        revenue = [h["ecommerce"]["purchase_revenue_in_usd"] for h in own if h["event_name"] == "purchase" and h["ecommerce"]]
        best = max((r for r in revenue if r is not None), default=0)
        if user is not None and best > 0:
            arms["control" if fingerprint64_text(user) % 2 == 0 else "treatment"].append(best)
    a, b = arms.values()
    d = p = None
    if a and b:
        d = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
        scaled = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
        p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * scaled**2) for k in range(1, 2000)) if d else 1.0
    same([(0, *r) for r in jobs.revenue_distribution_test(spark, folder).collect()], {(0,): (len(a), len(b), d, p)})


def made_up_notices(hits) -> list[dict]:
    """Invented notices at, just before and after hits, some without a verdict and some contradicting each other."""
    rows = []
    for i, h in enumerate(hits[::7]):
        for kind in ("consent", "bot", "Consent")[: 1 + i % 3]:
            noticed = h["event_timestamp"] + (i % 3 - 1) * HOUR // 2
            rows += [{"user_pseudo_id": h["user_pseudo_id"] or "u0", "noticed_at": noticed, "kind": kind, "excluded": v} for v in ([True], [False], [None], [True, False])[i % 4]]
    return rows


def test_experiment_eligibility(spark, folder, hits, tmp_path):
    path = os.path.join(folder, "traffic_notices.parquet")
    if not os.path.exists(path):
        schema = pq.read_schema(os.path.join(sf_dir("odd"), "traffic_notices.parquet"))
        pq.write_table(pa.Table.from_pylist(made_up_notices(hits), schema=schema), path)
    told = defaultdict(list)
    for n in pq.read_table(path).to_pylist():
        if n["excluded"] is not None:
            told[n["user_pseudo_id"], n["kind"]].append((n["noticed_at"], n["excluded"]))
    expected = {}
    for (user, session), own in in_sessions(hits).items():
        refused = [sum(max((n for n in told[user, kind] if n[0] <= h["event_timestamp"]), default=(0, False))[1] for h in own) for kind in ("consent", "bot")]
        expected[user, session] = (len(own), *refused, int(not any(refused)))
    same(jobs.experiment_eligibility(spark, folder).collect(), expected, keys=2)
    readout = spark.read.parquet(jobs.Warehouse.for_input(spark, folder).path("marts", "eligible_experiment_mart")).first()
    known = Counter(fingerprint64_text(u) % 2 for (u, _), row in expected.items() if u is not None and row[-1])
    assert (readout.ctrl_sessions or 0, readout.test_sessions or 0) == (known[0], known[1])


# ---- reports ------------------------------------------------------------------------


def half_away(x: float, digits: int) -> float:
    return math.copysign(math.floor(abs(x) * 10**digits + 0.5), x) / 10**digits


def mean(values) -> float | None:
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def purchased_lines(hits) -> list[dict]:
    return [i for h in hits if h["event_name"] == "purchase" for i in h["items"] or []]


def test_category_revenue(spark, folder, hits):
    groups = defaultdict(list)
    for i in purchased_lines(hits):
        if i.get("item_category") not in (None, "", "(not set)", "Uncategorized Items"):
            groups[i["item_category"]].append(i)
    found = []
    for category, own in groups.items():
        revenue = [i["item_revenue_in_usd"] for i in own if i["item_revenue_in_usd"] is not None]
        price = mean(i["price_in_usd"] for i in own)
        products = len({i["item_name"] for i in own} - {None})
        found.append((category, products, half_away(math.fsum(revenue), 0) if revenue else None, price and half_away(price, 2), len(own)))
    best = sorted(found, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))[:12]
    same(jobs.category_revenue(spark, folder).collect(), {r[:1]: r[1:] for r in best})


def test_top_products(spark, folder, hits):
    groups = defaultdict(list)
    for i in purchased_lines(hits):
        if i.get("item_name") not in (None, "", "(not set)"):
            groups[i["item_name"], i["item_category"]].append(i["price_in_usd"])
    best = sorted(groups, key=lambda k: (-len(groups[k]), k[0].encode(), k[1] is None, (k[1] or "").encode()))[:15]
    prices = {k: mean(groups[k]) for k in best}
    same(jobs.top_products(spark, folder).collect(), {k: (len(groups[k]), prices[k] and half_away(prices[k], 2)) for k in best}, keys=2)


def test_daily_aov(spark, folder, hits):
    days = defaultdict(list)
    for h in hits:
        if h["event_name"] == "purchase" and (h["ecommerce"] or {}).get("transaction_id") is not None:
            days[datetime.strptime(h["event_date"], "%Y%m%d").date()].append(h["ecommerce"])
    expected = {}
    for day, own in days.items():
        value = mean(e["purchase_revenue_in_usd"] for e in own)
        expected[day,] = (value and half_away(value, 2), len({e["transaction_id"] for e in own}))
    same(jobs.daily_aov(spark, folder).collect(), expected)


def compared(n, x, m, y) -> tuple:
    z = plain_z([(n, x), (m, y)])
    return n, x, m, y, z, p_of(z)


def test_experiment_by_device(spark, folder, hits):
    devices = defaultdict(lambda: [0, 0, 0, 0])
    for (user, _), own in in_sessions(hits).items():
        device = max(((h["device"] or {}).get("category") for h in own), key=lambda c: text_order([c]))
        counts = devices[None if user is None else device]
        if user is not None:
            arm = 2 * int(fingerprint64_text(user) % 2 != 0)
            counts[arm] += 1
            counts[arm + 1] += any(h["event_name"] == "purchase" for h in own)
    expected = {}
    for device, (n, x, m, y) in devices.items():
        expected[device,] = (n, x, m, y, (y / m - x / n) * 100 if n and m else None, *compared(n, x, m, y)[4:])
    same(jobs.experiment_by_device(spark, folder).collect(), expected)


def test_user_level_experiment(spark, folder, hits):
    (n, x), (m, y) = [(len(own), sum(map(max, own))) for own in arms_of(users_of(hits))]
    z = plain_z([(n, x), (m, y)])
    expected = (n, x, m, y, percent(divided(x, n)), percent(divided(y, m)), z, p_of(z))
    same([(0, *r) for r in jobs.user_level_experiment(spark, folder).collect()], {(0,): expected})


def test_experiment_cumulative_daily(spark, folder, hits):
    days = defaultdict(lambda: [0, 0, 0, 0])
    for (user, _), own in in_sessions(hits).items():
        if user is not None:
            counts = days[at(min(h["event_timestamp"] for h in own)).date()]
            arm = 2 * int(fingerprint64_text(user) % 2 != 0)
            counts[arm] += 1
            counts[arm + 1] += any(h["event_name"] == "purchase" for h in own)
    total, expected = [0, 0, 0, 0], {}
    for day in sorted(days):
        total = [a + b for a, b in zip(total, days[day])]
        expected[day,] = compared(*total)
    same(jobs.experiment_cumulative_daily(spark, folder).collect(), expected)
