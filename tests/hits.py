"""Raw hits for tests: made-up ones, and plain readings of the staged fields."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from .conftest import sf_dir

START = 1_770_000_000_000_000
HOUR = 3_600_000_000


def read_hits(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "web_events.parquet")).to_pylist()


def param(hit: dict, key: str, slot: str = "string_value"):
    """Slot of the first parameter called ``key``."""
    return next((p["value"] and p["value"][slot] for p in hit["event_params"] if p["key"] == key), None)


def session_of(hit: dict) -> tuple:
    return hit["user_pseudo_id"], param(hit, "ga_session_id", "int_value")


def in_sessions(hits: list[dict]) -> dict[tuple, list[dict]]:
    """Hits by (user, session), those outside a session left out."""
    found = {}
    for hit in hits:
        if session_of(hit)[1] is not None:
            found.setdefault(session_of(hit), []).append(hit)
    return found


# Addresses and referrers with tags in every state: repeated, empty, broken, after a fragment.
PAGES = [
    "https://shop.example/a?utm_source=news%20letter&utm_medium=e+mail&utm_campaign=",
    "https://shop.example/a?x=1&utm_source=&utm_source=late",
    "https://shop.example?utm_sourced=no&utm_source=50%&utm_medium=%C3%A9%zz",
    "https://shop.example/b#?utm_source=fragment",
    "https://shop.example/b?utm_source&utm_source=late",
    "https://shop.example/b?utm_source=%FF&utm_campaign=a=b#utm_source=x",
    "/plain/path?next=https://other.example/",
    "https://shop.example/",
    "",
    None,
]
REFERRERS = ["https://Search.Example:8080/q?x", "https://shop.example/a", "http://me@blog.example", "nonsense", "", None]


def made_up_hits(seed: int = 4, users: int = 12, hits: int = 900) -> list[dict]:
    """Invented hits with ties in time, repeated rows and parameters, unknown users, and carts and orders that overlap."""
    rng = random.Random(seed)

    def one() -> dict:
        user = rng.choice([None, *[f"u{i}" for i in range(users)]])
        name = rng.choice(["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase", "Purchase"])
        text = {"page_location": [rng.choice(PAGES)], "page_referrer": rng.choices(REFERRERS, k=rng.randint(0, 2))}
        text["ignore_referrer"] = rng.choices(["true", "false"], k=rng.choice([0, 0, 0, 1, 2]))
        params = [{"key": k, "value": {"string_value": v, "int_value": None}} for k, vs in text.items() for v in vs]
        if rng.random() < 0.9:
            params.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": rng.randint(1, 6)}})
        items = [
            {"item_id": rng.choice([None, *"ABCDE"]), "item_name": rng.choice([None, "", "Mug", "Cup", "Été"]), "item_category": rng.choice([None, "(not set)", "Bags", "Home"]), "price_in_usd": rng.choice([None, 1.5, 3.0]), "quantity": rng.choice([None, 1, 2]), "item_revenue_in_usd": rng.choice([None, 0.25, 4.0])}
            for _ in range(rng.randint(0, 3))
        ]
        order = {"transaction_id": rng.choice([None, "", "(not set)", *[f"T{i}" for i in range(40)]]), "purchase_revenue_in_usd": rng.choice([None, 5.0, 7.25, 12.0])}
        return {
            "event_date": rng.choice(["20260202", "20260204"]),
            "event_timestamp": START + rng.randint(0, 400) * HOUR,
            "event_name": name,
            "event_params": rng.sample(params, len(params)) if len(text["page_referrer"]) < 2 else params,
            "user_pseudo_id": user,
            "ecommerce": order if name.lower() == "purchase" else None,
            "items": rng.choice([None, items, items, items]),
            "device": rng.choice([None, {"category": None}, {"category": "mobile"}, {"category": "desktop"}]),
            "geo": {"country": rng.choice([None, "", "Chile", "Malta"])},
        }

    rows = [one() for _ in range(hits)]
    return rows + rows[::20]


def write_made_up(folder: str, hits: list[dict]) -> str:
    """Store hits as an export with the columns of the real one."""
    schema = pq.read_schema(os.path.join(sf_dir("odd"), "web_events.parquet"))
    pq.write_table(pa.Table.from_pylist(hits, schema=schema), os.path.join(folder, "web_events.parquet"))
    return folder
