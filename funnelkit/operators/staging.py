"""Flattening of the nested hit export into the 20-column staging table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# (output column, parameter key, value slot) of the six parameters that are staged.
REQUESTED_PARAMS = [
    ("session_id", "ga_session_id", "int_value"),
    ("session_number", "ga_session_number", "int_value"),
    ("page_location", "page_location", "string_value"),
    ("page_title", "page_title", "string_value"),
    ("engagement_time_msec", "engagement_time_msec", "int_value"),
    ("session_engaged", "session_engaged", "string_value"),
]

# (output column, nested source field) lifted out of the raw structs.
STRUCT_FIELDS = [
    ("transaction_id", "ecommerce.transaction_id"),
    ("revenue_usd", "ecommerce.purchase_revenue_in_usd"),
    ("traffic_source", "traffic_source.source"),
    ("traffic_medium", "traffic_source.medium"),
    ("traffic_campaign", "traffic_source.name"),
    ("device_category", "device.category"),
    ("operating_system", "device.operating_system"),
    ("browser", "device.web_info.browser"),
    ("country", "geo.country"),
    ("city", "geo.city"),
]

# Labels that stand for a missing value in dimension columns.
MISSING_LABELS = ["", "(not set)"]


def requested_params(raw: DataFrame, params=REQUESTED_PARAMS) -> DataFrame:
    """Add ``_params``: a map from each requested key to its value struct.

    One pass keeps the requested keys (repeats of other keys, such as
    ``ignore_referrer``, are dropped here) and builds a map of them.  A
    requested key that occurs twice in one hit fails the query: building the
    map raises on a duplicate key, and should duplicates be configured to be
    tolerated, comparing the sizes of the list and the map still catches it.
    """
    keys = [k for _, k, _ in params]
    kept = raw.withColumn("_req", F.filter(F.col("event_params"), lambda p: p["key"].isin(keys)))
    return kept.withColumn("_params", F.map_from_entries("_req")).withColumn("_nreq", F.size("_req")).drop("_req")


def _lookup(key: str, slot: str) -> Column:
    repeated = F.size("_params") < F.col("_nreq")
    return F.when(repeated, F.raise_error(F.lit(f"event parameter '{key}' occurs more than once in one hit"))).otherwise(
        F.col("_params")[key][slot]
    )


def _session_lookup(key: str, slot: str) -> Column:
    """One parameter by a search of its own, which stays cheap where the optimizer copies it into a filter.

    The outer one-element array binds the found entries to a name, so they are
    searched for once although they are used twice.
    """
    found = F.filter(F.col("event_params"), lambda p: p["key"] == key)
    repeated = F.raise_error(F.lit(f"event parameter '{key}' occurs more than once in one hit"))
    value = F.transform(F.array(found), lambda f: F.when(F.size(f) > 1, repeated).otherwise(F.get(f, F.lit(0))["value"][slot]))
    return F.get(value, F.lit(0))


def extract_event_params(raw: DataFrame, params=REQUESTED_PARAMS) -> DataFrame:
    """Add one typed column per requested parameter, read from its value slot.

    A missing key, a NULL array or a value only in the other slot gives NULL;
    a requested key repeated within one hit fails the query.
    """
    withp = requested_params(raw, params)
    # Session reports filter on the session id.
    lookup = {name: (_session_lookup if name == "session_id" else _lookup)(key, slot) for name, key, slot in params}
    return withp.withColumns(lookup).drop("_params", "_nreq")


def unpack_structs(raw: DataFrame, fields=STRUCT_FIELDS) -> DataFrame:
    """Add the nested struct fields as top-level columns under their staging names."""
    return raw.withColumns({name: F.col(path) for name, path in fields})


def flatten_events(raw: DataFrame) -> DataFrame:
    """One flat row per raw hit (row count kept, repeats kept).

    The hit time becomes a timestamp from its microseconds; the six requested
    parameters are read from their typed slot (:func:`extract_event_params`);
    ten struct fields are lifted and renamed (:func:`unpack_structs`).  Text
    is passed through untouched.
    """
    flat = unpack_structs(extract_event_params(raw))
    return flat.select(
        F.col("event_date"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        *[F.col(name) for name, _, _ in REQUESTED_PARAMS],
        *[F.col(name) for name, _ in STRUCT_FIELDS],
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """The staging layer: :func:`flatten_events` of the raw shards."""
    return flatten_events(raw)


def in_session_events(events: DataFrame) -> DataFrame:
    """Hits that belong to a session (non-NULL ``session_id``)."""
    return events.where(F.col("session_id").isNotNull())


def exclude_placeholders(df: DataFrame, col: str, values: Iterable[str] = MISSING_LABELS) -> DataFrame:
    """Drop rows whose ``col`` is one of the placeholder labels; NULL is dropped too (SQL NOT IN)."""
    return df.where(~F.col(col).isin(list(values)))


def _duck_param(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


# DuckDB statement of the staging layer over a view ``web_events``.
STAGED_EVENTS_SQL = (
    "SELECT event_date, make_timestamp(event_timestamp) AS event_timestamp, event_name, user_pseudo_id, "
    + ", ".join(f"{_duck_param(key, slot)} AS {name}" for name, key, slot in REQUESTED_PARAMS)
    + ", "
    + ", ".join(f"{path} AS {name}" for name, path in STRUCT_FIELDS)
    + " FROM web_events"
)

# DuckDB common table expression naming the staging layer, for statements built on it.
STAGED_EVENTS_CTE = f"stage_events AS ({STAGED_EVENTS_SQL})"

# DuckDB: staged hits without a user id.
NOT_NULL_USER_SQL = f"WITH {STAGED_EVENTS_CTE} SELECT * FROM stage_events WHERE user_pseudo_id IS NULL"

# DuckDB: device categories outside the accepted list, with row counts.
UNACCEPTED_DEVICE_SQL = (
    f"WITH {STAGED_EVENTS_CTE} SELECT device_category AS value, count(*) AS n FROM stage_events "
    "WHERE device_category IS NOT NULL AND device_category NOT IN ('desktop', 'mobile', 'tablet') GROUP BY 1"
)


def param_lookup_audit(raw: DataFrame, params=REQUESTED_PARAMS) -> DataFrame:
    """How each requested parameter is stored: present, in its slot, only in another slot, repeated.

    One pass over the raw hits counts all keys at once; the one-row result is
    unpivoted to a row per key.  NULL arrays count as having no keys.
    """
    def key_is(k: str):
        return lambda p: p["key"] == F.lit(k)

    def slot_set(s: str):
        return lambda p: p["value"][s].isNotNull()

    aggs = []
    for _, key, slot in params:
        same = F.filter(F.col("event_params"), key_is(key))
        in_slot = F.exists(same, slot_set(slot))
        has = F.size(same) > 0
        aggs += [
            F.count_if(has).alias(f"{key}__with"),
            F.count_if(in_slot).alias(f"{key}__slot"),
            F.count_if(has & ~in_slot).alias(f"{key}__other"),
            F.count_if(F.size(same) > 1).alias(f"{key}__rep"),
        ]
    wide = raw.agg(F.count(F.lit(1)).alias("hits"), *aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(key).alias("param_key"),
                    F.col("hits"),
                    F.col(f"{key}__with").alias("hits_with_key"),
                    F.col(f"{key}__slot").alias("hits_expected_slot"),
                    F.col(f"{key}__other").alias("hits_other_slot_only"),
                    F.col(f"{key}__rep").alias("hits_repeated_key"),
                )
                for _, key, _ in params
            ]
        )
    )
    return wide.select(rows)


# DuckDB: parameter storage audit over the raw hits.
PARAM_LOOKUP_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{key}' AS param_key, count(*) AS hits, "
    f"count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = '{key}')) > 0) AS hits_with_key, "
    f"count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = '{key}' AND p.value.{slot} IS NOT NULL)) > 0) AS hits_expected_slot, "
    f"count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = '{key}')) > 0 AND "
    f"len(list_filter(event_params, lambda p: p.key = '{key}' AND p.value.{slot} IS NOT NULL)) = 0) AS hits_other_slot_only, "
    f"count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = '{key}')) > 1) AS hits_repeated_key "
    "FROM web_events"
    for _, key, slot in REQUESTED_PARAMS
)
