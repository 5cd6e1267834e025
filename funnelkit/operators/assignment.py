"""Deterministic A/A test assignment of users to control and treatment arms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.farmhash import farm_fingerprint

ARMS = ["control", "treatment"]


def user_hash(user: Column | str, hash: str = "farmhash64") -> Column:
    """Signed 64-bit hash of the user id used for the split.

    ``farmhash64`` is FarmHash Fingerprint64 of the UTF-8 bytes (an
    Arrow-batched pandas UDF); ``md5`` is the first 15 hex digits of the MD5
    digest, which stays in the JVM but puts users in different arms.
    """
    u = F.col(user) if isinstance(user, str) else user
    if hash == "farmhash64":
        return farm_fingerprint(u)
    if hash == "md5":
        return F.conv(F.substring(F.md5(u), 1, 15), 16, 10).cast("long")
    raise ValueError(f"unknown assignment hash: {hash}")


def arm_of(user: Column | str, hash: str = "farmhash64") -> Column:
    """'control' when the user's hash is even, otherwise 'treatment' (a NULL id falls to treatment).

    The split is unsalted and a pure function of the id text, so it does not
    depend on dates, row order or partitioning.
    """
    return F.when(F.pmod(user_hash(user, hash), F.lit(2)) == 0, F.lit("control")).otherwise(F.lit("treatment"))


def matched_arm(user: Column | str, hash: str = "farmhash64") -> Column:
    """The arm a row gets when joined to the assignment by user: NULL for a NULL user.

    Equivalent to a left join with :func:`assign_groups` on the user id, since
    the assignment holds every user and a NULL key never matches; computing it
    per row needs neither the join nor its shuffle.
    """
    u = F.col(user) if isinstance(user, str) else user
    return F.when(u.isNotNull(), arm_of(u, hash))


def distinct_users(events: DataFrame) -> DataFrame:
    """Every user id of the staged hits, with or without a session, NULL included."""
    return events.select("user_pseudo_id").distinct()


def assign_groups(users: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """One row per user with its ``aa_group``."""
    return users.select("user_pseudo_id", arm_of("user_pseudo_id", hash).alias("aa_group"))


def attach_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join of an assignment table on user id; an unmatched or NULL user gets a NULL arm.

    Use it for externally supplied assignments; for the hash split prefer
    :func:`matched_arm`, which needs no join.
    """
    return df.join(groups.select("user_pseudo_id", "aa_group"), "user_pseudo_id", "left")


# DuckDB statements below call ``farm_fingerprint(text) -> BIGINT``, which DuckDB
# lacks; a caller registers it (for example from :func:`fingerprint64_text`).
ASSIGNMENT_BODY_SQL = (
    "SELECT user_pseudo_id, CASE WHEN farm_fingerprint(user_pseudo_id) % 2 = 0 THEN 'control' ELSE 'treatment' END "
    "AS aa_group FROM (SELECT DISTINCT user_pseudo_id FROM stage_events)"
)


def with_assignment(select: str) -> str:
    """DuckDB statement with the staging, session, flag and assignment layers as CTEs."""
    from funnelkit.operators.sessions import FUNNEL_FLAGS_BODY_SQL, SESSIONS_BODY_SQL
    from funnelkit.operators.staging import STAGED_EVENTS_CTE

    return (
        f"WITH {STAGED_EVENTS_CTE}, sessions AS ({SESSIONS_BODY_SQL}), funnel_flags AS ({FUNNEL_FLAGS_BODY_SQL}), "
        f"test_groups AS ({ASSIGNMENT_BODY_SQL}), "
        "enriched AS (SELECT f.user_pseudo_id, f.session_id, g.aa_group, s.device_category, s.traffic_source, "
        "s.traffic_medium, s.country, f.reached_session_start, f.reached_view_item, f.reached_add_to_cart, "
        "f.reached_begin_checkout, f.reached_purchase, f.revenue_usd, f.transaction_id, s.session_start_at "
        "FROM funnel_flags f LEFT JOIN test_groups g ON f.user_pseudo_id = g.user_pseudo_id "
        "LEFT JOIN sessions s ON f.user_pseudo_id = s.user_pseudo_id AND f.session_id = s.session_id) "
        f"{select}"
    )


# DuckDB (needs farm_fingerprint): the assignment table.
TEST_GROUPS_SQL = with_assignment("SELECT * FROM test_groups")

# DuckDB: duplicated user ids of the assignment (none by construction; no hash needed).
def _duplicate_users_sql() -> str:
    from funnelkit.operators.staging import STAGED_EVENTS_CTE

    return (
        f"WITH {STAGED_EVENTS_CTE} SELECT user_pseudo_id AS value, count(*) AS n FROM "
        "(SELECT DISTINCT user_pseudo_id FROM stage_events) WHERE user_pseudo_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
    )


DUPLICATE_USERS_SQL = _duplicate_users_sql()
