"""How likely each recently active user is to purchase within the next days."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.latest import DAY_MICROS

#: Days of activity that a prediction rests on, and days ahead that it covers.
ACTIVE_DAYS, AHEAD_DAYS = 28, 7
STEPS = ["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase"]


def micros(day: str) -> int:
    """Microseconds since the epoch of an ISO date or time; UTC unless it says otherwise."""
    at = datetime.fromisoformat(day)
    return round((at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp() * 1_000_000)


def user_behaviour(raw: DataFrame, at: int) -> DataFrame:
    """Per known user active in the 28 days before ``at``: their behaviour then, and whether they purchased in the 7 days after.

    Counts enter as logarithms of days on which a step was taken, so hits sent
    again change little.  Only ``purchased`` looks beyond ``at``.
    """
    time, name = F.col("event_timestamp"), F.col("event_name")
    hits = raw.where(F.col("user_pseudo_id").isNotNull() & (time >= at - ACTIVE_DAYS * DAY_MICROS) & (time < at + AHEAD_DAYS * DAY_MICROS))
    before = time < at
    day = F.floor((F.lit(at) - time) / DAY_MICROS)

    def days(which: Column, last: int = ACTIVE_DAYS) -> Column:
        # One bit for each day on which it happened.
        bits = F.bit_or(F.when(before & which & (day < last), F.call_function("shiftleft", F.lit(1).cast("long"), day.cast("int"))))
        return F.log1p(F.bit_count(F.coalesce(bits, F.lit(0).cast("long"))).cast("double"))

    features = {step: days(name == step) for step in STEPS}
    features |= {"active": days(F.lit(True)), "active_lately": days(F.lit(True), 7), "carts_lately": days(name == "add_to_cart", 7)}
    users = hits.groupBy("user_pseudo_id").agg(
        F.max(F.when(before, time)).alias("last_at"),
        F.max(F.coalesce(~before & (name == "purchase"), F.lit(False))).cast("long").alias("purchased"),
        *[c.alias(n) for n, c in features.items()],
    )
    idle = F.log1p((F.lit(at) - F.col("last_at")) / DAY_MICROS)
    return users.where("last_at is not null").withColumn("idle", idle).drop("last_at")


def purchase_propensity(raw: DataFrame, cutoff: str = "2026-04-24") -> DataFrame:
    """Estimated probability that each user active before ``cutoff`` purchases in the seven days from it.

    A logistic regression learns from the same users' behaviour one prediction
    span earlier, whose outcome lies before the cutoff; hits after it only tell
    ``purchased``.  Where that span has no purchases, or nothing else, every
    user gets its smoothed share.
    """
    at = micros(cutoff)
    past = user_behaviour(raw.where(F.col("event_timestamp") < at), at - AHEAD_DAYS * DAY_MICROS)
    now = user_behaviour(raw, at)
    users, bought = past.agg(F.count("*"), F.coalesce(F.sum("purchased"), F.lit(0))).first()
    if bought in (0, users):
        return now.select("user_pseudo_id", F.lit((bought + 0.5) / (users + 1)).alias("purchase_probability"), "purchased")
    inputs = [c for c in past.columns if c not in ("user_pseudo_id", "purchased")]
    gather = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(labelCol="purchased", regParam=0.01, maxIter=50).fit(gather.transform(past))
    scored = model.transform(gather.transform(now))
    return scored.select("user_pseudo_id", vector_to_array("probability")[1].alias("purchase_probability"), "purchased")
