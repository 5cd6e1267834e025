"""Credit for purchases shared among channels, by what would be lost without each.

A user's sessions form paths: each path ends with a purchase, or with the user's
last session.  The channels along the paths make a Markov chain, whose steps
are as likely as they were observed.  A channel's removal effect is the part of
all purchases that is lost if every step into the channel ends the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.operators.latest import DAY_MICROS
from funnelkit.sources.tables import shared_dir

#: Longer walks are left out once the chance that any channel's walk goes on is this small.
LEAST_CHANCE = 1e-17


def channel_steps(sessions: DataFrame) -> DataFrame:
    """``(a, b, n)``: how often a session of channel ``b`` followed one of ``a`` on the same path.

    Within a day sessions are put in order by a window; the day before comes
    from one row per user and day.  So a busy user is spread over as many
    tasks as they have days.
    """
    ordered = sessions.select(
        "user_pseudo_id",
        F.floor(F.col("started") / F.lit(DAY_MICROS)).alias("day"),
        F.struct("started", "session_id", "channel", "purchased").alias("session"),
    )
    within = Window.partitionBy("user_pseudo_id", "day").orderBy("session")
    days = ordered.groupBy("user_pseudo_id", "day").agg(F.max("session").alias("last"))
    days = days.select("user_pseudo_id", "day", F.lag("last").over(Window.partitionBy("user_pseudo_id").orderBy("day")).alias("carried"))
    pairs = ordered.withColumn("previous", F.lag("session").over(within)).join(days, ["user_pseudo_id", "day"])
    pairs = pairs.withColumn("previous", F.coalesce("previous", "carried")).where(~F.col("previous.purchased"))
    return pairs.groupBy(F.col("previous.channel").alias("a"), F.col("session.channel").alias("b")).agg(F.count("*").alias("n"))


def expected_visits(chances: DataFrame) -> DataFrame:
    """``(a, b, visits)``: how often a walk from ``a`` is expected to come to ``b`` later on.

    ``chances`` has the ``chance`` of each single step from ``a`` to ``b``.  Each round
    doubles the length of the walks covered, so few rounds do even where
    users come back very often.  A round's work grows with the number of channels,
    not with that of sessions.
    """
    shared_dir(chances.sparkSession)
    walks = chances.select("a", "b", F.col("chance").alias("goes_on"), F.col("chance").alias("visits")).checkpoint()
    while (walks.groupBy("a").agg(F.sum("goes_on").alias("s")).agg(F.max("s")).first()[0] or 0.0) > LEAST_CHANCE:
        first = walks.where("goes_on > 0").select("a", F.col("b").alias("via"), F.col("goes_on").alias("reaches"))
        then = walks.withColumnRenamed("a", "via")
        longer = first.join(then, "via").select(
            "a", "b", (F.col("reaches") * F.col("goes_on")).alias("goes_on"), (F.col("reaches") * F.col("visits")).alias("visits")
        )
        both = longer.unionByName(walks.withColumn("goes_on", F.lit(0.0)))
        walks = both.groupBy("a", "b").agg(F.sum("goes_on").alias("goes_on"), F.sum("visits").alias("visits")).checkpoint()
    return walks.select("a", "b", "visits")


def attribute_channels(sources: DataFrame) -> DataFrame:
    """Per channel (source and medium): its sessions, removal effect, and share of the purchasing paths.

    ``sources`` has start, source and ``purchased`` of every session; those of
    unknown users are left out.  The shares add up to all purchasing paths.  If
    no session has a purchase, effects and shares are NULL.

    Observed sessions already are the chain's expected visits from its start, so
    only the way on from each channel has to be solved for: how likely it
    leads to a purchase, and how often it leads back to the channel.
    """
    shared_dir(sources.sparkSession)
    known = sources.where(F.col("user_pseudo_id").isNotNull())
    sessions = known.select("user_pseudo_id", "session_id", "started", F.struct("source", "medium").alias("channel"), "purchased")
    totals = sessions.groupBy(F.col("channel").alias("a")).agg(F.count("*").alias("sessions"), F.count_if("purchased").alias("purchases"))
    totals = totals.withColumn("buys", F.col("purchases") / F.col("sessions")).checkpoint()
    steps = channel_steps(sessions).join(totals, "a").select("a", "b", (F.col("n") / F.col("sessions")).alias("chance"))

    later = expected_visits(steps).join(totals.select(F.col("a").alias("b"), "buys"), "b").groupBy("a")
    later = later.agg(F.sum(F.col("visits") * F.col("buys")).alias("later"), F.sum(F.when(F.col("a") == F.col("b"), F.col("visits"))).alias("back"))
    # First visits to the channel, times the chance that one of them leads to a purchase.
    through = F.col("sessions") / (1 + F.coalesce("back", F.lit(0.0))) * (F.col("buys") + F.coalesce("later", F.lit(0.0)))
    lost = totals.join(later, "a", "left").select("a.*", "sessions", "purchases", through.alias("lost")).checkpoint()
    purchases, all_lost = lost.agg(F.sum("purchases"), F.sum("lost")).first()
    return lost.select(
        "source",
        "medium",
        "sessions",
        F.try_divide("lost", F.lit(purchases).cast("double")).alias("removal_effect"),
        F.try_divide(F.col("lost") * F.lit(purchases).cast("double"), F.lit(all_lost).cast("double")).alias("conversions"),
    )
