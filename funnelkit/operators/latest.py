"""As-of join: the latest mark at or before each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def attach_latest(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str], span: int = DAY_MICROS
) -> DataFrame:
    """Add to each row the latest marks of its key at or before its time.

    Both tables have the ``keys`` and ``time`` (microseconds).  Each of the
    ``columns`` of ``marks`` is a struct that starts with the mark's time, or
    NULL where the mark isn't of that kind; the greatest struct up to a row's
    time is attached, so the further fields decide between marks of equal
    time.  A row without a mark, or with a NULL key, gets NULL.

    Time is cut into spans.  Inside a span rows and marks are sorted together;
    what held before comes from one row per key and span.  So no pairs of
    rows and marks are formed, and the rows of one busy key are spread over
    as many tasks as they have spans.
    """
    keys, columns = list(keys), list(columns)
    kinds = {f.name: f.dataType for f in marks.schema}
    bucket = F.floor(F.col(time) / F.lit(span)).alias("_span")
    keep = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    left = rows.select(*keys, bucket, F.col(time).alias("_time"), keep, *[F.lit(None).cast(kinds[c]).alias(c) for c in columns])
    known = marks.dropna(subset=keys)
    right = known.select(*keys, bucket, F.col(time).alias("_time"), F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), *columns)
    both = left.unionByName(right)

    # Marks sort before rows of the same time.
    upto = Window.partitionBy(*keys, "_span").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumns({c: F.max(c).over(upto) for c in columns}).where(F.col("_row").isNotNull())

    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy(*keys, "_span").agg(*[F.max(c).alias(c) for c in columns])
    carried = spans.select(*keys, "_span", *[F.max(c).over(earlier).alias(f"_before_{c}") for c in columns])
    found = within.join(carried, [*keys, "_span"], "left")
    return found.select("_row.*", *[F.coalesce(c, f"_before_{c}").alias(c) for c in columns])
