"""Late records: rows that arrive behind event time already seen.

For a row ``r``, ``seen(r)`` is the greatest event time among rows that
arrived strictly earlier.  ``r`` is late when ``ts(r) < seen(r) - delay``;
these are the rows an event-time watermark with that delay would drop.

``seen`` is a running maximum over arrival order.  A single ordered window
would put every row in one task, so the maximum is built in levels:

1. one row per distinct arrival instant with the largest event time there
   (a partial aggregate, so a hot instant costs one row per task);
2. a running maximum inside each second of arrival (a second holds at most
   a million distinct microsecond instants, whatever the data volume);
3. a running maximum over the seconds of each day, and one over the days.

Rows are then matched to their instant's ``seen`` with an equi-join, which
adaptive execution splits when one instant holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.session import checkpointed

_US_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _div(value, divisor: int):
    """Integer division rounding toward negative infinity (monotone in ``value``)."""
    d = F.lit(int(divisor)).cast("bigint")
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def _earlier(partition: list[str], order: str) -> Window:
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def seen_event_time(posts: DataFrame, arrival: str = "received_at", event: str = "ts") -> DataFrame:
    """``(arrival, seen_us)``: per distinct arrival instant, the greatest event time
    (epoch microseconds) of rows that arrived strictly earlier, or ``NULL``.

    The per-instant level (one row per distinct arrival instant, with the
    windows over its second) is computed once and checkpointed, since the
    per-second and per-day levels and the final lookup all read it.
    """
    instants = (
        posts.groupBy(F.col(arrival).alias("arrival"))
        .agg(F.max(F.unix_micros(F.col(event))).alias("max_us"))
        .withColumn("second", _div(F.unix_micros("arrival"), _US_PER_SECOND))
    )
    whole_second = Window.partitionBy("second")
    in_second = checkpointed(instants.select(
        "arrival", "second",
        F.max("max_us").over(_earlier(["second"], "arrival")).alias("before_in_second"),
        F.max("max_us").over(whole_second).alias("second_max"),
    ))
    seconds = (
        in_second.groupBy("second").agg(F.max("second_max").alias("second_max"))
        .withColumn("day", _div(F.col("second"), _SECONDS_PER_DAY))
    )
    seconds = seconds.withColumn("before_in_day", F.max("second_max").over(_earlier(["day"], "second")))
    days = seconds.groupBy("day").agg(F.max("second_max").alias("day_max"))
    days = days.withColumn("before_day", F.max("day_max").over(_earlier([], "day")))
    second_seen = seconds.join(days.select("day", "before_day"), "day").select(
        "second", F.greatest("before_in_day", "before_day").alias("before_second")
    )
    return in_second.join(second_seen, "second").select(
        F.col("arrival").alias(arrival),
        F.greatest("before_in_second", "before_second").alias("seen_us"),
    )


def late_posts(posts: DataFrame, delay_s: int = 60, arrival: str = "received_at", event: str = "ts") -> DataFrame:
    """Rows whose event time is more than ``delay_s`` behind the event time seen
    before they arrived, with ``behind_ms`` (seen minus own event time)."""
    seen = seen_event_time(posts, arrival, event)
    delay_us = int(delay_s) * _US_PER_SECOND
    event_us = F.unix_micros(F.col(event))
    return (
        posts.join(seen, arrival)
        .where(F.col("seen_us").isNotNull() & (event_us < F.col("seen_us") - F.lit(delay_us)))
        .select(
            "tweet_id", "user_name", "language", event, arrival,
            _div(F.col("seen_us") - event_us, 1000).alias("behind_ms"),
        )
    )


def duplicate_deliveries(posts: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Records delivered more than once: ``(tweet_id, copies, first_received_at,
    last_received_at, spread_ms)`` for every id with two or more rows."""
    return (
        posts.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(arrival).alias("first_received_at"),
            F.max(arrival).alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
        .withColumn(
            "spread_ms",
            _div(F.unix_micros("last_received_at") - F.unix_micros("first_received_at"), 1000),
        )
    )
