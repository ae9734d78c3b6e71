"""Crediting clicks to the impressions that went before them.

Each click looks for the latest impression of the same group (a user and an
advertiser). Groups can be very large, so time is cut into hours: a click first
looks within its own hour, then at what the group's earlier hours ended with.
No task has to hold or sort more than one hour of a group, and the hours that
are carried on are one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpointed

LOOKBACK_HOURS = 168


def last_impressions(
    clicks: DataFrame, impressions: DataFrame, group: list[str], lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """``clicks`` with ``impression``, the ``uuid`` of the credited impression or null.

    Both tables have ``uuid``, ``recv_ts`` and the ``group`` columns; nulls in these match
    nothing. The latest impression up to the click's own time and at most
    ``lookback_hours`` before it counts; of several at that time, the one
    with the smallest ``uuid``.
    """
    hour = [F.to_date("recv_ts").alias("_day"), F.hour("recv_ts").alias("_hour")]
    shown = (
        impressions.dropna(subset=group)
        .groupBy(*group, "recv_ts")
        .agg(F.min("uuid").alias("uuid"))
        .select(*group, "recv_ts", F.struct("recv_ts", "uuid").alias("_shown"))
    )
    events = checkpointed(
        clicks.select(*group, "recv_ts", "uuid").unionByName(shown, allowMissingColumns=True).select("*", *hour)
    )
    # The default frame takes in all rows up to the same time.
    so_far = Window.partitionBy(*group, "_day", "_hour").orderBy("recv_ts")
    within = events.withColumn("_within", F.max("_shown").over(so_far)).where("uuid is not null")
    before = Window.partitionBy(*group).orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that the join can split an hour with very many clicks.
    carried = checkpointed(
        events.dropna(subset=group)
        .groupBy(*group, "_day", "_hour")
        .agg(F.max("_shown").alias("_last"))
        .withColumn("_earlier", F.max("_last").over(before))
        .drop("_last")
    )
    found = F.coalesce("_within", "_earlier")
    recent = found["recv_ts"] + F.make_dt_interval(hours=F.lit(lookback_hours)) >= F.col("recv_ts")
    return within.join(carried, [*group, "_day", "_hour"], "left").select(
        *group, "recv_ts", "uuid", F.when(recent, found["uuid"]).alias("impression")
    )
