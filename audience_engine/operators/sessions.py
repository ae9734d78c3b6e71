"""Sessions: a user's events that follow one another without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def sessions(
    events: DataFrame, user: str, time: str, sums: dict[str, Column], pause_minutes: int = PAUSE_MINUTES
) -> DataFrame:
    """``user, session_start, session_end`` and the ``sums`` of each session.

    An event continues the session when it comes less than ``pause_minutes``
    after the user's event before. ``sums`` are aggregates that can be added up.

    Events within one time slot as long as the pause always share a session, so
    they are aggregated first; only a row for each user and slot is put in
    order. A user with a third of all events costs no more than one who was
    active in every slot.
    """
    slots = events.groupBy(user, F.window(time, f"{pause_minutes} minutes").alias("_slot")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), *[total.alias(name) for name, total in sums.items()]
    )
    order = Window.partitionBy(user).orderBy("_first")
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    starts = F.coalesce(F.col("_first") >= F.lag("_last").over(order) + pause, F.lit(True))
    numbered = slots.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(order))
    return numbered.groupBy(user, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), *_added(sums)
    ).drop("_session")


def _added(names: Sequence[str] | dict[str, Column]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
