"""Advertising jobs over user profiles: audience lists, look-alikes and click attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import channel_credit as credits
from audience_engine.operators import profiles as prof
from audience_engine.operators.attribution import LOOKBACK_HOURS, last_impressions
from audience_engine.operators.audiences import Audience, audience_tags, members, resemblance
from audience_engine.operators.identity import NODE, named
from audience_engine.operators.ods import ID_COLUMNS
from audience_engine.plans.profiles import build_graph, profile_inputs, tagged_graph, with_users
from audience_engine.session import checkpointed, work_folder
from audience_engine.sources import keyed

AUDIENCES = (
    Audience("car_buyers", {"KW@汽车": 2.0}, ("KW@二手车",)),
    Audience("female_travellers", {"KW@旅游": 1.0, "GD@女": 1.0}),
)
SEED_TAG = "KW@汽车"

IMPRESSION, CLICK = 2, 3


def audience_export(
    spark: SparkSession, tables: str, audiences: Sequence[Audience] = AUDIENCES, root: str | None = None
) -> DataFrame:
    """The device identifiers of each audience's users, for delivery.

    Each audience's list is a partition of the table ``root``, by default a new
    one; a re-run replaces it, even by an empty list.
    """
    graph, tags = tagged_graph(spark, tables)
    asked = F.filter("tags", lambda tag: tag.isin(audience_tags(audiences)))
    wanted = prof.merge_tags(tags.withColumn("tags", asked).where(F.size("tags") > 0), graph.record_labels)
    chosen = checkpointed(members(wanted, audiences))
    lists = named(chosen.join(graph.id_labels, "component"), graph.labels).select(
        "audience", F.col("component").alias("main_id"), "name", "value"
    )
    names = spark.createDataFrame([(audience.name,) for audience in audiences], "audience string")
    path = root or f"{work_folder(spark, 'audiences')}/lists"
    written = keyed.publish(spark, checkpointed(lists), path, ["audience"], covered=names)
    return written.where(F.col("audience").isin([audience.name for audience in audiences]))


def lookalike_audience(spark: SparkSession, tables: str, seed_tag: str = SEED_TAG) -> DataFrame:
    """How much each user outside a seed audience resembles it, by tags."""
    graph, tags = tagged_graph(spark, tables)
    merged = checkpointed(prof.merge_tags(tags, graph.record_labels))
    scores = resemblance(graph.record_labels.select("component").distinct(), merged, seed_tag)
    return named(scores, graph.labels).withColumnRenamed("component", "main_id")


def _shown_and_clicked(spark: SparkSession, tables: str, columns: Sequence[str] = (), by_number: bool = False) -> DataFrame:
    """Impressions and clicks with their users: ``uuid, recv_ts, requestmode, advertisersid, component`` and ``columns``.

    Users have a number instead of their label if ``by_number``.
    """
    own = ["requestmode", "advertisersid", *columns]
    store, history = profile_inputs(spark, tables, [*ID_COLUMNS, "iseffective", *own], reused=True)
    events = store.where("iseffective = 1").where(F.col("requestmode").isin(IMPRESSION, CLICK))
    graph = build_graph(store, history)
    return with_users(events.select(NODE, "uuid", "recv_ts", *own), graph.by_number() if by_number else graph)


def click_attribution(spark: SparkSession, tables: str, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The impression that each click is credited to, across all devices of a user."""
    events = checkpointed(_shown_and_clicked(spark, tables))
    clicks, impressions = (events.where(F.col("requestmode") == mode) for mode in (CLICK, IMPRESSION))
    return last_impressions(clicks, impressions, ["component", "advertisersid"], lookback_hours).select(
        F.col("uuid").alias("click"), "component", "advertisersid", "impression"
    )


def channel_credit(spark: SparkSession, tables: str) -> DataFrame:
    """The credit of each channel for the clicks of users who saw the advertiser's ads there before."""
    events = _shown_and_clicked(spark, tables, ["channelid"], by_number=True).where("advertisersid is not null")
    marked = events.withColumns({"clicked": F.col("requestmode") == CLICK, "channel": F.col("channelid")})
    return credits.channel_credit(marked, ["component", "advertisersid"]).withColumnRenamed("channel", "channelid")
