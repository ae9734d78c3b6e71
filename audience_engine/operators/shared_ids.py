"""Identifiers that many devices share, such as an all-zero IMEI, which must not tie strangers together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.session import checkpointed

# Values of another id name that one device may show, after resets or repairs.
MOST_VALUES = 3


def shared_identifiers(edges: DataFrame, most_values: int = MOST_VALUES) -> DataFrame:
    """``identifier`` of those whose records hold more than ``most_values`` identifiers of another name.

    ``edges`` are ``(node, name, identifier)`` rows, with numbers for records and identifiers. A
    record needs to name only ``most_values + 1`` identifiers of each name, since these prove the
    case alone; so a record with very many identifiers stays a short list.
    """
    # Dealt by record once, for all that is done with each record.
    edges = edges.repartition(idg.NODE).distinct()
    rank = F.row_number().over(Window.partitionBy(idg.NODE, "name").orderBy("identifier"))
    carried = (
        edges.withColumn("_rank", rank).where(F.col("_rank") <= most_values + 1)
        .groupBy(idg.NODE).agg(F.collect_list(F.struct("name", "identifier")).alias("carried"))
    )
    others = F.explode(F.filter("carried", lambda other: other["name"] != F.col("name")))
    beside = edges.join(carried, idg.NODE).select("identifier", others.alias("other")).distinct()
    counted = beside.groupBy("identifier", F.col("other.name").alias("beside")).count()
    return counted.where(F.col("count") > most_values).select("identifier").distinct()


def users_without_shared(
    records: DataFrame, edges: DataFrame, most_values: int = MOST_VALUES
) -> DataFrame:
    """``record, user_id, component, shared_ids``: records linked by all identifiers but the shared ones.

    ``user_id`` is the smallest record id linked to a record, ``component`` the smallest one
    when shared identifiers link too, and ``shared_ids`` counts the shared identifiers it carries.
    """
    nodes = checkpointed(idg.numbered(records.select("record").distinct()))
    carried = checkpointed(edges.join(nodes, "record").select(idg.NODE, "name", "value"))
    return split_users(*idg.node_components(nodes, carried, distinct=True), carried, most_values)


def split_users(nodes: DataFrame, ids: DataFrame, carried: DataFrame, most_values: int = MOST_VALUES) -> DataFrame:
    """``users_without_shared`` of the ``nodes`` and ``ids`` of ``identity.node_components``.

    ``carried`` are the ``(node, name, value)`` rows they were made from. Identifiers are
    replaced by their numbers, so that their text is not moved again for each pair of them.
    """
    known = nodes.where("not again").drop("again")
    # A record with two nodes carries what either of them does.
    twice = checkpointed(nodes.where("again").select("record", F.col(idg.NODE).alias("last")))
    moved = checkpointed(known.join(twice, "record").select(F.col("last").alias(idg.NODE), F.col(idg.NODE).alias("first")))
    edges = checkpointed(
        carried.join(ids.select("name", "value", F.col("number").alias("identifier")), ["name", "value"]).join(moved, idg.NODE, "left")
        .select(F.coalesce("first", idg.NODE).alias(idg.NODE), "name", "identifier")
    )
    # Stored before it is joined back, so that the join can split an identifier on a third of the records.
    shared = checkpointed(shared_identifiers(edges, most_values))
    _, links = idg.linked_nodes(edges.join(shared, "identifier", "left_anti"), ["identifier"])
    counts = edges.join(shared, "identifier").groupBy(idg.NODE).agg(F.count_distinct("identifier").alias("shared_ids"))
    users = idg.labelled_nodes(known.join(counts, idg.NODE, "left"), links, "user_id")
    return users.select("record", "user_id", "component", F.coalesce("shared_ids", F.lit(0)).cast("long").alias("shared_ids"))
