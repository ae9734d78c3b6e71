"""The identity graph and its connected components.

Vertices are records (log rows and stored profiles) and identifiers, an
identifier being an exact ``(name, value)`` pair. Each record has an edge to
each identifier it carries; records sharing an identifier belong to one user.

Components are found without collecting any group: records get numeric node
ids, each identifier links the records that carry it to the smallest of them, those
met in one task first, and every task replaces its own share of these edges by stars. What is left is merged by
one task if it is few edges. Otherwise nodes tied to one other node only, which most
are, are set aside until the rest is done, and alternating large-star and small-star
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
2014) shorten the chains between the others until one task can merge what is left.
Each round is checkpointed to cut lineage. A component's label is the
smallest record id in it.

Where an aggregate is joined back to the rows it came from, it is checkpointed
first: the join then has a shuffle of its own on either side, and adaptive
execution can split a key that a third of the rows share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.text import not_blank
from audience_engine.operators.ods import ID_COLUMNS
from audience_engine.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most
from audience_engine.session import checkpointed as _checkpointed

LOG_SOURCE = "log"
HISTORY_SOURCE = "history"
RECORD_KIND = "record"
ID_KIND = "id"
# The number that stands for a record while components are found.
NODE = "node"

# Edges that one task may merge alone.
EDGES_PER_TASK = 500_000


def store_record_ids(store: DataFrame, id_columns: list[str] = ID_COLUMNS) -> DataFrame:
    """``(uuid, name, value)`` for each non-blank id column of each store row, with its ``NODE`` if it has one."""
    present = [c for c in id_columns if c in store.columns]
    keys = [c for c in ("uuid", NODE) if c in store.columns]
    long = store.select(*keys, *present).unpivot(
        keys, present, variableColumnName="name", valueColumnName="value"
    )
    return long.where(not_blank(F.col("value")))


def graph_records(store: DataFrame, history: DataFrame | None) -> DataFrame:
    """``(record, source, run_date)`` for every log row and stored profile."""
    recs = store.select(
        F.col("uuid").alias("record"), F.lit(LOG_SOURCE).alias("source"), F.col("run_date")
    )
    if history is not None:
        recs = recs.unionByName(
            history.select(
                F.col("main_id").alias("record"),
                F.lit(HISTORY_SOURCE).alias("source"),
                F.lit(None).cast("date").alias("run_date"),
            )
        )
    return recs


def graph_edges(store_ids: DataFrame, history_ids: DataFrame | None) -> DataFrame:
    """Distinct ``(record, name, value)`` edges from both kinds of record."""
    edges = store_ids.select(F.col("uuid").alias("record"), "name", "value")
    if history_ids is not None:
        edges = edges.unionByName(history_ids.select(F.col("main_id").alias("record"), "name", "value"))
    return edges.distinct()


def vertices(records: DataFrame, edges: DataFrame) -> DataFrame:
    """``(kind, name, value)``: every record, and every identifier some record carries."""
    recs = records.select(
        F.lit(RECORD_KIND).alias("kind"), F.lit(None).cast("string").alias("name"), F.col("record").alias("value")
    )
    ids = edges.select(F.lit(ID_KIND).alias("kind"), "name", "value")
    return recs.unionByName(ids).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    smallest = _checkpointed(both.groupBy("u").agg(F.min("v").alias("mv")))
    joined = both.join(smallest, "u")
    return (
        joined.where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.least(F.col("mv"), F.col("u")).alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()
    smallest = _checkpointed(oriented.groupBy("hi").agg(F.min("lo").alias("m")))
    joined = oriented.join(smallest, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    own = smallest.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points at one centre at most and no centre points on.

    Edges run from a larger node to a smaller one, so such a set is a forest
    of stars, each centred on the smallest node of its component; the rounds
    keep components intact, so the stars are exactly the components. One
    aggregation per node decides it.
    """
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()


def _stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest of its component, for the edges given."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    one, other = ends[: len(src)], ends[len(src) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[one], root[other]), np.maximum(root[one], root[other])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    leaf = root != np.arange(len(nodes))
    return nodes[leaf], nodes[root[leaf]]


def _merge_in_tasks(edges: DataFrame) -> DataFrame:
    """``edges`` with those of each task replaced by stars, ``EDGES_PER_TASK`` at a time."""

    def run(batches):
        held, count = [], 0

        def merged():
            src, dst = _stars(*(np.concatenate(ends) for ends in zip(*held, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            held.append([batch.column(end).to_numpy() for end in ("src", "dst")])
            count += batch.num_rows
            if count >= EDGES_PER_TASK:
                yield merged()
                held, count = [], 0
        if count:
            yield merged()

    return edges.select("src", "dst").mapInArrow(run, "src long, dst long")


def _without_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(leaves, rest)`` of edges that run from a larger node to a smaller one, components kept.

    Each node keeps the edge to the smallest node it is tied to, and its other neighbours are tied to that
    one instead. A node that nothing else is tied to then is a leaf, which belongs where its one edge leads.
    """
    parents = _checkpointed(edges.groupBy("src").agg(F.min("dst").alias("dst"), F.max("dst").alias("last")))
    # Few nodes have several edges, and only their edges are looked at again.
    several = parents.where(F.col("last") > F.col("dst")).select("src", F.col("dst").alias("first"))
    moved = _checkpointed(
        edges.join(several, "src").where(F.col("dst") > F.col("first"))
        .select(F.col("dst").alias("src"), F.col("first").alias("dst")).distinct()
    )
    tied = parents.select(F.col("dst").alias("node")).unionByName(moved.select(F.col("src").alias("node"))).unionByName(
        moved.select(F.col("dst").alias("node"))
    )
    split = _checkpointed(
        parents.join(tied.distinct(), F.col("src") == F.col("node"), "left").select("src", "dst", F.col("node").isNull().alias("leaf"))
    )
    return split.where("leaf").select("src", "dst"), split.where("not leaf").select("src", "dst").unionByName(moved)


def star_components(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` where dst is the smallest node of src's component.

    ``edges`` are undirected ``(src, dst)`` long pairs. Nodes that are the
    smallest of their component do not appear as ``src``.
    """
    current = _checkpointed(_merge_in_tasks(edges))
    taken_off = []
    while current.count() >= EDGES_PER_TASK:
        leaves, rest = _without_leaves(current)
        taken_off.append(leaves)
        current = _checkpointed(_merge_in_tasks(rest))
        if current.count() >= EDGES_PER_TASK:
            current = _checkpointed(_merge_in_tasks(_small_star(_large_star(current))))
            if _is_star_forest(current):
                break
    else:
        current = _checkpointed(_merge_in_tasks(current.coalesce(1)))
    for leaves in reversed(taken_off):
        roots = current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        placed = leaves.join(roots, F.col("dst") == F.col("node"), "left")
        current = _checkpointed(current.unionByName(placed.select("src", F.coalesce("root", "dst").alias("dst"))))
    return current


def numbered(records: DataFrame, source: int = 0) -> DataFrame:
    """``records`` with a ``NODE`` number each; those of source 0 and 1 never meet. To be stored before it is used."""
    return records.withColumn(NODE, F.monotonically_increasing_id() * 2 + source)


def _meet_in_tasks(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, node, first)``: what is left of ``edges`` after each task linked its own, ``EDGES_PER_TASK`` at a time.

    ``first`` is the node that a node is linked to. It is null for the one node of a task that still stands for an identifier.
    """

    names = [*keys, NODE, "first"]

    def run(batches):
        held, count = [], 0

        def met():
            rows = pa.Table.from_batches(held).combine_chunks()
            codes = np.zeros(rows.num_rows, np.int64)
            for key in keys:
                column = rows.column(key).combine_chunks().dictionary_encode("encode")
                codes = codes * len(column.dictionary) + column.indices.to_numpy()
            _, place, identifier = np.unique(codes, return_index=True, return_inverse=True)
            nodes = rows.column(NODE).to_numpy()
            heads = nodes[place]
            np.minimum.at(heads, identifier, nodes)
            tied = np.flatnonzero(nodes != heads[identifier])
            left = [rows.column(key).combine_chunks().take(pa.array(place)) for key in keys]
            yield pa.RecordBatch.from_arrays([*left, pa.array(heads), pa.nulls(len(heads), pa.int64())], names)
            none = [pa.nulls(len(tied), column.type) for column in left]
            yield pa.RecordBatch.from_arrays([*none, pa.array(nodes[tied]), pa.array(heads[identifier[tied]])], names)

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= EDGES_PER_TASK:
                yield from met()
                held, count = [], 0
        if count:
            yield from met()

    own = edges.select(*keys, NODE)
    return own.mapInArrow(run, ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in own.schema) + ", first long")


def linked_nodes(edges: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(*keys, first, number)``, the smallest node and a number of each identifier, and links ``(src, dst)``.

    The links tie the nodes of each identifier together. ``edges`` are ``(*keys, node)`` rows. However many
    nodes carry an identifier, each task passes on one of them or a few, so the identifiers are shuffled
    once and none is too large for a task.
    """
    met = _meet_in_tasks(edges, keys)
    # A link made in a task only passes through, as a group of its own.
    met = met.withColumn("alone", F.when(F.col("first").isNotNull(), F.col(NODE)))
    group = Window.partitionBy(*keys, "alone").orderBy(NODE)
    head = F.col("first").isNull() & (F.row_number().over(group) == 1)
    met = _checkpointed(
        met.withColumn("head", head).withColumn("first", F.coalesce("first", F.first(NODE).over(group))).drop("alone")
        .withColumn("number", F.monotonically_increasing_id())
    )
    links = met.where(F.col(NODE) != F.col("first")).select(F.col(NODE).alias("src"), F.col("first").alias("dst"))
    return met.where("head").select(*keys, "first", "number"), links


def components(records: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component labels: ``(record, component)`` and ``(name, value, component)``.

    Every record appears once; a record without identifiers is its own
    component. The records of ``edges`` are among ``records``.
    """
    nodes = _checkpointed(numbered(records.select("record").distinct()))
    labelled, ids = node_components(nodes, edges.join(nodes, "record").select(NODE, "name", "value"), distinct=True)
    return record_labels(labelled), id_labels(labelled, ids)


def known_nodes(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(record, node, again)``, with ``again`` true for a record's later nodes, and the links between its nodes."""
    rows = nodes.withColumn("_key", F.xxhash64("record"))
    # Records with equal hashes are only looked at more closely, not taken for the same.
    repeated = _checkpointed(rows.groupBy("_key").count().where("count > 1").select("_key"))
    few = has_at_most(repeated, DEFAULT_BROADCAST_ROWS)
    several = rows.join(F.broadcast(repeated), "_key", "left_semi") if few else rows
    met = _checkpointed(several.groupBy("record").agg(F.min(NODE).alias("first"), F.max(NODE).alias("last")))
    twice = met.where(F.col("first") < F.col("last"))
    each = met.select("record", F.col("first").alias(NODE), F.lit(False).alias("again")).unionByName(
        twice.select("record", F.col("last").alias(NODE), F.lit(True).alias("again"))
    )
    if few:
        once = rows.join(F.broadcast(repeated), "_key", "left_anti")
        each = each.unionByName(once.select("record", NODE, F.lit(False).alias("again")))
    return each, twice.select(F.col("last").alias("src"), F.col("first").alias("dst"))


def node_components(nodes: DataFrame, edges: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Numbered records ``(record, node, again, component)`` and identifiers ``(name, value, first, number)``.

    ``nodes`` are ``(record, node)`` rows, read several times, so they should be stored; ``edges`` are
    ``(node, name, value)`` rows. Unless they are ``distinct``, a record may have two nodes, one of each
    source; ``again`` is true for the later one.
    """
    placed, labels, ids = numbered_components(nodes, edges, distinct)
    return _checkpointed(named(placed, labels)), ids


def numbered_components(nodes: DataFrame, edges: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``node_components`` with a number for each ``component``, and ``(component, label)`` between its two results.

    Numbers take a fraction of the room of record ids, so rows are brought together by number, and ``named`` at the end.
    """
    ids, links = linked_nodes(edges, ["name", "value"])
    if distinct:
        known = nodes.select("record", NODE, F.lit(False).alias("again"))
    else:
        known, twice = known_nodes(nodes)
        links = links.unionByName(twice)
    placed = _placed_nodes(known, links, "component")
    return placed, _checkpointed(placed.groupBy("component").agg(F.min("record").alias("label"))), ids


def named(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the label of each ``component`` in place of its number."""
    label = F.col("label").alias("component")
    return rows.join(labels, "component").select(*[label if column == "component" else column for column in rows.columns])


def _placed_nodes(nodes: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """``nodes`` with the smallest node that each is tied to, itself included, as ``root``."""
    roots = star_components(links).select(F.col("src").alias(NODE), F.col("dst").alias(root))
    return _checkpointed(nodes.join(roots, NODE, "left").withColumn(root, F.coalesce(root, NODE)))


def labelled_nodes(nodes: DataFrame, links: DataFrame, label: str) -> DataFrame:
    """``nodes`` with ``label``, the smallest ``record`` of all that ``links`` ``(src, dst)`` tie together."""
    placed = _placed_nodes(nodes, links, "root")
    labels = _checkpointed(placed.groupBy("root").agg(F.min("record").alias(label)))
    return _checkpointed(placed.join(labels, "root").drop("root"))


def record_labels(labelled: DataFrame) -> DataFrame:
    """``(record, component)``, each record once, of the records of ``node_components``."""
    return labelled.where("not again").select("record", "component")


def id_labels(labelled: DataFrame, ids: DataFrame) -> DataFrame:
    """``(name, value, component)`` of the identifiers of ``node_components``."""
    places = labelled.select(F.col(NODE).alias("first"), "component")
    return ids.join(places, "first").select("name", "value", "component")


def vertex_components(record_labels: DataFrame, id_labels: DataFrame) -> DataFrame:
    """``(kind, name, value, component)`` for every vertex."""
    recs = record_labels.select(
        F.lit(RECORD_KIND).alias("kind"),
        F.lit(None).cast("string").alias("name"),
        F.col("record").alias("value"),
        "component",
    )
    ids = id_labels.select(F.lit(ID_KIND).alias("kind"), "name", "value", "component")
    return recs.unionByName(ids)


def with_default_vertices(
    vertices: DataFrame, edges: DataFrame, defaults: dict, id_col: str = "id", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """``vertices`` plus one vertex with ``defaults`` for every edge end that has none.

    A property graph built from an edge list may name ends missing from its
    vertex table; they get default attributes instead of being dropped.
    """
    ends = edges.select(F.col(src).alias(id_col)).unionByName(edges.select(F.col(dst).alias(id_col))).distinct()
    missing = ends.join(vertices.select(id_col), id_col, "left_anti")
    types = dict((f.name, f.dataType) for f in vertices.schema.fields)
    filled = missing.select(id_col, *[F.lit(v).cast(types[c]).alias(c) for c, v in defaults.items()])
    return vertices.unionByName(filled, allowMissingColumns=True)


def triplets(vertices: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Every edge with the attributes of both ends, prefixed ``src_`` and ``dst_``."""
    attrs = [c for c in vertices.columns if c != id_col]
    s = vertices.select(F.col(id_col).alias(src), *[F.col(c).alias(f"src_{c}") for c in attrs])
    d = vertices.select(F.col(id_col).alias(dst), *[F.col(c).alias(f"dst_{c}") for c in attrs])
    return edges.join(s, src).join(d, dst)
