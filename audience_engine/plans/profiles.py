"""Identity and profile jobs over the whole log and the stored history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.operators import profile_text as ptext
from audience_engine.operators import profiles as prof
from audience_engine.operators import tags as tag_ops
from audience_engine.operators.ods import ID_COLUMNS
from audience_engine.plans.ingest import RECORD_IDS_SELECT, load_store
from audience_engine.plans.store_sql import PROFILE_ITEMS_SQL, STORE_CTES
from audience_engine.plans.tags import load_dictionary
from audience_engine.session import checkpointed, work_folder
from audience_engine.sources import keyed
from audience_engine.sources.documents import write_documents
from audience_engine.sources.tables import BUSINESS_AREAS, PROFILE_HISTORY, read_table

DECAY = 0.92


@dataclass
class IdentityGraph:
    records: DataFrame
    edges: DataFrame
    record_labels: DataFrame
    id_labels: DataFrame
    # By number: the records, the identifiers, and which of them each record carries.
    nodes: DataFrame
    ids: DataFrame
    carried: DataFrame
    # The records with the number of their component, and the label of each number.
    placed: DataFrame
    labels: DataFrame

    def by_number(self) -> "IdentityGraph":
        """The same graph with numbers for components, for rows that ``identity.named`` gives their labels at the end."""
        ids = idg.id_labels(self.placed, self.ids)
        return replace(self, record_labels=idg.record_labels(self.placed), id_labels=ids, nodes=self.placed)


@dataclass
class History:
    """Earlier profiles: one record per ``main_id``, its identifiers, and lists of its ``tags`` and their ``weights``."""

    records: DataFrame
    ids: DataFrame
    tags: DataFrame

    @staticmethod
    def from_text(profile_history: DataFrame) -> "History":
        """Profiles stored as ``(main_id, ids, tags)`` text."""
        return History(
            profile_history.select("main_id").distinct(),
            ptext.import_ids(profile_history),
            ptext.import_tags(profile_history).select(
                "main_id", F.array("tag").alias("tags"), F.array("weight").alias("weights")
            ),
        )

    @staticmethod
    def from_profiles(profiles: DataFrame) -> "History":
        """Profiles as ``(main_id, ids array, tags array)``, weights unrounded."""
        return History(
            profiles.select("main_id").distinct(),
            profiles.select("main_id", F.explode("ids").alias("e")).select(
                "main_id", F.col("e.name").alias("name"), F.col("e.value").alias("value")
            ),
            profiles.select("main_id", F.col("tags.tag").alias("tags"), F.col("tags.weight").alias("weights")),
        )


def build_graph(store: DataFrame, history: History | None) -> IdentityGraph:
    """Records, edges and component labels of the log rows and profiles given."""
    records = idg.graph_records(store, history.records if history else None)
    edges = idg.graph_edges(idg.store_record_ids(store), history.ids if history else None)
    if idg.NODE not in store.columns:
        store = checkpointed(idg.numbered(store.select("uuid", *[c for c in ID_COLUMNS if c in store.columns])))
    nodes = store.select(F.col("uuid").alias("record"), idg.NODE)
    carried = idg.store_record_ids(store).where("uuid is not null").select(idg.NODE, "name", "value")
    if history is not None:
        old = checkpointed(idg.numbered(history.records.select("main_id").distinct(), 1))
        nodes = nodes.unionByName(old.select(F.col("main_id").alias("record"), idg.NODE))
        carried = carried.unionByName(checkpointed(history.ids.join(old, "main_id").select(idg.NODE, "name", "value")))
    placed, labels, ids = idg.numbered_components(nodes, carried)
    labelled = idg.named(placed, labels)
    return IdentityGraph(
        records, edges, idg.record_labels(labelled), idg.id_labels(labelled, ids), labelled, ids, carried, placed, labels
    )


def with_users(rows: DataFrame, graph: IdentityGraph) -> DataFrame:
    """Store ``rows`` with the ``component`` of their record, found by number where they have one."""
    if idg.NODE not in rows.columns:
        return rows.join(graph.record_labels.withColumnRenamed("record", "uuid"), "uuid")
    return rows.join(graph.nodes.where("record is not null").select(idg.NODE, "component"), idg.NODE).drop(idg.NODE)


def weighted_tags(
    store: DataFrame,
    history: History | None,
    graph: IdentityGraph,
    dictionary: DataFrame,
    areas: DataFrame | None,
    decay: float = DECAY,
    extra_rules=(),
    lookups: tag_ops.TagLookups | None = None,
) -> DataFrame:
    """``(component, tags, weight, weights)``: the tags of each log row with weight 1, and the decayed ones of the profiles."""
    prepared = tag_ops.prepare_for_tags(with_users(store, graph), dictionary, areas, lookups)
    listed = tag_ops.tag_list(prepared, extra=list(extra_rules))
    tags = prepared.select("component", listed.alias("tags"), F.lit(1.0).alias("weight"))
    if history is not None:
        old = ptext.decay_lists(history.tags, decay).withColumnRenamed("main_id", "record").join(graph.record_labels, "record")
        tags = tags.unionByName(old.select("component", "tags", "weights"), allowMissingColumns=True)
    return tags


def build_profiles(
    store: DataFrame,
    history: History | None,
    dictionary: DataFrame,
    areas: DataFrame | None,
    decay: float = DECAY,
    extra_rules=(),
    lookups: tag_ops.TagLookups | None = None,
) -> DataFrame:
    """``(main_id, ids, tags)``, one row per linked user."""
    graph = build_graph(store, history).by_number()
    tags = weighted_tags(store, history, graph, dictionary, areas, decay, extra_rules, lookups)
    profiles = prof.build_profiles(graph.record_labels, graph.id_labels, prof.merge_tags(tags, graph.record_labels))
    return idg.named(profiles.withColumnRenamed("main_id", "component"), graph.labels).withColumnRenamed("component", "main_id")


# Store columns of the profile jobs: the identifiers and the tag inputs.
PROFILE_STORE_COLUMNS = [*ID_COLUMNS, *tag_ops.TAG_INPUT_COLUMNS]


def profile_inputs(spark: SparkSession, tables: str, columns: list[str] = ID_COLUMNS, reused: bool = False):
    """The store rows with ``columns`` and the stored history.

    ``reused`` checkpoints the store, for jobs that read it in several
    actions (the component rounds, then the tags).
    """
    store = load_store(spark, tables, columns, few_repeats=reused)
    if reused:
        store = checkpointed(idg.numbered(store))
    return store, History.from_text(read_table(spark, tables, PROFILE_HISTORY))


def _graph(spark: SparkSession, tables: str) -> IdentityGraph:
    store, history = profile_inputs(spark, tables, reused=True)
    return build_graph(store, history)


def tagged_graph(spark: SparkSession, tables: str) -> tuple[IdentityGraph, DataFrame]:
    """The identity graph by number, and the weighted tags of its records as ``(component, tags, weight)``."""
    store, history = profile_inputs(spark, tables, PROFILE_STORE_COLUMNS, reused=True)
    graph = build_graph(store, history).by_number()
    tags = weighted_tags(
        store, history, graph, load_dictionary(spark, tables), read_table(spark, tables, BUSINESS_AREAS)
    )
    return graph, tags


def all_profiles(spark: SparkSession, tables: str) -> DataFrame:
    store, history = profile_inputs(spark, tables, PROFILE_STORE_COLUMNS, reused=True)
    return build_profiles(
        store, history, load_dictionary(spark, tables), read_table(spark, tables, BUSINESS_AREAS)
    )


# Identity graph jobs.


def identity_vertices(spark: SparkSession, tables: str) -> DataFrame:
    store, history = profile_inputs(spark, tables)
    edges = idg.graph_edges(idg.store_record_ids(store), history.ids)
    return idg.vertices(idg.graph_records(store, history.records), edges)


def identity_edges(spark: SparkSession, tables: str) -> DataFrame:
    store, history = profile_inputs(spark, tables)
    return idg.graph_edges(idg.store_record_ids(store), history.ids)


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    g = _graph(spark, tables)
    return idg.vertex_components(g.record_labels, g.id_labels)


def component_members(spark: SparkSession, tables: str) -> DataFrame:
    g = _graph(spark, tables).by_number()
    members = g.record_labels.groupBy("component").agg(
        F.sort_array(F.collect_list("record")).alias("records"), F.count(F.lit(1)).alias("record_count")
    )
    return idg.named(members, g.labels)


def component_sizes(spark: SparkSession, tables: str) -> DataFrame:
    g = _graph(spark, tables).by_number()
    recs = g.record_labels.groupBy("component").agg(F.count(F.lit(1)).alias("records"))
    ids = g.id_labels.groupBy("component").agg(F.count(F.lit(1)).alias("identifiers"))
    joined = idg.named(recs.join(ids, "component", "left").fillna(0, ["identifiers"]), g.labels)
    return joined.select(
        "component",
        (F.col("records") + F.col("identifiers")).alias("vertices"),
        "records",
        F.col("identifiers").cast("bigint").alias("identifiers"),
    )


def identity_graph_counts(spark: SparkSession, tables: str) -> DataFrame:
    g = _graph(spark, tables).by_number()
    sizes = g.record_labels.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    # Only a record that is both in the log and a stored profile can name an identifier twice.
    again = checkpointed(g.nodes.where("again").select("record"))
    both = checkpointed(g.nodes.join(again, "record", "left_semi").select("record", idg.NODE))
    named = g.carried.join(both, idg.NODE).select("record", "name", "value").distinct()
    edges = g.carried.join(both, idg.NODE, "left_anti").select("name").unionByName(named.select("name"))
    return spark.range(1).select(
        g.record_labels.agg(F.count(F.lit(1))).scalar().alias("records"),
        g.ids.agg(F.count(F.lit(1))).scalar().alias("identifiers"),
        edges.agg(F.count(F.lit(1))).scalar().alias("edges"),
        sizes.agg(F.count(F.lit(1))).scalar().alias("components"),
        sizes.agg(F.coalesce(F.max("n"), F.lit(0))).scalar().alias("largest"),
    )


def identity_triplets(spark: SparkSession, tables: str) -> DataFrame:
    store, history = profile_inputs(spark, tables)
    edges = checkpointed(idg.graph_edges(idg.store_record_ids(store), history.ids))
    records = idg.graph_records(store, history.records)
    # Edges are distinct, so each row is one more record carrying the identifier. The degrees are stored
    # before they are joined back, so that the join can split an identifier that very many records carry.
    degree = checkpointed(edges.groupBy("name", "value").agg(F.count(F.lit(1)).alias("degree")))
    return (
        edges.join(records, "record")
        .join(degree, ["name", "value"])
        .select("record", "name", "value", "source", "run_date", "degree")
    )


# Profile jobs.


def merge_ids(spark: SparkSession, tables: str) -> DataFrame:
    """All identifiers of each user."""
    g = _graph(spark, tables).by_number()
    return idg.named(prof.merge_ids(g.id_labels, g.record_labels), g.labels)


def merge_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's tags, with the weights of all records summed."""
    graph, tags = tagged_graph(spark, tables)
    return idg.named(prof.merge_tags(tags, graph.record_labels), graph.labels)


def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return all_profiles(spark, tables)


def tag_audience_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many users carry each tag, and its total weight."""
    graph, tags = tagged_graph(spark, tables)
    return prof.merge_tags(tags, graph.record_labels).groupBy("tag").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("weight").alias("total_weight")
    ).select("tag", prof.tag_family(F.col("tag")).alias("family"), "profiles", "total_weight")


def profile_import_tags(spark: SparkSession, tables: str) -> DataFrame:
    return ptext.import_tags(read_table(spark, tables, PROFILE_HISTORY))


def profile_import_ids(spark: SparkSession, tables: str) -> DataFrame:
    return ptext.import_ids(read_table(spark, tables, PROFILE_HISTORY))


def decay_tags(spark: SparkSession, tables: str) -> DataFrame:
    return ptext.decay(ptext.import_tags(read_table(spark, tables, PROFILE_HISTORY)), DECAY)


def profile_export_text(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles in the stored text form, written as the profile table keyed by main_id."""
    p = all_profiles(spark, tables)
    text = p.select("main_id", ptext.ids_text(F.col("ids")).alias("ids"), ptext.tags_text(F.col("tags")).alias("tags"))
    return keyed.publish(spark, text, f"{work_folder(spark, 'profile-text')}/profiles")


def profile_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Profile documents, written as a table keyed by main_id (a re-run replaces it)."""
    docs = prof.profile_documents(all_profiles(spark, tables))
    return keyed.publish(spark, docs, f"{work_folder(spark, 'profile-docs')}/documents")


def profile_documents_json(spark: SparkSession, tables: str) -> DataFrame:
    """Profile documents as JSON text, written as JSON-lines files and read back."""
    docs = prof.documents_json(prof.profile_documents(all_profiles(spark, tables)))
    path = f"{work_folder(spark, 'profile-json')}/documents"
    write_documents(docs, path)
    return spark.read.text(path).select(
        F.get_json_object("value", "$.main_id").alias("main_id"), F.col("value").alias("json")
    )


def profile_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Profile cells, written as a cell table keyed by row key, family and qualifier."""
    graph, tags = tagged_graph(spark, tables)
    numbered = prof.cells(graph.id_labels, prof.merge_tags(tags, graph.record_labels)).withColumnRenamed("row_key", "component")
    cells = idg.named(numbered, graph.labels).withColumnRenamed("component", "row_key")
    return keyed.publish(spark, cells, f"{work_folder(spark, 'profile-cells')}/cells", ["family"])


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names; the tests compare each job with its statement.

PROFILE_IMPORT_IDS_SQL = f"""
WITH items AS ({PROFILE_ITEMS_SQL.format(col='ids')}),
split AS (
  SELECT main_id, item[1:strpos(item, '->') - 1] AS name, item[strpos(item, '->') + 2:] AS value
  FROM items WHERE strpos(item, '->') > 0
)
SELECT DISTINCT main_id, name, value FROM split WHERE length(name) > 0 AND length(value) > 0
"""

PROFILE_IMPORT_TAGS_SQL = f"""
WITH items AS ({PROFILE_ITEMS_SQL.format(col='tags')}),
split AS (
  SELECT main_id, pos,
         regexp_extract(item, '^(.*)->(.*)$', 1) AS tag,
         regexp_extract(item, '^(.*)->(.*)$', 2) AS w
  FROM items WHERE strpos(item, '->') > 0
)
SELECT main_id, tag, arg_max(CAST(w AS DOUBLE), pos) AS weight
FROM split
WHERE length(tag) > 0 AND regexp_full_match(w, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY main_id, tag
"""

DECAY_TAGS_SQL = f"""
SELECT main_id, tag, weight * 0.92 AS weight FROM ({PROFILE_IMPORT_TAGS_SQL})
"""

IDENTITY_EDGES_SQL = f"""
WITH {STORE_CTES},
rec_ids AS ({RECORD_IDS_SELECT})
SELECT DISTINCT uuid AS record, name, value FROM rec_ids
UNION
SELECT main_id AS record, name, value FROM ({PROFILE_IMPORT_IDS_SQL})
"""

IDENTITY_VERTICES_SQL = f"""
WITH {STORE_CTES}
SELECT 'record' AS kind, CAST(NULL AS VARCHAR) AS name, uuid AS value FROM store
UNION
SELECT 'record', NULL, main_id FROM profile_history
UNION
SELECT 'id', name, value FROM ({IDENTITY_EDGES_SQL})
"""

IDENTITY_TRIPLETS_SQL = f"""
WITH {STORE_CTES},
edges AS (SELECT * FROM ({IDENTITY_EDGES_SQL})),
records AS (
  SELECT uuid AS record, 'log' AS source, run_date FROM store
  UNION ALL
  SELECT main_id, 'history', CAST(NULL AS DATE) FROM profile_history
),
degrees AS (SELECT name, value, CAST(count(DISTINCT record) AS BIGINT) AS degree FROM edges GROUP BY name, value)
SELECT e.record, e.name, e.value, r.source, r.run_date, d.degree
FROM edges e JOIN records r ON e.record = r.record JOIN degrees d ON d.name = e.name AND d.value = e.value
"""
