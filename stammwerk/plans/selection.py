"""Table selection and relationships: which source tables to export, and how they join.

Three modes choose tables: ``all``; ``khk``, every name containing ``khk``; and
``entities``: keyword seeds, grown along declared foreign keys in both
directions to a fixpoint, minus excluded names (which still bridge the
closure), plus forced extras. Relationships are the declared FK column pairs
plus edges inferred where a column has the name of another chosen table's key
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.functions.expressions import name_contains_any, name_starts_with_any
from stammwerk.operators.graph import bfs_depth, connected_components, undirected
from stammwerk.sources.catalog import database_tables, declared_edges, qualified_name
from stammwerk.sources.tables import TENANT_DATABASE, SourceTables

# Keywords whose tables seed the entities selection (name substrings, lower case).
ENTITY_KEYWORDS = [
    "artikel", "produkt", "material", "stueck", "stück", "bom",
    "lieferant", "kunde", "adresse", "warengr", "preis", "lager", "einheit",
]

# Substrings marking transactional, history, statistics or system tables.
EXCLUDE_SUBSTRINGS = [
    "beleg", "buchung", "journal", "bewegung", "bewertung", "archiv", "histo",
    "logbuch", "protokoll", "print", "import", "abgleich", "dispo", "planung",
    "webshop", "stat", "opportunity", "vermietung", "liquid", "kosten",
]

# Name prefixes of backup, system and temporary tables.
EXCLUDE_PREFIXES = ["tkhk", "bak_", "usys", "fs", "dt", "tmp", "bs", "bcs"]

# Tables always exported in entities mode (matched ignoring case).
EXTRA_TABLES = ["KHKNummernkreise"]

# Column names too generic to infer a relationship from (lower case).
INFERENCE_STOPLIST = [
    "mandant", "id", "guid", "nummer", "pos", "position", "zeile",
    "sdobjmemo", "dispositionsart", "aktiv", "gesperrt",
]

TABLE_COLUMNS = ["object_id", "schema_name", "table_name"]
RELATIONSHIP_COLUMNS = [
    "parent_schema", "parent_table", "parent_column", "ref_schema", "ref_table", "ref_column", "kind",
]


def fk_graph(src_foreign_keys: DataFrame) -> DataFrame:
    """Declared FKs as table-level edges ``src, dst`` (object ids)."""
    return src_foreign_keys.select(
        F.col("parent_object_id").alias("src"), F.col("ref_object_id").alias("dst")
    ).distinct()


def reach_from_seeds(tables: DataFrame, src_foreign_keys: DataFrame, keywords=ENTITY_KEYWORDS) -> DataFrame:
    """Tables reachable from keyword seeds along FKs either way, with the distance."""
    seeds = tables.where(name_contains_any("table_name", keywords)).select(F.col("object_id").alias("node"))
    ids = tables.select(F.col("object_id").alias("src"))
    edges = fk_graph(src_foreign_keys).join(ids, "src", "left_semi").join(
        ids.withColumnRenamed("src", "dst"), "dst", "left_semi"
    )
    reach = bfs_depth(seeds, undirected(edges, []))
    return reach.join(tables, reach.node == tables.object_id).select(
        *TABLE_COLUMNS, F.col("depth").cast("int").alias("depth")
    )


def choose_tables(
    tables: DataFrame,
    src_foreign_keys: DataFrame,
    mode: str = "entities",
    keywords=ENTITY_KEYWORDS,
    exclude_substrings=EXCLUDE_SUBSTRINGS,
    exclude_prefixes=EXCLUDE_PREFIXES,
    extras=EXTRA_TABLES,
) -> DataFrame:
    """The tables to export under ``mode``: ``object_id, schema_name, table_name``.

    In ``entities`` mode the order is seeds, closure, exclusion, extras:
    excluded tables still bridge the closure, and extras beat exclusions but
    pull in no neighbours.
    """
    if mode == "all":
        return tables.select(*TABLE_COLUMNS)
    if mode == "khk":
        return tables.where(F.lower("table_name").contains("khk")).select(*TABLE_COLUMNS)
    if mode != "entities":
        raise ValueError(f"unknown selection mode {mode!r}")
    reached = reach_from_seeds(tables, src_foreign_keys, keywords).select(*TABLE_COLUMNS)
    excluded = name_contains_any("table_name", exclude_substrings) | name_starts_with_any(
        "table_name", exclude_prefixes
    )
    kept = reached.where(~excluded)
    forced = tables.where(F.lower("table_name").isin([e.lower() for e in extras])).select(*TABLE_COLUMNS)
    return kept.unionByName(forced).distinct()


def select_tables_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table of the tenant database."""
    t = SourceTables(spark, source_dir)
    return choose_tables(database_tables(t.src_tables, TENANT_DATABASE), t.src_foreign_keys, "all")


def select_tables_khk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenant-database tables whose name contains ``khk``, any case."""
    t = SourceTables(spark, source_dir)
    return choose_tables(database_tables(t.src_tables, TENANT_DATABASE), t.src_foreign_keys, "khk")


def select_tables_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenant-database tables chosen in entities mode."""
    t = SourceTables(spark, source_dir)
    return choose_tables(database_tables(t.src_tables, TENANT_DATABASE), t.src_foreign_keys, "entities")


def fk_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table reachable from the keyword seeds along FKs, with its distance."""
    t = SourceTables(spark, source_dir)
    return reach_from_seeds(database_tables(t.src_tables, TENANT_DATABASE), t.src_foreign_keys)


def inferred_edges(chosen: DataFrame, src_columns: DataFrame, stoplist=INFERENCE_STOPLIST) -> DataFrame:
    """Edges where a chosen table's column has the name of another chosen table's key column.

    Names compare lower-cased; a target is a key column (primary key or
    unique index, a part of a composite key is enough) of at least four
    characters, not on the stop list.
    """
    stop = [s.lower() for s in stoplist]
    cols = src_columns.join(chosen, "object_id").select(
        "object_id", "schema_name", "table_name", "column_name",
        F.lower("column_name").alias("_name"), "in_primary_key", "in_unique_index",
    )
    targets = cols.where(
        (F.col("in_primary_key") | F.col("in_unique_index"))
        & (F.length("column_name") >= 4)
        & ~F.col("_name").isin(stop)
    ).select(
        F.col("object_id").alias("_ref_id"),
        F.col("schema_name").alias("ref_schema"),
        F.col("table_name").alias("ref_table"),
        F.col("column_name").alias("ref_column"),
        "_name",
    )
    refs = cols.where(~F.col("_name").isin(stop)).select(
        F.col("object_id").alias("_parent_id"),
        F.col("schema_name").alias("parent_schema"),
        F.col("table_name").alias("parent_table"),
        F.col("column_name").alias("parent_column"),
        "_name",
    )
    edges = refs.join(targets, "_name").where(F.col("_parent_id") != F.col("_ref_id"))
    return edges.select(
        "parent_schema", "parent_table", "parent_column", "ref_schema", "ref_table", "ref_column",
        F.lit("inferred").alias("kind"),
    ).distinct()


def relationships(tables: DataFrame, chosen: DataFrame, src_columns: DataFrame, src_foreign_keys: DataFrame,
                  infer: bool = True) -> DataFrame:
    """Declared FK pairs of the whole database plus (optionally) inferred edges, by kind."""
    declared = declared_edges(src_foreign_keys, tables).select(
        "parent_schema", "parent_table", "parent_column", "ref_schema", "ref_table", "ref_column",
        F.lit("declared").alias("kind"),
    )
    if not infer:
        return declared.distinct()
    return declared.unionByName(inferred_edges(chosen, src_columns)).distinct()


def infer_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred relationship edges among the entities-mode tables."""
    t = SourceTables(spark, source_dir)
    tables = database_tables(t.src_tables, TENANT_DATABASE)
    chosen = choose_tables(tables, t.src_foreign_keys, "entities")
    return inferred_edges(chosen, t.src_columns)


def snapshot_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot's relationship table: declared pairs plus inferred edges."""
    t = SourceTables(spark, source_dir)
    tables = database_tables(t.src_tables, TENANT_DATABASE)
    chosen = choose_tables(tables, t.src_foreign_keys, "entities")
    return relationships(tables, chosen, t.src_columns, t.src_foreign_keys)


def table_relationship_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of tables along all relationships, named by their smallest table."""
    rel = snapshot_relationships(spark, source_dir)
    edges = rel.select(
        qualified_name("parent_schema", "parent_table").alias("src"),
        qualified_name("ref_schema", "ref_table").alias("dst"),
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("table"), "component", "size")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _like_any(col: str, words) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), '{w}')" for w in words) + ")"


def _prefix_any(col: str, words) -> str:
    return "(" + " OR ".join(f"starts_with(lower({col}), '{w}')" for w in words) + ")"


SELECT_TABLES_KHK_SQL = """
SELECT object_id, schema_name, table_name FROM src_tables
WHERE db_name = 'FIRMA01' AND contains(lower(table_name), 'khk')
"""

_CLOSURE_SQL = f"""
t AS (SELECT object_id, schema_name, table_name FROM src_tables WHERE db_name = 'FIRMA01'),
e AS (SELECT parent_object_id AS a, ref_object_id AS b FROM src_foreign_keys
      UNION SELECT ref_object_id, parent_object_id FROM src_foreign_keys),
walk(node, depth) AS (
  SELECT object_id, 0 FROM t WHERE {_like_any('table_name', ENTITY_KEYWORDS)}
  UNION
  SELECT e.b, w.depth + 1 FROM walk w JOIN e ON e.a = w.node WHERE w.depth < 1000),
reach AS (SELECT node, min(depth) AS depth FROM walk GROUP BY node)
"""

FK_CLOSURE_SQL = (
    "WITH RECURSIVE " + _CLOSURE_SQL
    + "SELECT t.object_id, t.schema_name, t.table_name, CAST(r.depth AS INTEGER) AS depth FROM reach r JOIN t ON t.object_id = r.node"
)

_ENTITIES_SQL = (
    _CLOSURE_SQL
    + f""",
chosen AS (
  SELECT t.object_id, t.schema_name, t.table_name FROM reach r JOIN t ON t.object_id = r.node
  WHERE NOT {_like_any('t.table_name', EXCLUDE_SUBSTRINGS)} AND NOT {_prefix_any('t.table_name', EXCLUDE_PREFIXES)}
  UNION
  SELECT object_id, schema_name, table_name FROM t WHERE lower(table_name) IN ({', '.join(repr(x.lower()) for x in EXTRA_TABLES)}))
"""
)

SELECT_TABLES_ENTITIES_SQL = "WITH RECURSIVE " + _ENTITIES_SQL + "SELECT * FROM chosen"

_INFER_SQL = f""",
cols AS (SELECT c.object_id, ch.schema_name, ch.table_name, c.column_name, lower(c.column_name) AS nm,
                c.in_primary_key, c.in_unique_index
         FROM src_columns c JOIN chosen ch ON ch.object_id = c.object_id),
inferred AS (
  SELECT DISTINCT a.schema_name AS parent_schema, a.table_name AS parent_table, a.column_name AS parent_column,
         b.schema_name AS ref_schema, b.table_name AS ref_table, b.column_name AS ref_column, 'inferred' AS kind
  FROM cols a JOIN cols b ON a.nm = b.nm AND a.object_id <> b.object_id
  WHERE (b.in_primary_key OR b.in_unique_index) AND length(b.column_name) >= 4
    AND a.nm NOT IN ({', '.join(repr(x) for x in INFERENCE_STOPLIST)}))
"""

INFER_RELATIONSHIPS_SQL = "WITH RECURSIVE " + _ENTITIES_SQL + _INFER_SQL + "SELECT * FROM inferred"

_RELATIONSHIPS_SQL = (
    _ENTITIES_SQL
    + _INFER_SQL
    + """,
rel AS (
  SELECT p.schema_name AS parent_schema, p.table_name AS parent_table, f.parent_column,
         r.schema_name AS ref_schema, r.table_name AS ref_table, f.ref_column, 'declared' AS kind
  FROM src_foreign_keys f JOIN t p ON p.object_id = f.parent_object_id JOIN t r ON r.object_id = f.ref_object_id
  UNION SELECT * FROM inferred)
"""
)

SNAPSHOT_RELATIONSHIPS_SQL = "WITH RECURSIVE " + _RELATIONSHIPS_SQL + "SELECT * FROM rel"

TABLE_RELATIONSHIP_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + _RELATIONSHIPS_SQL
    + """,
ue AS (SELECT parent_schema || '.' || parent_table AS a, ref_schema || '.' || ref_table AS b FROM rel
       UNION SELECT ref_schema || '.' || ref_table, parent_schema || '.' || parent_table FROM rel),
nodes AS (SELECT a AS node FROM ue UNION SELECT b FROM ue),
cc(node, other) AS (SELECT node, node FROM nodes UNION SELECT cc.node, ue.b FROM cc JOIN ue ON ue.a = cc.other),
lab AS (SELECT node, min(other) AS component FROM cc GROUP BY node)
SELECT node AS "table", component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM lab
"""
)
