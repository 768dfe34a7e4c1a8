"""Product catalog jobs: bulk files, mutations, reindexing and filters over ``catalog_products``.

Mutations write a new snapshot version; the input table is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import predicates as P
from tessera.functions import text
from tessera.operators import mutations as M
from tessera.operators.snapshots import write_version
from tessera.operators.word_index import create_index, read_index, refresh_index, search_index
from tessera.session import scratch_path
from tessera.sources.bulk import generated_id, read_bulk_actions
from tessera.tables import CATALOG_COLUMNS, load

BODY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("price", T.LongType()), T.StructField("in_stock", T.LongType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("created", T.TimestampType()), T.StructField("version", T.LongType()),
])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "catalog_products").select(*CATALOG_COLUMNS)


def bulk_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_bulk_actions(load(spark, root, "bulk_lines"))


def bulk_action_table(spark: SparkSession, root: str) -> DataFrame:
    """Ordered change table of the bulk files: ``(seq, file_name, line_no, op, id, doc)``."""
    return bulk_actions(spark, root).select("seq", "file_name", "line_no", "op", "id", "doc")


def catalog_bulk_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the bulk files to the catalog and write the new snapshot, counts and quarantined lines.

    Writes ``snapshot/``, ``counts/`` (successes and failures per action type)
    and ``quarantine/`` (unparseable action lines with file and line number)
    under a new folder, and returns the snapshot.
    """
    return load_actions(spark, root, bulk_actions(spark, root), out_dir or scratch_path(spark, "catalog-bulk"))


def load_actions(spark: SparkSession, root: str, actions: DataFrame, out: str) -> DataFrame:
    snapshot, counts = M.apply_bulk(catalog(spark, root), actions, BODY_SCHEMA)
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    actions.filter(F.col("op") == "error").select("file_name", "line_no").write.mode("errorifexists").parquet(
        f"{out}/quarantine")
    return write_version(snapshot, f"{out}/snapshot")


def indexed_catalog(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Index the catalog in ``folder``, apply the bulk files, refresh the index, and return the new catalog."""
    fields = dict.fromkeys(("name", "description"), text.standard_tokens)
    create_index(catalog(spark, root), fields, folder)
    actions = bulk_actions(spark, root)
    loaded = load_actions(spark, root, actions, scratch_path(spark, "catalog-bulk"))
    named = F.coalesce("id", F.when(F.col("op") == "index", generated_id()))
    changed = actions.filter(F.col("op") != "error").select(named.alias("id")).dropna()
    refresh_index(loaded, changed, fields, folder)
    return loaded


def catalog_index_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The word index of the catalog after a bulk load that rewrote only the entries of changed products."""
    folder = out_dir or scratch_path(spark, "catalog-index")
    indexed_catalog(spark, root, folder)
    return read_index(spark, folder)


def catalog_index_search(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Products named 'garlic sauce' (any word) after the bulk load, found and scored by the stored index."""
    folder = out_dir or scratch_path(spark, "catalog-index")
    products = indexed_catalog(spark, root, folder)
    hits = search_index(spark, folder, "name", text.analyze_query("garlic sauce"))
    return products.select("id", "name").join(hits, "id")


def catalog_bulk_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Successes and failures per bulk action type (``error`` for lines that are not actions)."""
    _, counts = M.apply_bulk(catalog(spark, root), bulk_actions(spark, root), BODY_SCHEMA)
    return counts


def catalog_delete_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog without the ids named by delete actions of the bulk files."""
    ids = bulk_actions(spark, root).filter(F.col("op") == "delete").select("id")
    return M.delete_ids(catalog(spark, root), ids).select("id")


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stock + 1 for ids named by update actions; unknown ids inserted as {in_stock 1, active}."""
    ids = bulk_actions(spark, root).filter(F.col("op") == "update").select("id")
    out = M.upsert(catalog(spark, root), ids, {"in_stock": F.col("in_stock") + 1},
                   {"in_stock": F.lit(1), "is_active": F.lit(True)})
    return out.select("id", "in_stock", "is_active", "name")


def append_products_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Append index bodies that arrived without an id, with ids hashed from their file and line.

    Appending the same bodies twice adds nothing, because the ids repeat.
    """
    acts = bulk_actions(spark, root).filter((F.col("op") == "index") & F.col("id").isNull()
                                            & F.col("doc").isNotNull())
    body = F.from_json("doc", BODY_SCHEMA)
    new = acts.select(generated_id().alias("id"), body["name"].alias("name"), body["price"].alias("price"),
                      body["in_stock"].alias("in_stock"), body["tags"].alias("tags"))
    cat = catalog(spark, root)
    return cat.unionByName(M.put(cat.limit(0), new).join(cat.select("id"), "id", "left_anti"))


def stock_decrement_from_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stock minus the quantities of completed orders' lines; sales are summed per product first."""
    lines = (load(spark, root, "purchase_orders").filter(F.col("status") == "completed")
             .select(F.explode("lines").alias("l"))
             .groupBy(F.col("l.product_id").alias("pid")).agg(F.sum("l.quantity").alias("sold")))
    return M.stock_after_sales(catalog(spark, root), lines)


STOCK_DECREMENT_FROM_ORDERS_SQL = """
WITH s AS (SELECT e.product_id AS pid, sum(e.quantity) AS sold
           FROM (SELECT unnest(lines) AS e FROM purchase_orders WHERE status = 'completed') GROUP BY 1)
SELECT c.id, c.in_stock AS old_in_stock, c.in_stock - coalesce(s.sold, 0) AS in_stock
FROM catalog_products c LEFT JOIN s ON s.pid = TRY_CAST(c.id AS BIGINT)
"""


def guarded_update(spark: SparkSession, root: str) -> DataFrame:
    """Per product: null stock is a no-op, stock <= 0 deletes, otherwise stock - 1."""
    out = M.guarded_update(catalog(spark, root), F.col("in_stock").isNull(), F.col("in_stock") <= 0,
                           {"in_stock": F.col("in_stock") - 1})
    return out.select("id", "in_stock", "op")


GUARDED_UPDATE_SQL = """
SELECT id, CASE WHEN in_stock IS NULL THEN NULL ELSE in_stock - 1 END AS in_stock,
       CASE WHEN in_stock IS NULL THEN 'noop' ELSE 'updated' END AS op
FROM catalog_products WHERE in_stock IS NULL OR in_stock > 0
"""


def guarded_update_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many products the guarded stock update leaves alone, updates and deletes."""
    op = M.guarded_op(F.col("in_stock").isNull(), F.col("in_stock") <= 0)
    return catalog(spark, root).groupBy(op.alias("op")).agg(F.count(F.lit(1)).alias("products"))


GUARDED_UPDATE_COUNTS_SQL = """
SELECT CASE WHEN in_stock IS NULL THEN 'noop' WHEN in_stock <= 0 THEN 'delete' ELSE 'updated' END AS op,
       count(*) AS products FROM catalog_products GROUP BY 1
"""


def update_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Deactivate every product that is out of stock."""
    out = M.update_by_query(catalog(spark, root), F.col("in_stock") == 0, {"is_active": F.lit(False)})
    return out.select("id", "in_stock", "is_active")


UPDATE_BY_QUERY_SQL = """
SELECT id, in_stock, CASE WHEN in_stock = 0 THEN false ELSE is_active END AS is_active FROM catalog_products
"""


def delete_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Delete every product tagged exactly 'sale'."""
    return M.delete_by_query(catalog(spark, root), F.array_contains("tags", "sale")).select("id", "name")


DELETE_BY_QUERY_SQL = """
SELECT id, name FROM catalog_products WHERE NOT coalesce(list_contains(tags, 'sale'), false)
"""


def reindex_transform(spark: SparkSession, root: str) -> DataFrame:
    """Copy active products with price as double and in_stock renamed to stock."""
    return M.cast_rename_skip(catalog(spark, root), {"price": "double"}, {"in_stock": "stock"},
                              ~F.col("is_active"), ["id", "name", "price", "in_stock"])


REINDEX_TRANSFORM_SQL = """
SELECT id, name, price::DOUBLE AS price, in_stock AS stock FROM catalog_products WHERE is_active
"""


def product_bool_filter(spark: SparkSession, root: str) -> DataFrame:
    """Active products priced in [10, 100) with tags, tagged eco or premium, not named 'the ...'."""
    cond = P.bool_filter(
        must=[F.col("is_active"), P.in_range("price", gte=10, lt=100)],
        filter=[P.field_exists("tags", is_array=True)],
        should=[P.term("tags", "eco", is_array=True), P.term("tags", "premium", is_array=True)],
        minimum_should_match=1,
        must_not=[P.prefix("name", "the ")])
    return catalog(spark, root).filter(cond).select("id", "name", "price")


PRODUCT_BOOL_FILTER_SQL = """
SELECT id, name, price FROM catalog_products
WHERE is_active AND price >= 10 AND price < 100
  AND len(list_filter(tags, lambda t: t IS NOT NULL)) > 0
  AND (list_contains(tags, 'eco') OR list_contains(tags, 'premium'))
  AND NOT coalesce(starts_with(name, 'the '), false)
"""


def product_value_lists(spark: SparkSession, root: str) -> DataFrame:
    """Products whose id is in a list, and those with any tag of a list; unknown ids give no rows."""
    rules = {"ids": P.ids("id", ["1", "7", "42", "no such id"]), "tags": P.terms("tags", ["sale", "eco"], is_array=True)}
    rule = F.explode(F.array_compact(F.array(*(F.when(cond, F.lit(name)) for name, cond in rules.items()))))
    return catalog(spark, root).select(rule.alias("rule"), "id")


PRODUCT_VALUE_LISTS_SQL = """
SELECT 'ids' AS rule, id FROM catalog_products WHERE id IN ('1', '7', '42', 'no such id')
UNION ALL SELECT 'tags', id FROM catalog_products WHERE list_has_any(tags, ['sale', 'eco'])
"""


def product_pattern_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products matched by a wildcard, a whole-value regexp, a case-insensitive prefix and tag term."""
    c = catalog(spark, root)
    rules = {
        "wildcard": P.wildcard("name", "cr?spy*"),
        "regexp": P.regexp("name", "[a-z]+ (sauce|soup)"),
        "prefix": P.prefix("name", "ZO", case_insensitive=True),
        "term": P.term("tags", "kids", case_insensitive=True, is_array=True),
    }
    tagged = c.select("id", F.array(*[F.when(P.definitely(cond), F.lit(name)) for name, cond in rules.items()])
                      .alias("rules"))
    return tagged.select(F.explode(F.array_compact("rules")).alias("rule"), "id")


PRODUCT_PATTERN_FILTER_SQL = """
SELECT 'wildcard' AS rule, id FROM catalog_products WHERE name LIKE 'cr_spy%' ESCAPE '\\'
UNION ALL SELECT 'regexp', id FROM catalog_products WHERE regexp_full_match(name, '[a-z]+ (sauce|soup)')
UNION ALL SELECT 'prefix', id FROM catalog_products WHERE starts_with(lower(name), 'zo')
UNION ALL SELECT 'term', id FROM catalog_products WHERE len(list_filter(tags, lambda t: lower(t) = 'kids')) > 0
"""
