"""Document mutations as snapshot transforms: old snapshot + changes -> new snapshot.

Each operator returns a new DataFrame; callers write it to a new path so
the input snapshot is never overwritten.  Changes meet documents through
equi-joins on the id (anti joins for deletes and replacements, left and
full outer joins for updates and upserts), and scripts become Column
expressions over the old values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.predicates import definitely
from tessera.operators.scans import last_before
from tessera.sources.bulk import generated_id

def _aligned(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Docs with exactly ``like``'s columns and types; missing columns become null."""
    have = set(docs.columns)
    return docs.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in like.schema.fields])


def put(df: DataFrame, docs: DataFrame, key: str = "id") -> DataFrame:
    """Create or wholly replace documents by id; fields a document does not supply are lost."""
    return df.join(docs.select(key), key, "left_anti").unionByName(_aligned(docs, df))


def patch(df: DataFrame, patches: DataFrame, key: str = "id", supplied: str = "_set") -> DataFrame:
    """Change only the fields each patch names in its ``supplied`` array.

    A named field takes the patch's value even when that value is null, so
    an explicit null differs from a field that was not supplied.
    """
    fields = [c for c in df.columns if c != key]
    p = patches.select(key, F.col(supplied).alias("_set"),
                       *[F.col(f).alias(f"_new_{f}") for f in fields if f in patches.columns])
    j = df.join(p, key, "left")
    out = [F.col(key)]
    for f in fields:
        if f"_new_{f}" in p.columns:
            out.append(F.when(F.coalesce(F.array_contains("_set", f), F.lit(False)), F.col(f"_new_{f}"))
                       .otherwise(F.col(f)).alias(f))
        else:
            out.append(F.col(f))
    return j.select(*out)


def update_by_query(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply assignments to every row where the condition holds."""
    m = definitely(cond)
    return df.select(*[F.when(m, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_by_query(df: DataFrame, cond: Column) -> DataFrame:
    """Remove every row where the condition holds; rows lacking the field stay."""
    return df.filter(~definitely(cond))


def delete_ids(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Delete by id; unknown ids change nothing."""
    return df.join(ids.select(key).dropna().distinct(), key, "left_anti")


def guarded_op(noop_if: Column, delete_if: Column) -> Column:
    """What a guarded update does to a row: ``noop``, ``delete`` or ``updated``."""
    return F.when(definitely(noop_if), "noop").when(definitely(delete_if), "delete").otherwise("updated")


def guarded_update(df: DataFrame, noop_if: Column, delete_if: Column,
                   assignments: Mapping[str, Column]) -> DataFrame:
    """Skip, delete or update each row according to its old values; adds an ``op`` column."""
    staged = df.withColumn("op", guarded_op(noop_if, delete_if))
    upd = F.col("op") == "updated"
    return staged.filter(F.col("op") != "delete").select(
        *[F.when(upd, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
          for c in df.columns], "op")


def upsert(df: DataFrame, change_ids: DataFrame, assignments: Mapping[str, Column],
           defaults: Mapping[str, Column], key: str = "id") -> DataFrame:
    """Update rows named in ``change_ids``; insert the default document for ids not present.

    Inserted documents are not modified by the assignments.
    """
    c = change_ids.select(key).dropna().distinct().withColumn("_hit", F.lit(True))
    j = df.withColumn("_old", F.lit(True)).join(c, key, "full_outer")
    old, hit = F.coalesce(F.col("_old"), F.lit(False)), F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.col(key)]
    for f in df.schema.fields:
        if f.name == key:
            continue
        new = assignments.get(f.name, F.col(f.name))
        dflt = defaults.get(f.name, F.lit(None)).cast(f.dataType)
        cols.append(F.when(old & hit, new).when(old, F.col(f.name)).otherwise(dflt).alias(f.name))
    return j.select(*cols)


def update_if_version(df: DataFrame, changes: DataFrame, assignments: Mapping[str, Column],
                      key: str = "id", version: str = "version",
                      expected: str = "expected_version") -> tuple[DataFrame, DataFrame]:
    """Apply a change only if its expected version is current; report the conflicting ones.

    Returns ``(snapshot with a status column, conflicts)``.  Applied changes
    bump the version by one.  Status is 'applied', 'conflict' or 'none'.
    """
    ch = changes.select(key, F.col(expected).alias("_expected"),
                        *[F.col(c).alias(f"_chg_{c}") for c in changes.columns if c not in (key, expected)])
    j = df.join(ch, key, "left")
    has = F.col("_expected").isNotNull()
    applies = has & (F.col("_expected") == F.col(version))
    status = F.when(applies, F.lit("applied")).when(has, F.lit("conflict")).otherwise(F.lit("none"))
    cols = []
    for c in df.columns:
        if c == version:
            cols.append(F.when(applies, F.col(version) + 1).otherwise(F.col(version)).alias(c))
        elif c in assignments:
            cols.append(F.when(applies, assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    out = j.select(*cols, status.alias("status"))
    conflicts = j.filter(has & ~applies).select(key, F.col("_expected").alias(expected),
                                                F.col(version).alias("current_version"))
    return out, conflicts


def apply_bulk(df: DataFrame, actions: DataFrame, body_schema: T.StructType,
               key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Apply an ordered change table of index, create, update and delete actions.

    Per id, in ``seq`` order: ``index`` replaces or creates with only the body
    fields; ``create`` succeeds only when the id is absent; ``update`` needs
    the id to exist and sets the fields under ``doc``; ``delete`` removes the
    id when present.  ``index`` without an id gets a repeatable generated id.
    A body that does not parse makes its action fail.

    The state before each action comes from the last state-changing action
    before it (an ordered scan per id that splits busy ids across tasks);
    the final document is the last successful ``index``/``create`` body, or
    the old document, with the later successful updates applied field by
    field (last writer wins) - all partial aggregates per id.

    Returns ``(new snapshot, per-action success and failure counts)``.
    """
    fields = [f for f in body_schema.fields if f.name != key]
    ev = (actions.filter(F.col("op") != "error")
          .withColumn(key, F.coalesce(F.col("id"), F.when(F.col("op") == "index", generated_id())))
          .withColumn("body", F.when(F.col("op").isin("index", "create"),
                                     F.from_json("doc", body_schema, {"mode": "PERMISSIVE"})))
          .withColumn("body_ok", F.col("body").isNotNull() & F.json_object_keys("doc").isNotNull())
          .withColumn("upd_json", F.get_json_object("doc", "$.doc"))
          .withColumn("upd", F.from_json("upd_json", body_schema))
          .withColumn("upd_keys", F.json_object_keys("upd_json")))
    nameless = ev.filter(F.col(key).isNull()).select("op", F.lit(False).alias("ok"))  # create, update or delete of nothing
    ev = ev.filter(F.col(key).isNotNull())
    existing = df.select(key).withColumn("in_catalog", F.lit(True))
    ev = ev.join(existing, key, "left").withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False)))
    state_op = (F.when(F.col("op").isin("index", "create") & F.col("body_ok"), F.col("op"))
                .when(F.col("op") == "delete", F.col("op")))
    ev = last_before(ev.withColumn("_state", state_op), key, [F.asc("seq")], "_state", "_prev_state")
    prev = F.col("_prev_state")
    present = F.when(prev.isNull(), F.col("in_catalog")).otherwise(prev != "delete")
    ev = ev.withColumn("present_before", present)
    ok = (F.when(F.col("op") == "index", F.col("body_ok"))
          .when(F.col("op") == "create", F.col("body_ok") & ~F.col("present_before"))
          .when(F.col("op") == "update", F.col("present_before") & F.col("upd_keys").isNotNull())
          .otherwise(F.col("present_before")))
    ev = ev.withColumn("ok", ok)
    makes = F.col("ok") & F.col("op").isin("index", "create")
    updates = F.col("ok") & (F.col("op") == "update")
    aggs = [F.max_by(F.col("op"), F.when(F.col("ok") & F.col("op").isin("index", "create", "delete"),
                                         F.col("seq"))).alias("last_op"),
            F.max_by(F.col("body"), F.when(makes, F.col("seq"))).alias("base_body"),
            F.max(F.when(makes, F.col("seq"))).alias("base_seq"),
            F.first("in_catalog").alias("in_catalog")]
    for f in fields:
        aggs.append(F.max_by(F.struct("seq", F.col("upd")[f.name].alias("v")),
                             F.when(updates & F.array_contains("upd_keys", f.name), F.col("seq"))).alias(f"u_{f.name}"))
    per_id = ev.groupBy(key).agg(*aggs)
    j = df.withColumn("_old", F.lit(True)).join(per_id, key, "full_outer")
    touched = F.col("in_catalog").isNotNull()
    alive = (F.when(~touched, F.lit(True))
             .when(F.col("last_op").isNull(), F.col("in_catalog"))
             .otherwise(F.col("last_op") != "delete"))
    from_body = F.col("base_body").isNotNull()
    cols = [F.col(key)]
    for f in df.schema.fields:
        if f.name == key:
            continue
        base = F.col(f.name)
        if f.name in {x.name for x in fields}:
            base = F.when(from_body, F.col("base_body")[f.name].cast(f.dataType)).otherwise(F.col(f.name))
            u = F.col(f"u_{f.name}")
            # updates before the last whole body were replaced with what they changed
            base = F.when(u["seq"] > F.coalesce("base_seq", F.lit(0)), u["v"].cast(f.dataType)).otherwise(base)
        else:
            base = F.when(from_body, F.lit(None).cast(f.dataType)).otherwise(F.col(f.name))
        cols.append(base.alias(f.name))
    snapshot = j.filter(alive).select(*cols)
    counts = (actions.withColumn("ok", F.lit(False)).filter(F.col("op") == "error").select("op", "ok")
              .unionByName(ev.select("op", "ok")).unionByName(nameless)
              .groupBy("op").agg(F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed")))
    return snapshot, counts


def stock_after_sales(products: DataFrame, sold: DataFrame, key: str = "id", stock: str = "in_stock") -> DataFrame:
    """Decrease stock by quantities sold per product (``sold``: ``pid, sold``); null stock stays null."""
    p = products.select(key, F.col(key).try_cast("bigint").alias("pid"), F.col(stock).alias("old"))
    j = p.join(sold, "pid", "left")
    return j.select(key, F.col("old").alias(f"old_{stock}"),
                    (F.col("old") - F.coalesce(F.col("sold"), F.lit(0))).alias(stock))


def cast_rename_skip(df: DataFrame, casts: Mapping[str, str], renames: Mapping[str, str],
                     skip_if: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Copy with null-safe casts, renamed fields and skipped rows."""
    out = df if skip_if is None else df.filter(~definitely(skip_if))
    cols = columns or df.columns
    return out.select(*[F.col(c).try_cast(casts[c]).alias(renames.get(c, c)) if c in casts
                        else F.col(c).alias(renames.get(c, c)) for c in cols])
