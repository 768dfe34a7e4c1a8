"""Parent/child relations held in one collection, and lookups through id lists.

Children find parents (and parents children) with equi-joins on the parent
key: semi joins when only membership matters, grouped counts when children
score their parent.  Hot parents are absorbed by partial aggregation before
the shuffle, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.predicates import definitely
from tessera.session import materialize


def split_relation(df: DataFrame, name: str, relation_col: str = "relation") -> DataFrame:
    """One relation of a mixed collection."""
    return df.filter(F.col(relation_col) == F.lit(name))


def has_parent(children: DataFrame, parents: DataFrame, parent_cond: Column | None = None,
               child_key: str = "parent_id", parent_key: str = "unit_id") -> DataFrame:
    """Children whose parent exists and matches the condition."""
    p = parents if parent_cond is None else parents.filter(definitely(parent_cond))
    p = p.select(F.col(parent_key).alias("_pk"))
    return children.join(p, children[child_key] == p["_pk"], "left_semi")


def has_child(parents: DataFrame, children: DataFrame, child_cond: Column | None = None,
              child_key: str = "parent_id", parent_key: str = "unit_id") -> DataFrame:
    """Parents with at least one matching child, each once."""
    c = children if child_cond is None else children.filter(definitely(child_cond))
    c = c.select(F.col(child_key).alias("_ck"))
    return parents.join(c, parents[parent_key] == c["_ck"], "left_semi")


def has_child_scored(parents: DataFrame, children: DataFrame, child_score: Column,
                     child_cond: Column | None = None, score_mode: str = "sum",
                     min_children: int | None = None, max_children: int | None = None,
                     child_key: str = "parent_id", parent_key: str = "unit_id") -> DataFrame:
    """Parents scored from their matching children, with inclusive bounds on their number.

    Returns ``(parent_key, matching_children, score)``; children are reduced
    per parent before the join.
    """
    c = children if child_cond is None else children.filter(definitely(child_cond))
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}[score_mode]
    per = c.groupBy(F.col(child_key).alias(parent_key)).agg(
        F.count(F.lit(1)).alias("matching_children"), fn(child_score).cast("double").alias("score"))
    if min_children is not None:
        per = per.filter(F.col("matching_children") >= min_children)
    if max_children is not None:
        per = per.filter(F.col("matching_children") <= max_children)
    return per.join(parents.select(parent_key), parent_key, "left_semi")


def inner_hits(parents: DataFrame, children: DataFrame, child_cond: Column, fields: Sequence[str],
               size: int = 3, order: str = "unit_id", child_key: str = "parent_id",
               parent_key: str = "unit_id") -> DataFrame:
    """Attach to each parent its first ``size`` matching children and their total number.

    The per-parent row-number filter sits directly on the window, so Spark
    keeps at most ``size`` rows per parent in each task before the shuffle;
    only those are collected into the array.
    """
    hits = children.filter(definitely(child_cond)).select(F.col(child_key).alias("_p"), *fields)
    totals = hits.groupBy("_p").agg(F.count(F.lit(1)).alias("total_hits"))
    w = Window.partitionBy("_p").orderBy(F.asc(order))
    first = (hits.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size)
             .groupBy("_p").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("hits")))
    attached = totals.join(first, "_p")
    return parents.join(attached, parents[parent_key] == attached["_p"]).drop("_p")


def ancestor_paths(units: DataFrame, id_col: str = "unit_id", parent_col: str = "parent_id",
                   max_rounds: int = 64) -> DataFrame:
    """Resolve every unit's chain of parents to its root by pointer doubling.

    Each row keeps the path from its highest resolved ancestor down to
    itself and the parent above that ancestor.  A round joins open rows to
    the row of that parent and prepends its path, so path lengths double
    and chains of any length resolve in a logarithmic number of rounds.  A
    parent id naming no unit, or a path that revisits a unit, marks the
    unit broken.  Every round is written to the shared folder to cut the lineage.

    Returns ``(id, root_id, depth, path, broken)``.
    """
    nodes = units.select(F.col(id_col).alias("id"), F.col(parent_col).alias("up"))
    known = nodes.select(F.col("id").alias("_known"))
    state = (nodes.join(known, nodes["up"] == known["_known"], "left")
             .select("id", F.array("id").alias("path"), "up",
                     F.when(F.col("up").isNull(), F.lit("root"))
                     .when(F.col("_known").isNull(), F.lit("broken"))
                     .otherwise(F.lit("open")).alias("status")))
    state = materialize(state, "ancestors")
    for _ in range(max_rounds):
        if state.filter(F.col("status") == "open").limit(1).count() == 0:
            break
        done = state.filter(F.col("status") != "open")
        todo = state.filter(F.col("status") == "open").alias("r")
        above = state.select(F.col("id").alias("p_id"), F.col("path").alias("p_path"),
                             F.col("up").alias("p_up"), F.col("status").alias("p_status"))
        step = todo.join(above, todo["up"] == above["p_id"]).select(
            "id", F.concat("p_path", "path").alias("path"), F.col("p_up").alias("up"), "p_status")
        step = step.select("id", "path", "up", F.when(
            F.size(F.array_distinct("path")) < F.size("path"), F.lit("broken")).otherwise(
            F.col("p_status")).alias("status"))
        state = materialize(done.unionByName(step), "ancestors")
    else:
        raise RuntimeError("ancestor resolution did not converge")
    ok = F.col("status") == "root"
    return state.select(
        F.col("id").alias(id_col),
        F.when(ok, F.col("path")[0]).alias("root_id"),
        F.when(ok, F.size("path") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
        (~ok).alias("broken"))


def lookup_members(df: DataFrame, id_list_col: str, owner_col: str, member_col: str) -> DataFrame:
    """Explode each owner's id list into distinct ``(owner, member)`` pairs."""
    return df.select(F.col(owner_col), F.explode(F.array_distinct(id_list_col)).alias(member_col))


def has_parent_scored(children: DataFrame, parent_scores: DataFrame, child_key: str = "parent_id",
                      parent_id: str = "id", score: str = "score") -> DataFrame:
    """Children of matching parents, each inheriting its parent's score (``parent_scores``: id, score)."""
    p = parent_scores.select(F.col(parent_id).alias("_pid"), F.col(score).alias("score"))
    return children.join(p, children[child_key] == p["_pid"]).drop("_pid")


def with_parent(children: DataFrame, parents: DataFrame, parent_cond: Column, fields: Sequence[str],
                child_key: str = "parent_id", parent_key: str = "unit_id") -> DataFrame:
    """Children whose parent matches the condition, with ``fields`` of that parent in a struct ``parent``."""
    p = parents.filter(definitely(parent_cond)).select(F.col(parent_key).alias("_pid"), F.struct(*fields).alias("parent"))
    return children.join(p, children[child_key] == p["_pid"]).drop("_pid")


def children_of(children: DataFrame, parent: object, child_key: str = "parent_id") -> DataFrame:
    """Direct children of one parent id."""
    return children.filter(F.col(child_key) == F.lit(parent))
