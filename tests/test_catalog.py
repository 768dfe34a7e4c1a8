import hashlib
import json

import pytest

from tessera.plans import catalog as cp
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (cp.stock_decrement_from_orders, cp.STOCK_DECREMENT_FROM_ORDERS_SQL),
    (cp.guarded_update, cp.GUARDED_UPDATE_SQL),
    (cp.guarded_update_counts, cp.GUARDED_UPDATE_COUNTS_SQL),
    (cp.product_value_lists, cp.PRODUCT_VALUE_LISTS_SQL),
    (cp.update_by_query, cp.UPDATE_BY_QUERY_SQL),
    (cp.delete_by_query, cp.DELETE_BY_QUERY_SQL),
    (cp.reindex_transform, cp.REINDEX_TRANSFORM_SQL),
    (cp.product_bool_filter, cp.PRODUCT_BOOL_FILTER_SQL),
    (cp.product_pattern_filter, cp.PRODUCT_PATTERN_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def _action(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None, None
    if not isinstance(obj, dict) or len(obj) != 1:
        return None, None
    (k, v), = obj.items()
    if k not in ("index", "create", "update", "delete") or not isinstance(v, dict):
        return None, None
    i = v.get("_id")
    return k, (None if i is None else (i if isinstance(i, str) else json.dumps(i)))


def brute_actions(lines):
    """Sequential reading of bulk files, one line at a time."""
    out = []
    by_file = {}
    for f, no, line in lines:
        if line.strip():
            by_file.setdefault(f, []).append((no, line))
    for f in sorted(by_file):
        rows = sorted(by_file[f])
        i = 0
        while i < len(rows):
            no, line = rows[i]
            op, ident = _action(line)
            if op is None:
                out.append((f, no, "error", None, None, None))
                i += 1
            elif op == "delete":
                out.append((f, no, op, ident, None, None))
                i += 1
            else:
                body = rows[i + 1] if i + 1 < len(rows) else (None, None)
                out.append((f, no, op, ident, body[1], body[0]))
                i += 2
    return [(k + 1,) + r for k, r in enumerate(out)]


def test_bulk_action_table_matches_sequential_reading(spark, sf_small, duck):
    lines = duck.execute("SELECT file_name, line_no, line FROM bulk_lines").fetchall()
    want = [r[:6] for r in brute_actions(lines)]
    got = sorted(tuple(r) for r in cp.bulk_action_table(spark, sf_small).collect())
    assert got == want


FIELDS = ["name", "description", "price", "in_stock", "is_active", "tags", "created", "version"]


def brute_apply(catalog, actions):
    docs = {r[0]: dict(zip(FIELDS, r[1:])) for r in catalog}
    for seq, f, no, op, ident, doc, body_no in actions:
        if op == "error":
            continue
        if op == "index" and ident is None:
            ident = hashlib.sha256(f"{f}:{body_no}".encode()).hexdigest()
        try:
            body = json.loads(doc) if doc is not None else None
        except ValueError:
            body = None
        if op in ("index", "create"):
            if not isinstance(body, dict):
                continue
            if op == "create" and ident in docs:
                continue
            docs[ident] = {k: body.get(k) for k in FIELDS}
        elif op == "update":
            upd = body.get("doc") if isinstance(body, dict) else None
            if ident in docs and isinstance(upd, dict):
                for k in FIELDS:
                    if k in upd:
                        docs[ident][k] = upd[k]
        elif op == "delete":
            docs.pop(ident, None)
    return docs


def test_bulk_load_matches_sequential_application(spark, sf_small, duck):
    cat = duck.execute("SELECT id, name, description, price, in_stock, is_active, tags, created, version "
                       "FROM catalog_products").fetchall()
    lines = duck.execute("SELECT file_name, line_no, line FROM bulk_lines").fetchall()
    want = brute_apply(cat, brute_actions(lines))
    got = {r["id"]: r for r in cp.catalog_bulk_load(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, doc in want.items():
        for f in ("name", "price", "in_stock", "is_active"):
            assert got[k][f] == doc[f], (k, f)
        assert (got[k]["tags"] or None) == (list(doc["tags"]) if doc["tags"] else None), k


def test_delete_upsert_and_append(spark, sf_small, duck):
    lines = duck.execute("SELECT file_name, line_no, line FROM bulk_lines").fetchall()
    acts = brute_actions(lines)
    cat = {r[0]: r for r in duck.execute("SELECT id, in_stock, is_active, name FROM catalog_products").fetchall()}
    deleted = {a[4] for a in acts if a[3] == "delete" and a[4] is not None}
    assert {r[0] for r in cp.catalog_delete_ids(spark, sf_small).collect()} == set(cat) - deleted
    upd = {a[4] for a in acts if a[3] == "update" and a[4] is not None}
    got = {r[0]: tuple(r) for r in cp.catalog_upsert(spark, sf_small).collect()}
    for k, (i, stock, active, name) in cat.items():
        assert got[k] == (k, (stock + 1 if stock is not None else None) if k in upd else stock, active, name)
    for k in upd - set(cat):
        assert got[k] == (k, 1, True, None)
    assert len(got) == len(cat) + len(upd - set(cat))
    appended = cp.append_products_with_ids(spark, sf_small)
    new = {a[6] and hashlib.sha256(f"{a[1]}:{a[6]}".encode()).hexdigest()
           for a in acts if a[3] == "index" and a[4] is None and a[5] is not None}
    ids = [r[0] for r in appended.select("id").collect()]
    assert len(ids) == len(set(ids)) == len(cat) + len(new - set(cat))


def test_bulk_counts_match_sequential_application(spark, sf_small, duck):
    lines = duck.execute("SELECT file_name, line_no, line FROM bulk_lines").fetchall()
    acts = brute_actions(lines)
    cat = {r[0] for r in duck.execute("SELECT id FROM catalog_products").fetchall()}
    present = set(cat)
    want = {}
    for seq, f, no, op, ident, doc, body_no in acts:
        if op == "index" and ident is None:
            ident = hashlib.sha256(f"{f}:{body_no}".encode()).hexdigest()
        try:
            body = json.loads(doc) if doc is not None else None
        except ValueError:
            body = None
        if op == "error":
            ok = False
        elif op == "index":
            ok = isinstance(body, dict)
            if ok:
                present.add(ident)
        elif op == "create":
            ok = isinstance(body, dict) and ident not in present
            if isinstance(body, dict):
                present.add(ident)
        elif op == "update":
            ok = ident in present and isinstance(body, dict) and isinstance(body.get("doc"), dict)
        else:
            ok = ident in present
            present.discard(ident)
        s, fl = want.get(op, (0, 0))
        want[op] = (s + ok, fl + (not ok))
    got = {r["op"]: (r["succeeded"], r["failed"]) for r in cp.catalog_bulk_load_counts(spark, sf_small).collect()}
    assert got == want
