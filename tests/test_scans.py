import random


def brute(rows):
    out, last = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        out[(k, o)] = last.get(k)
        if v is not None:
            last[k] = v
    return out


def test_equal_count_tiles_with_hot_values_and_nulls(spark):
    from tessera.operators.ranking import equal_count_tiles

    rng = random.Random(3)
    # a third of the rows share one value (crossing tile boundaries); nulls sort first; some ids repeat
    rows = [(i, None if rng.random() < 0.05 else (500 if rng.random() < 0.35 else rng.randrange(1000)),
             f"r{rng.randrange(4000):05d}") for i in range(3001)]
    df = spark.createDataFrame(rows, "row int, v int, tie string")
    got = {r["row"]: r["tile"] for r in equal_count_tiles(df, "v", "tie", 4).collect()}
    spread = {r["row"]: r["tile"]
              for r in equal_count_tiles(df, "v", "tie", 4).collect()}
    small = {r["row"]: r["tile"] for r in equal_count_tiles(df, "v", "tie", 4).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
    n = len(ordered)
    q, extra = divmod(n, 4)
    bounds, start = [], 0
    for t in range(4):
        size = q + (1 if t < extra else 0)
        bounds.append((start, start + size))
        start += size
    # identical (v, tie) keys may fall either side of a boundary; compare tile counts per key
    want_counts, got_counts = {}, {}
    for idx, r in enumerate(ordered):
        tile = next(t + 1 for t, (a, b) in enumerate(bounds) if a <= idx < b)
        want_counts[(r[1], r[2], tile)] = want_counts.get((r[1], r[2], tile), 0) + 1
    spread_counts, small_counts = {}, {}
    for r in rows:
        small_counts[(r[1], r[2], small[r[0]])] = small_counts.get((r[1], r[2], small[r[0]]), 0) + 1
        got_counts[(r[1], r[2], got[r[0]])] = got_counts.get((r[1], r[2], got[r[0]]), 0) + 1
        spread_counts[(r[1], r[2], spread[r[0]])] = spread_counts.get((r[1], r[2], spread[r[0]]), 0) + 1
    assert got_counts == want_counts
    assert spread_counts == want_counts
    assert small_counts == want_counts


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np

    from tessera.operators.ranking import exact_quantiles

    rng = random.Random(11)
    vals = [None if rng.random() < 0.1 else (7 if rng.random() < 0.3 else rng.randrange(10000)) for _ in range(2501)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    want = np.percentile([v for v in vals if v is not None], [0, 25, 50, 75, 100])
    for limit in (0, 1 << 40):
        got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0])
        assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))
        assert exact_quantiles(df.filter("v is null"), "v", [0.5]) == [None]
