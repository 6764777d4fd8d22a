import random

from pyspark.sql import functions as F

from dimforge.operators import merge

SCHEMA = "k bigint, u string, f string"


def _rows(df, cols=("k", "u", "f")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_upsert_and_replace_by_key_on_documented_rows(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (5, "e", "x"), (None, "n", "x")], SCHEMA)
    source = spark.createDataFrame(
        [(1, None, "y"), (3, "c", "y"), (3, "d", "y"), (5, "p", "y"), (5, "q", "y"), (None, "m", "y")], SCHEMA
    )
    up = merge.upsert(target, source, ["k"], ["u"])
    assert _rows(up) == sorted(
        [(1, None, "x"), (2, "b", "x"), (3, "c", "y"), (3, "d", "y"), (5, "q", "x"), (None, "m", "y"), (None, "n", "x")],
        key=repr,
    )
    rep = merge.replace_by_key(target, source, ["k"])
    assert _rows(rep) == sorted(
        [(1, None, "y"), (2, "b", "x"), (3, "c", "y"), (3, "d", "y"), (5, "p", "y"), (5, "q", "y"), (None, "m", "y"), (None, "n", "x")],
        key=repr,
    )
    assert _rows(merge.full_refresh(target, source)) == _rows(source)


def _random_batches(spark, seed, n_batches=5):
    rng = random.Random(seed)
    rows = []
    for b in range(n_batches):
        for _ in range(rng.randint(0, 6)):
            key = rng.choice([1, 2, 3, 4, None])
            rows.append((b * 10, key, rng.choice(["p", "q", None]), f"f{b}{rng.randint(0, 9)}", rng.randint(0, 3)))
    return spark.createDataFrame(rows, "batch_id bigint, k bigint, u string, f string, v bigint")


def test_multi_batch_forms_keep_the_state_after_each_batch(spark):
    for seed in range(4):
        staged = _random_batches(spark, seed)
        batches = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
        initial = spark.createDataFrame([(1, "a", "x"), (9, "z", "x"), (None, "n", "x")], SCHEMA)
        order = [F.col("v").desc()]
        plain = staged.select("batch_id", "k", "u", "f")
        versions = {
            "upsert": merge.upsert_versions(initial, staged, ["k"], ["u"], order, ["k", "u", "f"]).cache(),
            "replace": merge.replace_versions(initial, plain, ["k"]).cache(),
            "refresh": merge.refresh_versions(initial, plain, ["k", "u", "f"]).cache(),
        }
        state = dict.fromkeys(versions, initial)
        counts = {name: [] for name in versions}
        for b in batches:
            src = staged.where(F.col("batch_id") == b)
            state["upsert"] = merge.upsert(state["upsert"], src.select("k", "u", "f", "v"), ["k"], ["u"], order).select("k", "u", "f")
            state["replace"] = merge.replace_by_key(state["replace"], src.select("k", "u", "f"), ["k"])
            state["refresh"] = merge.full_refresh(initial, src.select("k", "u", "f"))
            for name, df in state.items():
                rows = df.collect()
                state[name] = spark.createDataFrame(rows, SCHEMA)
                counts[name].append((b, len(rows)))
                assert _rows(merge.state_after(versions[name], b)) == _rows(state[name]), (name, seed, b)
        batch_df = spark.createDataFrame([(b,) for b in batches], "batch_id bigint")
        for name, df in versions.items():
            assert _rows(merge.state_after(df)) == _rows(state[name]), (name, seed)
            assert sorted(tuple(r) for r in merge.rows_after_each(df, batch_df).collect()) == counts[name], (name, seed)


def test_full_refresh_keeps_the_latest_non_empty_batch(spark):
    staged = spark.createDataFrame([(1, 1, "a", "x"), (2, 2, "b", "x"), (2, 3, "c", "x")], "batch_id bigint, k bigint, u string, f string")
    out = merge.state_after(merge.refresh_versions(None, staged, ["k", "u", "f"]))
    assert _rows(out) == [(2, "b", "x"), (3, "c", "x")]


def test_touched_rows_and_positional_append(spark, tmp_path):
    from dimforge.sources.sinks import append_table

    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (None, "n", "x")], SCHEMA)
    source = spark.createDataFrame([(2, "c", "y"), (None, "m", "y")], SCHEMA)
    assert _rows(merge.touched_rows(target, source, ["k"])) == [(2, "b", "x")]
    path = str(tmp_path / "t")
    renamed = source.toDF("key", "upd", "frozen")  # names differ; positions decide
    append_table(renamed, path, [("k", "bigint"), ("u", "string"), ("f", "string")])
    append_table(renamed, path, [("k", "bigint"), ("u", "string"), ("f", "string")])
    assert _rows(spark.read.parquet(path)) == sorted([(2, "c", "y"), (None, "m", "y")] * 2, key=repr)


def test_an_upsert_of_many_batches_orders_rows_once_and_joins_nothing(spark):
    staged = _random_batches(spark, 0).repartition(3)
    versions = merge.upsert_versions(None, staged, ["k"], ["u"], [F.col("v").desc()], ["k", "u", "f"])
    plan = versions._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
