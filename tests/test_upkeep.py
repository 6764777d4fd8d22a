"""Loads that rewrite only what they touch, merged and forgotten states, and comparisons of states. All orders are made up."""

import pytest
from pyspark.sql import functions as F
from dimforge.plans import warehouse as W
from dimforge.plans.publish import TableStore
from dimforge.sources.tables import work_dir
from tests.docs import document, landed

MS, DAY = 1728549812000, 86_400_000


def test_a_load_leaves_untouched_days_and_buckets_as_they_are(spark):
    first = [(1, document(i, order_date=MS + i * DAY)) for i in range(1, 25)]
    second = (2, document(3, order_date=MS + 3 * DAY, lmd=MS + 1, status="Shipped"))
    root = work_dir(spark, "test-parts")
    specs, store = [W.ORDERS, W.FACT_ORDER_LINES], TableStore(spark, f"{root}/warehouse")
    W.run_batches(spark, landed(spark, first), f"{root}/warehouse", f"{root}/stage", specs=specs)
    before = {s.name: (store.manifest(s.name), set(store.read(s.name).inputFiles())) for s in specs}
    W.run_batches(spark, landed(spark, [*first, second]), f"{root}/warehouse", f"{root}/stage", specs=specs)
    for spec in specs:
        old, files = before[spec.name]
        new = store.manifest(spec.name)
        assert sum(new.parts[name] != old.parts.get(name) for name in new.parts) == 1
        assert len(files - set(store.read(spec.name).inputFiles())) == 1
        assert store.read(spec.name).count() == 24 and store.read_as_of(spec.name, 1).count() == 24
    assert [r.OrderStatus for r in store.read(W.ORDERS.name).where("OrderId = 3").collect()] == ["Shipped"]
    assert [r.OrderStatus for r in store.read_as_of(W.ORDERS.name, 1).where("OrderId = 3").collect()] == ["Created"]


def test_many_small_loads_leave_few_folders_and_all_kept_states(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def folders():
        return len([*tmp_path.glob("t/_version=*")])

    def versions(batch):
        """One row that each batch replaces, beside rows that stay."""
        new = spark.range(1).select(F.lit(0).alias("k"), F.lit(batch).cast("bigint").alias("_from_batch"), F.lit(None).cast("bigint").alias("_until_batch"))
        old = new.select("k", (F.col("_from_batch") - 1).alias("_from_batch"), F.lit(batch).cast("bigint").alias("_until_batch"))
        return new.unionByName(old) if batch > 1 else new.unionByName(new.withColumn("k", F.lit(1)))

    part = F.col("k").cast("string")
    for batch in range(1, 13):
        assert store.publish("t", versions(batch), last_batch_id=batch, part=part, touched={"0"} if batch > 1 else None).status == "published"
    assert folders() == 12 and store.read("t").count() == 2
    reader = store.read_as_of("t", 5)
    store.compact("t", 8)
    assert store.clean_up("t") == [] and folders() == 13  # a query may still read what was current a moment ago
    assert reader.count() == 2
    store.clean_up("t", read_for_seconds=0)
    assert folders() == 3
    for batch in range(8, 13):
        assert sorted(tuple(r) for r in store.read_as_of("t", batch).collect()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="no longer kept"):
        store.read_as_of("t", 7)
    seq = store.manifest("t").seq
    store.compact("t", 8)
    assert store.manifest("t").seq == seq  # nothing left to do
    store.publish("t", versions(13), last_batch_id=13, part=part, touched={"0"})
    assert store.read_as_of("t", 9).count() == 2 and store.read_as_of("t", 13).count() == 2
