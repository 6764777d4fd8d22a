"""Jobs that stop, restart, run again on corrected data, or meet half-written state. All orders are made up."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from dimforge.operators.components import connected_components
from dimforge.plans import history, identity
from dimforge.plans import warehouse as W
from dimforge.plans.publish import TableStore
from dimforge.sources.tables import work_dir
from tests.docs import document, landed


def test_a_half_written_commit_leaves_the_previous_state(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.publish("t", spark.range(3), last_batch_id=1).status == "published"
    (tmp_path / "t/_manifests/.00000000000000000002.json-cut").write_text('{"seq": 2, "ver')
    (tmp_path / "t/_manifests/00000000000000000009.json").write_text("")
    assert store.read("t").count() == 3
    assert store.publish("t", spark.range(5), last_batch_id=2).status == "published"
    assert store.read("t").count() == 5 and store.read_as_of("t", 1).count() == 3


def test_a_corrected_batch_replaces_all_rows_of_the_first_delivery(spark):
    root = work_dir(spark, "test-restage")
    broken = dict(document(2), invoiceAddress=None)
    W.write_staging(spark, landed(spark, [(1, document(1)), (1, broken), (2, document(3))]), root)
    names = [f for f in spark.read.parquet(f"{root}/Orders").where("batch_id = 2").inputFiles() if "batch_id=2" in f]
    staged = W.write_staging(spark, landed(spark, [(1, document(1)), (1, document(2))]), root)
    assert staged["Quarantine"].count() == 0 and staged["Orders"].count() == 2
    assert spark.read.schema("id long, batch_id long").parquet(f"{root}/Quarantine").count() == 0
    every = spark.read.parquet(f"{root}/Orders")
    assert every.count() == 3 and [f for f in every.inputFiles() if "batch_id=2" in f] == names


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 150)] + [(500, 501), (7, 7), (None, 3)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 151)} | {500: 500, 501: 500}


def test_customers_chained_by_contacts_are_one_cluster(spark):
    chain = [(1, dict(document(i), customerId=i, customerEmail=f"c{i // 2}@example.test", invoiceAddress=dict(document(i)["invoiceAddress"], phone=f"+90 555 000 {(i + 1) // 2:04d}"))) for i in range(1, 13)]
    found = identity.customer_identity_clusters(landed(spark, chain)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(1, 12)} and len(found) == 12


def test_differing_rows_of_one_version_all_stay_in_the_history(spark):
    docs = [(1, document(1)), (1, document(1)), (1, dict(document(1), status="Picking")), (2, dict(document(1, lmd=1728549912000), status="Shipped"))]
    for parts in (1, 4):
        rows = history.order_status_history_scd2(landed(spark, docs).repartition(parts, F.rand(3))).orderBy("valid_from", "status").collect()
        assert [(r.status, r.is_current) for r in rows] == [("Created", False), ("Picking", False), ("Shipped", True)]


def test_an_order_file_goes_through_to_all_tables(spark, tmp_path):
    (tmp_path / "orders.json").write_text(json.dumps([document(1), document(2)]), encoding="utf-8")
    root = f"{tmp_path}/{uuid.uuid4().hex}"
    W.load_order_files(spark, str(tmp_path / "orders.json"), 1, f"{root}/warehouse", f"{root}/stage")
    store = TableStore(spark, f"{root}/warehouse")
    assert all(store.read(spec.name).count() >= 2 for spec in W.WAREHOUSE_TABLES)


def test_a_run_reads_its_documents_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = landed(spark, [(1, document(1)), (1, document(2)), (2, document(3))])
    once = docs.mapInArrow(counted, docs.schema)
    W.run_batches(spark, once, f"{tmp_path}/warehouse", f"{tmp_path}/stage", specs=[W.CUSTOMERS, W.ORDERS, W.SHIPMENTS])
    assert read.value == 3
