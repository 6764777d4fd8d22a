"""The warehouse job on small landed batches: load rules, compat rules, failures and resume."""

import copy
import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dimforge.plans import warehouse as W
from dimforge.plans.publish import TableStore
from dimforge.sources.documents import read_documents
from tests.docs import document, landed, line


def _run(spark, docs, specs=None, **kw):
    root = os.path.join(spark.conf.get("spark.dimforge.workDir"), f"wh-{uuid.uuid4().hex[:8]}")
    runs = W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", specs=specs or W.WAREHOUSE_TABLES, **kw)
    return root, runs


def _table(spark, root, spec):
    return TableStore(spark, f"{root}/warehouse").read(spec.name)


def _details(price, disc):
    return [{"lineItemPrice": price, "lineItemDiscount": disc, "lineItemTyDiscount": 0.0}]


def test_fact_reload_fixed_and_compat(spark):
    first = document(1, lines=[line(11, price=9.0, details=_details(9.0, 1.0)), line(12, price=20.0, details=_details(20.0, 5.0))])
    second = document(1, lmd=1728549812999, lines=[
        line(11, price=9.0, details=_details(9.0, 1.0)), line(12, price=20.0, details=_details(20.0, 5.0)),
        line(14, price=10.0, details=_details(10.0, 0.0)),
    ])
    docs = landed(spark, [(1, first), (2, second)])
    root, _ = _run(spark, docs, specs=[W.FACT_ORDER_LINES])
    fixed = {r["OrderLineId"]: r["OrderLineTotalItemPrice"] for r in _table(spark, root, W.FACT_ORDER_LINES).collect()}
    assert {k: float(v) for k, v in fixed.items()} == {11: 9.0, 12: 20.0, 14: 10.0}
    root, _ = _run(spark, docs, specs=[W.FACT_ORDER_LINES_COMPAT])
    compat = _table(spark, root, W.FACT_ORDER_LINES_COMPAT).collect()
    assert sorted(r["OrderLineId"] for r in compat) == [11, 12]
    assert {float(r["OrderLineTotalItemPrice"]) for r in compat} == {9.0}


def test_shared_address_id_fixed_and_compat(spark):
    doc = document(1)
    doc["shipmentAddress"]["id"] = doc["invoiceAddress"]["id"]
    doc["shipmentAddress"]["city"] = "Ankara"
    docs = landed(spark, [(1, doc), (2, dict(copy.deepcopy(doc), lastModifiedDate=doc["lastModifiedDate"] + 1))])
    root, _ = _run(spark, docs, specs=[W.ADDRESSES])
    fixed = sorted((r["OrderAddressType"], r["City"]) for r in _table(spark, root, W.ADDRESSES).collect())
    assert fixed == [("invoiceAddress", "İstanbul"), ("shipmentAddress", "Ankara")]
    root, _ = _run(spark, docs, specs=[W.ADDRESSES_COMPAT])
    compat = sorted((r["OrderAddressType"], r["City"]) for r in _table(spark, root, W.ADDRESSES_COMPAT).collect())
    assert compat == [("invoiceAddress", "İstanbul"), ("invoiceAddress", "İstanbul")]


def test_full_refresh_upsert_and_replace_rules(spark):
    b1 = [document(1, customerId=7), document(2, customerId=7)]
    newer = document(1, lmd=1728549812000 + 10, status="Shipped", cargoTrackingNumber="T1", packageHistories=[])
    older = document(2, lmd=1728549812000 - 10, status="Cancelled", orderDate=1728549812000 + 86_400_000,
                     cargoTrackingNumber="T2", packageHistories=[{"status": "Created", "createdDate": 1}])
    docs = landed(spark, [(1, d) for d in b1] + [(2, document(3, customerId=8)), (2, newer), (2, older)])
    root, runs = _run(spark, docs)
    customers = [r["CustomerId"] for r in _table(spark, root, W.CUSTOMERS).collect()]
    assert sorted(customers) == [8, 5000000001, 5000000001]  # the latest batch only, one row per document
    orders = {r["OrderId"]: r for r in _table(spark, root, W.ORDERS).collect()}
    assert orders[1]["OrderStatus"] == "Shipped"
    assert orders[2]["OrderStatus"] == "Cancelled"  # no recency check: the last batch wins
    ship = {r["OrderId"]: r["CargoTrackingNumber"] for r in _table(spark, root, W.SHIPMENTS).collect()}
    assert ship[1] is None and ship[2] is None  # tracking data stays as first loaded
    history = _table(spark, root, W.PACKAGE_HISTORY)
    assert history.where(F.col("OrderId") == 1).count() == 2  # empty history stages nothing, rows stay
    assert history.where(F.col("OrderId") == 2).count() == 1  # replaced
    fact_days = {(r["OrderId"], r["OrderDate"]) for r in _table(spark, root, W.FACT_ORDER_LINES).collect()}
    assert (2, dt.date(2024, 10, 10)) in fact_days and (2, dt.date(2024, 10, 11)) in fact_days
    report = W.run_report(spark, runs).where(F.col("table_name") == "Dim.Orders").orderBy("batch_id").collect()
    assert [(r["batch_id"], r["rows_staged"], r["rows_after"]) for r in report] == [(1, 2, 2), (2, 3, 3)]


def test_failed_table_keeps_state_and_others_load(spark):
    docs = landed(spark, [(1, document(1)), (2, document(2))])
    root, _ = _run(spark, docs, through_batch=1)
    store = TableStore(spark, f"{root}/warehouse")
    before = store.manifest(W.ORDERS.name)
    broken = W.TableSpec("Dim.Orders", "Orders", [("OrderId", "bigint"), ("Missing", "string")], "upsert", keys=["OrderId"])
    with pytest.raises(RuntimeError):
        W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", specs=[broken, W.CUSTOMERS])
    assert store.manifest(W.ORDERS.name) == before
    assert store.manifest(W.CUSTOMERS.name).last_batch_id == 2


def test_resume_applies_each_batch_once(spark):
    docs = landed(spark, [(1, document(1)), (2, document(1, lmd=1728549812001, status="Shipped")), (3, document(2))])
    root, _ = _run(spark, docs, through_batch=2)
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage")
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage")  # nothing pending: no change
    store = TableStore(spark, f"{root}/warehouse")
    assert {store.manifest(s.name).last_batch_id for s in W.WAREHOUSE_TABLES} == {3}
    once, _ = _run(spark, docs)
    for spec in W.WAREHOUSE_TABLES:
        a = sorted(map(tuple, _table(spark, root, spec).collect()), key=repr)
        b = sorted(map(tuple, _table(spark, once, spec).collect()), key=repr)
        assert a == b, spec.name


def test_read_json_array_file(spark, tmp_path):
    good = document(1)
    bad = document(2)
    del bad["warehouseId"]
    path = tmp_path / "batch.json"
    path.write_text(json.dumps([good, bad], ensure_ascii=False), encoding="utf-8")
    docs, rejected = read_documents(spark, str(path))
    assert [r["id"] for r in docs.collect()] == [1]
    assert [(r["position"], list(map(tuple, r["violations"]))) for r in rejected.collect()] == [(2, [("missing", "warehouseId")])]


def test_rejected_json_lines_are_reported_with_their_line(spark, tmp_path):
    lines = [json.dumps(document(i), ensure_ascii=False) for i in range(1, 401)]
    lines[0] = lines[122] = lines[398] = "{"
    (tmp_path / "a.jsonl").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "b.jsonl").write_text("\n".join(lines[1:]), encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # several blocks a file
    try:
        docs, rejected = read_documents(spark, str(tmp_path), "lines")
        found = sorted((r.file_name[-7:], r.position) for r in rejected.collect())
        assert found == [("a.jsonl", 1), ("a.jsonl", 123), ("a.jsonl", 399), ("b.jsonl", 122), ("b.jsonl", 398)]
        assert docs.count() == 794
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_table_as_of_an_earlier_batch(spark):
    docs = landed(spark, [(1, document(1)), (2, document(1, lmd=1728549812001, status="Shipped")), (3, document(2))])
    root, _ = _run(spark, docs, specs=[W.ORDERS], through_batch=1)
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", specs=[W.ORDERS], through_batch=2)
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", specs=[W.ORDERS])
    store = TableStore(spark, f"{root}/warehouse")
    assert store.read_as_of(W.ORDERS.name, 0).isEmpty()
    assert store.read_as_of(W.CUSTOMERS.name, 1) is None  # never published
    assert [r["OrderStatus"] for r in store.read_as_of(W.ORDERS.name, 1).collect()] == ["Created"]
    assert [r["OrderStatus"] for r in store.read_as_of(W.ORDERS.name, 2).collect()] == ["Shipped"]
    assert store.read_as_of(W.ORDERS.name, 3).count() == 2


def test_empty_batch_and_rejected_documents_change_nothing(spark):
    docs = landed(spark, [(1, document(1)), (2, document(2))])
    root, _ = _run(spark, docs, through_batch=1)
    store = TableStore(spark, f"{root}/warehouse")
    before = {s.name: store.manifest(s.name) for s in W.WAREHOUSE_TABLES}
    # Nothing landed after batch 1 within the limit: no table is touched.
    assert W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", through_batch=1) == []
    assert {s.name: store.manifest(s.name) for s in W.WAREHOUSE_TABLES} == before
    # A batch whose only document is rejected stages nothing: full refreshes keep their rows.
    bad = landed(spark, [(1, document(1)), (3, document(3, lines=None))])
    runs = W.run_batches(spark, bad, f"{root}/warehouse", f"{root}/stage")
    report = {(r["table_name"], r["batch_id"]): r for r in W.run_report(spark, runs).collect()}
    assert report[("Dim.Customers", 3)]["status"] == "skipped"
    assert store.read(W.CUSTOMERS.name).count() == 1
    quarantine = spark.read.parquet(f"{root}/stage/Quarantine").collect()
    assert [(r["id"], r["reason"]) for r in quarantine] == [(3, "lines")]
