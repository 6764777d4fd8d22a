from decimal import Decimal

import datetime as dt


from dimforge.operators.aggregation import aggregate_order_lines
from dimforge.operators.staging import (
    stage_addresses,
    stage_order_lines,
    stage_package_history,
    stage_products,
    stage_shipments,
)
from dimforge.operators.validation import container_violations, valid_documents
from tests.docs import document, landed, line


def _measures(row):
    names = [
        "OrderLineTotalQuantity", "OrderLineTotalItemPrice", "OrderLineTotalItemDiscount",
        "OrderLineTotalItemTyDiscount", "OrderLineTotalAmountWoVat", "OrderLineTotalAmountVat",
        "OrderLineTotalVatBaseAmount", "OrderLineItemTax",
    ]
    return tuple(None if row[n] is None else Decimal(row[n]) for n in names)


def test_fact_measures_of_multi_detail_and_null_discount_lines(spark):
    lines = [
        line(11, qty=2, price=9.0, vat=3.0, details=[
            {"lineItemPrice": 9.0, "lineItemDiscount": 1.0, "lineItemTyDiscount": 0.5},
            {"lineItemPrice": 8.0, "lineItemDiscount": 2.0, "lineItemTyDiscount": 0.0},
        ]),
        line(12, qty=1, price=20.0, vat=4.0, details=[{"lineItemPrice": 20.0, "lineItemDiscount": 5.0, "lineItemTyDiscount": 0.0}]),
        line(14, qty=1, price=10.0, vat=2.0, details=[{"lineItemPrice": 10.0, "lineItemDiscount": None, "lineItemTyDiscount": 0.0}]),
        line(15, qty=1, details=[]),
    ]
    docs = landed(spark, [(1, document(1, lines=lines))])
    fact = {r["OrderLineId"]: r for r in aggregate_order_lines(stage_order_lines(docs)).collect()}
    assert set(fact) == {11, 12, 14}
    assert _measures(fact[11]) == (4, 17, 3, Decimal("0.5"), 28, 6, 6, 11)
    assert _measures(fact[12]) == (1, 20, 5, 0, 15, -1, 4, 16)
    assert _measures(fact[14]) == (1, 10, None, 0, None, None, 2, 8)
    # A line without details still stages a product row.
    assert stage_products(docs).count() == 4


def test_sample_shaped_batch_and_epoch_zero(spark):
    docs = landed(spark, [(1, document(1)), (1, document(2, order_date=1728554812000))])
    lines = aggregate_order_lines(stage_order_lines(docs)).orderBy("OrderId").collect()
    assert [r["OrderDate"] for r in lines] == [dt.date(2024, 10, 10)] * 2
    assert _measures(lines[0]) == (1, Decimal("19.99"), 0, 0, Decimal("19.99"), 3, 3, Decimal("16.99"))
    ship = stage_shipments(docs).first()
    assert ship["AgreedDeliveryExtensionStartDate"] == dt.datetime(1970, 1, 1)
    assert ship["EstimatedDeliveryEndDate"] != ship["EstimatedDeliveryStartDate"]
    compat = stage_shipments(docs, compat=True).first()
    assert compat["EstimatedDeliveryEndDate"] == compat["EstimatedDeliveryStartDate"]


def test_timestamps_do_not_depend_on_session_zone(spark):
    docs = landed(spark, [(1, document(1, order_date=1728518400123))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = aggregate_order_lines(stage_order_lines(docs)).first()
        staged = stage_order_lines(docs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["OrderDate"] == dt.date(2024, 10, 10)
    assert staged["OrderDate"] == dt.datetime(2024, 10, 10, 0, 0, 0, 123000)


def test_history_takes_last_line_product_and_null_without_lines(spark):
    docs = landed(spark, [
        (1, document(1, lines=[line(1, product=701), line(2, product=702)])),
        (1, document(2, lines=[], packageHistories=[{"status": None, "createdDate": None}])),
    ])
    rows = {(r["OrderId"], r["Status"]): r for r in stage_package_history(docs).collect()}
    assert rows[(1, "Created")]["ProductCode"] == 702
    assert rows[(2, None)]["ProductCode"] is None
    assert rows[(2, None)]["CreatedDate"] is None


def test_addresses_keep_text_and_both_types(spark):
    docs = landed(spark, [(1, document(1))])
    rows = stage_addresses(docs).collect()
    assert sorted(r["OrderAddressType"] for r in rows) == ["invoiceAddress", "shipmentAddress"]
    assert all(r["PostalCode"] == "01234" and r["Company"] == "" and r["City"] == "İstanbul" for r in rows)


def test_null_containers_are_rejected(spark):
    docs = landed(spark, [
        (1, document(1, lines=None)),
        (1, document(1, lines=None)),
        (1, document(2, packageHistories=[None])),
        (1, document(3)),
    ])
    found = {(r["id"], r["path"]): r["copies"] for r in container_violations(docs).collect()}
    assert found == {(1, "lines"): 2, (2, "packageHistories[]"): 1}
    assert [r["id"] for r in valid_documents(docs).collect()] == [3]


def test_staging_has_no_shuffle(spark):
    docs = landed(spark, [(1, document(1))])
    plan = stage_order_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
