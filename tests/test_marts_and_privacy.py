"""The wide order line table, and customers whose data expires. All orders are made up."""

import datetime as dt

from dimforge.plans import marts
from dimforge.plans import warehouse as W
from dimforge.plans.publish import TableStore
from dimforge.sources.tables import work_dir
from tests.docs import document, landed, line

MS, DAY = 1728549812000, 86_400_000


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _load(spark, docs):
    root = work_dir(spark, "test-marts")
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage")
    return root, TableStore(spark, f"{root}/warehouse")


def test_mart_keeps_every_sale_once(spark):
    twice = [(1, document(1, lines=[line(1), line(2)], warehouseId=5, cargoTrackingNumber="T1")), (1, document(1, lmd=MS + 9, status="Shipped", warehouseId=3, cargoProviderName="A"))]
    docs = landed(spark, [*twice, (1, document(2, lines=[line(1)], shipmentAddress=dict(document(2)["shipmentAddress"], cityCode=None))), (2, document(3, lines=[]))])
    _, store = _load(spark, docs)
    found = marts.publish_order_line_mart(store)
    fact = store.read(W.FACT_ORDER_LINES.name)
    assert _bag(found.select(*marts.FACT_COLUMNS)) == _bag(fact.select(*marts.FACT_COLUMNS))
    dimensions = found.select("OrderId", "OrderStatus", "WarehouseId", "CargoProviderName", "CargoTrackingNumber", "CityCode", "DistrictId").distinct()
    assert _bag(dimensions) == [(1, "Shipped", 3, "Carrier", "T1", 34, 1201), (2, "Created", 31001, "Carrier", None, None, 1201)]
    orphans = marts.order_line_mart(fact, *[store.read(s.name).limit(0) for s in (W.ORDERS, W.SHIPMENTS, W.ADDRESSES)])
    assert orphans.count() == fact.count() and orphans.where("OrderStatus is not null or CityCode is not null").isEmpty()
