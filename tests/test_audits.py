"""Change feeds, touched days, corrected batches and audits on small landed batches. All orders are made up."""

import datetime as dt
import json
from dimforge.plans import warehouse as W
from dimforge.plans.publish import TableStore
from dimforge.sources.tables import work_dir
from tests.docs import document, landed

MS = 1728549812000  # 2024-10-10
DAY = 86_400_000


def _load(spark, docs, specs=None):
    root = work_dir(spark, "test-audits")
    W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage", specs=specs or W.WAREHOUSE_TABLES)
    return root, TableStore(spark, f"{root}/warehouse")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_run_without_new_batches_changes_nothing(spark):
    docs = landed(spark, [(1, document(1)), (2, document(2))])
    root, store = _load(spark, docs)
    assert W.run_batches(spark, docs, f"{root}/warehouse", f"{root}/stage") == []
    assert store.read(W.ORDERS.name).count() == 2


def test_corrected_batches_give_the_warehouse_of_the_corrected_history(spark):
    first = [(1, document(1)), (2, document(2)), (2, document(3)), (4, document(2, lmd=MS + 5, status="Shipped"))]
    corrected = [(2, document(3, warehouseId=7)), (2, dict(document(4), invoiceAddress=None)), (3, document(5))]
    root, store = _load(spark, landed(spark, first))
    _, want = _load(spark, landed(spark, [first[0], *corrected, first[3]]))
    for _ in range(2):  # a second run changes nothing
        W.replace_batches(spark, landed(spark, corrected), f"{root}/warehouse", f"{root}/stage")
        for spec in W.WAREHOUSE_TABLES:
            assert _bag(store.read(spec.name)) == _bag(want.read(spec.name)), spec.name
            assert _bag(store.read_as_of(spec.name, 2)) == _bag(want.read_as_of(spec.name, 2)), spec.name
    assert [r.id for r in spark.read.parquet(f"{root}/stage/Quarantine").collect()] == [4]


def test_folders_of_order_files_are_loaded_batch_by_batch(spark, tmp_path):
    rows = [(1, document(1)), (1, document(2, lines=None)), (2, document(1, lmd=MS + 1, status="Shipped"))]
    for n, (batch, doc) in enumerate(rows):
        folder = tmp_path / f"files/batch_id={batch}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{n}.json").write_text(json.dumps([doc], ensure_ascii=False, indent=1), encoding="utf-8")
    root = str(tmp_path)
    W.load_batch_folders(spark, f"{root}/files", f"{root}/warehouse", f"{root}/stage")
    _, want = _load(spark, landed(spark, rows))
    store = TableStore(spark, f"{root}/warehouse")
    for spec in W.WAREHOUSE_TABLES:
        assert _bag(store.read(spec.name)) == _bag(want.read(spec.name)), spec.name
