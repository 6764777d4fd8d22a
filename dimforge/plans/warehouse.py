"""The warehouse job: validate, stage and load landed batches of order documents.

Seven warehouse tables are kept from the seven staging tables by three load
strategies:

=========================  ===================  ==========================================
table                      staged from          strategy
=========================  ===================  ==========================================
Dim.Customers              Customers            full refresh (latest non-empty batch)
Dim.Product                Product              full refresh (latest non-empty batch)
Dim.Orders                 Orders               upsert on OrderId
Dim.OrderAddress           OrderAddress         upsert on (Id, OrderId, OrderAddressType)
Dim.Shipment               Shipment             upsert on OrderId
Dim.OrderPackageHistory    OrderPackageHistory  replace by key on OrderId
Fact.OrderLines            OrderLines           aggregate, then upsert on
                                                (OrderId, OrderDate, OrderLineId)
=========================  ===================  ==========================================

A backlog of batches is applied in one pass per table with the multi-batch
load forms. They write every row with the batches between which it stood, so
the state after each single batch is kept and can be read
(``TableStore.read_as_of``). Each table is published atomically together with
the last batch it contains.
That record makes the job resumable: a restart applies, per table, exactly the
batches after the recorded one.

Known properties of the loads: the customer and product dimensions hold only
the latest batch, with duplicates, so joining to them can multiply rows and
older facts may miss their dimension rows; a null key never matches, so its
rows are inserted again by every batch; frozen columns (for example a tracking
number assigned after the first load) never change; an order whose day changes
gets a second set of fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge import schemas
from dimforge.operators import merge
from dimforge.operators.aggregation import FACT_MEASURES, aggregate_order_lines
from dimforge.operators.staging import STAGING_TABLES, stage_shipments
from dimforge.operators.validation import valid_documents, with_violations
from dimforge.plans.publish import WHOLE, PublishOutcome, TableStore
from dimforge.sources import tables
from dimforge.sources.documents import read_documents
from dimforge.sources.json_arrays import array_elements
from dimforge.sources.sinks import materialize

BATCH = "batch_id"
# Modification time of the document a staged row came from; orders the
# choice among several source rows of one key.
SOURCE_VERSION = "SourceLastModified"
# The violated container paths of a checked document.
VIOLATIONS = "violations"
# Into how many buckets the first load splits the keys of a dimension, and the setting that changes it.
# A bucket should hold a few hundred megabytes of the grown table.
BUCKETS, BUCKETS_SETTING = 16, "spark.dimforge.tableBuckets"

ADDRESS_FIELDS = [
    "Company",
    "Address1",
    "Address2",
    "CityCode",
    "City",
    "DistrictId",
    "District",
    "PostalCode",
    "CountryCode",
    "FullAddress",
    "NeighborhoodId",
    "Neighborhood",
]

SHIPMENT_UPDATED = [
    "ShipmentPackageStatus",
    "AgreedDeliveryDate",
    "OriginShipmentDate",
    "EstimatedDeliveryStartDate",
    "EstimatedDeliveryEndDate",
    "AgreedDeliveryExtensionStartDate",
    "AgreedDeliveryExtensionEndDate",
]

FACT_UPDATED = [
    "CurrencyCode",
    "UnitPrice",
    *FACT_MEASURES,
    "SalesCampaignId",
    "OrderLineItemStatusName",
]


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is kept from its staging table."""

    name: str
    staging: str
    columns: list[tuple[str, str]]
    strategy: str  # 'full_refresh', 'upsert' or 'replace_by_key'
    keys: Sequence[str] = ()
    updated: Sequence[str] = ()
    # Builds the sort expressions that choose the update row among a key's source rows.
    order_by: Callable[[], list[Column]] = field(default=lambda: [])
    # The key column by which the table is split into parts, of which a load rewrites only those it touches.
    parts_by: str | None = None

    @property
    def column_names(self) -> list[str]:
        return schemas.column_names(self.columns)

    def part(self, buckets: int) -> Column | None:
        """The part of a row: its day, or one of ``buckets`` by the key's hash."""
        if self.parts_by is None:
            return None
        key = F.col(self.parts_by)
        if dict(self.columns)[self.parts_by] == "date":
            return F.coalesce(key.cast("string"), F.lit("none"))
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def _by_version() -> list[Column]:
    return [F.col(SOURCE_VERSION).desc_nulls_last()]


CUSTOMERS = TableSpec("Dim.Customers", "Customers", schemas.CUSTOMERS_COLUMNS, "full_refresh")
PRODUCT = TableSpec("Dim.Product", "Product", schemas.PRODUCT_COLUMNS, "full_refresh")
ORDERS = TableSpec(
    "Dim.Orders",
    "Orders",
    schemas.ORDERS_COLUMNS,
    "upsert",
    keys=["OrderId"],
    updated=["LastModifiedDate", "OrderStatus", "DeliveryType", "TotalPrice", "TotalDiscount"],
    order_by=lambda: [F.col("LastModifiedDate").desc_nulls_last()],
    parts_by="OrderId",
)
ADDRESSES = TableSpec(
    "Dim.OrderAddress",
    "OrderAddress",
    schemas.ADDRESS_COLUMNS,
    "upsert",
    keys=["Id", "OrderId", "OrderAddressType"],
    updated=ADDRESS_FIELDS,
    order_by=_by_version,
    parts_by="OrderId",
)
# Legacy address rule: keyed without the type, invoice rows winning.
ADDRESSES_COMPAT = TableSpec(
    "Dim.OrderAddress",
    "OrderAddress",
    schemas.ADDRESS_COLUMNS,
    "upsert",
    keys=["Id", "OrderId"],
    updated=["OrderAddressType", *ADDRESS_FIELDS],
    order_by=lambda: [F.col("OrderAddressType").asc_nulls_last(), *_by_version()],
    parts_by="OrderId",
)
SHIPMENTS = TableSpec(
    "Dim.Shipment",
    "Shipment",
    schemas.SHIPMENT_COLUMNS,
    "upsert",
    keys=["OrderId"],
    updated=SHIPMENT_UPDATED,
    order_by=_by_version,
    parts_by="OrderId",
)
PACKAGE_HISTORY = TableSpec(
    "Dim.OrderPackageHistory",
    "OrderPackageHistory",
    schemas.PACKAGE_HISTORY_COLUMNS,
    "replace_by_key",
    keys=["OrderId"],
    parts_by="OrderId",
)
FACT_ORDER_LINES = TableSpec(
    "Fact.OrderLines",
    "OrderLines",
    schemas.FACT_ORDER_LINES_COLUMNS,
    "upsert",
    keys=["OrderId", "OrderDate", "OrderLineId"],
    updated=FACT_UPDATED,
    parts_by="OrderDate",
)
# Legacy fact rule: matched per order and day, the lowest line winning.
FACT_ORDER_LINES_COMPAT = TableSpec(
    "Fact.OrderLines",
    "OrderLines",
    schemas.FACT_ORDER_LINES_COLUMNS,
    "upsert",
    keys=["OrderId", "OrderDate"],
    updated=FACT_UPDATED,
    order_by=lambda: [F.col("OrderLineId").asc_nulls_last()],
    parts_by="OrderDate",
)

WAREHOUSE_TABLES = [CUSTOMERS, PRODUCT, ORDERS, ADDRESSES, SHIPMENTS, PACKAGE_HISTORY, FACT_ORDER_LINES]


# ---------------------------------------------------------------------------
# Staging


def stage_documents(docs: DataFrame, compat: bool = False, validated: bool = False) -> dict[str, DataFrame]:
    """Stage valid documents into the seven staging tables, keeping ``batch_id``.

    Rows also carry the source document's modification time, which loads use
    to choose among several source rows of one key. ``validated`` says the
    documents were already checked, so the container checks are skipped.
    """
    valid = docs if validated else valid_documents(docs)
    valid = valid.withColumn(SOURCE_VERSION, F.col("lastModifiedDate"))
    staged = {}
    for name, fn in STAGING_TABLES.items():
        if name == "Shipment":
            staged[name] = stage_shipments(valid, compat=compat)
        else:
            staged[name] = fn(valid)
    return staged


def load_source(spec: TableSpec, staged: DataFrame) -> DataFrame:
    """The rows a table loads from its staging table (the fact loads the aggregate)."""
    if spec.staging == "OrderLines":
        return aggregate_order_lines(staged)
    return staged


def write_checked(spark: SparkSession, docs: DataFrame, stage_root: str, mixed: bool = False) -> tuple[DataFrame, list[int]]:
    """Write documents with their violations by batch, and return them read back, with their batches.

    This is the only pass over the documents' source. ``mixed`` is that of ``_write_by_batch``.
    """
    checked = with_violations(docs)
    # every document gives a row, so no batch needs to be emptied
    batches = _write_by_batch(checked, f"{stage_root}/_checked", (), mixed)
    return read_staging(spark, f"{stage_root}/_checked", checked.schema, batches), batches


def write_staging(
    spark: SparkSession,
    docs: DataFrame,
    stage_root: str,
    compat: bool = False,
    names: Sequence[str] | None = None,
    batches: Sequence[int] | None = None,
) -> dict[str, DataFrame]:
    """Write the seven staging tables and the quarantine, partitioned by batch.

    Each batch's partition is replaced, also where its new documents give a
    table no row; other batches are neither rewritten nor read. ``batches``
    are those of ``docs``, if already known. ``names`` limits the staging tables written (the quarantine is
    always written). Documents from ``write_checked`` are not checked again.
    Returns the written tables read back, which cuts the lineage to the documents.
    """
    wanted = [n for n in STAGING_TABLES if names is None or n in names]
    if VIOLATIONS in docs.columns:
        checked = docs
    elif len(wanted) > 2:
        # Checked once and written, the documents let the quarantine and every
        # staging table read only the columns they need instead of re-reading
        # and re-checking whole documents.
        checked, batches = write_checked(spark, docs, stage_root)
    else:
        checked = with_violations(docs)
    if batches is None:
        batches = [r[0] for r in docs.select(BATCH).distinct().collect()]
    quarantine = checked.where(F.size(VIOLATIONS) > 0).select(
        BATCH,
        "id",
        "lastModifiedDate",
        "received_at",
        F.array_join(VIOLATIONS, ",").alias("reason"),
        F.to_json(F.struct(*[c for c in checked.columns if c not in (BATCH, VIOLATIONS)])).alias("document"),
    )
    valid = checked.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    staged = {n: df for n, df in stage_documents(valid, compat=compat, validated=True).items() if n in wanted}
    staged["Quarantine"] = quarantine
    in_parallel(lambda item: _write_by_batch(item[1], f"{stage_root}/{item[0]}", batches), list(staged.items()))
    return {name: read_staging(spark, f"{stage_root}/{name}", df.schema, batches) for name, df in staged.items()}


def in_parallel(fn: Callable, items: Sequence, workers: int = 4) -> list:
    """Run independent Spark jobs from a few threads; results keep the order of ``items``.

    Writes of separate tables are independent jobs; submitting them together
    keeps the cluster busy while each job waits on its file commits.
    """
    if len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def _write_by_batch(df: DataFrame, path: str, batches: Sequence[int], mixed: bool = False) -> list[int]:
    """Write partitioned by batch, replacing exactly ``batches``, and return the batches that have rows.

    Spark replaces only partitions for which there are new rows, so a batch
    that was written before and now has none is emptied afterwards.

    Landed files already group rows by batch, so normally no shuffle is added
    and the writer sorts each task's rows by batch. Only when the input has
    fewer partitions than the cluster has cores (a few large landed files) are
    rows spread by batch, and large batches over several tasks. So are those of
    ``mixed`` input, where each task reads small files of many batches.
    """
    spark = df.sparkSession
    before = tables.data_files(spark, path)
    if mixed or df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        df = df.hint("rebalance", F.col(BATCH))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)
    filled = {folder for folder, _ in tables.data_files(spark, path) - before}
    for folder in {f"{BATCH}={batch}" for batch in batches} & {folder for folder, _ in before} - filled:
        spark.createDataFrame([], df.drop(BATCH).schema).write.mode("overwrite").parquet(f"{path}/{folder}")
    return sorted(int(folder.partition("=")[2]) for folder in filled if folder != f"{BATCH}=__HIVE_DEFAULT_PARTITION__")


def read_staging(spark: SparkSession, path: str, schema: StructType, batches: Sequence[int]) -> DataFrame:
    """The given batches of a written staging table with ``batch_id`` first, read with the schema it was written with.

    The explicit schema also covers a table that staged no rows at all.
    """
    df = spark.read.schema(schema).parquet(path)
    rest = [c for c in df.columns if c != BATCH]
    return df.where(F.col(BATCH).isin(list(batches))).select(F.col(BATCH).cast("bigint").alias(BATCH), *rest)


# ---------------------------------------------------------------------------
# Loading


def row_versions(spec: TableSpec, target: DataFrame | None, source: DataFrame) -> DataFrame:
    """The table's rows through every batch of ``source`` (with ``batch_id``), each with the batches between which it stood."""
    columns = spec.column_names
    if spec.strategy == "full_refresh":
        versions = merge.refresh_versions(target, source, columns)
    elif spec.strategy == "upsert":
        keep = [*columns, *[c for c in (SOURCE_VERSION,) if c in source.columns], BATCH]
        versions = merge.upsert_versions(target, source.select(*keep), spec.keys, spec.updated, spec.order_by(), columns)
    elif spec.strategy == "replace_by_key":
        versions = merge.replace_versions(target, source, spec.keys, columns)
    else:
        raise ValueError(f"unknown load strategy {spec.strategy}")
    return versions.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns], merge.FROM_BATCH, merge.UNTIL_BATCH)


@dataclass
class TableRun:
    spec: TableSpec
    outcome: PublishOutcome | None
    report: DataFrame | None


def load_table(
    spark: SparkSession,
    store: TableStore,
    spec: TableSpec,
    staged: DataFrame,
    batch_ids: Sequence[int],
    again_from: int | None = None,
) -> TableRun:
    """Apply the batches after the table's recorded one and publish the new state.

    With ``again_from``, that batch and all later ones are applied again to the state before it.
    """
    manifest = store.manifest(spec.name)
    last = manifest.last_batch_id if manifest else None
    if again_from is not None and last is not None:
        last = min(last, again_from - 1)
    pending_ids = sorted(b for b in batch_ids if last is None or b > last)
    if not pending_ids:
        return TableRun(spec, None, None)
    lo, hi = pending_ids[0], pending_ids[-1]
    buckets = manifest.buckets if manifest else int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
    part = spec.part(buckets)
    computed = None
    try:
        # The source tells the touched parts, and feeds both the new state and the per-batch report.
        # Staged rows are read again for each, only in the columns it needs; what is computed from them is kept.
        pending = staged.where(F.col(BATCH).between(lo, hi))
        source = load_source(spec, pending)
        if source is not pending:
            source = computed = materialize(source)
        groups = source.groupBy(BATCH, (F.lit(WHOLE) if part is None else part).alias("part")).count()
        counts = groups.groupBy(BATCH).agg(F.sum("count")).collect()  # one row per batch
        touched = {r[0] for r in groups.select("part").distinct().collect()}  # at most one row per part
        target = None
        if manifest is not None and again_from is None:
            target = store.current_rows(manifest, touched)
        elif manifest is not None:
            # parts that the batches to be applied again had changed go back to their state before
            versions = store.versions(manifest).withColumn("_part", F.lit(WHOLE) if part is None else part)
            later = versions.where(F.greatest(merge.FROM_BATCH, merge.UNTIL_BATCH) >= again_from)
            touched |= {r[0] for r in later.select("_part").distinct().collect()}
            target = merge.state_before(versions.where(F.col("_part").isin(touched)), again_from).drop("_part")
            target = target.where(F.col(merge.UNTIL_BATCH).isNull())
        if manifest is not None and not touched:
            outcome = store.advance(spec.name, hi)
        else:
            outcome = store.publish(
                spec.name, row_versions(spec, target, source), last_batch_id=hi, part=part,
                touched=touched if manifest else None, again_from=again_from, buckets=buckets,
            )
    except Exception as exc:  # planning failed: the table keeps its previous state
        outcome = PublishOutcome(
            spec.name,
            "failed",
            manifest.rows if manifest else 0,
            last,
            error=str(exc).splitlines()[0][:500],
        )
    finally:
        if computed is not None:
            computed.unpersist()
    if outcome.status != "published":
        return TableRun(spec, outcome, None)
    counted = dict(counts)
    batches = spark.createDataFrame([(b, counted.get(b, 0)) for b in pending_ids], f"{BATCH} bigint, rows_staged bigint")
    if touched:
        written = store.written_by_last_publish(store.manifest(spec.name))
        report = batches.join(merge.rows_after_each(written, batches.select(BATCH), outcome.rows), BATCH)
    else:
        report = batches.withColumn("rows_after", F.lit(outcome.rows).cast("bigint"))
    return TableRun(spec, outcome, report)


def run_batches(
    spark: SparkSession,
    docs: DataFrame,
    warehouse_root: str,
    stage_root: str,
    specs: Sequence[TableSpec] = tuple(WAREHOUSE_TABLES),
    through_batch: int | None = None,
    compat: bool = False,
    raise_on_failure: bool = True,
    mixed: bool = False,
) -> list[TableRun]:
    """Validate, stage and load every landed batch not yet applied, per table.

    Documents with null containers are quarantined, the rest staged; each
    table then applies its pending batches and is published on its own, so a
    failing table keeps its previous state while the others load. Raises after
    all tables were tried if any failed. ``mixed`` says that ``docs`` come from
    small files of many batches.
    """
    if through_batch is not None:
        docs = docs.where(F.col(BATCH) <= through_batch)
    store = TableStore(spark, warehouse_root)
    # Only batches after the oldest per-table record are staged again, so an
    # incremental run costs what its new batches cost, not the whole history.
    records = [store.manifest(spec.name) for spec in specs]
    if all(m is not None and m.last_batch_id is not None for m in records):
        docs = docs.where(F.col(BATCH) > F.lit(min(m.last_batch_id for m in records)))
    needed = sorted({spec.staging for spec in specs})
    if len(needed) > 2:
        docs, batch_ids = write_checked(spark, docs, stage_root, mixed)
    else:
        batch_ids = [r[0] for r in docs.select(BATCH).distinct().collect()]
    if not batch_ids:
        return []
    staged = write_staging(spark, docs, stage_root, compat=compat, names=needed, batches=batch_ids)
    runs = in_parallel(lambda spec: load_table(spark, store, spec, staged[spec.staging], batch_ids), list(specs))
    if raise_on_failure:
        _require_published(runs)
    return runs


def _require_published(runs: Sequence[TableRun]) -> None:
    failed = [r.spec.name for r in runs if r.outcome and r.outcome.status != "published"]
    if failed:
        raise RuntimeError(f"tables failed to load: {', '.join(failed)}")


def replace_batches(spark: SparkSession, corrected: DataFrame, warehouse_root: str, stage_root: str) -> list[TableRun]:
    """Put corrected copies in the place of landed batches, and apply them and every later batch again.

    ``corrected`` holds whole batches. Their staging rows and quarantine are
    replaced; a batch that never landed before takes its place in the order.
    The warehouse starts from its state before the first corrected batch, so
    earlier batches are neither staged nor applied again.
    """
    corrected_ids = [r[0] for r in corrected.select(BATCH).distinct().collect()]
    if not corrected_ids:
        return []
    first = min(corrected_ids)
    schemas_of = {name: df.schema for name, df in write_staging(spark, corrected, stage_root, batches=corrected_ids).items()}
    landed = spark.read.parquet(f"{stage_root}/_checked").select(F.col(BATCH).cast("bigint")).where(F.col(BATCH) >= first)
    pending = [r[0] for r in landed.distinct().collect()]
    store = TableStore(spark, warehouse_root)

    def load(spec: TableSpec) -> TableRun:
        staged = read_staging(spark, f"{stage_root}/{spec.staging}", schemas_of[spec.staging], pending)
        return load_table(spark, store, spec, staged, pending, again_from=first)

    runs = in_parallel(load, WAREHOUSE_TABLES)
    _require_published(runs)
    return runs


def load_batch_folders(spark: SparkSession, path: str, warehouse_root: str, stage_root: str) -> list[TableRun]:
    """Load order files from ``path/batch_id=<n>/``, each one JSON array of documents, into all warehouse tables.

    Documents with null containers are quarantined. A file that is no JSON fails the run.
    """
    texts = array_elements(spark, path)
    no_array = F.raise_error(F.concat(F.lit("no JSON array: "), "file_name")).cast("string")
    document = F.from_json(F.coalesce("payload", no_array), schemas.document_schema(), {"mode": "FAILFAST"})
    batch = F.regexp_extract("file_name", rf"/{BATCH}=(\d+)/[^/]*$", 1).cast("bigint")
    docs = texts.select(document.alias("doc"), batch.alias(BATCH), F.col("modified").alias("received_at")).select("doc.*", BATCH, "received_at")
    return run_batches(spark, docs, warehouse_root, stage_root, mixed=True)


def load_order_files(
    spark: SparkSession, path: str, batch_id: int, warehouse_root: str, stage_root: str, layout: str = "array"
) -> list[TableRun]:
    """Take the order files under ``path`` through to all warehouse tables, as one batch.

    ``layout`` is that of ``read_documents``. Nothing is loaded if any document
    breaks the schema; the error names the first one.
    """
    docs, rejected = read_documents(spark, path, layout)
    if first := rejected.select("file_name", "position", "violations").first():
        raise ValueError(f"document {first.position} of {first.file_name}: {first.violations}")
    landed = docs.drop("file_name").withColumns({BATCH: F.lit(batch_id).cast("bigint"), "received_at": F.current_timestamp()})
    return run_batches(spark, landed, warehouse_root, stage_root)


def run_report(spark: SparkSession, runs: Sequence[TableRun]) -> DataFrame:
    """One row per (batch_id, table_name): rows staged, rows after, 'loaded' or 'skipped'."""
    parts = []
    for run in runs:
        if run.report is None:
            continue
        parts.append(
            run.report.select(
                BATCH,
                F.lit(run.spec.name).alias("table_name"),
                "rows_staged",
                "rows_after",
                F.when(F.col("rows_staged") > 0, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "batch_id bigint, table_name string, rows_staged bigint, rows_after bigint, status string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Runnable jobs over a tables directory.


def _roots(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = tables.work_dir(spark, purpose)
    return f"{base}/warehouse", f"{base}/stage"


def run_batch_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job over every landed batch and report each table's outcome per batch."""
    warehouse_root, stage_root = _roots(spark, "batch-etl")
    runs = run_batches(spark, tables.order_docs(spark, tables_dir), warehouse_root, stage_root)
    return run_report(spark, runs)


def load_table_job(spark: SparkSession, tables_dir: str, spec: TableSpec, compat: bool = False) -> DataFrame:
    """Apply every landed batch to one table and return its published state."""
    warehouse_root, stage_root = _roots(spark, "load")
    run_batches(spark, tables.order_docs(spark, tables_dir), warehouse_root, stage_root, specs=[spec], compat=compat)
    return TableStore(spark, warehouse_root).read(spec.name, schemas.ddl(spec.columns))


def load_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, CUSTOMERS)


def load_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, PRODUCT)


def load_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, ORDERS)


def load_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, ADDRESSES)


def load_addresses_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, ADDRESSES_COMPAT)


def load_shipments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, SHIPMENTS)


def load_package_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, PACKAGE_HISTORY)


def load_fact_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, FACT_ORDER_LINES)


def load_fact_order_lines_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, FACT_ORDER_LINES_COMPAT)


def resume_batch_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job in two sittings, the second resuming from each table's record.

    The first run stops after the median batch; the restart applies exactly
    the remaining batches per table. Reports each table's recorded last batch
    and row count.
    """
    warehouse_root, stage_root = _roots(spark, "resume")
    docs = tables.order_docs(spark, tables_dir)
    median = docs.select(F.percentile_approx(BATCH, 0.5).alias("m")).first()["m"]
    run_batches(spark, docs, warehouse_root, stage_root, through_batch=median)
    run_batches(spark, docs, warehouse_root, stage_root)
    return table_records(spark, TableStore(spark, warehouse_root))


def table_records(spark: SparkSession, store: TableStore, specs: Sequence[TableSpec] = tuple(WAREHOUSE_TABLES)) -> DataFrame:
    """(table_name, last_batch_id, rows) from each table's current manifest."""
    rows = []
    for spec in specs:
        m = store.manifest(spec.name)
        rows.append((spec.name, m.last_batch_id if m else None, m.rows if m else 0))
    return spark.createDataFrame(rows, "table_name string, last_batch_id bigint, rows bigint")


def publish_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the state after the last batch on top of the state of the earlier batches.

    Every table is tried on its own, and the job fails if any failed; else
    reports each table's status and row count.
    """
    warehouse_root, stage_root = _roots(spark, "publish")
    docs = tables.order_docs(spark, tables_dir)
    last = docs.agg(F.max(BATCH)).first()[0]
    run_batches(spark, docs, warehouse_root, stage_root, through_batch=last - 1 if last is not None else None)
    runs = run_batches(spark, docs, warehouse_root, stage_root)
    store = TableStore(spark, warehouse_root)
    rows = []
    for run in runs:
        if run.outcome is None:
            m = store.manifest(run.spec.name)
            rows.append((run.spec.name, "published", m.rows if m else 0))
        else:
            rows.append((run.spec.name, run.outcome.status, run.outcome.rows))
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")
