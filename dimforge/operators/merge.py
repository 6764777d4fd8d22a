"""Load strategies that compute the next state of a warehouse table.

Parquet tables have no row-level DML, so every load is a join plan that yields
the table's next state, which the caller publishes as a new version.

Two forms are offered:

* single-batch operators (``full_refresh``, ``update_matched``, ``insert_new``,
  ``upsert``, ``delete_matched``, ``replace_by_key``) with SQL semantics: a
  null key never matches, duplicate source keys are all inserted, and a matched
  row is updated from one chosen source row;
* multi-batch forms (``*_versions``) that apply any number of landed batches, in
  ascending ``batch_id``, in one pass. They give every row with the batches
  between which it stood, so the result holds exactly the states that applying
  the batches one by one would give, without one job per batch. A table's
  existing state acts as the earliest batch, and only its rows whose key is in
  some new batch are shuffled with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH = "batch_id"
# Batch number given to rows of an existing target state: before every batch.
TARGET_BATCH = -(2**63)
# A row version stands from one batch until, but not including, another (null: still).
FROM_BATCH = "_from_batch"
UNTIL_BATCH = "_until_batch"


def _key_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _update_order(cols: Sequence[str], order_by: Sequence[Column]) -> list[Column]:
    """The choice among source rows of one key: ``order_by``, then the updated columns descending, nulls last."""
    return [*order_by, *[F.col(c).desc_nulls_last() for c in cols]]


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns`` in that order (joins move keys to the front)."""
    return df.select(*[F.col(c) for c in columns])


# ---------------------------------------------------------------------------
# Single-batch operators.


def full_refresh(target: DataFrame, source: DataFrame) -> DataFrame:
    """Truncate and insert: the target's schema stays, its rows do not."""
    return source.to(target.schema)


def choose_one_per_key(
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """One source row per non-null key: the first by ``order_by``, then ``cols`` descending, nulls last."""
    w = Window.partitionBy(*keys).orderBy(*_update_order(cols, order_by))
    return (
        source.where(_key_not_null(keys))
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key is in the source; nulls overwrite too.

    The row count never changes: duplicate source keys are reduced to one chosen row.
    """
    chosen = choose_one_per_key(source, keys, cols, order_by).select(
        *keys, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in cols]
    )
    joined = target.join(chosen, list(keys), "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in cols
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append every source row whose key is absent from the target, duplicates included."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(conform(new_rows, target.columns))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Update matched rows, then insert the new ones (both against the old target)."""
    updated = update_matched(target, source, keys, cols, order_by)
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return updated.unionByName(conform(new_rows, target.columns))


def touched_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key occurs in the source (the rows a delete-by-key would remove)."""
    return target.join(source.select(*keys), list(keys), "left_semi")


def delete_matched(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every target row whose key occurs in the source."""
    return target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)


def replace_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Swap each source key's whole group of target rows for the source rows."""
    return delete_matched(target, source, keys).unionByName(conform(source, target.columns))


# ---------------------------------------------------------------------------
# Multi-batch forms.


# The batch from which a row of the existing state already stood.
_STOOD_FROM = "_stood_from"


def _from_target(target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of the existing state as those of the earliest batch, with the batch they stand from if the state tells it."""
    stood = F.col(FROM_BATCH) if FROM_BATCH in target.columns else F.lit(None).cast("bigint")
    return target.select(*columns, F.lit(TARGET_BATCH).cast("bigint").alias(BATCH), stood.alias(_STOOD_FROM))


def _new(staged: DataFrame) -> DataFrame:
    return staged.withColumn(_STOOD_FROM, F.lit(None).cast("bigint"))


def _began(batch: str) -> Column:
    """The batch from which a version stands; rows of the existing state keep theirs."""
    return F.when(F.col(batch) == TARGET_BATCH, F.coalesce(_STOOD_FROM, batch)).otherwise(F.col(batch)).alias(FROM_BATCH)


def _lasting(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Versions that stand from their batch on."""
    return rows.select(*columns, _began(BATCH), F.lit(None).cast("bigint").alias(UNTIL_BATCH))


def _next_batch_of(keys: Sequence[str]) -> Column:
    """The next later batch that has rows of the same key."""
    # from the last batch back, so that the minimum runs along instead of starting anew at every row
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH)).rangeBetween(Window.unboundedPreceding, -1)
    return F.min(BATCH).over(w)


def refresh_versions(target: DataFrame | None, staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``full_refresh`` by every batch of ``staged``: rows stand until the next batch that staged any."""
    rows = _new(staged.select(*columns, BATCH))
    if target is not None:
        rows = _from_target(target, columns).unionByName(rows)
    # one row per batch
    steps = rows.select(BATCH).distinct().withColumn(UNTIL_BATCH, F.lead(BATCH).over(Window.orderBy(BATCH)))
    return rows.join(steps, BATCH).select(*columns, _began(BATCH), UNTIL_BATCH)


def upsert_versions(
    target: DataFrame | None,
    staged: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``upsert`` by every batch of ``staged``.

    A key's rows are those of its first batch (the target, if it has the key);
    each later batch with the key gives them new versions with ``cols`` from
    its chosen row. Rows with a null key all stay and are never updated.
    """
    columns = list(columns or [c for c in staged.columns if c != BATCH])
    staged = _new(staged)
    rows = staged
    if target is not None:
        rows = staged.unionByName(_from_target(touched_rows(target, staged, keys), columns), allowMissingColumns=True)
    # Both windows take the order of one sort, and each key's steps come to its rows without a join.
    in_batch = Window.partitionBy(*keys, BATCH).orderBy(*_update_order(cols, order_by))
    of_key = Window.partitionBy(*keys)
    step = F.struct(F.col(BATCH).alias("at"), *[F.col(c).alias(f"new_{c}") for c in cols])
    keyed = rows.where(_key_not_null(keys)).withColumn("_pick", F.row_number().over(in_batch))
    keyed = keyed.withColumns({"_first": F.min(BATCH).over(of_key), "_steps": F.collect_list(F.when(F.col("_pick") == 1, step)).over(of_key)})
    inserted = keyed.where(F.col(BATCH) == F.col("_first")).withColumn("_steps", F.sort_array("_steps"))
    stepped = inserted.select(*columns, "_first", _STOOD_FROM, "_steps", F.posexplode("_steps").alias("_n", "_step"))
    updated = F.col("_step.at") > F.col("_first")
    versions = stepped.withColumn("_at", F.col("_step.at")).select(
        *[F.when(updated, F.col(f"_step.new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in columns],
        _began("_at"),
        F.get("_steps", F.col("_n") + 1)["at"].alias(UNTIL_BATCH),
    )
    versions = versions.unionByName(_lasting(staged.where(~_key_not_null(keys)), columns))
    if target is None:
        return versions
    return versions.unionByName(_lasting(_from_target(delete_matched(target, staged, keys), columns), columns))


def replace_versions(
    target: DataFrame | None, staged: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """``replace_by_key`` by every batch of ``staged``: a key's rows stand until the next batch that has the key.

    Rows with a null key all stay.
    """
    columns = list(columns or [c for c in staged.columns if c != BATCH])
    staged = _new(staged)
    rows = staged.select(*columns, BATCH, _STOOD_FROM)
    if target is not None:
        rows = rows.unionByName(_from_target(touched_rows(target, staged, keys), columns))
    keyed = rows.where(_key_not_null(keys)).withColumn(UNTIL_BATCH, _next_batch_of(keys))
    versions = keyed.select(*columns, _began(BATCH), UNTIL_BATCH)
    versions = versions.unionByName(_lasting(staged.where(~_key_not_null(keys)), columns))
    if target is None:
        return versions
    return versions.unionByName(_lasting(_from_target(delete_matched(target, staged, keys), columns), columns))


# ---------------------------------------------------------------------------
# Reading versions.


def state_before(versions: DataFrame, batch: int) -> DataFrame:
    """The versions as they were before ``batch``, when nothing it or later batches began or ended had happened."""
    until = F.when(F.col(UNTIL_BATCH) < batch, F.col(UNTIL_BATCH))
    return versions.where(F.col(FROM_BATCH) < batch).withColumn(UNTIL_BATCH, until)


def state_after(versions: DataFrame, batch: int | None = None) -> DataFrame:
    """The rows that stood after ``batch``, by default after the last."""
    until = F.col(UNTIL_BATCH)
    stands = until.isNull() if batch is None else (F.col(FROM_BATCH) <= batch) & (until.isNull() | (until > batch))
    return versions.where(stands).drop(FROM_BATCH, UNTIL_BATCH)


def rows_after_each(versions: DataFrame, batches: DataFrame, rows: int | None = None) -> DataFrame:
    """(batch_id, rows_after) for every batch of ``batches``, from how many rows each batch began and ended.

    With ``rows``, the count after the last batch, ``versions`` need only hold
    what the given and later batches began or ended.
    """
    began = versions.groupBy(F.col(FROM_BATCH).alias(BATCH)).agg(F.count(F.lit(1)).alias("_change"))
    ended = versions.where(F.col(UNTIL_BATCH).isNotNull()).groupBy(F.col(UNTIL_BATCH).alias(BATCH))
    none = batches.select(BATCH, F.lit(0).cast("bigint").alias("_change"))
    changes = began.unionByName(ended.agg((-F.count(F.lit(1))).alias("_change"))).unionByName(none)
    running = F.sum("_change").over(Window.orderBy(BATCH))  # one row per batch
    if rows is not None:
        later = Window.orderBy(BATCH).rowsBetween(1, Window.unboundedFollowing)
        running = F.lit(rows).cast("bigint") - F.coalesce(F.sum("_change").over(later), F.lit(0))
    totals = changes.groupBy(BATCH).agg(F.sum("_change").alias("_change")).select(BATCH, running.alias("rows_after"))
    return totals.join(batches, BATCH, "left_semi")


def changes(versions: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """What each batch changed in an upserted table: rows appended ('insert') or altered in ``cols`` ('update').

    Rows carry their values after the batch. A matched row that keeps all its values gives nothing.
    """
    columns = [c for c in versions.columns if c not in (FROM_BATCH, UNTIL_BATCH)]
    ended = versions.where(F.col(UNTIL_BATCH).isNotNull()).withColumnRenamed(UNTIL_BATCH, BATCH).drop(FROM_BATCH)
    began = versions.where(F.col(FROM_BATCH) != TARGET_BATCH).withColumnRenamed(FROM_BATCH, BATCH).drop(UNTIL_BATCH)
    at = [*keys, BATCH]
    inserts = began.join(ended.select(*at), at, "left_anti")
    # all rows of a key take the same values from a later batch
    new = began.select(*at, *[F.col(c).alias(f"_new_{c}") for c in cols]).distinct()
    kept = F.lit(True)
    for c in cols:
        kept = kept & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    updates = ended.join(new, at).where(~kept).select(BATCH, *[F.col(f"_new_{c}").alias(c) if c in cols else F.col(c) for c in columns])
    return (
        inserts.select(BATCH, F.lit("insert").alias("change"), *columns)
        .unionByName(updates.select(BATCH, F.lit("update").alias("change"), *columns))
    )
