"""Atomic per-table publishing of warehouse states, part by part.

A table is split into parts: order days, or buckets of a key. A publish writes
only the parts it changes, to a fresh version folder, and then creates a manifest
that names for every part the version that holds it. So parts that a load doesn't
touch are carried over by name, and their files stay as they are.

A manifest is filled under a temporary name and then renamed, never over an
existing one, so publishing is a single atomic rename and readers never see a
partly written state. A failed write leaves the previous manifest current. This
assumes a single writer per table.

A state can carry row versions (``operators.merge``). Rows that a batch ended lie
in a folder of their own, which reads of the current state skip. They are written
once, and can be read until ``compact`` forgets the states that held them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.operators.merge import FROM_BATCH, UNTIL_BATCH, state_after

# Folder levels of a table: the version that wrote a row, 1 for rows that a later batch ended, and the row's part.
VERSION, ENDED, PART = "_version", "_ended", "_part"
WHOLE = "all"

# Version folders and manifests written by this process; nothing else is ever removed.
_written_here: set[str] = set()


@dataclass(frozen=True)
class Manifest:
    table: str
    seq: int
    rows: int
    last_batch_id: int | None
    schema: str
    # The first batch after which this state, or its row versions, can be read.
    since: int | None = None
    # Into how many buckets keys are split.
    buckets: int | None = None
    # For each part the version that holds its current rows, and how many parts each version wrote.
    parts: dict[str, str] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    # Versions with ended rows; of each, those count that ended before the given batch (null: all).
    ended: dict[str, int | None] = field(default_factory=dict)

    @property
    def has_versions(self) -> bool:
        return UNTIL_BATCH in StructType.fromJson(json.loads(self.schema)).names


@dataclass(frozen=True)
class PublishOutcome:
    table: str
    status: str  # 'published' or 'failed'
    rows: int
    last_batch_id: int | None
    error: str | None = None


class TableStore:
    """Versioned tables with atomic publish, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    # -- reading -----------------------------------------------------------
    def _manifest_dir(self, table: str) -> str:
        return f"{self.root}/{table}/_manifests"

    def _manifest_files(self, table: str) -> list[JavaObject]:
        """The files of all whole manifests, oldest first."""
        folder = self._Path(self._manifest_dir(table))
        found = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        whole = ((s.getPath().getName(), s) for s in found if s.getLen())
        return [s for name, s in sorted(((n, s) for n, s in whole if n.endswith(".json") and not n.startswith(".")), key=lambda x: x[0])]

    def _load(self, table: str, name: str) -> Manifest:
        java = self.spark.sparkContext._jvm.java.io
        stream = self._fs.open(self._Path(f"{self._manifest_dir(table)}/{name}"))
        try:
            data = json.loads(java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine())
        finally:
            stream.close()
        return Manifest(table=table, **data)

    def manifests(self, table: str) -> list[Manifest]:
        """Every committed manifest of a table, oldest first."""
        return [self._load(table, s.getPath().getName()) for s in self._manifest_files(table)]

    def manifest(self, table: str) -> Manifest | None:
        """The current manifest of a table, or None when nothing was published."""
        files = self._manifest_files(table)
        return self._load(table, files[-1].getPath().getName()) if files else None

    def _folder(self, table: str, version: str, ended: int) -> str:
        return f"{self.root}/{table}/{VERSION}={version}/{ENDED}={ended}"

    def _read_folders(self, m: Manifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(m.schema))
        if not folders:
            return self.spark.createDataFrame([], schema)
        placed = StructType([*schema.fields, *StructType.fromDDL(f"{VERSION} string, {ENDED} int, {PART} string").fields])
        return self.spark.read.schema(placed).option("basePath", f"{self.root}/{m.table}").parquet(*folders).drop(VERSION, ENDED, PART)

    def current_rows(self, m: Manifest, parts: Collection[str] | None = None) -> DataFrame:
        """Current rows of a manifest's state, or of some of its parts, with the batches they stand from."""
        wanted: dict[str, list[str]] = {}
        for name, version in m.parts.items():
            if parts is None or name in parts:
                wanted.setdefault(version, []).append(name)
        folders = []
        for version, names in wanted.items():
            folder = self._folder(m.table, version, 0)
            # a version whose parts are all wanted is read as one folder
            folders += [folder] if len(names) == m.written[version] else [f"{folder}/{PART}={name}" for name in names]
        return self._read_folders(m, folders)

    def ended_rows(self, m: Manifest) -> DataFrame:
        """Row versions that a batch ended."""
        found = self._read_folders(m, [self._folder(m.table, v, 1) for v, before in m.ended.items() if before is None])
        for version, before in m.ended.items():
            if before is not None:
                found = found.unionByName(self._read_folders(m, [self._folder(m.table, version, 1)]).where(F.col(UNTIL_BATCH) < before))
        return found

    def versions(self, m: Manifest) -> DataFrame:
        """All row versions that a manifest can tell of, ended ones included."""
        return self.current_rows(m).unionByName(self.ended_rows(m))

    def written_by_last_publish(self, m: Manifest) -> DataFrame:
        """The row versions that the publish of this manifest wrote."""
        version = [*m.written][-1]
        folders = [self._folder(m.table, version, 0)] if m.written[version] else []
        return self._read_folders(m, folders + ([self._folder(m.table, version, 1)] if version in m.ended else []))

    def read_as_of(self, table: str, batch_id: int) -> DataFrame | None:
        """The table as it stood once every batch up to ``batch_id`` was applied (None if never published).

        Of a table without row versions only the states that were published can
        be read. A state that ``compact`` has forgotten raises ValueError.
        """
        m = self.manifest(table)
        if m is None:
            return None
        if m.has_versions:
            if m.since is not None and batch_id < m.since:
                raise ValueError(f"the state of {table} after batch {batch_id} is no longer kept, only those from {m.since} on")
            return state_after(self.versions(m), batch_id)
        known = next((m for m in reversed(self.manifests(table)) if m.since is None or m.since <= batch_id), None)
        if known is None:
            raise ValueError(f"no state of {table} after batch {batch_id} is kept")
        return self.current_rows(known)

    def read(self, table: str, schema_ddl: str | None = None) -> DataFrame | None:
        """The current state of a table; None (or an empty frame of ``schema_ddl``) if unpublished."""
        m = self.manifest(table)
        if m is None:
            return None if schema_ddl is None else self.spark.createDataFrame([], schema_ddl)
        return self.current_rows(m).drop(FROM_BATCH, UNTIL_BATCH)

    # -- writing -----------------------------------------------------------
    def commit(self, m: Manifest) -> None:
        """Make ``m`` the current manifest of its table, in one atomic rename."""
        folder, name = self._manifest_dir(m.table), f"{m.seq:020d}.json"
        payload = asdict(m)
        del payload["table"]
        written = self._Path(f"{folder}/.{name}-{uuid.uuid4().hex}")
        out = self._fs.create(written, False)
        try:
            out.write(bytearray(json.dumps(payload).encode("utf-8")))
        finally:
            out.close()
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        no_options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        files = hadoop.FileContext.getFileContext(self._fs.getUri(), context._jsc.hadoopConfiguration())
        files.rename(written, self._Path(f"{folder}/{name}"), no_options)
        _written_here.add(f"{folder}/{name}")

    def _write(self, table: str, version: str, rows: DataFrame, part: Column | None) -> tuple[int, list[str], bool]:
        """Write a version: how many current rows it has, in which parts, and whether it has ended ones."""
        path = f"{self.root}/{table}/{VERSION}={version}"
        _written_here.add(path)
        ended = F.col(UNTIL_BATCH).isNotNull() if UNTIL_BATCH in rows.columns else F.lit(False)
        name = F.when(ended, F.lit(WHOLE)).otherwise(F.lit(WHOLE) if part is None else part)
        placed = rows.withColumns({ENDED: ended.cast("int"), PART: name})
        if part is not None:
            # a part's rows come together, and a large part is spread over several tasks
            placed = placed.hint("rebalance", F.col(PART))
        placed.write.partitionBy(ENDED, PART).parquet(path)
        # counted from the files' own statistics, which also proves that they can be read
        counts = dict(self.spark.read.schema(placed.schema).parquet(path).groupBy(ENDED).count().collect())
        folders = self._fs.listStatus(self._Path(f"{path}/{ENDED}=0")) if 0 in counts else []
        return counts.get(0, 0), [f.getPath().getName().partition("=")[2] for f in folders], 1 in counts

    def publish(
        self,
        table: str,
        state: DataFrame,
        last_batch_id: int | None = None,
        part: Column | None = None,
        touched: Collection[str] | None = None,
        again_from: int | None = None,
        buckets: int | None = None,
    ) -> PublishOutcome:
        """Write ``state`` as the table's new version; on failure keep the previous one.

        ``part`` names the part of each row. With ``touched``, ``state`` holds
        only those parts, and all others are carried over. Ended rows are carried
        over as well; with ``again_from``, only those that ended before that batch.
        """
        previous = self.manifest(table)
        version = uuid.uuid4().hex
        try:
            kept, ended, rows = {}, {}, 0
            if previous and touched is not None:
                kept = {name: v for name, v in previous.parts.items() if name not in touched}
                ended = {v: again_from if b is None else min(b, again_from) for v, b in previous.ended.items()} if again_from is not None else previous.ended
                rows = previous.rows - self.current_rows(previous, touched).count() if kept else 0
            written, names, any_ended = self._write(table, version, state, part)
            parts = kept | dict.fromkeys(names, version)
            counts = {v: n for v, n in (previous.written if kept else {}).items() if v in kept.values()}
            self.commit(Manifest(
                table, previous.seq + 1 if previous else 1, rows + written, last_batch_id, state.schema.json(),
                since=(previous.since if previous else None) if UNTIL_BATCH in state.columns else last_batch_id,
                buckets=buckets, parts=parts, written={**counts, version: len(names)}, ended={**ended, version: None} if any_ended else ended,
            ))
        except Exception as exc:  # the table keeps its previous state
            self._discard(f"{self.root}/{table}/{VERSION}={version}")
            return PublishOutcome(
                table,
                "failed",
                previous.rows if previous else 0,
                previous.last_batch_id if previous else None,
                error=str(exc).splitlines()[0][:500],
            )
        return PublishOutcome(table, "published", rows + written, last_batch_id)

    def advance(self, table: str, last_batch_id: int) -> PublishOutcome:
        """Record that batches up to ``last_batch_id`` were applied without changing the state."""
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"table {table} has no published state to advance")
        self.commit(replace(m, seq=m.seq + 1, last_batch_id=last_batch_id))
        return PublishOutcome(table, "published", m.rows, last_batch_id)

    def _discard(self, path: str) -> None:
        """Remove a folder or file that this process wrote."""
        if path in _written_here and self._fs.exists(self._Path(path)):
            self._fs.delete(self._Path(path), True)

    # -- upkeep ------------------------------------------------------------
    def compact(self, table: str, keep_from: int | None = None) -> None:
        """Merge what loads left in many small folders, and forget the states before ``keep_from``.

        Every load adds a folder of ended rows. They are merged into one, without
        the rows that ended by ``keep_from``. Current rows lie in one folder for
        each part, whatever the number of loads, and stay where they are. Later
        states keep exactly their rows, and a second call finds nothing to do.
        """
        m = self.manifest(table)
        if m is None or not m.has_versions:
            return
        since = max((b for b in (m.since, keep_from) if b is not None), default=None)
        if since == m.since and len(m.ended) < 2:
            return
        version, rows = uuid.uuid4().hex, self.ended_rows(m)
        _, _, any_ended = self._write(table, version, rows if since is None else rows.where(F.col(UNTIL_BATCH) > since), None)
        self.commit(replace(m, seq=m.seq + 1, since=since, ended={version: None} if any_ended else {}))

    def clean_up(self, table: str, read_for_seconds: float = 86_400) -> list[str]:
        """Remove version folders and manifests that no reader can need any more.

        A manifest counts as read for that long after the next one replaced it,
        so a query that began before still finds its files. Only what this
        process wrote is removed; the rest is returned, for whoever owns the
        storage to remove.
        """
        files = self._manifest_files(table)
        if not files:
            return []
        now = time.time() * 1000
        replaced = [later.getModificationTime() for later in files[1:]]
        old = [s.getPath().getName() for s, at in zip(files, replaced) if at <= now - read_for_seconds * 1000]
        kept = [self._load(table, s.getPath().getName()) for s in files[len(old) :]]
        needed = {v for m in kept for v in (*m.parts.values(), *m.ended)}
        versions = (s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/{table}")))
        unneeded = [f"{self._manifest_dir(table)}/{name}" for name in old]
        unneeded += [f"{self.root}/{table}/{name}" for name in versions if name.startswith(f"{VERSION}=") and name.partition("=")[2] not in needed]
        for path in unneeded:
            self._discard(path)
        return [path for path in unneeded if path not in _written_here]
