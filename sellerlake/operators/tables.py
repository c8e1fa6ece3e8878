"""Warehouse tables on plain Parquet: schema conformance, upserts and publishing.

Two layouts cover every table:

* :class:`PartitionedTable` - plain Parquet partitioned by a date-like column.  A load stages the
  merged rows of the partitions it touches, and Spark's partitioned writer then replaces exactly
  those.  The next load finishes one that was stopped while replacing.
* :class:`SnapshotTable` - small or wholly rebuilt tables (tariffs, campaign
  registry, published reports, derived summaries).  Each write is a new
  numbered version; readers take the newest committed one, so the previous
  version stays readable while the next is written.

Keys are matched null-safely, so reruns are idempotent even for NULL keys.
Folders starting with ``_`` are invisible to Spark's readers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """A batch holds one key twice; nothing was written."""


class SchemaError(ValueError):
    """A frame cannot be conformed to a table's declared schema."""


# ---------------------------------------------------------------------------
# Hadoop file system access (works for HDFS, object stores and local paths)


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(root).getFileSystem(conf)

    def p(self, path: str):
        return self._Path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def create_empty(self, path: str) -> None:
        self.fs.create(self.p(path), False).close()

    def delete(self, path: str) -> None:
        self.fs.delete(self.p(path), True)

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.p(path)) if s.isDirectory())


def check_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (one aggregation, map-side combined)."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {dict(dup[0].asDict())}")


# ---------------------------------------------------------------------------
# Schema conformance


_SUPPORTED = (T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.StringType,
              T.BooleanType, T.DateType, T.TimestampNTZType, T.TimestampType)


def conform_schema(df: DataFrame, schema: T.StructType,
                   max_text: dict[str, int] | None = None) -> DataFrame:
    """Shape a frame to a declared table schema in one ``select``.

    Missing columns are added as NULL, extra ones dropped with a warning, the
    rest cast in declared order (decimals round half away from zero).  Text
    longer than ``max_text[name]`` characters fails the job.
    """
    for f in schema.fields:
        if not isinstance(f.dataType, _SUPPORTED):
            raise SchemaError(f"unsupported type {f.dataType} for column {f.name}")
    present = set(df.columns)
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    if extra:
        log.warning("dropping columns not in the table schema: %s", extra)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        limit = (max_text or {}).get(f.name)
        if limit is not None:
            c = F.when(F.char_length(c) > limit,
                       F.raise_error(F.lit(f"text longer than {limit} in {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


# ---------------------------------------------------------------------------
# Partitioned tables

#: How Spark names the partition of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table partitioned by one column, with a declared schema and key.

    One load at a time may write a table.  Where the partition column is not part of the key, a row that comes again may
    belong to another partition.  Its old row then stays behind, marked ``moved``, because Spark's writer replaces
    partitions but never empties them; :meth:`read` leaves marked rows out.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], partition_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = partition_by
        self._rows_move = partition_by not in self.keys
        self._stored_schema = T.StructType(schema.fields + [T.StructField("moved", T.BooleanType())] * self._rows_move)
        self._partition = F.coalesce(F.col(partition_by).cast("string"), F.lit(NO_VALUE))
        self._fs = _FS(spark, self.path)

    def exists(self) -> bool:
        return any(folder.startswith(self.partition_by + "=") for folder in self._fs.list_dirs(self.path))

    def read(self) -> DataFrame:
        """The table in declared column order (empty when nothing was written yet)."""
        rows = self._stored()
        return (rows.where("moved is null") if self._rows_move else rows).select(self.schema.fieldNames())

    def _stored(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(self.path)

    def _stage(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write rows partitioned like the table, and return them from there.

        With the ``rebalance`` hint, adaptive execution splits a heavy day over as many files as its size needs and
        puts light days together."""
        rows.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by).parquet(folder)
        return self.spark.read.schema(self._stored_schema).parquet(folder)

    def _matches(self, rows: DataFrame, keys: DataFrame):
        return reduce(lambda a, b: a & b, [rows[k].eqNullSafe(keys[f"_k_{k}"]) for k in self.keys])

    def _partitions(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self._partition).distinct().collect()}

    def _merge(self, rows: DataFrame) -> DataFrame:
        """``rows`` and whatever else the partitions that they change hold."""
        keys = rows.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys], self._partition.alias("_to"))
        stored, touched = self._stored(), self._partitions(rows)
        if self._rows_move:
            live = stored.where("moved is null")
            touched |= self._partitions(live.join(keys, self._matches(live, keys), "left_semi"))
        old = stored.where(self._partition.isin(sorted(touched)))
        if not self._rows_move:
            return old.join(keys, self._matches(old, keys), "left_anti").unionByName(rows)
        kept = old.join(keys, self._matches(old, keys), "left").where(F.col("_to").isNull() | (F.col("_to") != self._partition))
        return kept.withColumn("moved", F.when(F.col("_to").isNotNull(), True).otherwise(F.col("moved"))).select(rows.columns).unionByName(rows)

    def _replace(self, staged: str) -> None:
        """Replace the partitions that the staged rows hold."""
        (self.spark.read.schema(self._stored_schema).parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition_by).parquet(self.path))

    def _finish_stopped_load(self) -> None:
        """A load that was stopped while replacing partitions may have left some out: replace them all again."""
        for load in self._fs.list_dirs(f"{self.path}/_loads"):
            folder = f"{self.path}/_loads/{load}"
            if self._fs.exists(f"{folder}/merged/_SUCCESS") and not self._fs.exists(f"{folder}/_finished"):
                self._replace(f"{folder}/merged")
                self._fs.create_empty(f"{folder}/_finished")

    def _load(self, batch: DataFrame, merge: bool, check_keys: bool) -> list[str]:
        self._finish_stopped_load()
        folder = f"{self.path}/_loads/{uuid.uuid4().hex}"
        if self._rows_move:
            batch = batch.withColumn("moved", F.lit(None).cast("boolean"))
        merge = merge and self.exists()
        rows = self._stage(batch.select(self._stored_schema.fieldNames()), f"{folder}/{'batch' if merge or check_keys else 'merged'}")
        try:
            if check_keys:
                check_unique_keys(rows, self.keys)
        except DuplicateKeyError:
            self._fs.delete(folder)
            raise
        if merge or check_keys:
            self._stage(self._merge(rows) if merge else rows, f"{folder}/merged")
        written = [part for part in self._fs.list_dirs(f"{folder}/merged") if part.startswith(self.partition_by + "=")]
        if written:
            self._replace(f"{folder}/merged")
        self._fs.delete(f"{folder}/merged/_SUCCESS")  # first, so that a half-deleted load is never taken up again
        self._fs.delete(folder)
        return written

    def upsert(self, batch: DataFrame, check_keys: bool = True) -> list[str]:
        """Insert new keys and replace every non-key column of existing keys, even with NULL.

        The batch is computed once.  A batch that repeats a key is rejected before the table changes.
        Returns the partitions written.
        """
        return self._load(batch, merge=True, check_keys=check_keys)

    def replace_partitions(self, rows: DataFrame) -> list[str]:
        """Rewrite whole partitions with ``rows`` (keys outside ``rows`` in those partitions vanish)."""
        return self._load(rows, merge=False, check_keys=False)


# ---------------------------------------------------------------------------
# Snapshot tables


class SnapshotTable:
    """A table rewritten whole as numbered versions; the newest committed version is current."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 keys: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._fs = _FS(spark, self.path)

    def _versions(self) -> list[str]:
        return [v for v in self._fs.list_dirs(self.path)
                if v.startswith("v") and self._fs.exists(f"{self.path}/{v}/_SUCCESS")]

    def current_version(self) -> str | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(f"{self.path}/{version}")
        return df.select(self.schema.fieldNames()) if self.schema is not None else df

    def replace(self, df: DataFrame) -> str:
        """Publish ``df`` as the new current version; the old one stays readable until then."""
        if self.schema is not None:
            df = df.select(self.schema.fieldNames())
        existing = [v for v in self._fs.list_dirs(self.path) if v.startswith("v")]
        nxt = max([int(v[1:]) for v in existing if v[1:].isdigit()] + [0]) + 1
        version = f"v{nxt:08d}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{version}")
        return version

    def upsert(self, batch: DataFrame) -> str:
        """New version = current rows whose key is not in the batch, plus the batch."""
        check_unique_keys(batch, self.keys)
        current = self.read()
        if not self.exists():
            return self.replace(batch)
        batch_keys = batch.select([F.col(k).alias(f"_k_{k}") for k in self.keys])
        on = reduce(lambda a, b: a & b,
                    [current[k].eqNullSafe(batch_keys[f"_k_{k}"]) for k in self.keys])
        return self.replace(current.join(batch_keys, on, "left_anti").unionByName(batch.select(current.columns)))

    def insert_new(self, batch: DataFrame) -> str:
        """New version = current rows plus batch rows whose key is new; existing rows win."""
        current = self.read()
        if not self.exists():
            return self.replace(batch)
        cur_keys = current.select([F.col(k).alias(f"_k_{k}") for k in self.keys])
        on = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(cur_keys[f"_k_{k}"]) for k in self.keys])
        new_rows = batch.join(cur_keys, on, "left_anti").select(current.columns)
        return self.replace(current.unionByName(new_rows))


def publish_replace(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Replace a published report as a whole and return the published rows."""
    table = SnapshotTable(spark, path)
    table.replace(df)
    return table.read()


def publish_append(df: DataFrame, path: str) -> None:
    """Append rows to a history report without deduplication."""
    df.write.mode("append").parquet(path)


def update_columns(target: DataFrame, values: DataFrame, columns: Sequence[str],
                   row_key: str = "row_no") -> DataFrame:
    """Overwrite named columns of ``target`` by ``row_key``; other cells and rows stay.

    A column not in the target is an error.  Rows absent from ``values`` get NULL
    in the named columns.
    """
    missing = [c for c in columns if c not in target.columns]
    if missing:
        raise SchemaError(f"unknown columns {missing}")
    vals = values.select(F.col(row_key).alias("_rk"), *[F.col(c).alias(f"_v_{c}") for c in columns])
    joined = target.join(vals, target[row_key] == vals["_rk"], "left")
    return joined.select([
        F.col(f"_v_{c}").cast(target.schema[c].dataType).alias(c) if c in columns else target[c]
        for c in target.columns
    ])


def upsert_last_wins(table: "PartitionedTable", batch: DataFrame, arrival: Sequence[str]) -> list[str]:
    """Upsert where a batch may repeat a key: the last arrival per key (by ``arrival``) wins."""
    from sellerlake.operators.dedup import latest_per_key
    return table.upsert(latest_per_key(batch, table.keys, arrival), check_keys=False)


def append_rows(df: DataFrame, path: str) -> None:
    """Plain insert of rows into a keyless table."""
    df.write.mode("append").parquet(path)


def refresh_derived(spark: SparkSession, path: str, build) -> DataFrame:
    """Rebuild a derived table from ``build()`` as a new version; the previous version stays
    readable until the new one is complete."""
    table = SnapshotTable(spark, path)
    table.replace(build())
    return table.read()
