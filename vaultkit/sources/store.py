"""Insert-only Parquet storage for vault tables.

Plain Parquet has no UPDATE, MERGE or key constraints, so the store only ever
appends.  Satellites are kept insert-only and their end dates are derived on
read (``vaultkit.operators.history``); snapshots with materialised end dates
are written to fresh locations and found through an append-only pointer
table.  Three small bookkeeping tables live beside the data:

* ``_catalog``  declared schema of each table (JSON, with column limits in
  field metadata), newest entry wins, so a declared limit can change without
  rewriting rows;
* ``_ledger``   which batches each job has completed, so a retried job can
  tell what is already stored;
* ``_pointers`` current location of each snapshot.

The store root is a folder on shared storage; ``work_root`` derives one from
the session's ``spark.checkpoint.dir`` so every executor can read and write it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG = "_catalog"
LEDGER = "_ledger"
POINTERS = "_pointers"
# Codec of all data files: hash keys are random hex digits, which it halves and the default one leaves as they are.
CODEC = "zstd"

_CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])
_LEDGER_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])
_POINTER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; only a local-mode session without one gets
    a fresh temporary folder, since a cluster must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="vaultkit-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_store(spark: SparkSession, label: str) -> "VaultStore":
    """A store in a new folder under the shared checkpoint root."""
    return VaultStore(spark, work_root(spark, label), fresh=True)


def work_root(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "vaultkit", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once to a fresh folder on shared storage and read it back.

    What follows starts from files that outlive any executor, and each reader
    scans only the columns it uses.
    """
    path = work_root(frame.sparkSession, label)
    frame.write.parquet(path, compression=CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


class VaultStore:
    """A namespace of append-only Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh=True`` promises that ``root`` was just made for this store and holds nothing yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._fresh = fresh
        # Schemas this instance declared or read, so repeated reads skip the catalog scan.
        self._declared: dict[str, T.StructType] = {}
        # Tables this instance has written to, so reads skip the existence probe.
        self._written: set[str] = set()

    # -- paths and existence ------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        if name in self._written:
            return True
        if self._fresh:
            return False
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    # -- declared schemas ---------------------------------------------------
    def declare(self, name: str, schema: T.StructType) -> None:
        """Record the declared schema of a table (a newer entry supersedes older ones)."""
        self.declare_many({name: schema})

    def declare_many(self, schemas: dict[str, T.StructType]) -> None:
        """Record several declared schemas in one catalog write."""
        if schemas:
            self.append(CATALOG, self.catalog_rows(schemas))

    def catalog_rows(self, schemas: dict[str, T.StructType]) -> DataFrame:
        """Catalog entries for ``schemas``, to append to ``_catalog``; known to this store at once."""
        self._declared.update(schemas)
        rows = [(name, schema.json(), _now()) for name, schema in schemas.items()]
        return self.spark.createDataFrame(rows, _CATALOG_SCHEMA)

    def new_tables(self, schemas: dict[str, T.StructType]) -> dict[str, T.StructType]:
        """The tables of ``schemas`` that the store has not declared yet."""
        return {n: s for n, s in schemas.items() if self.declared_schema(n) is None and not self.exists(n)}

    def declared_schema(self, name: str, refresh: bool = False) -> T.StructType | None:
        if name in self._declared and not refresh:
            return self._declared[name]
        if not self.exists(CATALOG):
            return None
        rows = (self.spark.read.schema(_CATALOG_SCHEMA).parquet(self.path(CATALOG))
                .where(F.col("table_name") == name).orderBy(F.col("written_at").desc()).limit(1).collect())
        if not rows:
            return None
        schema = T.StructType.fromJson(json.loads(rows[0]["schema_json"]))
        self._declared[name] = schema
        return schema

    def create(self, name: str, schema: T.StructType) -> bool:
        """Declare a table when absent; True if it was new."""
        return bool(self.create_many({name: schema}))

    def create_many(self, schemas: dict[str, T.StructType]) -> list[str]:
        """Declare every table of ``schemas`` that the store lacks, in one catalog write."""
        new = self.new_tables(schemas)
        self.declare_many(new)
        return list(new)

    # -- data ---------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """A table with its declared schema; a declared table with no rows yet reads empty."""
        schema = self.declared_schema(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        nullable = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
        if name not in self._written and not self.exists(name):
            return self.spark.createDataFrame([], nullable)
        return self.spark.read.schema(nullable).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name), compression=CODEC)
        self._written.add(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Write rows replacing only the partitions they fall in (a retried batch overwrites itself)."""
        self.create_many({name: df.schema})
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name), compression=CODEC))
        self._written.add(name)

    def append_all(self, frames: dict[str, DataFrame]) -> None:
        """Append several tables as concurrent Spark jobs (for tables that do not read each other)."""
        if len(frames) <= 1:
            for name, df in frames.items():
                self.append(name, df)
            return
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            for future in [pool.submit(self.append, name, df) for name, df in frames.items()]:
                future.result()

    def counts(self, names: list[str], load_date: str | None = None) -> DataFrame:
        """``table_name, rows`` for the named tables, counted in one job.

        With ``load_date``, only rows stamped with that load time are counted:
        what one batch added, since new keys and new versions carry their
        batch's load time.
        """
        frames = [self.read(n) for n in names]
        if load_date is not None:
            at = F.lit(load_date).cast("timestamp_ntz")
            frames = [f.where(F.col("load_date") == at) for f in frames]
        parts = [f.select(F.lit(n).alias("table_name")) for n, f in zip(names, frames)]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
        order = self.spark.createDataFrame([(n,) for n in names], "table_name string")
        return order.join(counted, "table_name", "left").select(
            "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    def write_new(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a snapshot to a fresh location and point ``name`` at it."""
        location = f"{self.root}/_snapshots/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location, compression=CODEC)
        row = [(name, location, _now())]
        self.spark.createDataFrame(row, _POINTER_SCHEMA).write.mode("append").parquet(self.path(POINTERS))
        return location

    def snapshot_location(self, name: str) -> str | None:
        if not self.exists(POINTERS):
            return None
        rows = (self.spark.read.schema(_POINTER_SCHEMA).parquet(self.path(POINTERS))
                .where(F.col("table_name") == name).orderBy(F.col("written_at").desc()).limit(1).collect())
        return rows[0]["location"] if rows else None

    # -- ledger -------------------------------------------------------------
    def record(self, job: str, batch: str, step: str) -> None:
        row = [(job, batch, step, _now())]
        self.append(LEDGER, self.spark.createDataFrame(row, _LEDGER_SCHEMA))

    def record_batches(self, job: str, batches: DataFrame, step: str) -> None:
        """Record many batches at once; ``batches`` has one column ``batch``."""
        rows = batches.select(F.lit(job).alias("job"), F.col("batch").cast("string").alias("batch"),
                              F.lit(step).alias("step"), F.localtimestamp().alias("written_at"))
        self.append(LEDGER, rows)

    def ledger(self, job: str) -> DataFrame:
        if not self.exists(LEDGER):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path(LEDGER)).where(F.col("job") == job)
