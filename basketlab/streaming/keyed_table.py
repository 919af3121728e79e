"""A table with one row per key that takes upserts batch by batch.

Rows are dealt into buckets by a hash of their key. A batch reads and rewrites
only the buckets whose rows it changes, in new folders, and then commits by one
small file that names them. Readers follow the last commit of each bucket, so
a batch that fails half-way leaves nothing visible. A batch that is replayed
finds its commit and is skipped; one that brings known rows again changes no
bucket and leaves all files as they are. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "batch long, bucket int, path string, content string"


class KeyedTable:
    """``reduce`` turns any rows into one per key; for rows it made itself it must change nothing.

    The number of buckets holds for the life of the table. About 100 MB to a
    bucket keeps both the rewriting and the number of files small.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str],
                 reduce: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.reduce, self.buckets = key, reduce, buckets

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMITS)

    def current(self) -> dict[int, tuple[str, str]]:
        """Folder and content sum of every bucket that has rows."""
        last = (self._commits().where("bucket is not null").groupBy("bucket")
                .agg(F.max_by(F.struct("path", "content"), "batch").alias("last")).select("bucket", "last.*"))
        return {r["bucket"]: (r["path"], r["content"]) for r in last.collect()}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows, one per key."""
        return self._read([path for path, _ in self.current().values()])

    def upsert(self, batch_id: int, rows: DataFrame) -> list[int]:
        """Merge a batch; returns the buckets it rewrote, none if it was merged before."""
        if not self._commits().where(F.col("batch") == batch_id).isEmpty():
            return []
        bucket = F.pmod(F.hash(*self.key), F.lit(self.buckets)).alias("bucket")
        rows = rows.select(*self.schema.names)
        current = self.current()
        touched = [r["bucket"] for r in rows.select(bucket).distinct().collect()] if current else []
        known = self._read([current[b][0] for b in touched if b in current])
        # Partitioned like this, each task reduces and writes one bucket, so the rows are shuffled once.
        dealt = known.unionByName(rows).repartition(self.buckets, *self.key)
        merged = self.reduce(dealt).select(*self.schema.names, bucket).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            content = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*self.schema.names).cast("decimal(38,0)"))).alias("content")
            found = {r["bucket"]: r["content"] for r in merged.groupBy("bucket").agg(content).collect()}
            changed = [b for b, now in found.items() if b not in current or current[b][1] != now]
            attempt = f"{self.root}/batches/{batch_id}-{uuid.uuid4().hex[:12]}"
            if changed:
                merged.where(F.col("bucket").isin(changed)).write.partitionBy("bucket").parquet(attempt)
        finally:
            merged.unpersist()
        marks = [(batch_id, b, f"{attempt}/bucket={b}", found[b]) for b in changed] or [(batch_id, None, None, None)]
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(marks, COMMITS).coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return sorted(changed)
