"""An append-only, exactly-once table fed by ``foreachBatch``.

Each micro-batch writes its parts to a fresh attempt folder and then
commits by writing a small marker that names the attempt. Readers see only
committed attempts, so a batch that fails half-way leaves nothing
visible, and a batch replayed after a restart finds its marker and is
skipped. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        """batch id -> committed attempt folder."""
        try:
            rows = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}  # no commit yet
        marks = sorted((int(d["batch"]), d["attempt"]) for d in (json.loads(r.value) for r in rows))
        return dict(marks)

    def write(self, batch_id: int, parts: dict[str, DataFrame]) -> bool:
        """Write and commit the parts of one batch; False if already committed."""
        if batch_id in self.committed():
            return False
        attempt = f"{self.root}/batches/batch={batch_id}/attempt-{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.parquet(f"{attempt}/{name}")
        marker = json.dumps({"batch": batch_id, "attempt": attempt})
        # Appending lets a replay finish a commit that a crash left without its file.
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode(
            "append").text(f"{self.root}/_commits/batch={batch_id}")
        return True

    def read(self, name: str, schema: T.StructType, batches: range | None = None) -> DataFrame:
        """Union of part ``name`` over every committed batch, or over those of ``batches``."""
        paths = [f"{a}/{name}" for b, a in sorted(self.committed().items()) if batches is None or b in batches]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema: T.StructType) -> DataFrame:
        """Part ``name`` of the last committed batch (for full snapshots)."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{done[max(done)]}/{name}")
