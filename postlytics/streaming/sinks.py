"""Sinks shared by the streaming jobs.

``UpdateLog`` makes an update-mode aggregation restartable without a
transactional table format: each micro-batch appends its changed rows to its
own ``batch=<id>`` folder, and the current result is the latest row of each
key across the folders. A batch replayed after a failure appends the same
rows for the same batch number again, which leaves every key's latest row
unchanged; nothing is ever deleted. ``compact`` appends snapshots so reads
need only the newest snapshot and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool = False, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` drains what is there and stops; otherwise run every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


class UpdateLog:
    """A folder of per-batch changed rows whose latest row per key is the current result.

    Layout: ``<path>/changes/batch=<id>/`` holds what each micro-batch changed;
    ``<path>/snapshots/upto=<id>/`` holds the full result as of batch ``id``,
    written by ``compact``. A read takes the latest snapshot and only the
    change folders after it, so the cost of a read stops growing with the
    number of batches once the log is compacted now and then.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str] | None = None,
        order: Sequence[str] | None = None,
        compact_every: int | None = None,
    ):
        self.path = path.rstrip("/")
        self.changes = f"{self.path}/changes"
        self.snapshots = f"{self.path}/snapshots"
        self.keys, self.order, self.compact_every = keys, order, compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's rows; every ``compact_every`` batches also snapshot the result."""
        batch.write.mode("append").parquet(f"{self.changes}/batch={batch_id}")
        if self.compact_every and self.keys and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, self.keys, self.order)

    def start(
        self,
        aggregated: DataFrame,
        checkpoint: str,
        available_now: bool = False,
        interval: str | None = None,
        name: str | None = None,
    ) -> StreamingQuery:
        writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        return with_trigger(writer.foreachBatch(self.write_batch), available_now, interval).start()

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return None

    def _log(self, spark: SparkSession) -> DataFrame | None:
        """Latest snapshot (as batch ``upto``) plus the change folders after it."""
        changes = self._read(spark, self.changes)
        snaps = self._read(spark, self.snapshots)
        if snaps is None:
            return changes
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == upto).drop("upto").withColumn("batch", F.lit(upto))
        if changes is None:
            return base
        newer = changes.where(F.col("batch") > upto)
        return base.unionByName(newer.select(*base.columns))

    def current(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        order: Sequence[str] | None = None,
        older: DataFrame | None = None,
    ) -> DataFrame:
        """Latest row per key; NULL keys are a key like any other.

        "Latest" is the largest batch number, or the largest ``order`` columns
        when given (they are then kept in the result). ``older`` rows, with the
        same columns, lose to any logged row of their key.
        """
        log = self._log(spark)
        if log is None:
            raise FileNotFoundError(f"no batches written under {self.path}")
        if older is not None:
            log = log.unionByName(older.withColumn("batch", F.lit(-1).cast(log.schema["batch"].dataType)))
        rank = F.struct(*[F.col(c) for c in order]) if order else F.col("batch")
        if order:
            rank = F.struct(F.col("batch") >= 0, rank)
        values = [c for c in log.columns if c not in set(keys) | {"batch"}]
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_v"))
        return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

    def compact(self, spark: SparkSession, keys: Sequence[str], order: Sequence[str] | None = None) -> int | None:
        """Append a snapshot of the current result as of the latest batch; returns that batch id."""
        log = self._log(spark)
        if log is None:
            return None
        upto = log.agg(F.max("batch")).first()[0]
        self.current(spark, keys, order).write.mode("append").parquet(f"{self.snapshots}/upto={upto}")
        return upto
