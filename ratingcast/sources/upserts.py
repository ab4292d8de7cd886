"""Stored tables whose rows are replaced by key while batches keep arriving.

Each batch adds the newest row of each of its keys to a folder named by the batch, dealt into
buckets by one key column. A batch that is repeated after a failure replaces its own folder.
Readers combine the batches and keep the newest row of each key; who needs few keys reads only
their buckets. After a number of batches, everything so far is combined into a snapshot, and
readers start from there.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.sources.versions import version_folder, versions


@dataclass(frozen=True)
class UpsertTable:
    """``schema`` names all columns, ``keys`` those that identify a row. Of several rows with
    one key, the one with the greatest values in the ``newest`` columns counts."""

    root: str
    schema: str
    keys: tuple[str, ...]
    newest: tuple[str, ...]
    bucket_by: str
    buckets: int = 8
    batches_per_snapshot: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in self.keys and c not in self.newest and c != "bucket"]
        kept = F.max(F.struct(*self.newest, *columns)).alias("kept")
        return rows.groupBy(*self.keys).agg(kept).select(*self.keys, "kept.*")

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        # A bucket grows with the table, so several tasks share it.
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shares = max(1, -(-tasks // self.buckets))
        share = F.pmod(F.xxhash64(*self.keys, F.lit("share")), F.lit(shares))
        rows = self._newest_rows(rows).withColumn("bucket", self._bucket())
        rows = rows.repartition(shares * self.buckets, "bucket", share)
        folder = version_folder(os.path.join(self.root, kind), number)
        rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)

    def _read(self, spark: SparkSession, kind: str, numbers: list[int]) -> DataFrame:
        names = spark.createDataFrame([], self.schema).columns
        rows = spark.createDataFrame([], f"{self.schema}, bucket int")
        for number in numbers:
            folder = version_folder(os.path.join(self.root, kind), number)
            rows = rows.unionByName(spark.read.schema(f"{self.schema}, bucket int").parquet(folder))
        return rows.select(*names, "bucket")

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add or replace rows; return the newest row of each key in this batch, as written."""
        spark = rows.sparkSession
        self._write(rows, "batches", batch_id)
        snapshot, later = self._parts(spark)
        if len(later) >= self.batches_per_snapshot:
            self._write(self._all(spark, snapshot, later), "snapshots", later[-1])
        return self._read(spark, "batches", [batch_id]).drop("bucket")

    def _parts(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """The newest snapshot, if any, and the batches after it."""
        snapshot = versions(spark, os.path.join(self.root, "snapshots"))[-1:]
        batches = versions(spark, os.path.join(self.root, "batches"))
        return snapshot, [b for b in batches if not snapshot or b > snapshot[0]]

    def _all(self, spark: SparkSession, snapshot: list[int], later: list[int]) -> DataFrame:
        return self._read(spark, "snapshots", snapshot).unionByName(self._read(spark, "batches", later))

    def read(self, spark: SparkSession, among: DataFrame | None = None) -> DataFrame:
        """The newest row of each key; with ``among``, only of keys whose ``bucket_by`` column it
        holds. Then other buckets aren't read."""
        rows = self._all(spark, *self._parts(spark))
        if among is not None:
            needed = [r.bucket for r in among.select(self._bucket().alias("bucket")).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(needed)).join(
                among.select(self.bucket_by).distinct(), self.bucket_by, "left_semi"
            )
        return self._newest_rows(rows).select(*rows.drop("bucket").columns)
