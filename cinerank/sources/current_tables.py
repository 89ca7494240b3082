"""Current tables: one row per key, kept up to date by merges.

Rows lie in buckets by a hash of their key, each bucket in a folder of its own.  A
merge reads and rewrites only the buckets that hold one of its keys; the others stay
where they are.  New files always go to a new folder, and a small commit record, written
last, names the folder of every bucket.  So readers see whole merges only, and a merge
that failed or lost its executors can simply run again.

The number of buckets follows the table's size.  Once buckets hold more than
``bucket_rows`` rows on average, the table is dealt anew into at least twice as many,
so over the table's life such full rewrites cost no more than a few writes of each row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.session import materialize, path_exists

COMMIT_SCHEMA = "buckets INT, parts ARRAY<STRUCT<bucket: INT, folder: STRING, n_rows: BIGINT>>, version BIGINT"


@dataclass(frozen=True)
class CurrentTable:
    """The table under ``root``, with ``schema`` as DDL and unique ``keys``."""

    root: str
    keys: tuple[str, ...]
    schema: str
    bucket_rows: int = 2_000_000

    def last_commit(self, spark: SparkSession) -> Row | None:
        if not path_exists(spark, f"{self.root}/commits"):
            return None
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        newest = commits.agg(F.max("version")).first()[0]
        return None if newest is None else commits.where(F.col("version") == newest).first()

    def version(self, spark: SparkSession) -> int:
        """The newest committed version, 0 before the first merge."""
        last = self.last_commit(spark)
        return last.version if last else 0

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows."""
        last = self.last_commit(spark)
        return self._read_parts(spark, last.parts if last else [])

    def merge(self, rows: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Merge ``rows``, at most one per key, and commit the result as ``version``.

        ``combine(old, new)`` gives the rows that take the place of both; without
        it, new rows replace old ones of the same key.  It must keep every key.  A
        version that is already committed is left as it is, so a repeated merge of
        the same version changes nothing.
        """
        spark = rows.sparkSession
        last = self.last_commit(spark)
        if last and last.version >= version:
            return
        rows = materialize(rows.to(T.StructType.fromDDL(self.schema)), "merge")
        buckets, parts = (last.buckets, last.parts) if last else (0, [])
        total = rows.count() + sum(p.n_rows for p in parts)
        if total > buckets * self.bucket_rows or not buckets:
            buckets = 2 * max(1, -(-total // self.bucket_rows))
            old, kept = parts, []
        else:
            touched = {r.bucket for r in rows.select(self._bucket(buckets).alias("bucket")).distinct().collect()}
            old, kept = [p for p in parts if p.bucket in touched], [p for p in parts if p.bucket not in touched]
        merged = (combine or self._replace)(self._read_parts(spark, old), rows) if old else rows
        self._commit(spark, version, buckets, kept + self._write(merged, buckets))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _replace(self, old: DataFrame, new: DataFrame) -> DataFrame:
        replaced = new.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys]
        return old.join(replaced, same, "left_anti").unionByName(new)

    def _read_parts(self, spark: SparkSession, parts: list) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{p.folder}/bucket={p.bucket}" for p in parts])

    def _write(self, rows: DataFrame, buckets: int) -> list[Row]:
        folder = uuid.uuid4().hex
        path = f"{self.root}/data/{folder}"
        rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)
        written = rows.sparkSession.read.schema(f"{self.schema}, bucket INT").parquet(path)
        return [Row(bucket=r.bucket, folder=folder, n_rows=r["count"]) for r in written.groupBy("bucket").count().collect()]

    def _commit(self, spark: SparkSession, version: int, buckets: int, parts: list) -> None:
        record = [(buckets, [(p.bucket, p.folder, p.n_rows) for p in parts])]
        spark.createDataFrame(record, COMMIT_SCHEMA.rsplit(",", 1)[0]).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits/version={version}")
