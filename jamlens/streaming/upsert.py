"""Upserting what a micro-batch brings into a bucketed Parquet table.

Each batch rewrites only the table buckets it touched, from a merged copy that
is complete before the first bucket is replaced. Given a ``journal`` path of its
own, a batch that was cut off while replacing buckets is finished from that copy
when it is replayed, so rows of a half-replaced bucket are not lost. Merging the
same batch twice gives the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import overwrite_partitions, path_exists, remove_own_folder, rename

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """Table bucket of a key: ``pmod(xxhash64(keys), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_groups(updated: DataFrame, target: str, keys: Sequence[str], buckets: int = 64,
                  bucket_keys: Sequence[str] | None = None, journal: str | None = None,
                  resolve: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the rows of ``updated``'s key groups in ``target`` (nulls in keys compare equal).

    With ``resolve``, old and new rows of a bucket go through it together and it
    decides which stay, instead of the new ones always replacing the old.
    ``journal`` names this batch's merged copy; it must not exist unless an
    earlier attempt at the same batch left it there.

    Rows are bucketed by ``bucket_keys`` (default: the keys). Bucketing by a
    coarser key, such as the report of a row, keeps a batch's rewrite to the
    few buckets its reports live in; ``buckets`` should grow with the table so
    a bucket stays a few hundred megabytes.
    """
    spark = updated.sparkSession
    if journal and path_exists(spark, journal):
        overwrite_partitions(spark.read.parquet(journal), target, [BUCKET])
        return
    new = updated.withColumn(BUCKET, bucket_of(list(bucket_keys or keys), buckets))
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    new.write.mode("errorifexists").parquet(staging)
    new = spark.read.parquet(staging)
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    merged = new
    if path_exists(spark, target):
        old = spark.read.parquet(target).where(F.col(BUCKET).isin(touched))
        if resolve is None:
            match = F.lit(True)
            for k in keys:
                match = match & old[k].eqNullSafe(new[k])
            old = old.join(new.select(*keys), match, "left_anti")
        merged = old.unionByName(new)
    if resolve is not None:
        merged = resolve(merged).withColumn(BUCKET, bucket_of(list(bucket_keys or keys), buckets))
    merged_path = f"{staging}-merged"
    merged.write.mode("errorifexists").parquet(merged_path)
    if journal:
        rename(spark, merged_path, journal)
        merged_path = journal
    overwrite_partitions(spark.read.parquet(merged_path), target, [BUCKET])
    remove_own_folder(spark, merged_path)
    remove_own_folder(spark, staging)
