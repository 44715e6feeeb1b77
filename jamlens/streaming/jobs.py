"""Structured Streaming jobs: incremental loads and summaries that survive restarts.

Every query keeps its progress (and any aggregation state) in a checkpoint
folder, so stopping and restarting it neither loses nor repeats input. Sinks
are written from ``foreachBatch`` with replay-safe writes: loads keyed by
source file, summaries replaced whole, and upserts that may be repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.operators import summaries as summ
from jamlens.operators.quality import latest_occurrences
from jamlens.plans.loading import archive_wide_rows, record_skipped
from jamlens.plans.summaries import publish_summaries, refresh_summaries_for_dates
from jamlens.schemas import HOURS, RAW_OCCURRENCE_COLUMNS, RAW_OCCURRENCE_SCHEMA
from jamlens.sinks import fact as fact_store
from jamlens.sinks.warehouse import overwrite_partitions, path_exists, read_current
from jamlens.sources.archives import decode_archives
from jamlens.streaming.upsert import BUCKET, bucket_of, upsert_groups


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append", name: str | None = None) -> None:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def occurrence_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      files_per_batch: int = 100) -> DataFrame:
    """Raw occurrence rows of new Parquet files in ``folder`` as a stream."""
    return (spark.readStream.schema(RAW_OCCURRENCE_SCHEMA).option("basePath", folder)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder.rstrip('/')}/{pattern}")
            .select(*RAW_OCCURRENCE_COLUMNS))


def archive_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """New files under ``landing`` as a ``binaryFile`` stream, each file seen once."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch).load(landing))


def archive_table_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Report files that arrive as rows of a Parquet table (path, modificationTime, length, content)."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    folder, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{folder}/[{name[0]}]{name[1:]}"  # a stream takes a plain path for a folder, but the table may be one file
    return spark.readStream.schema(schema).option("basePath", folder).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def ingest_new_reports(spark: SparkSession, landing: str | DataFrame, labels: DataFrame, fact_path: str, counts_path: str,
                       impact_path: str, checkpoint: str, skipped_path: str, files_per_batch: int = 100) -> DataFrame:
    """Load archives as they land: each batch appends its files' kept rows to the fact,
    records skipped files and brings both summaries up to date for the dates it touched
    (the first batch builds them from the whole fact). ``landing`` is a folder of
    files or a stream of them.

    Returns every row loaded from archives so far.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_archives(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            record_skipped(batch, skipped_path, decoded)
            loads = batch.select(fact_store.load_id_of("path", "zip").alias(fact_store.LOAD_ID))
            fact_store.write_loads(archive_wide_rows(batch, labels, decoded), fact_path, loads)
        finally:
            decoded.unpersist()
        refresh_summaries_for_dates(fact_store.read_fact(spark, fact_path),
                                    fact_store.read_loads(spark, fact_path, loads), counts_path, impact_path)

    stream = landing if isinstance(landing, DataFrame) else archive_stream(spark, landing, files_per_batch)
    _run(stream, checkpoint, handle)
    return fact_store.stored_rows(spark, fact_path).where(F.col(fact_store.LOAD_ID).startswith("zip-")).select(*fact_store.WIDE_COLUMNS)


def hour_totals_stream(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Running per-date hour counts and sums of a stream of raw occurrence rows.

    No watermark: rows arriving months late still update their date, and the
    state holds one row per local date.
    """
    kept = lab.drop_labelled_duplicates(occurrences, labels).transform(occ.enrich)
    kept = summ.local_date(kept).where(F.col("DateET").isNotNull())
    return summ.hour_aggregates(kept.drop("DateET"))


def streaming_hourly_impact(occurrences: DataFrame, labels: DataFrame, counts_path: str, impact_path: str,
                            checkpoint: str) -> DataFrame:
    """Keep both date x hour summaries current as raw rows stream in; return them joined."""
    spark = occurrences.sparkSession
    combined_path = counts_path + ".combined"

    def handle(batch: DataFrame, batch_id: int) -> None:
        agg = batch.withColumns({"TotalCount": summ.day_total("c", integral=True),
                                 "TotalImpactFactor": summ.day_total("v")})
        pairs = ", ".join(f"{h}, `c{h}`, `v{h}`" for h in HOURS)
        long = agg.selectExpr("DateET", "TotalCount", "TotalImpactFactor",
                              f"stack(24, {pairs}) as (Hour, Count, ImpactFactor)")
        publish_summaries(long.select("DateET", "Hour", "TotalCount", "Count", "TotalImpactFactor", "ImpactFactor"),
                          counts_path, impact_path)

    _run(hour_totals_stream(occurrences, labels), checkpoint, handle, mode="complete")
    return read_current(spark, combined_path)


def streaming_latest_occurrences(occurrences: DataFrame, target: str, checkpoint: str,
                                 buckets: int = 64) -> DataFrame:
    """Maintain a table with the latest version of each id as reports stream in.

    Each batch is merged into the table by comparing versions, so the stream
    keeps no state of its own and a row arriving after a later version of its id
    never replaces it.
    """
    spark = occurrences.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_groups(latest_occurrences(batch), target, ["Id"], buckets, journal=f"{checkpoint}/merged-{batch_id}",
                      resolve=latest_occurrences)

    _run(occurrences, checkpoint, handle)
    return spark.read.parquet(target).select(*RAW_OCCURRENCE_COLUMNS)


def streaming_report_quality(occurrences: DataFrame, state_path: str, checkpoint: str,
                             buckets: int = 64, summary_path: str | None = None) -> DataFrame:
    """Running per-report quality counts as rows stream in.

    The streaming aggregation counts each distinct full row per report; those
    absolute multiplicities are upserted into a table bucketed by report, from
    which the report metrics (including distinct counts) follow exactly. After
    each batch the metrics of the buckets it touched are rewritten in the
    summary table (``<state>.summary`` unless given), which therefore always
    holds the current counts. Returns the summary table.
    """
    spark = occurrences.sparkSession
    summary = summary_path or f"{state_path.rstrip('/')}.summary"
    counted = occurrences.groupBy(*RAW_OCCURRENCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_groups(batch, state_path, RAW_OCCURRENCE_COLUMNS, buckets, bucket_keys=["report_file"],
                      journal=f"{checkpoint}/merged-{batch_id}")
        touched = [r[0] for r in batch.select(bucket_of(["report_file"], buckets)).distinct().collect()]
        state = spark.read.parquet(state_path).where(F.col(BUCKET).isin(touched))
        metrics = report_quality_from_counts(state).withColumn(BUCKET, bucket_of(["report_file"], buckets))
        overwrite_partitions(metrics, summary, [BUCKET])

    _run(counted, checkpoint, handle, mode="update")
    if not path_exists(spark, summary):
        return report_quality_from_counts(spark.createDataFrame([], RAW_OCCURRENCE_SCHEMA).withColumn("n", F.lit(0)))
    return spark.read.parquet(summary).drop(BUCKET)


def report_quality_from_counts(distinct_rows: DataFrame) -> DataFrame:
    """Report metrics from distinct full rows with their multiplicity ``n``."""
    from jamlens.operators.quality import times

    t = times(distinct_rows)
    n = F.col("n")
    midnight = (F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull()
                & (F.hour("end_local") < F.hour("start_local")))

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return t.groupBy("report_file").agg(
        F.sum(n).cast("long").alias("rows"),
        F.countDistinct("Id").alias("distinct_ids"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        weighted(F.col("start_utc").isNull() | F.col("end_utc").isNull()).alias("bad_time_rows"),
        weighted(F.col("MaxDurationMinutes") == 0).alias("zero_duration_rows"),
        weighted(midnight).alias("midnight_rows"),
        weighted(F.col("FromIntersectionName").isNull() | F.col("ToIntersectionName").isNull()).alias(
            "null_name_rows"),
    )

