"""The wide fact as a Parquet table of loads.

Every load writes its rows under ``load_id=<id>``, where the id is derived from
the source file's path. Loads use dynamic partition overwrite, so loading the
same file again replaces its rows instead of adding them twice, and a replayed
micro-batch or a restarted job leaves the table as one clean run would. A load that
has no rows any more gets one row that only marks it, which replaces those it had before.

Thousands of loads would leave thousands of small files, so :func:`pack_fact` moves
their rows into a few even ones. Packed rows keep the id of their load. When a load is
written again, readers take its new rows and pass over the packed ones, which the
next packing leaves out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from jamlens.operators.dimensions import BROADCAST_MAX_ROWS, is_small
from jamlens.schemas import WIDE_COLUMNS, WIDE_SCHEMA
from jamlens.sinks.warehouse import current_path, names_in, overwrite_partitions, path_exists, publication

LOAD_ID = "load_id"
MARK = "is_mark"
#: Load of rows that come from no file.
SEED = "seed"
#: Folder of the packed rows, whose own load is in ``PACKED_LOAD``.
PACKED = "packed"
PACKED_LOAD = "packed_load_id"
STORED_SCHEMA = StructType([*WIDE_SCHEMA.fields, StructField(MARK, BooleanType()), StructField(PACKED_LOAD, StringType()),
                            StructField(LOAD_ID, StringType())])


def load_id_of(path: Column | str, kind: str = "file") -> Column:
    """Stable load id of a source file: a kind prefix and 16 hex digits of its path hash."""
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit(f"{kind}-"), F.substring(F.sha2(p, 256), 1, 16))


def write_loads(rows: DataFrame, fact_path: str, load_ids: DataFrame | None = None) -> str:
    """Write conformed rows carrying ``load_id``, replacing only those loads' partitions.

    ``load_ids`` names the loads of this run; those without a row are emptied. Without
    it, the loads are those that have rows. Rows are sorted by local start time inside
    each task, so every Parquet row group covers a narrow time range and date-range
    filters skip the rest.
    """
    spark = rows.sparkSession
    folder = _folder(spark, fact_path)
    stored = _layout(rows).sortWithinPartitions(LOAD_ID, "StartDateET")
    if load_ids is None:
        return overwrite_partitions(stored, folder, [LOAD_ID])
    written = Observation()
    overwrite_partitions(stored.observe(written, F.collect_set(LOAD_ID).alias("loads")), folder, [LOAD_ID])
    filled = spark.createDataFrame([(i,) for i in written.get["loads"]], f"{LOAD_ID} string")
    emptied = load_ids.select(LOAD_ID).distinct().join(filled, LOAD_ID, "left_anti").withColumn(MARK, F.lit(True))
    marks = spark.createDataFrame([], STORED_SCHEMA).unionByName(emptied, allowMissingColumns=True)
    return overwrite_partitions(marks, folder, [LOAD_ID])


def put_fact(put: Callable[..., DataFrame], rows: DataFrame, fact_path: str) -> DataFrame:
    """Write ``rows`` as the next version of the whole fact, within a publication; return its fact columns.

    Rows keep their ``load_id`` if they have one, so loading a file again still replaces its rows.
    They are stored packed: there are as many files as tasks, not as loads.
    """
    named = rows if LOAD_ID in rows.columns else rows.withColumn(LOAD_ID, F.lit(SEED))
    packed = _layout(named).withColumns({PACKED_LOAD: F.col(LOAD_ID), LOAD_ID: F.lit(PACKED)})
    return put(packed, fact_path, [LOAD_ID]).select(*WIDE_COLUMNS)


def pack_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """Pack all loads of the fact into even files, each with a narrow range of start times; return the fact.

    No row changes. Readers see the packed fact in one step, and a run that fails leaves
    the old one. Loads must not be written meanwhile.
    """
    even = stored_rows(spark, fact_path).repartitionByRange("StartDateET", "Id").sortWithinPartitions("StartDateET")
    with publication(spark) as put:
        return put_fact(put, even, fact_path)


def _layout(rows: DataFrame) -> DataFrame:
    return rows.select(*WIDE_COLUMNS, F.lit(None).cast("boolean").alias(MARK), F.lit(None).cast("string").alias(PACKED_LOAD), LOAD_ID)


def _folder(spark: SparkSession, fact_path: str) -> str:
    """Where the loads lie: in the version in force, once the fact was replaced as a whole."""
    return current_path(spark, fact_path) or fact_path


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """All fact rows in the 46 fact columns."""
    return stored_rows(spark, fact_path).select(*WIDE_COLUMNS)


def stored_rows(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact with its load ids; empty while no load has brought a row."""
    every = spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, fact_path))
    loose = every.where((F.col(LOAD_ID) != PACKED) & F.col(MARK).isNull()).select(*WIDE_COLUMNS, LOAD_ID)
    loads = [name for name in names_in(spark, _folder(spark, fact_path)) if name.startswith(f"{LOAD_ID}=")]
    if f"{LOAD_ID}={PACKED}" not in loads:
        return loose
    packed = every.where(F.col(LOAD_ID) == PACKED).select(*WIDE_COLUMNS, F.col(PACKED_LOAD).alias(LOAD_ID))
    if len(loads) == 1:
        return packed
    newer = every.where(F.col(LOAD_ID) != PACKED).select(LOAD_ID).distinct()
    if len(loads) <= BROADCAST_MAX_ROWS:
        newer = F.broadcast(newer)
    return packed.join(newer, LOAD_ID, "left_anti").select(*WIDE_COLUMNS, LOAD_ID).unionByName(loose)


def read_loads(spark: SparkSession, fact_path: str, load_ids: DataFrame) -> DataFrame:
    """Fact rows of loads (a frame with a ``load_id`` column) written since the fact was last packed.

    The id list (one row per source file) is broadcast once it is measured
    small, which lets dynamic partition pruning skip every other load.
    """
    ids = load_ids.select(LOAD_ID).distinct()
    if is_small(ids):
        ids = F.broadcast(ids)
    every = spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, fact_path))
    return every.where((F.col(LOAD_ID) != PACKED) & F.col(MARK).isNull()).join(ids, LOAD_ID, "left_semi").select(*WIDE_COLUMNS)


def seed_fact(rows: DataFrame, fact_path: str, load_id: str = SEED) -> str:
    """Create or replace one named load of the fact from existing wide rows."""
    return write_loads(rows.withColumn(LOAD_ID, F.lit(load_id)), fact_path)


def fact_exists(spark: SparkSession, fact_path: str) -> bool:
    """True when the fact table at ``fact_path`` exists."""
    return path_exists(spark, fact_path)
