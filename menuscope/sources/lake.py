"""The project's storage layout on a shared file system (HDFS, object store, NFS).

``{root}/staging_restaurants.parquet`` and ``{root}/staging_menu.parquet`` are
the append-only history. Each appended batch is one folder,
``batch_id=<id>``, written completely elsewhere under ``{root}/_pending`` and
then moved into the table with a single directory rename, which readers see
all at once on HDFS and local file systems. The batch id is derived from the
batch's load time, so a restarted job finds a batch it already appended and
skips it instead of appending it twice. Jobs that change the history, such as
compaction, write a whole new version of a table, ``NAME.v2.parquet``, and publish
it with one rename; the highest version is the table, and older ones stay for
jobs that still read them until someone deletes them. Report tables are replaced whole with
Spark's overwrite. Progress markers under ``{root}/_progress`` record finished
steps of multi-step jobs.
"""

from __future__ import annotations

import re
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import TABLE_SCHEMAS
from .tables import read_table, table_path

# Hash buckets of a new table kept per restaurant, unless its writer names another
# number. The folder names of a table hold its number (``buckets=64/bucket=5``).
DEFAULT_BUCKETS = 64


def bucket_of(*cols: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of a key: a stable hash, so a key always lands in one bucket."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def balanced(df: DataFrame) -> DataFrame:
    """Rows of a bucket meet in one writer, but a bucket beyond the advisory
    partition size, such as that of a food hall, is split over several."""
    return df.hint("rebalance", F.col("bucket"))


# Load times of this form keep apart without their signs; others get a checksum too.
LOAD_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$"


def batch_id(table: str, loaded_at: str) -> str:
    """Folder-safe, deterministic id of ``table``'s batch stamped ``loaded_at``."""
    mark = "" if re.search(LOAD_TIME, loaded_at) else f"x{zlib.crc32(loaded_at.encode())}"
    return "b" + re.sub(r"[^0-9A-Za-z]", "", loaded_at) + mark + "_" + table


def batch_of(table: str, loaded_at: str = "uploaded_at") -> Column:
    """``batch_id`` of each row by its load time; rows without one share a batch."""
    text = F.coalesce(F.col(loaded_at), F.lit(""))
    mark = F.when(text.rlike(LOAD_TIME), "").otherwise(F.concat(F.lit("x"), F.crc32(text.cast("binary")).cast("string")))
    return F.concat(F.lit("b"), F.regexp_replace(text, r"[^0-9A-Za-z]", ""), mark, F.lit(f"_{table}"))


class Lake:
    """Tables of one project root, with atomic batch appends and step markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths and file-system helpers --------------------------------------
    def path(self, name: str) -> str:
        """Folder of a table; of a history table, that of its latest version."""
        return self.version_path(name, self.version(name))

    def version(self, name: str) -> int:
        """Number of the latest published version of a history table, 0 for the first."""
        found = self._fs.globStatus(self._Path(f"{self.root}/{name}.v*.parquet")) or []
        return max((int(s.getPath().getName()[len(name) + 2:-len(".parquet")]) for s in found), default=0)

    def version_path(self, name: str, version: int) -> str:
        return table_path(self.root, f"{name}.v{version}" if version else name)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def matches(self, pattern: str) -> bool:
        """Whether a file-system glob pattern matches anything."""
        found = self._fs.globStatus(self._Path(pattern))
        return bool(found) and len(found) > 0

    # -- reading ------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """A table with its declared schema when it has one (history, pages)."""
        stored = self.path(name).rsplit("/", 1)[1].removesuffix(".parquet")
        return read_table(self.spark, self.root, stored, TABLE_SCHEMAS.get(name))

    def batches(self, table: str, version: int | None = None) -> list[str]:
        """Names of a history table's batch folders."""
        return self.batch_folders(self.version_path(table, self.version(table) if version is None else version))

    def batch_folders(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._fs.globStatus(self._Path(f"{path}/batch_id=*")) or [])

    def history_rows(self, table: str, batches: list[str]) -> DataFrame:
        """The rows of the given batch folders, with their ``batch_id``."""
        return self.rows_of_batches(self.path(table), batches, TABLE_SCHEMAS[table])

    def rows_of_batches(self, path: str, batches: list[str], schema: StructType) -> DataFrame:
        schema = StructType([*schema.fields, StructField("batch_id", StringType())])
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{b}" for b in batches))

    # -- new versions of a history table ---------------------------------------
    def replace_history(self, rows: DataFrame, table: str, replaced: list[str]) -> None:
        """Publish ``rows`` (with ``batch_id``) in place of the batch folders ``replaced``."""
        version = self.version(table) + 1
        pending = self.prepare_history(rows.hint("rebalance", F.col("batch_id")), table)
        self.publish_history(pending, table, version, replaced)

    def prepare_history(self, rows: DataFrame, table: str) -> str:
        """Write ``rows`` (with ``batch_id``), partitioned as they are, to a folder for ``publish_history``.

        Columns that the table doesn't declare are stored too; its readers leave them out.
        """
        pending = f"{self.root}/_pending/{table}-{uuid.uuid4().hex}"
        rows.write.partitionBy("batch_id").parquet(pending)
        return pending

    def publish_history(self, pending: str, table: str, version: int, replaced: list[str]) -> None:
        """Make a prepared folder ``version`` of the table, in place of the batch folders ``replaced``.

        The new version is complete before one rename makes it the table. It
        names the batches it replaces, so batches that were appended meanwhile
        are told apart and moved over, also after a stop. ``version`` follows the
        one that was read, so two jobs can't replace the same version.
        """
        self.write_lines(f"{pending}/_replaced", replaced)
        final = self._Path(self.version_path(table, version))
        if self._fs.exists(final) or not self._fs.rename(self._Path(pending), final):
            raise RuntimeError(f"another job has published {final}")
        self.move_late_batches(table)

    def move_late_batches(self, table: str) -> None:
        """Move batches that reached the version before while the latest was written."""
        version = self.version(table)
        if not version:
            return
        old, new = self.version_path(table, version - 1), self.version_path(table, version)
        known = {*self.read_lines(f"{new}/_replaced"), *self.batches(table, version)}
        for batch in self.batches(table, version - 1):
            if batch not in known and not self._fs.rename(self._Path(f"{old}/{batch}"), self._Path(f"{new}/{batch}")):
                raise RuntimeError(f"could not move {batch} into {new}")

    def set_aside(self, table: str, batch: str) -> None:
        """Take a batch folder out of a history table; it stays under ``_undone``."""
        kept = f"{self.root}/_undone/{table}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._Path(kept))
        if not self._fs.rename(self._Path(f"{self.path(table)}/{batch}"), self._Path(f"{kept}/{batch}")):
            raise RuntimeError(f"could not set {batch} of {table} aside")

    def write_lines(self, path: str, lines: list[str]) -> None:
        """Store a short list of lines in one file."""
        stream = self._fs.create(self._Path(path), True)
        try:
            stream.write(bytearray("\n".join(lines).encode()))
        finally:
            stream.close()

    def read_lines(self, path: str) -> list[str]:
        """The lines of a file that ``write_lines`` stored; none if it doesn't exist."""
        if not self._exists(path):
            return []
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode().split("\n")
        finally:
            stream.close()

    # -- history appends ------------------------------------------------------
    def batch_path(self, table: str, loaded_at: str) -> str:
        return f"{self.path(table)}/batch_id={batch_id(table, loaded_at)}"

    def has_batch(self, table: str, loaded_at: str) -> bool:
        return self._exists(self.batch_path(table, loaded_at))

    def append_batch(self, df: DataFrame, table: str, loaded_at: str) -> bool:
        """Append ``df`` to history ``table`` as one batch, exactly once.

        Returns False, writing nothing, when the batch is already in the table.
        The batch is written in full under ``_pending`` (Spark's committer
        retries lost tasks there), then renamed into the table in one step.
        """
        self.move_late_batches(table)
        final = self.batch_path(table, loaded_at)
        if self._exists(final):
            return False
        pending = f"{self.root}/_pending/{table}/batch_id={batch_id(table, loaded_at)}"
        df.write.mode("overwrite").parquet(pending)
        parent = self._Path(self.path(table))
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._Path(pending), self._Path(final)):
            raise RuntimeError(f"could not move batch {pending} into {final}")
        self.move_late_batches(table)  # a new version may have been published since
        return True

    def batch_rows(self, table: str, loaded_at: str) -> int:
        """Rows of one committed batch (0 when it is not in the table)."""
        if not self.has_batch(table, loaded_at):
            return 0
        return self.spark.read.parquet(self.batch_path(table, loaded_at)).count()

    # -- whole-table writes ---------------------------------------------------
    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table.

        Reading the written files back cuts the lineage, so later steps start
        from stored data rather than recomputing (or re-fetching lost) stages.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_work(self, df: DataFrame, run: str, name: str) -> DataFrame:
        """Write an intermediate result of run ``run`` once; reuse it on restart."""
        stored = self.stored_work(run, name)
        if stored is None:
            df.write.mode("overwrite").parquet(self._work_path(run, name))
            stored = self.stored_work(run, name)
        return stored

    def stored_work(self, run: str, name: str) -> DataFrame | None:
        """An intermediate result that run ``run`` has completed, if any."""
        path = self._work_path(run, name)
        return self.spark.read.parquet(path) if self._exists(path + "/_SUCCESS") else None

    def remove_work(self, run: str, name: str) -> None:
        """Remove an intermediate result; only for the process that wrote it."""
        self._fs.delete(self._Path(self._work_path(run, name)), True)

    def _work_path(self, run: str, name: str) -> str:
        return f"{self.root}/_work/{run}/{name}.parquet"

    # -- tables kept per restaurant bucket -------------------------------------
    def overwrite_by_restaurant(self, df: DataFrame, name: str,
                                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
        """Replace table ``name``, partitioned by a hash bucket of restaurant_id so
        later updates can replace only the buckets they touch."""
        rows = df.withColumns({"buckets": F.lit(buckets), "bucket": bucket_of("restaurant_id", buckets=buckets)})
        balanced(rows).write.mode("overwrite").partitionBy("buckets", "bucket").parquet(self.path(name))
        return self.read_by_restaurant(name)

    def bucket_count(self, name: str) -> int:
        """The number of buckets that table ``name`` was written with."""
        found = self._fs.globStatus(self._Path(f"{self.path(name)}/buckets=*")) or []
        counts = {int(status.getPath().getName().partition("=")[2]) for status in found}
        if len(counts) != 1:
            raise RuntimeError(f"{self.path(name)} is not a complete per-restaurant table")
        return counts.pop()

    def touched_buckets(self, name: str, restaurant_ids: DataFrame) -> list[int]:
        """Buckets of table ``name`` that hold the given restaurants (at most its bucket count)."""
        bucket = bucket_of("restaurant_id", buckets=self.bucket_count(name))
        return sorted(r.bucket for r in restaurant_ids.select(bucket.alias("bucket")).distinct().collect())

    def read_by_restaurant(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A per-restaurant table; of the ``buckets`` given, only their files are read.
        Marker rows of emptied buckets (NULL restaurant_id) are skipped."""
        df = self.spark.read.parquet(self.path(name))
        if buckets is not None:
            df = df.filter(F.col("bucket").isin(buckets))
        return df.filter(F.col("restaurant_id").isNotNull()).drop("buckets", "bucket")

    def replace_buckets(self, df: DataFrame, name: str, run: str, buckets: list[int]) -> None:
        """Replace the ``buckets`` of table ``name`` with ``df`` (their full new
        contents); other buckets' files stay as they are.

        The new contents are first stored in the run's work folder, so the table
        is never read and overwritten by one job and a restart reuses them. A
        touched bucket left with no rows gets one marker row, so it is replaced too.
        """
        count = self.bucket_count(name)
        rows = df.withColumns({"buckets": F.lit(count), "bucket": bucket_of("restaurant_id", buckets=count)})
        markers = self.spark.createDataFrame([(count, b) for b in buckets], "buckets int, bucket int")
        for field in df.schema.fields:
            markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        staged = self.write_work(rows.unionByName(markers.select(*rows.columns)), run, name)
        (balanced(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("buckets", "bucket").parquet(self.path(name)))

    # -- step markers ----------------------------------------------------------
    def _marker(self, run: str, step: str):
        return self._Path(f"{self.root}/_progress/{run}/{step}.done")

    def step_done(self, run: str, step: str) -> bool:
        return bool(self._fs.exists(self._marker(run, step)))

    def mark_done(self, run: str, step: str) -> None:
        self._fs.create(self._marker(run, step), True).close()

