"""Typed input readers and the versioned table store.

Inputs are read with their declared schemas so a file with drifting types
fails loudly instead of changing the meaning of a column.

Every table a job writes goes through :class:`TableStore`.  A write lands in a
fresh, time-ordered version folder ``<root>/<table>/<time>.<run>/`` and is marked complete
by a ``_COMMITTED`` file written only after Spark's job commit succeeded.
Readers take the newest committed version, so a re-run replaces a table (it is
never appended to), a crash mid-write leaves no visible partial table, and a
restarted run can tell which of its tables are already complete.  Nothing is
ever deleted by the store: old versions stay until an operator removes them.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.IntegerType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.IntegerType()),
])

RATING_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
])

REC_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("user_input", T.StringType()),
    T.StructField("mode_input", T.StringType()),
    T.StructField("typed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_input(self.spark, self.data_dir, name)
        raise AttributeError(name)


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors share: the session's ``spark.checkpoint.dir``.

    Only in local mode, where one machine holds everything, an unset folder is
    replaced by a fresh temporary one; on a cluster it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.reelgraph.outputDir``, else ``reelgraph`` in the shared folder."""
    explicit = spark.conf.get("spark.reelgraph.outputDir", None)
    return explicit.rstrip("/") if explicit else f"{shared_folder(spark)}/reelgraph"


def new_run_id() -> str:
    """Sortable id for one run: UTC time to the millisecond plus a random tail."""
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}Z-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned, commit-marked Parquet tables under one root folder."""

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _versions(self, name: str) -> list[str]:
        """Committed version folder names of a table, oldest first."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if st.isDirectory():
                v = st.getPath().getName()
                marker, _ = self._fs(f"{self.root}/{name}/{v}/{self.MARKER}")
                if fs.exists(marker):
                    out.append(v)
        return sorted(out)

    def path_of(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def committed_in_run(self, name: str) -> bool:
        """Whether this run (any attempt of it) already committed ``name``."""
        return any(v.split(".")[1] == self.run_id for v in self._versions(name))

    def read(self, name: str) -> DataFrame:
        path = self.path_of(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              tag: str | None = None) -> DataFrame:
        """Write ``df`` as a new committed version of ``name`` and return it read back.

        ``tag`` distinguishes several versions written by one run (for example one
        per micro-batch); tags must sort in writing order.
        """
        path = f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.{self.run_id}" + (f".{tag}" if tag else "")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker, fs = self._fs(f"{path}/{self.MARKER}")
        fs.create(marker, False).close()
        return self.spark.read.parquet(path)

    def tagged_parts(self, name: str, after: str | None = None,
                     before: str | None = None) -> list[tuple[str, str]]:
        """``(tag, folder)`` of each tag of an append-only table, in tag order.

        Parts are versions written with a ``tag``; when a tag was written more
        than once (a replayed micro-batch), the newest committed folder wins.
        ``after`` / ``before`` keep only tags strictly between them.
        """
        newest: dict[str, str] = {}
        for v in self._versions(name):
            pieces = v.split(".", 2)
            if len(pieces) != 3:
                continue
            tag = pieces[2]
            if (after is None or tag > after) and (before is None or tag < before):
                newest[tag] = f"{self.root}/{name}/{v}"
        return [(t, newest[t]) for t in sorted(newest)]

    def parts(self, name: str, before: str | None = None) -> list[str]:
        """Folders of :meth:`tagged_parts`, tags before ``before``."""
        return [path for _, path in self.tagged_parts(name, before=before)]

    def committed_paths(self, name: str) -> list[str]:
        """Every committed version folder of ``name``, oldest first."""
        return [f"{self.root}/{name}/{v}" for v in self._versions(name)]

    def new_folder(self, name: str) -> str:
        """A fresh, unused folder path for auxiliary files of this run (not a table)."""
        return f"{self.root}/_work/{name}/{self.run_id}.{uuid.uuid4().hex[:8]}"
