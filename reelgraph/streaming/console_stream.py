"""Serving console lines as they stream in.

Lines arrive in typing order.  A session ends at its first line that is
exactly ``"0"``; lines after it give nothing, even when they arrive in a later
micro-batch.  That per-session state is an append-only table of exit
positions: each micro-batch reads the exits committed by *earlier* batches
(one row per exited session, min-folded), marks its own lines that come after
one, and appends the exits it found itself.  Everything stays in DataFrame
operations -- a session's lines are never gathered into one group or one
Python worker, however many there are.

Each micro-batch's served lines are answered from prepared tables fixed when
the stream starts (the matrix, dictionaries, the fitted item model and the user
graph), so every requested user's list is computed once per batch and joined
to its requests.  Answers, rejections and exits of a batch are written as
committed versions tagged with the batch id, exits last; a batch replayed
after a restart sees the same earlier exits and writes the same rows again,
and readers keep one copy per ``(request_id, pos)``, so nothing is lost or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.operators import console, recommend
from reelgraph.sources.tables import REC_REQUESTS_SCHEMA, TableStore

ANSWERS_TABLE = "console_answers_stream"
REJECTED_TABLE = "console_rejected_stream"
EXITS_TABLE = "console_exits_stream"


def read_request_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REC_REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def earlier_exits(store: TableStore, tag: str) -> DataFrame | None:
    """(session_id, prev_exit): exit positions committed by batches tagged before ``tag``."""
    paths = store.parts(EXITS_TABLE, before=tag)
    if not paths:
        return None
    return (store.spark.read.parquet(*paths)
            .groupBy("session_id").agg(F.min("exit_seq").alias("prev_exit")))


def classify_stream_lines(lines: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Status per line of one batch, given the exits of earlier batches."""
    parsed = console.parse_console_inputs(lines)
    if previous is None:
        return parsed
    prev = previous.join(lines.select("session_id").distinct(), "session_id", "left_semi")
    after = F.col("prev_exit").isNotNull() & (F.col("seq") > F.col("prev_exit"))
    status = F.when(after, F.lit("after_exit")).otherwise(F.col("status"))
    served = F.col("status") == "served"
    return (parsed.join(prev, "session_id", "left")
            .withColumn("status", status)
            .select("request_id", "session_id", "seq", "status",
                    F.when(served, F.col("user_id")).alias("user_id"),
                    F.when(served, F.col("mode")).alias("mode"),
                    F.when(F.col("status") == "rejected", F.col("reason")).alias("reason")))


def new_exits(lines: DataFrame, previous: DataFrame | None) -> DataFrame:
    """(session_id, exit_seq) of sessions whose first exit line is in this batch."""
    found = console.exit_positions(lines)
    if previous is None:
        return found
    return (found.join(previous, "session_id", "left")
            .where(F.col("prev_exit").isNull() | (F.col("exit_seq") < F.col("prev_exit")))
            .select("session_id", "exit_seq"))


class PreparedServing:
    """The fixed tables a serving stream answers from."""

    def __init__(self, users_movies: DataFrame, users_index: DataFrame, titles: DataFrame,
                 item_neighbours: DataFrame, users_relation: DataFrame):
        self.users_movies = users_movies
        self.users_index = users_index
        self.titles = titles
        self.item_neighbours = item_neighbours
        self.users_relation = users_relation

    def answer(self, parsed: DataFrame) -> DataFrame:
        served = console.served_lines(parsed)
        want_items = served.where(F.col("mode") == "items").select("userId").distinct()
        want_users = served.where(F.col("mode") == "users").select("userId").distinct()
        by_items = recommend.recommend_by_items(self.users_movies, self.users_index, self.titles,
                                                self.item_neighbours, users=want_items)
        by_users = recommend.recommend_by_users(self.users_movies, self.users_index, self.titles,
                                                self.users_relation, users=want_users)
        return console.answer_lines(served, by_items, by_users)


def serve_batch(store: TableStore, serving: PreparedServing, lines: DataFrame, batch_id: int) -> None:
    tag = f"b{batch_id:012d}"
    lines = lines.persist()
    previous = earlier_exits(store, tag)
    parsed = classify_stream_lines(lines, previous).persist()
    store.write(REJECTED_TABLE, parsed.where(F.col("status") == "rejected")
                .select("request_id", "session_id", "seq", "reason"), tag=tag)
    store.write(ANSWERS_TABLE, serving.answer(parsed), tag=tag)
    store.write(EXITS_TABLE, new_exits(lines, previous), tag=tag)
    parsed.unpersist()
    lines.unpersist()


def serve_requests(spark: SparkSession, source_dir: str, checkpoint_dir: str, store: TableStore,
                   serving: PreparedServing, files_per_batch: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start the serving stream."""
    lines = read_request_stream(spark, source_dir, files_per_batch)
    writer = (lines.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: serve_batch(store, serving, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def all_answers(store: TableStore) -> DataFrame:
    """Every answer written so far, one copy per (request_id, pos)."""
    paths = store.committed_paths(ANSWERS_TABLE)
    if not paths:
        return store.spark.createDataFrame(
            [], "request_id LONG, userId LONG, mode STRING, pos INT, movies_ind INT, title STRING")
    return store.spark.read.parquet(*paths).dropDuplicates(["request_id", "pos"])
