"""Console request lines: validation, session exit handling and batch serving.

Each session is one run of the recommendation console.  Its lines are read in
``seq`` order: the first line that is exactly ``"0"`` ends the session and
every later line is ignored.  Earlier lines are user ids when, stripped of
surrounding space, tab, CR and LF, they are an optional sign and ASCII digits
that fit a BIGINT; anything else is rejected.  The session's mode answer
``"1"`` (exactly) selects the item-based recommender, anything else the
user-based one.

The exit position is a per-session ``min`` (partially aggregated), joined back
by session id, so no session is ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import CONSOLE_ID_PATTERN, parsed_user_id

EXIT_LINE = "0"
ITEMS_MODE_ANSWER = "1"


def exit_positions(requests: DataFrame) -> DataFrame:
    """(session_id, exit_seq): seq of each session's first exact ``"0"`` line."""
    return (requests.where(F.col("user_input") == EXIT_LINE)
            .groupBy("session_id").agg(F.min("seq").alias("exit_seq")))


def parse_console_inputs(requests: DataFrame) -> DataFrame:
    """(request_id, session_id, seq, status, user_id, mode, reason) for every line.

    ``status`` is ``served``, ``rejected``, ``exit`` or ``after_exit``; ``reason``
    explains rejected lines (``empty``, ``not_an_integer`` or ``out_of_range``).
    """
    exits = exit_positions(requests)
    uid = parsed_user_id("user_input")
    stripped = F.regexp_replace(F.col("user_input"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    looks_numeric = F.col("user_input").rlike(CONSOLE_ID_PATTERN)
    status = (F.when(F.col("exit_seq").isNotNull() & (F.col("seq") == F.col("exit_seq")), "exit")
              .when(F.col("exit_seq").isNotNull() & (F.col("seq") > F.col("exit_seq")), "after_exit")
              .when(uid.isNotNull(), "served")
              .otherwise("rejected"))
    reason = (F.when(F.col("status") != "rejected", F.lit(None).cast("string"))
              .when(stripped == "", "empty")
              .when(looks_numeric, "out_of_range")
              .otherwise("not_an_integer"))
    mode = F.when(F.col("mode_input") == ITEMS_MODE_ANSWER, "items").otherwise("users")
    return (requests.join(exits, "session_id", "left")
            .withColumn("status", status)
            .select("request_id", "session_id", "seq", "status",
                    F.when(F.col("status") == "served", uid).alias("user_id"),
                    F.when(F.col("status") == "served", mode).alias("mode"),
                    reason.alias("reason")))


def served_lines(parsed: DataFrame) -> DataFrame:
    """(request_id, userId, mode) of the lines that are answered."""
    return (parsed.where(F.col("status") == "served")
            .select("request_id", F.col("user_id").alias("userId"), "mode"))


def answer_lines(served: DataFrame, by_items: DataFrame, by_users: DataFrame) -> DataFrame:
    """(request_id, userId, mode, pos, movies_ind, title): each served line joined to its mode's list.

    ``by_items`` / ``by_users`` hold one list per distinct requested user, so a
    user asked for many times is computed once and joined to every request.
    """
    items = served.where(F.col("mode") == "items").join(by_items, "userId")
    users = served.where(F.col("mode") == "users").join(by_users, "userId")
    cols = ["request_id", "userId", "mode", "pos", "movies_ind", "title"]
    return items.select(*cols).unionByName(users.select(*cols))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

PARSE_CONSOLE_INPUTS_SQL = r"""
WITH ex AS (SELECT session_id, min(seq) AS exit_seq FROM rec_requests WHERE user_input = '0' GROUP BY session_id),
p AS (
  SELECT r.*, ex.exit_seq,
         TRY_CAST(nullif(regexp_extract(user_input, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS BIGINT) AS uid
  FROM rec_requests r LEFT JOIN ex USING (session_id)),
s AS (
  SELECT *, CASE WHEN seq = exit_seq THEN 'exit' WHEN seq > exit_seq THEN 'after_exit'
                 WHEN uid IS NOT NULL THEN 'served' ELSE 'rejected' END AS status
  FROM p)
SELECT request_id, session_id, seq, status,
       CASE WHEN status = 'served' THEN uid END AS user_id,
       CASE WHEN status = 'served' THEN CASE WHEN mode_input = '1' THEN 'items' ELSE 'users' END END AS mode
FROM s
"""
