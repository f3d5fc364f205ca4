"""Document quality rules whose strictness follows the record of the host a document came from.

Each document gets word, symbol, line and repetition measures.  Failures are counted by host, host failure
rates are shrunk towards a beta prior estimated from all hosts, and the host's verdict (how far a document may
exceed the limits) is joined back.  Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.storage import written

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def measures(docs: DataFrame, window: int = 5) -> DataFrame:
    """Measures of each document's whole text: (doc_id, host, n_words, word_chars, n_symbols, ...).

    `n_repeat_words` counts the words inside `window`-word runs that occur twice or more in the text;
    `n_dup_lines` the non-blank lines equal to an earlier one.  A null text has no words, a null source is a
    host of its own, and each row of a repeated doc_id is measured by itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.split(F.trim(text, F.lit(BLANKS)), GAP)
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    df = (docs.select("doc_id", F.coalesce(F.col("source"), F.lit("")).alias("host"), text.alias("text"))
          .withColumns({"words": F.when(F.trim("text", F.lit(BLANKS)) != "", words).otherwise(F.array().cast("array<string>")),
                        "lines": lines})
          .select("doc_id", "host",
                  F.size("words").cast("long").alias("n_words"),
                  F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                  F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                  F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                  F.size("lines").cast("long").alias("n_lines"),
                  (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                  F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))
    runs = F.transform(F.sequence(F.lit(0), F.size("hashes") - window),
                       lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(window)]))
    df = df.withColumn("runs", F.when(F.size("hashes") >= window, runs)).drop("hashes")
    # Only texts that repeat a run at all are sorted to find where.
    found = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    df = df.withColumn("found", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), found)).drop("runs")
    same = F.filter("found", lambda x, i: (F.get("found", i - 1)["run"] == x["run"])
                    | (F.get("found", i + 1)["run"] == x["run"]))
    df = df.withColumn("starts", F.sort_array(F.transform(same, lambda x: x["at"]))).drop("found")
    steps = F.transform("starts", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("starts", i + 1) - at, F.lit(window))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def _share(part: str, whole: str, limit: float) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole) * limit), F.lit(0.0))


def judge(measured: DataFrame, min_words: int = 10, repeat_percent: int = 20, symbols_per_word: float = 0.1,
          capitals: float = 0.5, dup_lines: float = 0.3, trusted_below: float = 1.0,
          suspect_above: float = 2.0) -> DataFrame:
    """Add `base_failed`, `severity`, `host_rate` and `kept` to measured documents.

    A document fails outright when it has under `min_words` words or over `repeat_percent` percent repeated words.
    `severity` is its largest measure as a multiple of that measure's limit (symbols per word, share of capital
    letters, share of repeated lines).  A host's failure rate is shrunk by a beta prior fitted to all hosts by
    moments, and judged by how far it lies from the prior's mean: ordinary hosts keep documents up to severity 1, trusted
    ones (`trusted_below` or more standard deviations of the prior below it) up to 2, suspect ones (`suspect_above` or
    more above it) up to 0.5, so clean documents stay whatever their host's record.
    """
    df = measured.withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")),
        "severity": F.greatest(_share("n_symbols", "n_words", symbols_per_word),
                               _share("n_capitals", "word_chars", capitals),
                               _share("n_dup_lines", "n_lines", dup_lines))})
    failed = (F.col("base_failed") | (F.col("severity") > 1)).cast("long")
    hosts = df.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed).alias("bad"))
    spread = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.sum("n").alias("n"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares")).first()
    mean = min(max(spread["mean"] or 0.0, 1e-4), 1 - 1e-4)
    variance = max((spread["squares"] or 0.0) / (spread["n"] or 1) - mean * mean, 1e-9)
    weight = min(max(mean * (1 - mean) / variance - 1, 2.0), 1000.0)
    # At most 1000 hosts hold a thousandth of the documents each.  They are broadcast, so that none fills one task.
    is_large = F.col("n") * 1000 >= (spread["n"] or 1)
    hosts = hosts.select("host", is_large.alias("is_large"), ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))
    deviation = (mean * (1 - mean) / (weight + 1)) ** 0.5
    allowed = (F.when(F.col("host_rate") <= mean - trusted_below * deviation, 2.0)
               .when(F.col("host_rate") >= mean + suspect_above * deviation, 0.5).otherwise(1.0))
    large, small = (hosts.where(which).drop("is_large") for which in ("is_large", "not is_large"))
    rest = df.join(F.broadcast(large), "host", "left_anti")
    return (df.join(F.broadcast(large), "host").unionByName(rest.join(small, "host"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("severity") <= allowed)))


def host_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """Measures and verdict of every document: one row for each row of `docs`, none for an empty table."""
    return judge(written(measures(docs), "measures"), **limits)


def keep_good(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of `docs`, all columns, without the doc_ids that the host-aware rules reject."""
    rejected = host_quality(docs, **limits).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
