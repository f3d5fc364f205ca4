"""CSV ingest with declared schemas and a quarantine for lines that do not fit.

The exports are UTF-8 CSV with a header line, comma separators, strings in
double quotes with inner quotes doubled, and nulls written as empty *unquoted*
fields.  Spark would normally read both an empty unquoted field and a quoted
empty string as null; a null marker that never occurs in the data keeps them
apart, so ``""`` stays an empty string and only the unquoted empty field is
null.

Reading is PERMISSIVE with a corrupt-record column: a line with too few or too
many fields, or a value that does not parse as its declared type, is not
dropped or altered but routed, with its text, to the quarantine.

Files are read by byte ranges, so one large file is shared by many tasks.
Quoted strings may hold line breaks, so whether a line starts a record depends
on all lines before it.  Each line either opens a value, closes one or leaves
things as they are; these effects are summed up for each range first, then over
the ranges of a file, which tells every range how it starts.  Only the lines of
ranges in which a value goes on over a line break are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.sources.tables import SCHEMAS, TableStore

CORRUPT = "_corrupt_record"
# Never appears in real exports; makes only unquoted empty fields null.
NULL_MARKER = "\u0000"


# The inside of a quoted value, up to its closing quote or the end of the line.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+'
# A line that starts outside of quotes and ends inside, and one that does both inside.
OPENS = rf'\A{_FIELDS}"{_INSIDE}\z'
GOES_ON = rf'\A{_INSIDE}(?:"[^,]*+,{_FIELDS}"{_INSIDE})?+\z'
BLANK = r"^[\x00-\x20]*\z"


def _with_state(rows: DataFrame, group: list[str], order: str, entry: Column) -> DataFrame:
    """``rows`` with ``before`` and ``after``: whether a quoted value is open at their start and end.

    ``opens`` and ``goes_on`` say how a row ends that starts outside and inside a value, and ``entry`` how each group
    starts.  Where both agree, what was before doesn't matter; from the last such row on, only rows that turn one state
    into the other count.
    """
    by = Window.partitionBy(*group).orderBy(order)
    turned = F.sum((F.col("opens") & ~F.col("goes_on")).cast("int")).over(by)
    rows = rows.withColumn("turns", turned).withColumn("entry", entry)
    fixed = F.when(F.col("opens") == F.col("goes_on"), F.struct(F.col("opens").alias("state"), "turns"))
    rows = rows.withColumn("fixed", F.last(fixed, True).over(by))
    odd = (F.col("turns") - F.coalesce("fixed.turns", F.lit(0))) % 2 == 1
    return (rows.withColumn("after", F.coalesce("fixed.state", "entry") != odd)
            .withColumn("before", F.coalesce(F.lag("after").over(by), "entry")).drop("turns", "fixed", "entry"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of every record of the files, line breaks in quoted values included."""
    group = ["file", "block"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), F.col("value").rlike(OPENS).alias("opens"),
                     F.col("value").rlike(GOES_ON).alias("goes_on")))
    store = TableStore(spark)
    # One row for each range.  Where no line opens a value, the range ends inside one only if it is one from end to end.
    ranges = store.write("csv_ranges", lines.groupBy(*group).agg(F.max("opens").alias("broken"), F.min("goes_on").alias("goes_on")))
    broken = ranges.where("broken").select(*group)
    if broken.isEmpty():
        return lines.select(F.col("value").alias("record"))
    ends = None
    for name, entry in (("opens", False), ("goes_on", True)):
        state = _with_state(lines.join(broken, group, "left_semi"), group, "row", F.lit(entry))
        end = state.groupBy(*group).agg(F.max(F.struct("row", "after")).alias("end")).select(*group, F.col("end.after").alias(name))
        ends = end if ends is None else ends.join(end, group)
    calm = ranges.where("not broken").select(*group, F.lit(False).alias("opens"), "goes_on")
    starts = store.write("csv_range_starts", _with_state(ends.unionByName(calm), ["file"], "block", F.lit(False))
                         .select(*group, F.col("before").alias("entered")))
    touched = ranges.join(starts, group).where("broken or entered").select(*group, "entered")

    by_row = Window.partitionBy(*group).orderBy("row")
    parts = _with_state(lines.join(touched, group), group, "row", F.col("entered"))
    parts = store.write("csv_parts", parts.withColumn("n", F.sum((~F.col("before")).cast("int")).over(by_row))
                        .select(*group, "row", "n", "value"))
    # Lines before a range's first record belong to the last record of an earlier range.
    last = F.last(F.when(F.col("most") > 0, F.struct(F.col("block").alias("of"), F.col("most").alias("n"))), True)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    owners = parts.groupBy(*group).agg(F.max("n").alias("most")).select(*group, last.over(earlier).alias("owner"))
    own = F.when(F.col("n") > 0, F.struct(F.col("block").alias("of"), "n")).otherwise(F.col("owner"))
    lines_of = F.array_sort(F.collect_list(F.struct("block", "row", "value")))
    joined = (parts.join(owners, group).groupBy("file", own.alias("record_id")).agg(lines_of.alias("lines"))
              .select(F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("record")))
    return lines.join(touched, group, "left_anti").select(F.col("value").alias("record")).union(joined)


def read_csv_with_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV ``path`` with ``schema``; return ``(rows, quarantine)``.

    ``quarantine`` has one row per rejected record: ``line`` (its text) and ``reason``.  Header lines are skipped
    wherever they stand, as joined exports repeat them.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    record = F.regexp_replace("record", r"\r\z", "")
    parsed = (csv_records(spark, path).select(record.alias("record")).where(F.col("record") != ",".join(schema.fieldNames()))
              .select("record", F.from_csv("record", f"{fields}, {CORRUPT} string", options).alias("row")))
    # Written once, so that both results come from one reading.
    parsed = TableStore(spark).write("csv_parsed", parsed)
    blank = F.col("record").rlike(BLANK)
    fits = ~blank & F.col(f"row.{CORRUPT}").isNull()
    good = parsed.where(fits).select(*[F.col(f"row.{f.name}") for f in schema.fields])
    return good, parsed.where(~fits).select(F.col("record").alias("line"), F.when(blank, "blank_line").otherwise("does_not_fit_schema").alias("reason"))


def read_table_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Read one of the raw tables (``movies``, ``ratings``, ``tags``, ...) from CSV."""
    return read_csv_with_quarantine(spark, path, SCHEMAS[table])
