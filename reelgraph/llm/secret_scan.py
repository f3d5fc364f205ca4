"""Secret scanning with a random forest that removes false positives.

A pattern finds every string that could be a credential: long ones anywhere, and any value assigned to a credential's
name.  The forest then judges each finding by its length, character
transitions, dictionary coverage, path and neighbouring words.  All steps are Spark SQL functions and Spark ML.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.storage import written

_NAME = r"(?i:token|secret(?:[_-]?key)?|(?:api|access|private)[_-]?key|passw(?:or)?d|passphrase|pwd|credential|authorization|bearer)"
_TOKEN = "[A-Za-z0-9_+/=.~-]"
_DIGIT = "(?=[A-Za-z_+/=.~-]*+[0-9])"
#: A value assigned to a credential's name, of any length: up to the closing quote, or to a space, quote or '<'.
ASSIGNED = (r"(?<=[\s\"'`:=>])(?<=[:=>][\s\"'`:=>]{0,8})(?<=" + _NAME + r"[\"'`]?[\s:=>]{1,8}[\"'`]?)(?:"
            r"(?<=\")(?:[^\"\\\r\n]++|\\.){1,200}+(?=\")|(?<=')(?:[^'\\\r\n]++|\\.){1,200}+(?=')|(?<=`)[^`\r\n]++(?=`)"
            r"|(?![=:>])[^\s\"'`<]*[^\s\"'`<,;.)\]}>])")
#: Strings of 16 or more token characters with a digit.  Possessive, and tried only where such a string begins.
#: name=value is split at the first '=' if the value could be a credential by itself.
_LONG = (f"(?<!{_TOKEN}){_DIGIT}(?![A-Za-z0-9_+/.~-]{{1,64}}+={_DIGIT}{_TOKEN}{{16}})(?![A-Za-z0-9_+/.~-]{{0,40}}{_NAME}=){_TOKEN}{{16,}}+"
         f"|(?<==)(?<=(?<!{_TOKEN})[A-Za-z0-9_+/.~-]{{1,64}}=){_DIGIT}{_TOKEN}{{16,}}+"
         f"|(?<!{_TOKEN})(?=[A-Za-z_+/.~-]*+[0-9])[A-Za-z0-9_+/.~-]{{16,64}}+(?==)")
CANDIDATE = f"{ASSIGNED}|{_LONG}"
#: Names that a credential is commonly assigned to, directly before it.
KEY_NAME = _NAME + r"[\s\"'`:=>]{1,10}$"
NUMBERS = ["length", "transitions", "letter_pairs", "distinct_chars", "digits", "hex", "separators", "coverage"]
WORDS = ["path", "word_before", "word_after"]


def candidates(docs: DataFrame, path: str = "source", context: int = 60) -> DataFrame:
    """(doc_id, start, value, before, after, path) of every possible credential in whole texts.

    `start` counts characters from 0; `before` and `after` are up to `context` characters up to the next candidate.
    Null texts have none; repeated rows are scanned one by one.
    """
    text = docs.select("doc_id", F.col(path).cast("string").alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
    parts = text.withColumns({"values": F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                              "gaps": F.split("text", CANDIDATE, -1), "hash": F.xxhash64("text")}).drop("text")
    found = F.transform("values", lambda v, i: F.struct(
        v.alias("value"), F.right(F.get("gaps", i), F.lit(context)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(context)).alias("after"), F.length(F.get("gaps", i)).alias("gap")))
    # Rows of one text share a window.  Each repeated row adds its sizes once more, so the sum is divided by their number.
    rows = Window.partitionBy("doc_id", "hash").orderBy("at")
    earlier = F.sum(F.col("found.gap") + F.length("found.value")).over(rows.rangeBetween(Window.unboundedPreceding, -1))
    copies = F.count("*").over(rows.rangeBetween(0, 0))
    start = F.coalesce(earlier / copies, F.lit(0)).cast("long") + F.col("found.gap")
    return (parts.select("doc_id", "path", "hash", F.posexplode(found).alias("at", "found"))
            .select("doc_id", start.alias("start"), "found.value", "found.before", "found.after", "path"))


def dictionary(docs: DataFrame, least_docs: int = 5) -> DataFrame:
    """Lower-case words (word) of 3 to 20 letters that `least_docs` or more documents hold."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word").between(3, 20))
            .groupBy("word").count().where(F.col("count") >= least_docs).select("word"))


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add the columns of NUMBERS and WORDS to findings (value, before, after, path).

    The word before is the one before a credential's name, if there is one.  The name itself is no feature: rules label
    findings by it, and a forest that saw it would miss every secret that stands without a name.
    """
    letters = F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    known = (findings.select("value").distinct().select("value", F.explode(letters).alias("word")).join(words, "word")
             .groupBy("value").agg(F.sum(F.length("word")).alias("known")))
    last_word = F.lower(F.regexp_extract(F.regexp_replace("before", KEY_NAME, ""), r"(\w{1,40})\W*$", 1))
    return (findings.join(known, "value", "left").withColumns({
        "length": F.least(F.length("value"), F.lit(200)).cast("double"),
        "transitions": _share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "letter_pairs": _share(r"(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "distinct_chars": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(64)),
        "digits": _share("[0-9]"), "hex": F.col("value").rlike("(?i)^[0-9a-f]*[a-f][0-9a-f]*$").cast("double"),
        "separators": _share("[_+/=.~-]"), "coverage": F.coalesce(F.col("known") / F.length("value"), F.lit(0.0)),
        "path": F.coalesce("path", F.lit("")), "word_before": F.coalesce(last_word, F.lit("")),
        "word_after": F.coalesce(F.lower(F.regexp_extract("after", r"^\W*(\w{1,40})", 1)), F.lit(""))}).drop("known"))


def rule_labels(featured: DataFrame) -> DataFrame:
    """Add `label` to findings that rules can judge, and drop the others.

    1: assigned to a credential's name and not a number or only words; 0: a plain number, the host of a mail address,
    or mostly dictionary words.
    """
    named = F.col("before").rlike(KEY_NAME)
    worded = (F.col("coverage") >= 0.5) & ~(named & F.col("value").rlike("[0-9]"))
    plain = F.col("value").rlike("^[0-9._+/=~-]*$") | F.col("before").endswith("@") | worded
    return (featured.withColumn("label", F.when(plain, 0.0).when(named, 1.0))
            .where("label is not null"))


def train(labelled: DataFrame, sample: int = 20_000, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """A forest fitted to labelled findings with features; None unless both labels, 0 and 1, occur.

    At most `sample` findings of each label are used, chosen by a hash of the finding.
    """
    order = [F.xxhash64("value", "before", "after"), F.col("value"), F.col("before"), F.col("after")]
    chosen = [labelled.where(F.col("label") == label).orderBy(*order).limit(sample) for label in (0.0, 1.0)]
    both = written(chosen[0].union(chosen[1]).select("label", *NUMBERS, *WORDS), "findings").coalesce(8)
    if both.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=NUMBERS + WORDS, outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.3", seed=1)
    return Pipeline(stages=[hasher, forest]).fit(both)


def scan(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """(doc_id, start, value, probability, is_secret) of every possible credential in `docs`.

    `labelled` holds judged findings (value, before, after, path, label: 1 for a real secret); without it, the corpus's
    own findings are used, as far as rules can judge them.  If there are no findings of both kinds to learn from, the
    rules decide.  A table without candidates gives an empty result.
    """
    words = written(dictionary(docs), "dictionary")
    found = written(with_features(written(candidates(docs, path), "candidates"), words), "featured")
    model = train(rule_labels(found) if labelled is None else with_features(labelled, words))
    if model is None:
        ruled = rule_labels(found).select("doc_id", "start", "value", F.col("label").alias("probability")).distinct()
        judged = found.select("doc_id", "start", "value").join(ruled, ["doc_id", "start", "value"], "left").na.fill(0.0, ["probability"])
    else:
        judged = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "value", "probability", (F.col("probability") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, mark: str = "[secret]", broadcast_docs: int = 200_000, **options) -> DataFrame:
    """The rows of `docs`, all columns, with every secret in `text` replaced by `mark`.

    Secrets of eight or more characters are replaced wherever they occur, shorter ones where they were found and
    wherever they stand as a whole word.
    """
    found = F.collect_set(F.struct("start", "value"))
    secrets = written(scan(docs, **options).where("is_secret").groupBy("doc_id").agg(found.alias("__secrets")), "secrets")
    if secrets.count() <= broadcast_docs:
        secrets = F.broadcast(secrets)

    def cut(text: Column, secret: Column) -> Column:
        start, size = secret["start"].cast("int"), F.length(secret["value"])
        rest = F.substring(text, start + size + 1, F.length(text))
        return F.when(F.substring(text, start + 1, size) == secret["value"], F.concat(F.left(text, start), F.lit(mark), rest)).otherwise(text)

    # From the last place to the first, so that places stay valid; then the longest go first, as one may be part of another.
    placed = F.aggregate(F.reverse(F.array_sort("__secrets")), F.col("text"), cut)
    values = F.array_distinct(F.transform("__secrets", lambda s: s["value"]))
    ordered = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))

    def cut_everywhere(text: Column, value: Column) -> Column:
        quoted = F.concat(F.lit(r"(?<!\w)\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\w)"))
        return (F.when(F.length(value) >= 8, F.replace(text, value, F.lit(mark)))
                .otherwise(F.regexp_replace(text, quoted, F.lit(re.sub(r"([\\$])", r"\\\1", mark)))))

    clean = F.aggregate(ordered, placed, cut_everywhere)
    joined = docs.join(secrets, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)
