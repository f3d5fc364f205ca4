"""Personal data by fixed forms and by the contexts in which such data stand.

Addresses, numbers and cards of a fixed form are the seeds.  The words around seeds induce lexical patterns.  Patterns
and instances form a graph that Spark scores in rounds: a pattern is as good as the share of known data among what it
surrounds, and an instance of no fixed form is accepted when good patterns surround it; it then counts as known in the
next round.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.storage import written

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What may be personal data without having a fixed form, with the kinds that it can be.
SHAPES = {
    "number": (re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])"), ("card", "phone")),
    "spelled": (re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63})+"), ("email",)),
    "colons": (re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){3,7}(?![\w:])"), ("ip",)),
}
SPAN = "struct<start:long,kind:int,end:long>"
FOUND = (f"doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans array<{SPAN}>, "
         "instances array<struct<start:long,end:long,value:long,kind:int,shape:string,patterns:array<string>>>")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, found from each @ outwards, so that long words cost no repeated tries."""
    free, at = 0, text.find("@")
    while at >= 0:
        host = HOST.match(text, at + 1)
        if host:
            begin = at
            while begin > free and LOCAL_PART.match(text[max(free, begin - 64):begin]):
                begin = max(free, begin - 64)
            edge = max(free, begin - 64)
            begin = edge + LOCAL_PART.search(text[edge:begin]).start()
            if begin < at:
                yield begin, host.end()
                free = host.end()
        at = text.find("@", max(at + 1, free))


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data of a fixed form, in order."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """Two words before, and the words before and after; digits are alike."""
    before = re.sub("[0-9]", "0", text[max(0, start - 80):start]).lower().split()[-2:]
    after = re.sub("[0-9]", "0", text[end:end + 40]).lower().split()[:1]
    out = []
    if len(before) == 2:
        out.append(" ".join(before) + " _")
    if before and after:
        out.append(f"{before[-1]} _ {after[0]}")
    return out


def instances(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Known data (with a kind) and strings that may be personal data (with a shape), each with its patterns."""
    found = [(start, end, kind, None) for start, kind, end in spans]
    taken = sorted((start, end) for start, _, end in spans)
    for shape, (pattern, _) in SHAPES.items():
        k, free = 0, 0
        for m in pattern.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                free, k = taken[k][1], k + 1
            if not (k < len(taken) and taken[k][0] < m.end()) and m.start() >= free:
                found.append((m.start(), m.end(), None, shape))
    return [{"start": start, "end": end, "value": xxhash.xxh3_64_intdigest(text[start:end].encode("utf-8", "replace")) >> 1,
             "kind": kind, "shape": shape, "patterns": patterns_around(text, start, end)} for start, end, kind, shape in found]


def scan_fixed_forms(docs: DataFrame) -> DataFrame:
    """One row, by the columns of `FOUND`, for every row of `docs`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "text_key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "instances"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                spans = fixed_forms(text)
                told = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
                rows.append((doc_id, xxhash.xxh3_64_intdigest(f"{doc_id} {text}".encode("utf-8", "replace")) >> 1,
                             *(sum(kind == k for _, kind, _ in spans) for k in range(4)), hashlib.sha256(told.encode()).hexdigest(),
                             [dict(zip(("start", "kind", "end"), span)) for span in spans], instances(text, spans)))
            yield pd.DataFrame(rows, columns=names)
    return docs.select("doc_id", "text").mapInPandas(run, FOUND)


def discover(found: DataFrame, rounds: int = 3, support: int = 5, threshold: float = 0.8) -> DataFrame:
    """(value, kind) of instances without a fixed form that good patterns surround.

    A pattern's worth for a kind is the share of that kind among the different values which it surrounds, with one
    doubtful value added; it counts from `support` known values on.  An instance needs patterns that together reach
    `threshold`, for a kind that its shape allows.
    """
    links = written(found.select(F.explode("instances").alias("i")).select("i.value", "i.kind", "i.shape", F.explode("i.patterns").alias("pattern"))
                    .groupBy("pattern", "value").agg(F.min("kind").alias("kind"), F.min("shape").alias("shape")), "links")
    allowed = F.create_map(*[x for shape, (_, kinds) in SHAPES.items()
                             for x in (F.lit(shape), F.array(*[F.lit(KINDS.index(k)) for k in kinds]))])
    accepted = links.sparkSession.createDataFrame([], "value long, new_kind int")
    for _ in range(rounds):
        known = F.coalesce("kind", "new_kind")
        worth = (links.join(accepted, "value", "left").groupBy("pattern")
                 .agg(F.count("*").alias("n"), F.array(*[F.count_if(known == k) for k in range(len(KINDS))]).alias("of"))
                 .select("pattern", "n", F.posexplode("of").alias("new_kind", "hits"))
                 .where((F.col("hits") >= support) & (F.col("hits") > 0.5 * F.col("n")))
                 .select("pattern", "new_kind", (F.col("hits") / (F.col("n") + 1)).alias("worth")))
        scored = (links.where("kind is null").join(worth, "pattern").where(F.array_contains(allowed[F.col("shape")], F.col("new_kind")))
                  .groupBy("value", "new_kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("worth"))))).alias("score"))
                  .where(F.col("score") >= threshold))
        accepted = written(scored.groupBy("value").agg(F.max_by("new_kind", F.struct("score", "new_kind")).alias("new_kind")), "accepted")
        if accepted.isEmpty():
            break
    return accepted.withColumnRenamed("new_kind", "kind")


def find_personal_data(docs: DataFrame, **options: float) -> DataFrame:
    """One row for every row of `docs` (doc_id, text; other columns are ignored).

    Columns: doc_id, the number of fixed forms by kind (n_email, n_ip, n_card, n_phone), the hash of their list
    (base_sha256), and `spans`: fixed forms and discovered data as (start, kind, end), in order.  Kinds are numbered as
    in `KINDS`; positions count characters from 0 and ends are exclusive.  Null texts count as empty.
    """
    found = written(scan_fixed_forms(docs), "found")
    new = (found.select("text_key", F.explode("instances").alias("i")).where("i.kind is null")
           .select("text_key", "i.start", "i.end", "i.value").join(discover(found, **options), "value")
           .groupBy("text_key").agg(F.collect_set(F.struct("start", F.col("kind").cast("int").alias("kind"), "end")).alias("new")))
    return (found.drop("instances").join(new, "text_key", "left")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                    F.array_sort(F.concat("spans", F.coalesce("new", F.array().cast(f"array<{SPAN}>")))).alias("spans")))


def spans_text() -> Column:
    """`spans` as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
