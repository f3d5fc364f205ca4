"""Exact removal of text that an earlier document already holds, by refined suffix buckets.

A string of `length` bytes is repeated if it also starts in a document with a smaller id.  Suffixes are bucketed by
one q-gram inside their first `length` bytes, the one that a hash puts first, so equal strings share a bucket wherever
they are.  Neighbouring suffixes with the same q-gram travel together as a run.

1. Runs that equal a whole run of an earlier document are repeated throughout and need no sorting.
2. The other runs of a shared bucket are refined: suffixes start in buckets of their first eight bytes, and are sorted
   again by the bucket that begins where their known prefix ends.  Each pass uses the buckets of the last one, so the
   known prefix doubles until it covers `length` bytes.
3. The repeated suffixes of each document are united and cut out of its text.

Very frequent q-grams are counted beforehand and used only where a string has no other, so text around a common passage
spreads over many buckets, and the passage itself is the same run everywhere.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.hashing import mix
from reelgraph.llm.storage import written

GRAM = 16
#: Most suffixes in a run; a run's place in a text is start * 256 + number of suffixes.
MOST = 64
COMMON = np.uint64(1 << 63)
FACTOR = 0x9E3779B97F4A7C15
CHUNK = 1 << 18
#: A q-gram is frequent from this share of all runs on, so there are at most as many frequent ones.
RARE = 20_000

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def words_of(raw: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = raw + bytes(16 - len(raw) % 8)
    out = np.empty(len(padded), np.uint64)
    for k in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)
        out[k::8][:len(part)] = part
    return out[:len(raw)]


class Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(FACTOR, -1, 1 << 64)
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, FACTOR, np.uint64)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, inverse, np.uint64)]), dtype=np.uint64)
        return self.up, self.down


class Common:
    """Tells the frequent q-grams from others."""

    def __init__(self, grams: list[int]) -> None:
        self.grams = np.sort(np.array(grams, np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.grams & np.uint64((1 << 20) - 1)] = True

    def mark(self, grams: np.ndarray) -> np.ndarray:
        if len(self.grams):
            at = np.flatnonzero(self.maybe[grams & np.uint64((1 << 20) - 1)])
            at = at[self.grams[np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)] == grams[at]]
            grams[at] |= COMMON
        return grams


def runs_of(texts: list[bytes], length: int, common: Common, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of all texts: (text number, start, suffixes, q-gram, hash of the run's bytes)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    raw = b"".join(texts)
    valid = np.maximum(sizes - length + 1, 0)
    at = np.repeat(ends - sizes - np.cumsum(valid) + valid, valid) + np.arange(valid.sum())
    if not len(at):
        return at, at, at, at.astype(np.uint64), at.astype(np.uint64)
    loaded = mix(words_of(raw))
    first = common.mark(mix(loaded[:-8] + np.uint64(3) * loaded[8:]) & ~COMMON)
    span, least = 1, first
    while 2 * span <= length - GRAM + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = length - GRAM + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])[at] if rest else least[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % MOST == 0
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(at)))
    start = at[begin]
    up, down = powers.of(len(raw) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(loaded * up[:len(loaded)], dtype=np.uint64)])
    content = mix((total[start + count + length - 8] - total[start]) * down[start] + count.astype(np.uint64))
    text = np.searchsorted(ends, start, "right")
    return text, start - (ends - sizes)[text], count, least[begin], content


def batch_runs(batch: pd.DataFrame, length: int, common: Common, powers: Powers) -> pd.DataFrame:
    """Runs of a batch of documents: (doc, place, gram, content).

    Long texts are read through windows that share `length` - 1 bytes, so each string starts in exactly one of them.
    """
    parts, texts, ids, offsets, size = [], [], [], [], 0

    def flush() -> None:
        text, start, count, gram, content = runs_of(texts, length, common, powers)
        parts.append((np.array(ids, np.int64)[text], (np.array(offsets, np.int64)[text] + start) * 256 + count, gram, content))

    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        raw = (text or "").encode("utf-8", "surrogatepass")
        for begin in range(0, len(raw) - length + 1, CHUNK):
            texts.append(raw[begin:begin + CHUNK + length - 1])
            ids.append(doc_id)
            offsets.append(begin)
            size += len(texts[-1])
            if size >= CHUNK:
                flush()
                texts, ids, offsets, size = [], [], [], 0
    if texts:
        flush()
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, t) for t in ("i8", "i8", "u8", "u8")]
    return pd.DataFrame(dict(zip(("doc", "place", "gram", "content"), columns)))


def portions(batches: Iterator[pd.DataFrame], most: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """The batches cut to about `most` characters of text each, so that memory does not follow the length of texts."""
    for batch in batches:
        part = batch["text"].map(len, na_action="ignore").fillna(0).cumsum() // most
        for _, rows in batch.groupby(part):
            yield rows


def repeated_runs(doc: np.ndarray, gram: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, ...]:
    """An order of runs by bucket, and, in that order, which equal a run of an earlier document and where runs differ."""
    order = np.lexsort((doc, content, gram))
    doc, gram, content = doc[order], gram[order], content[order]
    new = np.ones(len(order), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
    first = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
    return order, doc > first, new


def pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    n, out, at = len(raw) // sum(np.dtype(k).itemsize for k in kinds), [], 0
    for kind in kinds:
        out.append(np.frombuffer(raw, kind, n, at))
        at += out[-1].nbytes
    return out


def common_grams(docs: DataFrame, length: int) -> list[int]:
    """Q-grams that own at least one of `RARE` runs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none, powers = Common([]), Powers()
        for batch in portions(batches):
            grams, counts = np.unique(batch_runs(batch, length, none, powers)["gram"].to_numpy(np.uint64), return_counts=True)
            kept = counts >= max(8, counts.sum() // RARE)
            kept_grams = np.append(grams[kept], np.uint64(0)).view(np.int64)
            yield pd.DataFrame({"gram": kept_grams, "n": np.append(counts[kept], counts.sum())})  # 0 stands for all

    found = written(docs.mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = found.where("gram = 0").first()
    least = max(1000, total["n"] // RARE) if total else 0
    return [r["gram"] for r in found.where((F.col("gram") != 0) & (F.col("n") >= least)).collect()]


def whole_runs(docs: DataFrame, length: int, common: list[int], buckets: int) -> DataFrame:
    """(doc_id, place, bucket) of repeated runs, with a null bucket, and of runs that share a bucket with other ones."""
    def shuffled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, powers = Common(common), Powers()
        for batch in portions(batches):
            runs = batch_runs(batch, length, known, powers)
            doc, place, gram, content = (runs[c].to_numpy() for c in runs)
            order, repeated, _ = repeated_runs(doc, gram, content)
            gone, kept = order[repeated], np.sort(order[~repeated])
            rows = []
            to = (mix(doc[gone].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            for bucket, at in _by(to, gone, buckets):
                rows.append((bucket, True, pack(doc[at], place[at])))
            to = (gram[kept] % np.uint64(buckets)).astype(np.int64)
            for bucket, at in _by(to, kept, buckets):
                # 40 bits tell a bucket's grams apart, as a rare clash only costs a sort; the content decides, so it goes whole.
                rest = gram[at] // np.uint64(buckets)
                rows.append((bucket, False, pack(doc[at], place[at], rest.astype(np.uint32), (rest >> np.uint64(32)).astype(np.uint8),
                                                 content[at])))
            yield pd.DataFrame(rows, columns=["part", "gone", "runs"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        gone = [unpack(x, "i8", "i8") for x in group["runs"][group["gone"]]]
        kept = [unpack(x, "i8", "i8", "u4", "u1", "u8") for x in group["runs"][~group["gone"]]]
        out = [pd.DataFrame({"doc_id": doc, "place": place}) for doc, place in gone]
        if kept:
            doc, place, low, high, content = map(np.concatenate, zip(*kept))
            gram = low + (high.astype(np.uint64) << np.uint64(32))
            order, repeated, new = repeated_runs(doc, gram, content)
            doc, place, gram = doc[order], place[order], gram[order]
            out.append(pd.DataFrame({"doc_id": doc[repeated], "place": place[repeated]}))
            edge = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            sizes = np.diff(np.append(edge, len(gram)))
            mixed = (np.add.reduceat(new.astype(np.int64), edge) > 1) & (np.minimum.reduceat(doc, edge) < np.maximum.reduceat(doc, edge))
            refine = np.repeat(mixed, sizes) & ~repeated
            out.append(pd.DataFrame({"doc_id": doc[refine], "place": place[refine], "bucket": gram[refine].astype(np.int64) * buckets + int(group["part"].iloc[0])}))
        frame = pd.concat(out, ignore_index=True)
        return frame.assign(bucket=frame["bucket"].astype("Int64") if "bucket" in frame else pd.array([None] * len(frame), "Int64"))

    return (docs.mapInPandas(shuffled, "part long, gone boolean, runs binary")
            .groupBy("part").applyInPandas(compare, "doc_id long, place long, bucket long"))


def _by(to: np.ndarray, rows: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows that go to each bucket, in their order."""
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, rows[order[edges[bucket]:edges[bucket + 1]]]


def refined_buckets(raw: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the suffixes at `starts`: equal if and only if their first `length` bytes are.

    Suffixes are first bucketed by eight bytes.  A pass sorts those of shared buckets by the bucket that begins where
    their known prefix ends; a suffix that is alone in its bucket is settled.
    """
    _, pointer, size = np.unique(words_of(raw), return_inverse=True, return_counts=True)
    known = 8
    while known < length:
        step = min(known, length - known)
        later = np.append(pointer[step:], np.full(step, -1)) + 1
        shared = np.flatnonzero(size[pointer] > 1)
        _, inverse, counts = np.unique(pointer[shared] * (len(size) + 1) + later[shared], return_inverse=True, return_counts=True)
        pointer = pointer.copy()
        pointer[shared] = len(size) + inverse
        size = np.append(size, counts)
        used, pointer = np.unique(pointer, return_inverse=True)
        size = size[used]
        known += step
    return pointer[starts]


def refine(group: pd.DataFrame, length: int, at_once: int = 1_000_000) -> pd.DataFrame:
    """(doc_id, place) of the repeated suffixes among runs given with their bytes, refined some buckets at a time."""
    group = group.sort_values("bucket", kind="stable")
    part = (group["piece"].map(len).cumsum() // at_once).groupby(group["bucket"]).transform("first")
    return pd.concat([_refined(rows, length) for _, rows in group.groupby(part)], ignore_index=True)


def _refined(group: pd.DataFrame, length: int) -> pd.DataFrame:
    sizes = group["piece"].map(len).to_numpy(np.int64)
    counts = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    starts = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    doc = np.repeat(group["doc_id"].to_numpy(np.int64), counts)
    bucket = refined_buckets(b"".join(group["piece"]), starts, length)
    order = np.lexsort((doc, bucket))
    edge = np.append(True, bucket[order][1:] != bucket[order][:-1])
    repeated = np.zeros(len(doc), bool)
    repeated[order] = doc[order] > doc[order][np.flatnonzero(edge)][np.cumsum(edge) - 1]
    run = np.repeat(np.arange(len(group)), counts)
    before = np.append(False, repeated[:-1] & (run[1:] == run[:-1]))
    after = np.append(repeated[1:] & (run[1:] == run[:-1]), False)
    first, last = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
    place = (group["place"].to_numpy(np.int64) // 256)[run[first]] + starts[first] - begin[run[first]]
    return pd.DataFrame({"doc_id": doc[first], "place": place * 256 + last - first + 1})


def cut(text: bytes, places: np.ndarray, length: int) -> tuple[int, int, int, str]:
    """Bytes, removed bytes, removed spans and the hash of what is left, for a text with repeated suffixes at `places`."""
    places = np.sort(places)
    places = places[places // 256 < len(text)]
    start = places // 256
    end = np.maximum.accumulate(np.minimum(start + places % 256 + length - 1, len(text)))
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
    last = np.append(first[1:], len(start))[:len(first)] - 1
    kept, removed, done = hashlib.sha256(), 0, 0
    for begin, stop in zip(start[first].tolist(), end[last].tolist()):
        kept.update(memoryview(text)[done:begin])
        removed, done = removed + stop - begin, stop
    kept.update(memoryview(text)[done:])
    return len(text), removed, len(first), kept.hexdigest()


def _with_text(docs: DataFrame, places: DataFrame, broadcast_ids: int) -> DataFrame:
    """Compressed texts of the documents in `places` (one row for each), joined to them; few ids are broadcast."""
    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [zstandard.compress((text or "").encode("utf-8", "surrogatepass"), 1) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "raw": raw})

    ids = places.select("doc_id")
    return (docs.join(F.broadcast(ids) if ids.count() <= broadcast_ids else ids, "doc_id", "left_semi")
            .mapInPandas(compressed, "doc_id long, raw binary").join(places, "doc_id"))


def remove_repeats(docs: DataFrame, length: int = 50, bucket_bytes: int = 12_000_000, broadcast_ids: int = 4_000_000) -> DataFrame:
    """One row, by the columns of `RESULT`, for every row of `docs` (doc_id, text; other columns are ignored).

    Each byte covered by a `length`-byte string that also starts in a document with a smaller id is removed; strings
    are judged on the input.  Null texts are empty and texts under `length` bytes stay whole.  Rows with a null id are
    returned whole.  Rows that repeat a doc_id are one document: what is repeated at a place of one is removed there from all.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(size / bucket_bytes))
    found = written(whole_runs(named, length, common_grams(named, length), buckets), "runs")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for doc_id, text, places, grams in batch.iloc[at:at + 200].itertuples(index=False):
                    raw = zstandard.decompress(text)
                    rows += [(gram, doc_id, place, piece) for gram, place in zip(grams.tolist(), places.tolist())
                             if len(piece := raw[place // 256:place // 256 + place % 256 + length - 1]) >= length]
                yield pd.DataFrame(rows, columns=["bucket", "doc_id", "place", "piece"])

    shared = found.where("bucket is not null")
    parts = max(partitions, math.ceil(shared.count() * (length + 20) / bucket_bytes * 4))
    wanted = written(shared.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("bucket").alias("grams")), "shared")
    refined = (_with_text(named, wanted, broadcast_ids)
               .mapInPandas(pieces, "bucket long, doc_id long, place long, piece binary")
               .withColumn("part", F.pmod(F.xxhash64("bucket"), F.lit(parts)))
               .groupBy("part").applyInPandas(lambda group: refine(group, length), "doc_id long, place long"))
    places = written(found.where("bucket is null").select("doc_id", "place").union(refined)
                     .groupBy("doc_id").agg(F.collect_list("place").alias("places")), "repeats")

    def cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *cut(zstandard.decompress(text), places, length)) for doc_id, text, places in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in RESULT.split(", ")])

    raw = F.coalesce("text", F.lit("")).cast("binary")
    ids = places.select("doc_id")
    untouched = (docs.join(F.broadcast(ids) if ids.count() <= broadcast_ids else ids, "doc_id", "left_anti")
                 .select("doc_id", F.octet_length(raw).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit(0).cast("long").alias("n_spans"), F.sha2(raw, 256).alias("kept_sha256")))
    return untouched.union(_with_text(named, places, broadcast_ids).mapInPandas(cut_all, RESULT))
