"""Removal of long passages that occur earlier in the corpus.

A byte goes if a string of ``SPAN`` bytes that covers it also starts earlier. In a
suffix array, such strings stand next to each other, and the longest previous
factor of a suffix is at least ``SPAN`` exactly if a smaller position comes before
or after it without a shorter common prefix in between. One suffix array of the
whole corpus would not fit anywhere, so suffixes are first brought together:

1. Each string of ``SPAN`` bytes has an anchor, the substring in it with the
   smallest hash. Equal strings have equal anchors. Neighbouring strings with one
   anchor form a segment, so a text is some segments for every hundred bytes.
2. Segments meet by anchor. If a whole segment occurs earlier, all its strings
   do. An anchor that occurs once leaves nothing to do.
3. Segments that share an anchor but differ are compared by a suffix array of
   their bytes.
4. An anchor with many different segments, as at the edge of a passage that many
   texts quote, is crowded. Its segments are taken apart, and each string meets its
   equals by its own hash, as a segment of one string.

Only the earliest of equal segments leaves a batch of texts, and of a crowded anchor
only the news that it is. So what meets in one task grows with the number of batches,
not with the number of texts that share a passage.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import keyed_rows, stored

#: Bytes of a string that counts as a repeat, and of an anchor.
SPAN, ANCHOR = 100, 32
#: Segments that a task packs at a time, and segment bytes in one suffix array.
BATCH_SEGMENTS, ARRAY_BYTES = 1_000_000, 4 << 20
#: Different segments with one anchor that a suffix array compares. An eighth of them in one batch make an anchor crowded.
GROUP = 2000
#: What to do with a segment: take it out, compare its bytes or take it apart.
REPEATED, COMPARED, APART = 0, 1, 2

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("id", "<i8"), ("row", "<i8"), ("start", "<u4"), ("count", "<u4")])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of two parts that cover them."""
    x = (left ^ left >> np.uint64(31)) * _ODD + right
    return x ^ x >> np.uint64(29)


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all substrings of ``ANCHOR`` and of ``SPAN`` bytes, by doubling their length."""
    h, size, anchors = _BYTES[data], 1, None
    while 2 * size <= SPAN:
        h = _joined(h[:-size], h[size:])
        size *= 2
        if size == ANCHOR:
            anchors = h
    return anchors, _joined(h[:len(data) - SPAN + 1], h[SPAN - size:])


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, content, start and number of strings of a text's segments."""
    anchors, strings = string_hashes(np.frombuffer(text, np.uint8))
    # The smallest hash of the anchors in each string; of equal ones the first.
    least, size, wanted = anchors >> np.uint64(32) << np.uint64(32) | np.arange(len(anchors), dtype=np.uint64), 1, SPAN - ANCHOR + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(strings)], least[wanted - size:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    count = np.diff(np.concatenate([start, [len(at)]]))
    # The first and last string cover a segment.
    content = _joined(_joined(strings[start], strings[start + count - 1]), (at[start] - start).astype(np.uint64) * np.uint64(SPAN) + count.astype(np.uint64))
    return anchors[at[start]], content, start, count


class _Segments:
    """Segments of a task, held until there are enough to pack them by bucket of their anchors."""

    def __init__(self, buckets: int, crowd: int):
        self.buckets, self.crowd, self.held, self.size = buckets, crowd, [], 0

    def add(self, row: int, doc: int, anchor: np.ndarray, content: np.ndarray, start: np.ndarray, count: np.ndarray | int) -> None:
        found = np.empty(len(start), _SEGMENT)
        found["anchor"], found["content"], found["id"], found["row"], found["start"], found["count"] = anchor, content, doc, row, start, count
        self.held.append(found)
        self.size += len(found)

    def packed(self) -> tuple[list[int], list[bytes]]:
        """Buckets and their segments. Those that need to meet no others are in a bucket below 0, with what to do as content."""
        every = np.concatenate(self.held)
        self.held, self.size = [], 0
        again = _again(every)
        known, every = _runs(every[again]), every[~again]
        _, at, anchor, different = np.unique(every["anchor"], return_index=True, return_inverse=True, return_counts=True)
        crowded = different > self.crowd
        if crowded.any():
            news = every[at[crowded]]
            news["count"] = 0
            apart = every[crowded[anchor]]
            apart["content"] = APART
            known, every = np.concatenate([known, apart]), np.concatenate([every[~crowded[anchor]], news])
        bucket = (every["anchor"] % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        every, bucket = every[order], bucket[order]
        ends = np.flatnonzero(np.diff(bucket, append=-1)) + 1
        begins = np.concatenate([[0], ends[:-1]])
        names, blobs = bucket[begins].tolist(), [_blob(every[a:b]) for a, b in zip(begins, ends, strict=True)]
        if len(known):
            names.append(-1 - int(known["row"][0]))
            blobs.append(_blob(known))
        return names, blobs


def _again(every: np.ndarray) -> np.ndarray:
    """Whether an equal segment comes earlier in the corpus's order."""
    order = np.argsort(every["content"])
    same = every["content"][order[1:]] == every["content"][order[:-1]]
    some = np.sort(order[np.concatenate([[False], same]) | np.concatenate([same, [False]])])
    x = every[some]
    order = np.lexsort((x["start"], x["row"], x["id"], x["content"], x["anchor"]))
    x, some = x[order], some[order]
    found = np.zeros(len(every), bool)
    found[some[1:]] = (x["content"][1:] == x["content"][:-1]) & (x["anchor"][1:] == x["anchor"][:-1])
    return found


def _runs(repeated: np.ndarray) -> np.ndarray:
    """Repeated segments, with those that follow each other in a text as one."""
    if not len(repeated):
        return repeated
    follows = (repeated["row"][1:] == repeated["row"][:-1]) & (repeated["start"][1:] == repeated["start"][:-1] + repeated["count"][:-1])
    head = np.flatnonzero(np.concatenate([[True], ~follows]))
    runs = repeated[head]
    runs["count"], runs["content"] = np.add.reduceat(repeated["count"], head), REPEATED
    return runs


def _blob(found: np.ndarray) -> bytes:
    # Field by field, since ids and rows repeat and so compress well.
    return b"".join(found[f].tobytes() for f in _SEGMENT.names)


def _unpacked(blob: bytes) -> np.ndarray:
    n, at = len(blob) // _SEGMENT.itemsize, 0
    found = np.empty(n, _SEGMENT)
    for f in _SEGMENT.names:
        found[f] = np.frombuffer(blob, _SEGMENT[f], n, at)
        at += n * _SEGMENT[f].itemsize
    return found


def _deal(buckets: int, group_rows: int = GROUP):
    """Task function: segments of texts, packed by bucket of their anchors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Segments(buckets, max(1, group_rows // 8))
        packed = lambda: pa.record_batch([pa.array(c, t) for c, t in zip(held.packed(), [pa.int64(), pa.binary()], strict=True)], names=["bucket", "segments"])
        for batch in batches:
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(text) < SPAN:
                    continue
                held.add(row, doc, *segments(text))
                if held.size > BATCH_SEGMENTS:
                    yield packed()
        if held.size:
            yield packed()

    return run


def _judged(every: np.ndarray, group_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments of a bucket that need something done, and what."""
    crowded = np.unique(every["anchor"][every["count"] == 0])
    every = every[every["count"] > 0]
    every = every[np.lexsort((every["start"], every["row"], every["id"], every["content"], every["anchor"]))]
    new_anchor = np.ones(len(every), bool)
    new_anchor[1:] = every["anchor"][1:] != every["anchor"][:-1]
    first = new_anchor.copy()
    first[1:] |= every["content"][1:] != every["content"][:-1]
    group = np.cumsum(new_anchor) - 1
    different = np.bincount(group, first)[group].astype(np.int64)
    apart = (different > group_rows) | np.isin(every["anchor"], crowded)
    what = np.where(first, np.where(apart, APART, COMPARED), REPEATED)
    told = ~first | (different > 1) | apart
    return every[told], what[told]


def _meet(batches: Iterable[pa.RecordBatch], group_rows: int) -> Iterator[pa.RecordBatch]:
    """Segments that occur earlier as a whole, and different ones that share an anchor."""

    def told(bucket, blobs):
        every = np.concatenate([_unpacked(b) for b in blobs])
        every, what = _judged(every, group_rows) if bucket >= 0 else (every, every["content"])
        for a in range(0, len(every), 100_000):
            x = every[a:a + 100_000]
            yield pa.record_batch([pa.array(x["row"]), pa.array(x["start"].astype(np.int32)), pa.array(x["count"].astype(np.int32)), pa.array(x["anchor"].view(np.int64)), pa.array(what[a:a + 100_000].astype(np.int32))],
                                  names=["row", "start", "count", "anchor", "what"])

    now, blobs = None, []
    for batch in batches:  # sorted by bucket
        for bucket, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and blobs:
                yield from told(now, blobs)
                blobs = []
            now = bucket
            blobs.append(blob)
    if blobs:
        yield from told(now, blobs)


def _cut_out(buckets: int):
    """Task function: the bytes of segments to compare, and the strings of those to take apart, packed by bucket of their hashes."""
    names = ["bucket", "anchor", "id", "row", "start", "bytes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Segments(buckets, 1)  # a string's hash is its anchor, so none is crowded
        written = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
        packed = lambda: written([(bucket, None, None, None, None, blob) for bucket, blob in zip(*held.packed(), strict=True)])
        for batch in batches:
            out = []
            for row, doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for s in sorted(wanted, key=lambda s: s["start"]):
                    start, count = s["start"], s["count"]
                    data = text[start:start + count + SPAN - 1]
                    if s["what"] == COMPARED:
                        out.append((None, s["anchor"], doc, row, start, data))
                        continue
                    strings = string_hashes(np.frombuffer(data, np.uint8))[1]
                    held.add(row, doc, strings, strings, np.arange(start, start + count), 1)
                if len(out) > 20_000:
                    yield written(out)
                    out = []
                if held.size > BATCH_SEGMENTS:
                    yield packed()
            if out:
                yield written(out)
        if held.size:
            yield packed()

    return run


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes by their first ``SPAN`` bytes, by prefix doubling; equal ones share a rank."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key, size = np.zeros(len(data), np.uint64), 8
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + len(data)]
    rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
    while size < SPAN:
        step = min(size, SPAN - size)
        after = np.zeros(len(data), np.uint64)
        after[:max(0, len(data) - step)] = rank[step:] + np.uint64(1)
        rank = np.unique(rank << np.uint64(32) | after, return_inverse=True)[1].astype(np.uint64)
        size += step
    return rank


def earlier_matches(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether each suffix's longest previous factor has at least ``SPAN`` bytes.

    ``position`` orders the suffixes in the corpus. In suffix order, those with
    ``SPAN`` bytes in common form a run. Ordered by position inside runs, the previous
    smaller position is the entry before, and no next smaller one exists.
    """
    order = np.lexsort((position, rank))
    found = np.zeros(len(rank), bool)
    found[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return found


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that occur earlier among segments with the same anchor."""

    def solved(rows):
        rows.sort(key=lambda r: r[1:4])  # in the corpus's order, so that places in the array are positions
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        size = np.array([len(r[4]) for r in rows])
        begin = np.cumsum(size) - size
        count = size - SPAN + 1
        owner = np.repeat(np.arange(len(rows)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found = earlier_matches(suffix_ranks(data)[begin[owner] + inside], _in_corpus(rows, owner, inside))
        owner, inside = owner[found], inside[found]
        if len(owner):
            new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1] + 1)])
            head = np.flatnonzero(new)
            length = np.diff(np.concatenate([head, [len(owner)]]))
            row, start = np.array([r[2] for r in rows], np.int64), np.array([r[3] for r in rows], np.int64)
            yield pa.record_batch([pa.array(row[owner[head]]), pa.array((start[owner[head]] + inside[head]).astype(np.int32)), pa.array(length.astype(np.int32))], names=["row", "start", "count"])

    now, rows, held = None, [], 0
    for batch in batches:  # sorted by anchor
        for r in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if r[0] != now and held > ARRAY_BYTES:
                yield from solved(rows)
                rows, held = [], 0
            now = r[0]
            rows.append(r)
            held += len(r[4])
    if rows:
        yield from solved(rows)


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among what was cut out: first come the bytes to compare, then packed strings by bucket."""
    batches = iter(batches)
    strings: list[pa.RecordBatch] = []

    def to_compare():
        for batch in batches:
            n = batch.column("bucket").null_count
            yield batch.slice(0, n).select(["anchor", "id", "row", "start", "bytes"])
            if n < len(batch):
                strings.append(batch.slice(n))
                return

    yield from _compare(to_compare())
    packed = (b.select(["bucket", "bytes"]) for b in itertools.chain(strings, batches))
    for found in _meet(packed, 1):
        yield found.select(["row", "start", "count"])


def _in_corpus(rows: list[tuple], owner: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Positions in the corpus's order: by document, then by start in it. Segments of a document may overlap."""
    document = np.cumsum([False] + [a[1:3] != b[1:3] for a, b in zip(rows, rows[1:], strict=False)])
    return document[owner] << 32 | np.array([r[3] for r in rows], np.int64)[owner] + inside


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, repeats in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            kept, spans = text, []
            if repeats:
                start = np.array([r["start"] for r in repeats])
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + np.array([r["count"] for r in repeats]) + SPAN - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((doc, len(text), spans, hashlib.sha256(kept).hexdigest(), kept))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string(), pa.binary()], strict=True)],
                                  names=["doc_id", "n_bytes", "spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP) -> DataFrame:
    """All documents without the passages that occur earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document.
    Returns ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``spans`` (start and end of
    removed runs, in bytes), ``kept_sha256`` and ``kept``, the remaining bytes. A cut
    may split a character.

    Null texts are empty; texts below ``SPAN`` bytes lose nothing. A null id counts as
    the smallest; among equal ids, the row read first comes first. ``docs`` must be
    a stored table (see ``keyed_rows``).
    """
    texts = keyed_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), "row")
    ordered = texts.select("row", F.coalesce("doc_id", F.lit(-2**63)).alias("id"), "text")
    buckets = 4 * max(8, texts.rdd.getNumPartitions())
    dealt = ordered.mapInArrow(_deal(buckets, group_rows), "bucket long, segments binary")
    met = stored(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _meet(batches, group_rows), "row long, start int, count int, anchor long, what int"), "shared-segments")
    wanted = met.filter(F.col("what") != REPEATED).groupBy("row").agg(F.collect_list(F.struct("start", "count", "anchor", "what")).alias("wanted"))
    # In order of rows, so that a task that runs again packs the same strings together.
    cut = (ordered.join(wanted, "row").select("row", "id", "text", "wanted").sortWithinPartitions("row")
           .mapInArrow(_cut_out(buckets), "bucket long, anchor long, id long, row long, start int, bytes binary"))
    settled = stored(cut.repartition("bucket", "anchor").sortWithinPartitions("bucket", "anchor").mapInArrow(_settle, "row long, start int, count int"), "repeated-strings")
    repeats = met.filter(F.col("what") == REPEATED).select("row", "start", "count").unionByName(settled).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    return texts.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(_remove, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept_sha256 string, kept binary")
