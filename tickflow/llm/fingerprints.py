"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes, one for each position, give the hash of any span in a
step. So spans anywhere in two texts can be tested for equality, and the longest
common extension of two positions is found by binary search.

A fingerprint is the hash of the whole text and a sketch of the hashes of all
spans of fixed length: the smallest in each of a number of bins. The share of
equal bins estimates how much two texts have in common.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: The modulus, a Mersenne prime, and the bases of the two polynomials.
PRIME = 2**31 - 1
BASES = (1_000_003, 715_827_881)
#: Bytes of a span, and bins of the sketch.
SPAN, BINS = 24, 64
#: Characters of a text that help to deal rows with equal ids.
BEGINNING = 16
_EMPTY = 0xFFFF

_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_bytes long, "
           "part int, at_end string, text string")
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, for values below 2**62."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x == PRIME, np.uint64(0), x)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """``size`` powers of the base; each doubling takes one multiplication."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(base, len(powers), PRIME)))])
    return powers[:size]


class PrefixHashes:
    """Hashes of all prefixes of ``data``, modulo a prime.

    Position i weighs base**i, so a span's hash is the difference of two prefixes,
    which is compared after both sides are shifted to the same power.
    """

    def __init__(self, data: bytes, base: int = BASES[0]):
        self.size, self.base = len(data), base
        self.room = 1 << max(10, len(data).bit_length())  # powers are shared by texts of like size
        powers = _powers(base, self.room)
        terms = _reduced((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[:len(data)])
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.prefix[1:])
        self.prefix = _reduced(self.prefix)

    def span(self, start: int, end: int) -> int:
        """Hash of ``data[start:end]``, the same wherever the span stands."""
        return (int(self.prefix[end]) - int(self.prefix[start])) * pow(self.base, PRIME - 1 - start, PRIME) % PRIME

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` bytes, shifted to one power for all texts."""
        n = self.size - length + 1
        difference = self.prefix[length:] + np.uint64(PRIME) - self.prefix[:n]
        # base**(room - i) brings each span to the power `room`; the last factor takes that out again.
        shifted = _reduced(_reduced(difference) * _powers(self.base, self.room)[self.room - n:][::-1])
        return _reduced(shifted * np.uint64(pow(self.base, (PRIME - 1) - (self.room - 1), PRIME)))


def common_extension(a: tuple[PrefixHashes, ...], b: tuple[PrefixHashes, ...], i: int = 0, j: int = 0) -> int:
    """Bytes from position ``i`` of one text and ``j`` of another that agree, by binary search on equal spans."""
    low, high = 0, min(a[0].size - i, b[0].size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if all(x.span(i, i + middle) == y.span(j, j + middle) for x, y in zip(a, b, strict=True)):
            low = middle
        else:
            high = middle - 1
    return low


def hashed(data: bytes) -> tuple[PrefixHashes, ...]:
    return tuple(PrefixHashes(data, base) for base in BASES)


def fingerprint(hashes: tuple[PrefixHashes, ...]) -> np.ndarray:
    """Four 16-bit numbers of the whole text's hash and length, and one for each bin."""
    size = hashes[0].size
    whole = [h.span(0, size) for h in hashes]
    head = [whole[0] & 0xFFFF, whole[0] >> 16, whole[1] & 0xFFFF, (whole[1] >> 16) ^ (size & 0x7FFF) << 1]
    bins = np.full(BINS, PRIME, np.uint64)
    if size:
        spans = hashes[0].spans(SPAN) if size >= SPAN else np.array([whole[0]], np.uint64)
        # Almost surely the smallest of each bin are among the smallest overall; if a bin stays empty, all are looked at.
        small = spans[spans < PRIME * 16 * BINS // len(spans)]
        for some in (small, spans):
            np.minimum.at(bins, (some * np.uint64(2654435761) >> np.uint64(13)) % np.uint64(BINS), some)
            if (bins < PRIME).all():
                break
    sketch = np.where(bins == PRIME, _EMPTY, (bins ^ bins >> np.uint64(15)) % np.uint64(_EMPTY))
    return np.concatenate([np.array(head, np.uint16), sketch.astype(np.uint16)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share that two texts have in common, from 0 to 1: equal texts give 1, an empty and another one 0."""
    if (a == b).all():
        return 1.0
    used = (a[4:] != _EMPTY) | (b[4:] != _EMPTY)
    same = float(((a[4:] == b[4:]) & used).sum()) / max(1, int(used.sum()))
    return 2 * same / (1 + same)


def written(print_: np.ndarray) -> str:
    return print_.astype(">u2").tobytes().hex()


class _Printed:
    """A document with its hashes, kept until the next one arrives."""

    def __init__(self, doc: int | None, text: str):
        self.doc, self.text = doc, text
        self.hashes = hashed(text.encode())
        self.print = fingerprint(self.hashes)

    def against(self, following: _Printed) -> tuple:
        """The result row, with ``following`` as the document that the edit takes its words from."""
        cut = len(self.text) // 3
        edited = (self.text[:len(self.text) - cut] + following.text[:cut]).encode()
        hashes = hashed(edited)
        other = fingerprint(hashes)
        return (self.doc, len(self.text), hashlib.sha256(edited).hexdigest(), written(self.print), written(other),
                likeness(self.print, other), likeness(self.print, following.print), common_extension(self.hashes, hashes), None, None, None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=_NAMES)


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one partition in order; its first and last document are also passed on as they are."""
    last, rows, part = None, [], TaskContext.get().partitionId()
    edge = lambda x, at: (x.doc, *[None] * 7, part, at, x.text)
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            now = _Printed(doc, text or "")
            rows.append(last.against(now) if last else edge(now, "first"))
            last = now
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
    if last:
        yield _batch([*rows, edge(last, "last")])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, next_doc, next_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield _batch([_Printed(doc, text).against(_Printed(next_doc, next_text))])


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, and how alike they are.

    The edit replaces the last third of a text's code points by the beginning of
    the next document, in descending order of ids; the last document takes it from
    the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document) and ``common_bytes`` (up to where text
    and edited text agree).

    Null texts count as empty. Null ids come last. Among equal ids, texts decide the
    order; repeated rows follow each other. A single document is its own next one.
    """
    order = (F.col("doc_id").desc_nulls_last(), F.col("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Texts move once, by ranges of ids. What touches a range's end waits for the next range's first document.
    # Spark's driver collects a sample of the keys to find the ranges, so they hold only the beginning of a text.
    parts = stored(texts.repartitionByRange(order[0], F.substring("text", 1, BEGINNING)).sortWithinPartitions(*order).mapInArrow(_in_order, _RESULT), "fingerprints")
    edges = parts.filter("part is not null")
    firsts = edges.filter("at_end = 'first'").select("part", "doc_id", "text")
    following = Window.orderBy("part")  # one row for each partition
    places = firsts.select("part").withColumn("next", F.coalesce(F.lead("part").over(following), F.min("part").over(Window.partitionBy())))
    waiting = edges.filter("at_end = 'last'").select("part", "doc_id", "text").join(places, "part").join(firsts.toDF("next", "next_doc", "next_text"), "next")
    rest = waiting.select("doc_id", "text", "next_doc", "next_text").mapInArrow(_pairs, _RESULT)
    return parts.filter("part is null").unionByName(rest).drop("part", "at_end", "text")
