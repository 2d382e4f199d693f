"""Exact deduplication with hash tables that compare complete texts.

This is a Grace hash join turned into a deduplication:

1. Each scan task collapses equal texts within its own rows, so a text that a
   third of the corpus repeats leaves a task only once per filled table.
2. Spark's shuffle partitions the remaining texts by digest. A task that gets
   more text than its table may hold partitions the rest into spill files by
   further digest bits, again and again, until each bucket fits.
3. In each bucket an open-addressing table finds equal texts. A slot matches
   only if the complete contents agree, so a hash collision never merges two
   different texts.

Classes flow back to the rows over the number of the table that a row was
collapsed into. That key is spread as evenly as the rows were, whatever the
sizes of the groups.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import free_name, keyed_rows, stored

#: Bytes of text that one hash table may hold.
TABLE_BYTES = 64 << 20
#: Spill files per level of partitioning.
FAN_OUT = 16
#: What a row costs in a table beside its text.
ROW_BYTES = 200

_LOCAL = "row long, id long, digest binary, local long, text binary, size long, last_id long, last_row long"
_MERGED = "local long, keep_id long, keep_row long, group_size long"


class ContentTable:
    """An open-addressing hash table from complete texts to class numbers.

    ``hashed`` may be any number derived from the text; texts are equal only if
    their bytes are.
    """

    def __init__(self, slots: int = 1024):
        self.slots = np.full(slots, -1, dtype=np.int64)
        self.texts: list[bytes] = []
        self.hashes: list[int] = []

    def __len__(self) -> int:
        return len(self.texts)

    def _place(self, hashed: int, text: bytes | None) -> int:
        """The slot that holds ``text``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (k := self.slots[at]) >= 0:
            if text is not None and self.hashes[k] == hashed and self.texts[k] == text:
                break
            at = (at + 1) & mask
        return at

    def add(self, hashed: int, text: bytes) -> int:
        """The class of ``text``; a new one if no equal text was added before."""
        at = self._place(hashed, text)
        if self.slots[at] < 0:
            self.slots[at] = len(self.texts)
            self.texts.append(text)
            self.hashes.append(hashed)
            if 2 * len(self.texts) > len(self.slots):
                self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
                for k, h in enumerate(self.hashes):
                    self.slots[self._place(h, None)] = k
                return len(self.texts) - 1
        return int(self.slots[at])


def _later(a: tuple, b: tuple) -> tuple:
    """The later of two (id, row) pairs; a null id comes first."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))


def _collapse(table_bytes: int):
    """Task function of step 1: a row per input row; the first of its class has the text and the class's totals."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, flushed = TaskContext.get().partitionId() << 33, 0
        schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("digest", pa.binary()), ("local", pa.int64()),
                            ("text", pa.binary()), ("size", pa.int64()), ("last_id", pa.int64()), ("last_row", pa.int64())])

        def flush():
            for a in range(0, len(rows), 2000):
                out = []
                for row, doc, digest, k in rows[a:a + 2000]:
                    first = not told[k]
                    told[k] = True
                    out.append((row, doc, digest, base + flushed + k, table.texts[k] if first else None,
                                sizes[k] if first else None, last[k][0] if first else None, last[k][1] if first else None))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

        table, rows, sizes, last, told, held = ContentTable(), [], [], [], [], 0
        for batch in batches:
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.lower()  # of bytes: A to Z only
                digest = hashlib.sha256(text).digest()
                k = table.add(int.from_bytes(digest[:8], "little"), text)
                if k == len(sizes):
                    sizes.append(0)
                    last.append((doc, row))
                    told.append(False)
                    held += len(text)
                sizes[k] += 1
                last[k] = _later(last[k], (doc, row))
                rows.append((row, doc, digest, k))
                held += ROW_BYTES
                if held > table_bytes:
                    yield from flush()
                    flushed += len(table)
                    table, rows, sizes, last, told, held = ContentTable(), [], [], [], [], 0
        if rows:
            yield from flush()

    return run


def _load(files) -> Iterator[tuple]:
    for f in files:
        with open(f, "rb") as source:
            while True:
                try:
                    yield pickle.load(source)
                except EOFError:
                    break


def merge_texts(records: Iterable[tuple], table_bytes: int, folder: str, level: int = 0) -> Iterator[tuple]:
    """Classes of ``records`` (digest, text, local, size, last_id, last_row): yields (local, keep_id, keep_row, group_size).

    Holds at most ``table_bytes`` of text at a time. What doesn't fit goes to
    spill files in ``folder`` by the next bits of the digest; each file is then
    merged by itself in the same way and removed.
    """
    table, held, members, totals = ContentTable(), 0, [], []
    spills: dict[int, object] = {}
    kept: list[tuple] = []

    def spill(record):
        k = int.from_bytes(record[0][8:], "little") >> (4 * level) & (FAN_OUT - 1)
        if k not in spills:
            spills[k] = tempfile.NamedTemporaryFile(dir=folder, delete=False)
        pickle.dump(record, spills[k], protocol=5)

    for record in records:
        digest, text, local, size, last_id, last_row = record
        if spills:
            spill(record)
            continue
        kept.append(record)
        k = table.add(int.from_bytes(digest[:8], "little"), text)
        if k == len(totals):
            totals.append([0, (last_id, last_row)])
            held += len(text)
        totals[k][0] += size
        totals[k][1] = _later(totals[k][1], (last_id, last_row))
        members.append((local, k))
        held += ROW_BYTES
        kept[-1] = (digest, table.texts[k], *record[2:])  # one copy of equal texts in memory
        # A single text can't be split further, nor can a bucket whose digest bits are used up.
        if held > table_bytes and len(table) > 1 and level < 48:
            for x in kept:
                spill(x)
            table, members, totals, kept = ContentTable(), [], [], []
    for local, k in members:
        size, (last_id, last_row) = totals[k]
        yield local, last_id, last_row, size
    del table, members, totals, kept
    for f in spills.values():
        f.close()
    for f in spills.values():
        yield from merge_texts(_load([f.name]), table_bytes, folder, level + 1)
        os.unlink(f.name)


def _merge(table_bytes: int):
    """Task function of steps 2 and 3."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["local", "keep_id", "keep_row", "group_size"]

        def batch_of(out):
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=names)

        with tempfile.TemporaryDirectory(prefix="grace-") as folder:  # this task's scratch space, as for a shuffle
            records = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
            out = []
            for x in merge_texts(records, table_bytes, folder):
                out.append(x)
                if len(out) == 10_000:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

    return run


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs`` with the group of texts that equal its own, ignoring the case of A to Z.

    Returns ``row_id`` (the row's number, see ``keyed_rows``), ``doc_id``,
    ``keep_id`` and ``keep_row`` (the row of the group that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the lower-cased text).

    The row with the largest id stays; among equal ids the last row does, so
    exactly one row of a group is kept even if whole rows repeat. A null id
    counts as smaller than any other, a null text as empty, and empty texts are
    equal to each other. No rows give no rows. Other columns are ignored.
    """
    texts = keyed_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), "row")
    local = stored(texts.select("row", "id", "text").mapInArrow(_collapse(table_bytes), _LOCAL), "exact-texts")
    merged = (local.filter(F.col("text").isNotNull())
              .select("digest", "text", "local", "size", "last_id", "last_row")
              .repartition("digest")
              .mapInArrow(_merge(table_bytes), _MERGED))
    return (local.select("row", "id", "digest", "local").join(merged, "local")
            .select(F.col("row").alias("row_id"), F.col("id").alias("doc_id"), "keep_id", "keep_row", "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a kept row has already; all columns stay as they are."""
    row = free_name(docs, "row_id")
    kept = equal_texts(docs, id_col, text_col).filter("kept").select(F.col("row_id").alias(row))
    return keyed_rows(docs, row).join(kept, row, "left_semi").drop(row)
