"""Ranked word search over an inverted index.

The index is made of segments, each built by one task from some of the documents.
A word's postings in a segment lie in blocks, which carry their greatest word count
and shortest document, and thus the most that any of their documents can score.

A query reads its lists from the most to the least valuable. As long as the lists
that are left could lift an unseen document among the best, they are essential and
read whole. After that only documents seen so far can win, and a block is unpacked
only if its own bound still lets one of them do so.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import ascii_lower, free_name, keyed_rows, stored

#: A word is a longest run of these characters: letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Postings of a block, words and documents of a segment, bytes of text that are split at a time.
BLOCK, SEGMENT_WORDS, SEGMENT_DOCUMENTS, STRETCH = 128, 2_000_000, 1 << 14, 1 << 20
#: Segments that one task searches, and queries that it answers together.
TASK_SEGMENTS, TASK_QUERIES = 4, 1000

_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))
#: ``count`` postings of ``term`` up to document ``last``; the greatest word count is ``most``, the shortest document has ``least`` words.
#: The row without a term lists the segment's ``count`` documents with their ids; ``most`` is the number of all their words.
INDEX = "segment long, term binary, count long, last long, most long, least long, packed boolean, postings binary"


def _segment(number: int, ids: list, lengths: list[int], words: list[pa.Array], rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    coded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    keys, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(ids) + np.concatenate(rows), return_counts=True)
    terms, docs, size = keys // len(ids), keys % len(ids), np.array(lengths)
    place = np.arange(len(keys))
    lists = np.flatnonzero(np.diff(terms, prepend=-1))
    inside = place - np.repeat(lists, np.diff(lists, append=len(keys)))
    starts = np.flatnonzero(inside % BLOCK == 0)
    ends = np.append(starts[1:], len(keys))
    packed = np.repeat(np.diff(lists, append=len(keys)) > BLOCK, np.diff(np.searchsorted(starts, lists), append=len(starts)))
    raw = np.column_stack((docs, counts)).astype("<u4").tobytes()
    postings = [zlib.compress(raw[a:b], 1) if p else raw[a:b] for a, b, p in zip((starts * 8).tolist(), (ends * 8).tolist(), packed.tolist())]
    described = np.array([(i or 0, i is not None, n) for i, n in zip(ids, lengths)], "<i8").tobytes()
    table = pa.table({
        "segment": pa.array(np.full(len(starts), number)), "term": coded.dictionary.take(pa.array(terms[starts])), "count": pa.array(ends - starts), "last": pa.array(docs[ends - 1]),
        "most": pa.array(np.maximum.reduceat(counts, starts)), "least": pa.array(np.minimum.reduceat(size[docs], starts)), "packed": pa.array(packed), "postings": pa.array(postings, pa.binary())})
    yield from table.to_batches(max_chunksize=20_000)
    yield pa.RecordBatch.from_pylist([{"segment": number, "count": len(ids), "most": int(size.sum()), "packed": False, "postings": described}], table.schema)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, lengths, words, rows, held = TaskContext.get().partitionId() << 32, [], [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            plain, start, before = text.as_py().translate(_SPACED), 0, held
            while start < len(plain):
                end = plain.find(b" ", start + STRETCH)
                end = len(plain) if end < 0 else end
                if part := plain[start:end].split():
                    words.append(pa.array(part, pa.binary()))
                    rows.append(np.full(len(part), len(ids)))
                    held += len(part)
                start = end
            if held > before:  # a document without words is found by no query
                ids.append(doc_id)
                lengths.append(held - before)
            if held >= SEGMENT_WORDS or len(ids) >= SEGMENT_DOCUMENTS:
                yield from _segment(number, ids, lengths, words, rows)
                number, ids, lengths, words, rows, held = number + 1, [], [], [], [], 0
    if ids:
        yield from _segment(number, ids, lengths, words, rows)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored inverted index of ``docs`` (doc_id, text): one row for each block of postings.

    Only A to Z are lower-cased. Null texts and texts without a word are left out.
    A document without an id counts in the statistics but is never found.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return stored(texts.mapInArrow(_index, INDEX), "word-index")


class Postings:
    """A word's postings in one segment, unpacked block by block when they are needed."""

    def __init__(self, rows: dict[str, np.ndarray], start: int, end: int, impact):
        self.last, self.packed, self.postings, self.impact = rows["last"][start:end], rows["packed"][start:end], rows["postings"][start:end], impact
        self.bounds = impact(rows["most"][start:end], rows["least"][start:end])
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of block ``k`` and what one unit of the word's weight gives each of them."""
        if k not in self.blocks:
            raw = self.postings[k]
            found = np.frombuffer(zlib.decompress(raw) if self.packed[k] else raw, "<u4").astype(np.int64).reshape(-1, 2)
            self.blocks[k] = found[:, 0], self.impact(found[:, 1], lengths[found[:, 0]])
        return self.blocks[k]


def search_segment(lists: list[tuple[int, Postings]], lengths: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best with at least the score ``least``, and their scores.

    ``lists`` holds the query's words found in this segment, each with its weight.
    """
    lists = sorted(lists, key=lambda x: -x[0] * int(x[1].bounds.max()))
    left = sum(w * int(p.bounds.max()) for w, p in lists)
    scores, alive = np.zeros(len(lengths), np.int64), None
    for weight, postings in lists:
        left -= weight * int(postings.bounds.max())
        if alive is None:
            for b in range(len(postings.last)):
                docs, gain = postings.block(b, lengths)
                scores[docs] += weight * gain
        else:
            blocks = np.searchsorted(postings.last, alive)
            inside = blocks < len(postings.last)
            bound = np.where(inside, weight * postings.bounds[np.minimum(blocks, len(postings.last) - 1)], 0)
            kept = scores[alive] + bound + left >= least
            alive, blocks, inside = alive[kept], blocks[kept], inside[kept]
            for b in np.unique(blocks[inside]).tolist():
                docs, gain = postings.block(b, lengths)
                wanted = alive[blocks == b]
                at = np.minimum(np.searchsorted(docs, wanted), len(docs) - 1)
                hit = docs[at] == wanted
                scores[wanted[hit]] += weight * gain[at[hit]]
        seen = scores if alive is None else scores[alive]
        if len(seen) > k:
            least = max(least, int(np.partition(seen, -k)[-k]))
        if alive is None and left < least:
            alive = np.flatnonzero(scores + left >= least)
    if alive is None:
        alive = np.arange(len(lengths))
    alive = alive[scores[alive] >= max(least, 1)]
    return alive, scores[alive]


def _search(index: pa.Table, queries: pa.Table, k: int, documents: int, all_words: int) -> pa.Table:
    """The best documents of some segments for some queries."""
    def impact(count: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 8 * (25 + 75 * words * documents // all_words))

    best: dict[int, list[tuple[int, int]]] = {}
    asked = queries.to_pylist()
    index = index.sort_by([("segment", "ascending"), ("term", "ascending"), ("last", "ascending")])
    segments = index["segment"].to_numpy()
    for first, end in zip(starts := np.flatnonzero(np.diff(segments, prepend=-1)), [*starts[1:], len(segments)]):
        part = index.slice(first, end - first)
        terms, postings = part["term"].to_pylist(), part["postings"].to_pylist()
        described = np.frombuffer(postings[terms.index(None)], "<i8").reshape(-1, 3)
        ids, named, lengths = described[:, 0], described[:, 1] == 1, described[:, 2]
        rows = {c: part[c].fill_null(0).to_numpy() for c in ("last", "most", "least")} | {"packed": part["packed"].to_pylist(), "postings": postings}
        begins = [i for i, t in enumerate(terms) if t is not None and (not i or terms[i - 1] != t)]
        known = sum(t is not None for t in terms)  # the row without a term comes last
        lists = {terms[a]: Postings(rows, a, b, impact) for a, b in zip(begins, [*begins[1:], known])}
        for query in asked:
            found = [(t["weight"], lists[t["term"]]) for t in query["terms"] if t["term"] in lists]
            if not found:
                continue
            held = best.setdefault(query["query"], [])
            # Documents without an id may take places in a segment, so ask for as many more.
            docs, scores = search_segment(found, lengths, k + int((~named).sum()), -held[-1][0] if len(held) == k else 0)
            held += [(-s, i) for s, i, ok in zip(scores.tolist(), ids[docs].tolist(), named[docs]) if ok]
            held.sort()
            del held[k:]
    found = [(q, i, -s) for q, held in best.items() for s, i in held]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["query", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (item_id, text): (item_id, rank, doc_id, score).

    A rare word weighs more than a common one, further occurrences in a document add
    less and less, and long documents need more of them; a word that the item repeats
    counts each time. Scores are whole numbers, ties go to the smaller id, and
    documents that score 0 aren't listed. Items without a word found in the index give
    no row, and items with equal ids are answered apart.
    """
    key = free_name(items, "query")
    items = stored(keyed_rows(items, key), "search-items")
    terms = (items.select(F.col(key).alias("query"), F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0))).alias("term"))
             .groupBy("query", F.col("term").cast("binary").alias("term")).agg(F.count("*").alias("times")))
    documents, words = index.filter("term IS NULL").agg(F.sum("count"), F.sum("most")).first()
    wanted = terms.select("term").distinct()
    lists = stored(index.join(wanted, "term", "left_semi").select(*index.columns).unionByName(index.filter("term IS NULL")), "search-lists")
    held = lists.filter("term IS NOT NULL").groupBy("term").agg(F.sum("count").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (documents or 0) + 2) / (2 * F.col("df") + 1)))
    weighted = terms.join(held, "term").select("query", F.struct("term", (weight * F.col("times")).alias("weight")).alias("t")).filter("t.weight > 0")
    queries = weighted.groupBy("query").agg(F.collect_list("t").alias("terms"))
    segments = index.filter("term IS NULL").count()
    blocks, query_blocks = max(1, -(-segments // TASK_SEGMENTS)), max(1, -(-items.count() // TASK_QUERIES))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    keys = ["block", "query_block"]
    parts = lists.select("*", own("segment", blocks).alias("block"), all_of(query_blocks).alias("query_block"))
    asked = queries.select("*", all_of(blocks).alias("block"), own("query", query_blocks).alias("query_block"))
    found = parts.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k, documents, words), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(items.select(F.col(key).alias("query"), "item_id"), "query").select("item_id", "rank", "doc_id", "score")
