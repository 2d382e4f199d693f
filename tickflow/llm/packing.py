"""Best-fit packing of tokenised documents into sequences of fixed length.

1. Each task tokenises its documents, cuts only those longer than a sequence and
   packs the pieces best-fit decreasing. Dual-feasible functions give a lower
   bound on the number of sequences that the pieces need. If the packing meets
   the bound, no other packing of these pieces is shorter.
2. Sequences with a gap then give up their pieces: all of them where the bound
   isn't met, and in any case the emptiest one. These pieces are exchanged
   between partitions and packed again, until one partition packs what is left
   or a round saves no sequence.

Only lengths and places travel in the second step; token ids move once, for the
few pieces whose place changed.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Token ids that a task holds before it packs them, in bytes.
BATCH_BYTES = 96 << 20
#: Pieces that one task packs when they are exchanged.
EXCHANGE_ROWS = 500_000
#: White space of this length and more is left to ``tokenizers``: the faster encoder's pattern runs out of stack near a million characters.
LONG_SPACE = re.compile(r"\s{10000}")

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "piece_row long, doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, settled boolean"


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str):
    """The byte-level BPE encoder of a ``tokenizers`` JSON file. Its added tokens count as such also inside a text.

    The file writes each byte as one printable character: those that print as
    themselves, the others as the characters from U+0100 on, in order.
    """
    import tiktoken

    with open(path, encoding="utf-8") as source:
        file = json.load(source)
    vocabulary, added = file["model"]["vocab"], file.get("added_tokens") or []
    if any(t.get(k) for t in added for k in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(byte_of[c] for c in word): k for word, k in vocabulary.items() if all(c in byte_of for c in word) and word not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def _plain_encoder(path: str):
    import tokenizers

    return tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids that ``tokenizers`` gives a text, without special tokens around it."""
    if LONG_SPACE.search(text):
        return _plain_encoder(path).encode(text, add_special_tokens=False).ids
    return byte_bpe(path).encode(text, allowed_special="all")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes what is over."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least, by dual-feasible functions.

    For each k up to half the capacity, lengths over capacity - k count as a full
    sequence, lengths below k as nothing and the others as they are. No set of
    pieces that fits a sequence then exceeds it, so the sum is a bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    words = np.cumsum(counts * np.arange(capacity + 1))
    pieces = np.cumsum(counts)
    k = np.arange(capacity // 2 + 1)
    full = pieces[-1] - pieces[capacity - k]
    middle = words[capacity - k] - np.where(k > 0, words[k - 1], 0)
    return int(np.max(full - (-middle // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence.

    Longest first, each piece goes where the least room is left that still holds
    it. Sequences are kept by their room, and a bit mask tells which rooms exist.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - length
        if left[at]:
            by_room[left[at]].append(at)
            rooms |= 1 << left[at]
    return sequence, offset, np.array(left, np.int64)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and whether it is settled, for each piece.

    Full sequences are settled. Where the bound certifies the packing, only the
    emptiest sequence is open, as its room adds up over the partitions;
    otherwise every sequence with a gap is.
    """
    sequence, offset, left = best_fit_decreasing(lengths, capacity)
    if len(left) == lower_bound(lengths, capacity):
        open_ = np.arange(len(left)) == int(np.argmax(left))
    else:
        open_ = np.ones(len(left), bool)
    open_ &= left > 0
    return sequence, offset, ~open_[sequence]


def _tokenise(tokenizer: str, capacity: int, end_id: int, batch_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 31
        rows: list[tuple] = []
        made, held = 0, 0

        def packed():
            nonlocal rows, made, held
            lengths = np.array([r[3] for r in rows], np.int64)
            sequence, offset, settled = place(lengths, capacity)
            for a in range(0, len(rows), 2000):
                b = min(len(rows), a + 2000)
                doc, piece, start, length, ids = zip(*rows[a:b], strict=True)
                yield pa.record_batch([pa.array(np.arange(key + made + a, key + made + b)), pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(key + made + sequence[a:b]), pa.array(offset[a:b]), pa.array(settled[a:b])],
                                      names=["piece_row", "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "settled"])
            made, rows, held = made + len(rows), [], 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*token_ids(text or "", tokenizer), end_id], dtype="<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc, k, start, length, ids[start:start + length].tobytes()))
                held += 4 * len(ids) + 100
                if held > batch_bytes:
                    yield from packed()
        if rows:
            yield from packed()

    return run


def _repack(capacity: int, first_id: int, rows_a_task: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, made = first_id + (TaskContext.get().partitionId() << 31), 0
        rows, lengths, held = [], [], 0

        def packed():
            nonlocal made, rows, lengths, held
            sequence, offset, settled = place(np.concatenate(lengths), capacity)
            yield pa.record_batch([pa.array(np.concatenate(rows)), pa.array(np.concatenate(lengths)), pa.array(key + made + sequence), pa.array(offset), pa.array(settled)],
                                  names=["piece_row", "length", "sequence_id", "offset", "settled"])
            made, rows, lengths, held = made + held, [], [], 0

        for batch in batches:
            rows.append(batch.column(0).to_numpy())
            lengths.append(batch.column(1).to_numpy())
            held += len(batch)
            if held >= rows_a_task:
                yield from packed()
        if held:
            yield from packed()

    return run


def _sequences(pieces: DataFrame) -> int:
    return pieces.select("sequence_id").distinct().count()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   batch_bytes: int = BATCH_BYTES, exchange_rows: int = EXCHANGE_ROWS) -> DataFrame:
    """Pieces of all documents, each with its token ids and its place in a packed sequence.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read. A document is its text's ids and ``end_id``; only documents longer than
    ``capacity`` are cut. Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``. The pieces of a sequence follow
    each other without gaps from offset 0.

    Null and empty texts are documents of ``end_id`` alone. Repeated rows are
    packed as often as they occur, also with a null id. No rows give no pieces.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_tokenise(tokenizer, capacity, end_id, batch_bytes), _PIECES), "pieces")
    places = ["piece_row", "length", "sequence_id", "offset", "settled"]
    open_ = pieces.filter(~F.col("settled")).select(*places)
    done, turn = [], 0
    while left := open_.count():
        turn += 1
        parts = -(-left // exchange_rows)
        packed = stored(open_.select("piece_row", "length").repartition(parts, F.xxhash64("piece_row", F.lit(turn)))
                       .mapInArrow(_repack(capacity, turn << 52, exchange_rows * 2), "piece_row long, length long, sequence_id long, offset long, settled boolean"), "exchange")
        if parts == 1 or _sequences(packed) >= _sequences(open_):
            done.append(packed)
            break
        done.append(packed.filter("settled"))
        open_ = packed.filter(~F.col("settled"))
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    settled = pieces.filter("settled").select(*columns)
    if not done:
        return settled
    moved = functools.reduce(DataFrame.unionByName, done).select("piece_row", "sequence_id", "offset")
    return settled.unionByName(pieces.filter(~F.col("settled")).drop("sequence_id", "offset").join(moved, "piece_row").select(*columns))
