"""Source mixing, packing, archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
import zstandard
from pyarrow import fs

from tickflow.llm import mixing, packing, queries, warc


def _filled(sizes, weights, budget, cap):
    """Water-filling by rounds: clamp what is above its cap, share the rest by weight."""
    target, left = {}, {k for k in sizes if sizes[k] and weights[k]}
    while left:
        rest, weight = budget - sum(target.values()), sum(weights[k] for k in left)
        full = {k for k in left if rest * weights[k] / weight > cap * sizes[k]}
        target |= {k: cap * sizes[k] if full else rest * weights[k] / weight for k in full or left}
        left = left - full if full else set()
    return {k: target.get(k, 0) for k in sizes}


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_targets_match_rounds_of_clamping(spark, budget):
    sizes, weights = {"a": 10, "b": 1000, "c": 300, None: 50, "e": 0}, {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0, "e": 1.0}
    table = spark.createDataFrame([(k, weights[k], sizes[k]) for k in sizes], "source string, weight double, source_size long")
    found = {r.source: r.target for r in mixing.water_fill(table, budget, 2).collect()}
    assert found == pytest.approx(_filled(sizes, weights, budget * sum(sizes.values()), 2))


def test_the_mix_follows_the_plan(odd_docs, no_docs):
    plan, _ = mixing.plan_mix(odd_docs, (3.0, 1.0, 2.0), 1.5, 2)
    rows = plan.collect()
    assert len(rows) == odd_docs.count() and max(r.repeats for r in rows) <= 2
    mixed = mixing.mix_sources(odd_docs, (3.0, 1.0, 2.0), 1.5, 2)
    assert mixed.columns == odd_docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({k: n for k, n in _sum((r.doc_id, r.repeats) for r in rows).items()})
    assert mixing.mix_sources(no_docs, (3.0, 1.0, 2.0), 1.5, 2).count() == 0


def _sum(pairs):
    total = defaultdict(int)
    for k, n in pairs:
        total[k] += n
    return total


def test_packed_sequences_give_the_documents_back(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    pieces = packing.pack_documents(odd_docs, queries.tokenizer_path(), 64, batch_bytes=2000, exchange_rows=50).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for r in odd_docs.filter("doc_id is not null and doc_id <> 7").collect():
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(by_doc[r.doc_id], key=lambda p: p.piece)])
        assert ids.tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(no_docs, queries.tokenizer_path()).count() == 0


def test_added_tokens_inside_a_text_keep_their_ids(spark):
    from tokenizers import Tokenizer

    # Texts made up for the test.
    texts = ["GPT-2 ends a text with <|endoftext|> and goes on.", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext| > <|other|>"]
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), queries.tokenizer_path()).collect()
    assert {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces} == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def test_long_white_space_keeps_its_ids(spark, scratch):
    from tokenizers import Tokenizer

    texts = [" " * 1_000_000, "a b" + " " * 1_000_000 + "word", "x\n" + "\n " * 20_000 + "<|endoftext|>y", " " * 9_999 + "z"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    pieces = defaultdict(dict)
    for p in queries.packed_documents(spark, scratch).collect():
        pieces[p.doc_id][p.start] = (p.length, p.ids_crc32)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert sum(length for length, _ in pieces[k].values()) == len(ids)
        assert all(zlib.crc32(ids[at:at + length].tobytes()) == crc for at, (length, crc) in pieces[k].items())


def test_exchanges_go_on_until_they_save_nothing(spark):
    # Texts of one to 60 one-token words. Each batch of about 180 may waste a sequence or two, which is much for so few texts.
    docs = spark.createDataFrame([(k, " the" * (k * 37 % 60 + 1)) for k in range(1500)], "doc_id long, text string").repartition(8)
    pieces = packing.pack_documents(docs, queries.tokenizer_path(), 64, batch_bytes=40_000, exchange_rows=200).cache()
    used, least = pieces.select("sequence_id").distinct().count(), packing.lower_bound(np.array([p.length for p in pieces.select("length").collect()]), 64)
    assert pieces.count() == 1500 and least <= used <= 1.05 * least


def test_the_bound_holds_and_is_met_where_pieces_fit():
    random = np.random.default_rng(2)
    for _ in range(50):
        lengths = random.integers(1, 101, random.integers(1, 60))
        assert packing.lower_bound(lengths, 100) <= len(packing.best_fit_decreasing(lengths, 100)[2])
    assert packing.lower_bound(np.array([60, 60, 60]), 100) == 3
    assert packing.lower_bound(np.array([50, 50, 51]), 100) == 2


def test_archives_give_the_pages_back(spark, scratch):
    # Pages made up for the test.
    rows = [(1, "http://a", "<p>é</p>"), (2, "http://b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://c", ""), (5, "http://d", "x" * 5000), (5, "http://d", "x" * 5000), (None, "http://e", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(spark, scratch)
    index = warc.write_archives(pages, folder, frame_bytes=600, date=datetime(2026, 1, 1))
    found = warc.read_archives(index, folder).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found) == Counter({
        (1, "revisit", 2, 9): 1, (2, "response", None, 9): 1, (3, "revisit", 4, 0): 1, (4, "response", None, 0): 1, (5, "response", None, 5000): 1, (5, "revisit", 5, 5000): 1, (None, "response", None, 1): 1})
    assert {r.page_id: bytes(r.payload) for r in found if r.record_type == "response"} == {2: "<p>é</p>".encode(), 4: b"", 5: b"x" * 5000, None: b"y"}
    system, base = warc._open(folder)
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(system.open_input_file(f.path).read(), read_across_frames=True).read() for f in system.get_file_info(fs.FileSelector(base)) if f.path.endswith(".zst"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_the_pipeline_runs_to_packed_sequences(spark, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= queries.SEQUENCE_LENGTH
    assert hashlib.sha256(packed.first().ids).hexdigest()
