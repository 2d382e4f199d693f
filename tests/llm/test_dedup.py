"""Exact and near deduplication and removal of repeated passages against brute force."""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tickflow.llm import exact_dedup, near_dedup, repeats


def test_equal_texts_keep_the_last_of_each_group(odd_docs, no_docs):
    found = exact_dedup.equal_texts(odd_docs).collect()
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[hashlib.sha256((r.text or "").encode().lower()).hexdigest()].append(r.doc_id)
    assert len(found) == odd_docs.count()
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.equal_texts(no_docs).count() == 0


def test_dropping_copies_keeps_all_columns(odd_docs):
    left = exact_dedup.drop_equal_texts(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len({(r.text or "").encode().lower() for r in odd_docs.collect()})


def test_small_tables_spill_and_agree():
    texts = [f"text {k % 300}".encode() * 20 for k in range(1000)]
    records = [(hashlib.sha256(t).digest(), t, k, 1, k, k) for k, t in enumerate(texts)]
    with tempfile.TemporaryDirectory() as folder:
        spilled = sorted(exact_dedup.merge_texts(records, 5000, folder))
        whole = sorted(exact_dedup.merge_texts(records, 1 << 30, folder))
    assert spilled == whole
    assert {r[3] for r in whole} == {3, 4}


def test_a_hash_collision_does_not_merge_texts():
    table = exact_dedup.ContentTable(4)
    assert [table.add(7, t) for t in (b"a", b"b", b"a", b"c", b"b")] == [0, 1, 0, 2, 1]


def _sets(docs):
    for r in docs:
        words = (r.text or "").encode().lower().split()
        yield r.doc_id, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    # Made-up texts: families of edited copies, some equal to each other.
    random = np.random.default_rng(3)
    rows = []
    for family in range(12):
        base = [f"f{family}w{k}" for k in range(60)]
        for _ in range(12):
            words = list(base)
            for at in random.integers(0, 60, random.integers(0, 3)):
                words[at] = f"x{random.integers(0, 3)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, " ")], "doc_id long, text string")
    sets = dict(_sets(docs.collect()))
    smallest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == smallest
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_a_group_of_near_copies_makes_few_pairs(spark, monkeypatch):
    # Made-up texts: copies of one page that differ in two words each.
    page = [f"w{k}" for k in range(120)]
    rows = [(i, " ".join([f"a{i}", *page[1:60], f"b{i}", *page[61:]])) for i in range(300)]
    made = {}

    def counted(df, label, keep=near_dedup.stored):
        kept = keep(df, label)
        made[label] = made.get(label, 0) + (kept.count() if label.endswith("-pairs") else 0)
        return kept

    monkeypatch.setattr(near_dedup, "stored", counted)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(made.values()) <= 2 * len(rows)


def test_texts_of_one_template_do_not_meet(spark):
    """Sets of 100 shingles that share 80 are never similar enough; one that shares more meets those that it can reach."""
    rows = [(1, k, 100 + k % 3, k, 80, 0) for k in range(300)] + [(1, 300, 90, 300, 90, 0), (1, 301, 95, 301, 95, 0)]
    smaller, larger = near_dedup.sides(spark.createDataFrame(rows, "shingle long, id long, n long, component long, left long, main long"), 75)
    met = {(r.id, r.other) for r in smaller.join(larger, ["shingle", "band", "side"]).collect()}
    could = {(a[1], b[1]) for a in rows for b in rows if a[1] != b[1] and a[2] <= b[2] and min(a[4], b[4]) * 175 >= (a[2] + b[2]) * 75}
    assert could and could <= met
    assert len(met) <= 2 * len(rows)


def test_near_copies_go_and_odd_rows_stay(odd_docs, no_docs):
    left = near_dedup.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 1, 4, 5, 6, 7, 8, 11]
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(70)], "a long, b long")
    assert {r.component for r in near_dedup.connected(links).collect()} == {0}


def test_repeats_match_brute_force(odd_docs, no_docs):
    found = repeats.remove_repeats(odd_docs).collect()
    seen, expected = set(), []
    for r in sorted(odd_docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - repeats.SPAN + 1):
            string = data[k:k + repeats.SPAN]
            gone[k:k + repeats.SPAN] |= string in seen
            seen.add(string)
        expected.append((r.doc_id or -1, len(data), bytes(np.frombuffer(data, np.uint8)[~gone])))
    assert sorted((r.doc_id or -1, r.n_bytes, bytes(r.kept)) for r in found) == sorted(expected)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_split_groups_find_the_same_repeats(spark):
    """Many texts share a line too short to count; some share a longer passage."""
    line = "a line of sixty bytes that stands in each of the texts here."
    rows = [(k, f"{k * 7919:060d}{line}{k % 5:050d}{k * 104729:060d}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, split = (sorted((r.doc_id, r.kept_sha256) for r in repeats.remove_repeats(docs, group_rows=n).collect()) for n in (2000, 3))
    assert whole == split


def test_a_passage_that_many_texts_quote_does_not_meet_in_one_task(spark):
    """The texts around the passage differ, so the segments at its edges do too."""
    passage = " ".join(f"word{k}" for k in range(40))
    texts = [f"{k * 7919:0120d}{passage}{k * 104729:0120d}" for k in range(3000)]
    batch = pa.record_batch([pa.array(range(3000)), pa.array(range(3000)), pa.array([t.encode() for t in texts])], names=["row", "id", "text"])
    anchors = Counter()
    for dealt in repeats._deal(8)([batch]):
        for bucket, blob in zip(*(c.to_pylist() for c in dealt.columns), strict=True):
            if bucket >= 0:
                anchors.update(repeats._unpacked(blob)["anchor"].tolist())
    assert max(anchors.values()) <= repeats.GROUP // 8

    docs = spark.createDataFrame(list(enumerate(texts[:300])), "doc_id long, text string").repartition(5)
    seen, expected = set(), []
    for k, text in enumerate(texts[:300]):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - repeats.SPAN + 1):
            gone[at:at + repeats.SPAN] |= text[at:at + repeats.SPAN] in seen
            seen.add(text[at:at + repeats.SPAN])
        expected.append((k, "".join(np.array(list(text))[~gone])))
    for group_rows in (2000, 100, 8):
        assert sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(docs, group_rows=group_rows).collect()) == expected
