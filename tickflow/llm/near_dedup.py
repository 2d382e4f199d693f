"""Near-duplicate groups from min-max hashes.

A document is the set of its distinct word shingles. Min-max hashing keeps the
smallest and the largest value of the set under each permutation, so half the
permutations give the same number of signature values, with less variance.
Bands of the signature bring candidates together; a link counts only after both
full sets were compared.

No group is compared pair by pair:

1. Documents with equal sets are one from the start, however many there are.
2. Each document is compared with one hub of its buckets, then with their other
   hubs outside its component so far. A bucket inside one component needs nothing
   more, since further links can't change the result.
3. Documents in buckets that still touch several components are looked at by
   their rarest shingles. Sets that are similar enough share one of them, so a
   passage that many texts quote brings no texts together that differ otherwise,
   and no pair that could join two components goes unchecked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import free_name, keyed_rows, stored

#: Permutations; each gives two signature values.
PERMUTATIONS = 64
#: Permutations a band: 32 bands of 4 values miss a pair with a similarity of 0.75 in 1 of 190,000 cases.
BAND = 2
#: Words that the cache of word hashes holds.
CACHE_WORDS = 500_000
#: A pair whose signatures agree in fewer of their values than this, less than the threshold, isn't compared in full: five standard deviations.
MARGIN = 0.2
#: Documents compared with one copy of a hub.
HUB_ROWS = 256

_MULTIPLY = np.random.default_rng(7).integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | 1
_ADD = np.random.default_rng(11).integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = hashed = xxhash.xxh3_64_intdigest(word)
        return hashed


def shingles(text: bytes | None, words: int, cache: dict) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, an empty one has none."""
    each = (text or b"").lower().split()  # of bytes: A to Z, and the six ASCII spaces
    if not each:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(cache.__getitem__, each), np.uint64, len(each))
    n = max(1, len(each) - words + 1)
    run = np.full(n, len(each) if len(each) < words else words, np.uint64)
    for k in range(min(words, len(each))):
        run = (run ^ hashed[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)


def min_max_signature(members: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation, one row of two for each."""
    low = (members >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for a in range(0, len(low), 4096):
        values = low[a:a + 4096, None] * _MULTIPLY + _ADD
        np.minimum(least, values.min(axis=0), out=least)
        np.maximum(most, values.max(axis=0), out=most)
    return np.stack([least, most], axis=1)


def _sign(words: int):
    """Task function: the set's size, an identity of the set, its signature and its band keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordHashes()
        for batch in batches:
            sizes, same, signatures, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                members = shingles(text, words, cache)
                sizes.append(len(members))
                if not len(members):
                    same.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                same.append(xxhash.xxh3_128_digest(members.tobytes()))
                signature = min_max_signature(members)
                signatures.append(signature.tobytes())
                rows = signature.reshape(-1, 2 * BAND)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) - 2**63 for k, r in enumerate(rows)])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  names=["id", "n_shingles", "same", "signature", "bands"])

    return run


def _list_shingles(words: int):
    """Task function: rows (id, text) to (id, hashes of the text's shingles)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordHashes()
        for batch in batches:
            for k, text in enumerate(batch.column(1)):
                found = shingles(text.as_py(), words, cache).view(np.int64)
                yield pa.record_batch([batch.column(0).slice(k, 1), pa.array([found], pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: pairs (a, b, signature, signature) to (a, b, number of values that differ)."""
    for batch in batches:
        if len(batch):
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(len(batch), -1) for k in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((x != y).sum(axis=1), pa.int64())], ["a", "b", "differ"])


def _compare(words: int, percent: int):
    """Task function: rows (hub, part, id, text), a hub's own row first, to links (a, b)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, hub, members = _WordHashes(), None, None
        for batch in batches:
            links = []
            for h, part, own, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = shingles(text, words, cache)
                if own == 0:
                    hub, members = (h, part), found
                    continue
                assert hub == (h, part), "a hub's own row comes first"
                both = len(np.intersect1d(members, found, assume_unique=True))
                if 100 * both >= percent * (len(members) + len(found) - both):
                    links.append((h, doc))
            if links:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])

    return run


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for all ids in ``links`` (a, b).

    Each turn, the vertices of a label take the smallest label next to any of
    them, and then that label's own new label, twice, so that chains shrink to a
    quarter. Labels are written to the shared folder each turn.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        around = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        step = stored(around.join(labels, "id").groupBy("component").agg(F.least(F.min("near"), F.col("component")).alias("low")), "label-steps")
        if not step.filter("low < component").limit(1).count():
            return labels
        for _ in range(2):
            further = step.select(F.col("component").alias("low"), F.col("low").alias("lower"))
            step = step.join(further, "low").select("component", F.col("lower").alias("low"))
        labels = stored(labels.join(step, "component").select("id", F.col("low").alias("component")), "labels")


def sides(rare: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The smaller and the larger sets of pairs that could reach ``percent``, to be joined by shingle, band and side.

    ``rare`` has a row for each set and shingle, with the number of the set's
    shingles (``n``) and of those from this one on that other sets have too
    (``left``). These limit the size of a partner. A set that can't reach a partner
    of its own size is only ever the larger one, so texts that share a template, but
    too little of it, never meet. Two sets of the shingle's ``main`` component don't either.
    """
    band = lambda size: F.floor(F.log2(size) * 4)
    reach = F.floor(F.col("left") * (100 + percent) / percent) - F.col("n")
    main = F.col("component") == F.col("main")
    smaller = rare.filter(reach >= F.col("n")).select("shingle", F.explode(F.sequence(band("n"), band(reach))).alias("band"), main.alias("side"), "id", "n", "component", "left")
    larger = rare.select("shingle", band("n").alias("band"), F.explode(F.when(main, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("side"),
                         F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"), F.col("left").alias("other_left"))
    return smaller, larger


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of near duplicates.

    Documents are linked if the intersection of their shingle sets has at least
    ``percent`` % of the union's size. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own id).

    Null, empty and blank texts have no shingles, are linked with nothing and are
    kept. Ids must be distinct; a row with a null id stands for itself.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_sign(words), "id long, n_shingles long, same binary, signature binary, bands array<long>"), "signatures")
    full = signed.filter("same is not null and id is not null")
    # Equal sets: one document stands for all of them from here on.
    heads = full.groupBy("same").agg(F.min("id").alias("head"))
    sets = stored(full.select("id", "same").join(heads, "same").select("id", "head"), "equal-sets")
    single = full.join(sets.filter("id = head").select("id"), "id", "left_semi")
    members = stored(single.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")), "bands")
    crowded = members.groupBy("band").agg(F.min("id").alias("h0"), F.max("id").alias("h1"), F.min_by("id", F.xxhash64("id")).alias("h2"), F.max_by("id", F.xxhash64("id")).alias("h3")).filter("h0 < h1")
    crowded = stored(crowded, "buckets")
    signatures = single.select("id", "signature")

    most = int((1 - percent / 100 + MARGIN) * 2 * PERMUTATIONS)  # values in which signatures of linked sets differ

    def measured(pairs: DataFrame, label: str) -> DataFrame:
        """``pairs`` (a, b) with the number of values in which their signatures differ."""
        # Sorted merges also where a side is small: the plan is the same at every size.
        x, y = signatures.toDF("a", "x").hint("merge"), signatures.toDF("b", "y").hint("merge")
        return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_differences, "a long, b long, differ long"), label)

    def linked(pairs: DataFrame, label: str) -> DataFrame:
        """Links among measured ``pairs``."""
        alike = pairs.filter(F.col("differ") <= most)
        # A hub with many partners is compared in several parts, each with a copy of it.
        degree = alike.groupBy("a").agg(F.ceil(F.count("*") / HUB_ROWS).cast("int").alias("parts"))
        dealt = alike.join(degree, "a").select(F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("own"), F.col("b").alias("id"))
        hubs = degree.select(F.col("a").alias("hub"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("own"), F.col("a").alias("id"))
        wanted = dealt.union(hubs)
        return stored(wanted.join(texts.hint("merge"), "id").select("hub", "part", "own", "id", "text").repartition("hub", "part").sortWithinPartitions("hub", "part", "own")
                      .mapInArrow(_compare(words, percent), "a long, b long"), label)

    def pair(other: str) -> list[Column]:
        return [F.least("id", other).alias("a"), F.greatest("id", other).alias("b")]

    # Near copies share most of their buckets. One hub a document joins nearly all of them, so the others are only
    # asked about documents that are still in another group than the hub. A document's hubs are gathered before they become pairs.
    hubs = stored(members.join(crowded, "band").groupBy("id").agg(F.min("h0").alias("first_hub"), F.collect_set(F.array("h0", "h1", "h2", "h3")).alias("hubs")), "hubs")
    first = measured(hubs.filter("id <> first_hub").select(*pair("first_hub")), "first-pairs")
    links = linked(first, "first-links")
    begun = stored(hubs.select("id").join(connected(links), "id", "left").select("id", F.coalesce("component", "id").alias("component")), "begun")
    apart = begun.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    others = hubs.join(begun, "id").select("id", "first_hub", "component", F.explode(F.array_distinct(F.flatten("hubs"))).alias("hub")).filter("hub <> first_hub and hub <> id")
    others = others.join(apart.hint("merge"), "hub").filter("component <> hub_component").select(*pair("hub")).distinct()
    others = measured(others, "hub-pairs")
    links, pairs = links.union(linked(others, "hub-links")), first.union(others)
    groups = connected(links)

    # Members of all crowded buckets with their group so far.
    grouped = stored(members.join(crowded.select("band"), "band").join(groups, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("component")), "grouped")
    # What the hubs left apart. Of a set's shingles in order of rarity, one that a similar enough set shares comes
    # before the last ones that could make up the least intersection. Shingles of one document alone bring nothing.
    split = grouped.groupBy("band").agg((F.min("component") < F.max("component")).alias("open")).filter("open")
    unsettled = stored(grouped.join(split, "band", "left_semi").select("id", "n", "component").distinct(), "unsettled")
    each = stored(texts.join(unsettled.hint("merge"), "id", "left_semi").mapInArrow(_list_shingles(words), "id long, shingles array<long>"), "shingles").select("id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    own = Window.partitionBy("id")
    ranked = each.join(common, "shingle").withColumns({"shared": F.count("*").over(own), "place": F.row_number().over(own.orderBy("texts", "shingle"))})
    least = F.floor((F.col("n") * percent + 99) / 100)
    rare = stored(ranked.join(unsettled, "id").filter(F.col("place") <= F.col("shared") - least + 1).select("shingle", "id", "n", "component", (F.col("shared") - F.col("place") + 1).alias("left")), "rare-shingles")
    largest = (rare.groupBy("shingle", "component").agg(F.count("*").alias("members"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("groups")).filter("groups > 1"))
    smaller, larger = sides(rare.join(largest, "shingle"), percent)
    # From the first shingle that two sets share on, both must have enough left for the least intersection.
    enough = F.least("left", "other_left") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    rest = (smaller.join(larger, ["shingle", "band", "side"]).filter((F.col("component") != F.col("other_component")) & enough)
            .select(*pair("other")).distinct().join(pairs, ["a", "b"], "left_anti"))
    rest = measured(rest, "rest-pairs")
    if rest.limit(1).count():
        groups = connected(links.union(linked(rest, "rest-links")))
    # Equal sets may have members with smaller ids than the document that stood for them has links to.
    found = sets.join(groups.withColumnRenamed("id", "head"), "head", "left").select("id", F.coalesce("component", "head").alias("component"))
    return (signed.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the first; all columns stay as they are."""
    row = free_name(docs, "row_id")
    keyed = keyed_rows(docs, row)
    kept = near_duplicates(keyed.select(F.col(row).alias("row"), F.col(text_col).alias("text")), words, percent, "row", "text").filter("kept").select(F.col("doc_id").alias(row))
    return keyed.join(kept, row, "left_semi").drop(row)
