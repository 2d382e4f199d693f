"""Collocations: phrases whose words meet more often than their parts suggest.

The corpus becomes a weighted graph. A node is a phrase of ``max_words - 1``
words and an edge one of ``max_words`` words, which leads from its first to its
last words. Only edges are counted over the texts. The count of a shorter phrase
is what flows out of it: the edges that begin with it, plus the places where the
piece of text ends before another edge begins. Edges that always follow each
other form a path, which is one fixed expression.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
#: Bytes of text whose phrases a task counts together before it hands the counts on.
COUNTED_BYTES = 8 << 20

END = b"."
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + PIECE_ENDS.encode(), string.ascii_lowercase.encode() + b" " + END * len(PIECE_ENDS))
COUNTED = "lang string, words int, phrase string, count long"
#: A node with the words that follow it, ``END`` for none; without ``counts`` each follows once. Shorter phrases have no ``next``.
FLOWS = "lang string, words int, phrase string, next string, counts array<int>"


def _first(phrase: Column | str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: Column | str, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def _flows(lang: str, words: list[bytes], max_words: int) -> Iterator[pa.RecordBatch]:
    """The counted edges of a run of words and what flows out of each shorter phrase.

    ``words`` holds ``END`` where a piece ends. The last ``max_words - 1`` words begin no edge here.
    """
    coded = pa.array([END, *words], pa.binary()).dictionary_encode()
    names, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[1:]
    begins = len(ids) - max_words + 1
    places = np.flatnonzero(ids[:max(begins, 0)])
    phrase, ended = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    parents, lasts = [], []
    for k in range(max_words):
        ended |= ids[places + k] == 0
        different = pa.array(phrase * len(names) + np.where(ended, 0, ids[places + k])).dictionary_encode()
        keys, phrase = different.dictionary.to_numpy(), different.indices.to_numpy().astype(np.int64)
        parents.append(keys // len(names))
        lasts.append(keys % len(names))
    texts = [pa.array([b""], pa.binary())]
    for parent, last in zip(parents, lasts):
        before = texts[-1].take(pa.array(parent))
        texts.append(names.take(pa.array(last)) if len(texts) == 1 else pc.binary_join_element_wise(before, names.take(pa.array(last)), b" "))
    counts = np.bincount(phrase, minlength=len(parents[-1])).astype(np.int32)
    by_node = np.argsort(parents[-1], kind="stable")
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(parents[-1], minlength=len(parents[-2])))).astype(np.int32))
    followers = pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(pa.array(lasts[-1][by_node]))), b" ")
    once = np.bincount(parents[-1], counts, minlength=len(parents[-2])) == np.diff(offsets)
    follower_counts = pc.if_else(pa.array(once), None, pa.ListArray.from_arrays(offsets, pa.array(counts[by_node])))
    for size in range(max_words - 1, -1, -1):
        # A piece that ends here is still part of what flows out of the shorter phrase.
        counts = np.bincount(parents[size], counts, minlength=len(parents[size - 1]) if size else 1).astype(np.int32)
        whole = np.flatnonzero(lasts[size - 1]) if size else np.arange(1)
        node, taken = size == max_words - 1, pa.array(whole)
        columns = [pa.array([lang] * len(whole), pa.string()), pa.array(np.full(len(whole), size, np.int32)), texts[size].take(taken).cast(pa.string()),
                   followers.take(taken).cast(pa.string()) if node else pa.nulls(len(whole), pa.string()),
                   follower_counts.take(taken) if node else pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32)), pa.array(counts[whole]))]
        yield from pa.table(columns, names=["lang", "words", "phrase", "next", "counts"]).to_batches(max_chunksize=20_000)


def _count_phrases(batches: Iterator[pa.RecordBatch], max_words: int, counted_bytes: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases, each row combined over about ``counted_bytes`` of text."""
    runs: dict[str, list[bytes]] = {}
    held: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            plain, start = text.as_py().translate(_PLAIN), 0
            while start < len(plain):
                end = plain.find(b" ", start + counted_bytes)  # only a very long text goes on after this
                end = len(plain) if end < 0 else end
                runs.setdefault(lang, []).append(plain[start:end].replace(END, b" . "))
                held[lang] += end - start
                start = end
                if held[lang] >= counted_bytes:
                    words = b" ".join(runs[lang]).split()
                    yield from _flows(lang, words, max_words)
                    runs[lang], held[lang] = words[len(words) - max_words + 1:], 0
            runs.setdefault(lang, []).append(END)
    for lang, parts in runs.items():
        yield from _flows(lang, b" ".join(parts).split() + [END] * max_words, max_words)


def _unfold(batch: pa.RecordBatch) -> pa.Table:
    """A row for each phrase of a batch of flows: the nodes themselves and the edges that leave them."""
    keys = ["place", "lang", "words", "phrase"]
    nodes, shorter = batch.filter(pc.is_valid(batch["next"])), batch.filter(pc.is_null(batch["next"]))
    followers = pc.split_pattern(nodes["next"], " ")
    word, row = pc.list_flatten(followers), pc.list_parent_indices(followers)
    counts = np.ones(len(row), np.int64)
    counts[pc.is_valid(nodes["counts"]).take(row).to_numpy(zero_copy_only=False)] = pc.list_flatten(nodes["counts"]).to_numpy()
    found = [(shorter, pc.list_flatten(shorter["counts"]).cast(pa.int64())), (nodes, pa.array(np.bincount(row.to_numpy(), counts, minlength=len(nodes)).astype(np.int64)))]
    edges = pa.table([nodes["place"].take(row), nodes["lang"].take(row), pc.add(nodes["words"].take(row), pa.scalar(1, pa.int32())),
                      pc.binary_join_element_wise(nodes["phrase"].take(row), word, " "), pa.array(counts)], names=[*keys, "count"])
    return pa.concat_tables([pa.table([part[k] for k in keys] + [n], names=[*keys, "count"]) for part, n in found] + [edges.filter(pc.not_equal(word, END.decode()))])


def _add_up(batches: Iterator[pa.RecordBatch], min_count: int, held: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The total counts of flows sorted by ``place``, without phrases that are too rare."""
    keys, waiting, limit = ["place", "lang", "words", "phrase"], [], held

    def total() -> pa.Table:
        return pa.concat_tables(waiting).group_by(keys, use_threads=False).aggregate([("count", "sum")]).rename_columns([*keys, "count"])

    def frequent(table: pa.Table) -> list[pa.RecordBatch]:
        return table.filter((pc.field("count") >= min_count) | (pc.field("words") == 0)).drop_columns("place").to_batches()

    for batch in batches:
        waiting.append(_unfold(batch))
        if sum(t.num_rows for t in waiting) >= limit:
            table, last = total(), batch["place"][-1]  # the next batch may go on with the last place
            yield from frequent(table.filter(pc.field("place") != last))
            waiting = [table.filter(pc.field("place") == last)]
            limit = max(held, 2 * waiting[0].num_rows)
    if waiting:
        yield from frequent(total())


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs, by language: (lang, words, phrase, count).

    Phrases that occur less than ``min_count`` times are left out, as no frequent
    phrase has a rare part. The empty phrase (``words`` 0) counts all words of its
    language and always stays. Only A to Z are lower-cased. A null text is empty, a
    null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    flows = texts.mapInArrow(lambda batches: _count_phrases(batches, max_words, COUNTED_BYTES), FLOWS).repartition("lang", "phrase")
    # Sorted by a number, equal phrases follow each other, so that a task adds them up in passing, however many there are.
    together = flows.withColumn("place", F.xxhash64("lang", "phrase")).sortWithinPartitions("place")
    return stored(together.mapInArrow(lambda batches: _add_up(batches, min_count), COUNTED), "phrase-counts")


def _cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The lowest score of each phrase over the places where it can be cut in two."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    sides = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    known = counts.select("lang", "phrase", "count")
    sides = (sides.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("count", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    return (sides.withColumn("score", score).groupBy("lang", "phrase", "words", "count")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut")).select("lang", "phrase", "words", "count", "_cut.score", "_cut.l", "_cut.r"))


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """The greatest count of a longer phrase around each shorter one."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda i: F.array_join(F.slice(F.split("phrase", " "), i, size), " "))))
    return (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "count")
            .groupBy("lang", "phrase").agg(F.max("count").alias("around")))


def unary_paths(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """The path of each edge: (lang, phrase, path, place), with the path's first edge and the place along it from 0.

    An edge follows another if both occur as often as the node between them, so
    that neither ever occurs without the other. No such path is a circle, since
    every text begins somewhere. Each round doubles the stretch that an edge looks
    back, so the rounds grow with the logarithm of the longest path.
    """
    edges = counts.filter(F.col("words") == max_words).select("lang", "phrase", "count")
    nodes = counts.filter(F.col("words") == max_words - 1).select("lang", F.col("phrase").alias("node"), "count")
    into = edges.withColumn("node", _last("phrase", max_words - 1)).join(nodes, ["lang", "node", "count"]).select("lang", "node", F.col("phrase").alias("before"))
    out = edges.withColumn("node", _first("phrase", max_words - 1)).join(nodes, ["lang", "node", "count"]).select("lang", "node", "phrase")
    links = edges.select("lang", "phrase").join(out.join(into, ["lang", "node"]).select("lang", "phrase", "before"), ["lang", "phrase"], "left")
    # An edge without a predecessor begins its path.
    reach = stored(links.select("lang", "phrase", F.coalesce("before", "phrase").alias("path"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("place"),
                                F.col("before").isNull().alias("done")), "phrase-paths")
    while not reach.filter("NOT done").isEmpty():
        back = reach.select("lang", F.col("phrase").alias("path"), F.col("path").alias("_path"), F.col("place").alias("_place"), F.col("done").alias("_done"))
        moved = reach.filter("NOT done").join(back, ["lang", "path"]).select("lang", "phrase", F.col("_path").alias("path"), (F.col("place") + F.col("_place")).alias("place"), F.col("_done").alias("done"))
        reach = stored(reach.filter("done").unionByName(moved), "phrase-paths")
    return reach.drop("done")


def fixed_expressions(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """Each path written out as one expression: (lang, expression, words, count)."""
    paths = unary_paths(counts, max_words).join(counts.select("lang", "phrase", "count"), ["lang", "phrase"])
    # The first edge gives all its words, each later one adds its last word.
    added = F.when(F.col("place") == 0, F.col("phrase")).otherwise(_last("phrase", 1))
    merged = paths.groupBy("lang", "path").agg(F.sort_array(F.collect_list(F.struct("place", added.alias("text")))).alias("parts"), F.first("count").alias("count"))
    return merged.select("lang", F.array_join("parts.text", " ").alias("expression"), (F.size("parts") + max_words - 1).cast("long").alias("words"), "count")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    A phrase of 2 to ``max_words`` words that occurs a times, cut into parts that
    occur l and r times, scores ``1,000,000 a * a / (l * r)``, rounded down; its
    lowest cut counts, and of equal ones the first. Phrases inside a longer one that
    occurs at least ``inside_percent`` percent as often are left out. ``path`` names
    the fixed expression that a longest phrase belongs to by its first edge, and
    ``path_words`` counts its words; a shorter phrase is its own expression.

    Needs the columns ``text`` and ``lang``; others may follow. Texts without a
    phrase add only to ``n``, and an empty table gives no rows.
    """
    counts = phrase_counts(docs, max_words, min_count)
    phrases = counts.filter("words > 1")
    ranked = (_cut_scores(phrases, counts).join(_inside_longer(phrases), ["lang", "phrase"], "left")
              .filter(F.coalesce(100 * F.col("around") < inside_percent * F.col("count"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    paths = unary_paths(counts, max_words)
    lengths = paths.groupBy("lang", "path").agg((F.max("place") + max_words).alias("path_words"))
    ranked = ranked.join(paths.join(lengths, ["lang", "path"]), ["lang", "phrase"], "left")
    total = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score",
        F.coalesce("path", "phrase").alias("path"), F.coalesce("path_words", F.col("words").cast("long")).alias("path_words"))
