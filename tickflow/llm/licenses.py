"""Licence notices in documents, found by diagonal voting.

Every run of three words of a document is joined to the runs of known notices. A
match votes for a diagonal: the offset of the document's word from the notice's.
Words that a document copies in order all vote for one diagonal; an inserted or
missing word moves the rest to a neighbouring one. So the votes are counted by
diagonal, neighbouring diagonals that continue each other are merged into spans,
and a span counts if enough of the notice's words stand in it. A word of the notice
counts once, so repeating a few of them makes no notice.

Phrases that name a licence outright must match word for word, which is a
diagonal with all its votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import ascii_lower

#: What stands between words, once A to Z are lower-cased: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words a run.
RUN = 3
#: How far neighbouring diagonals may lie apart, and how many words may stand between their spans.
DRIFT, GAP = 4, 8
#: Share of a notice's runs that a span must hold.
COVERAGE = 0.6


@dataclass(frozen=True)
class Notice:
    """A licence's label and words; ``exact`` notices must occur word for word."""

    label: str
    words: str
    exact: bool = False


#: Phrases that name a licence outright.
PHRASES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
)
#: Usual notices of public licences, in lower case and without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licence notices that its text holds.

    Returns ``doc_id``, ``n_words`` and ``spans``: an array of ``start`` and
    ``end`` (words from 0, end exclusive), ``label``, ``exact`` and ``score`` (the
    share of the notice found), by start. Notices need at least three words.

    Null and empty texts have no words and no spans. Each row is looked at by
    itself, so repeated ids and rows, also null ids, stay rows of their own.
    """
    spark = docs.sparkSession
    runs = []
    for k, notice in enumerate(notices):
        words = notice.words.split()
        if len(words) < RUN:
            raise ValueError(f"a notice needs {RUN} words: {notice.words!r}")
        runs += [(k, at, *words[at:at + RUN], len(words) - RUN + 1, notice.exact, notice.label) for at in range(len(words) - RUN + 1)]
    table = spark.createDataFrame(runs, "notice int, at int, w0 string, w1 string, w2 string, runs int, exact boolean, label string")
    table = table.withColumn("run", F.xxhash64("w0", "w1", "w2"))
    known = [r["run"] for r in table.select("run").distinct().collect()]  # as many as the notices have words

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), BETWEEN, -1), "").alias("words"))
    runs_of = F.transform("words", lambda w, k: F.struct(k.alias("place"), F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)).alias("run")))
    # Runs that no notice has leave before the join; the outer explode keeps a row for documents without any other.
    each = (words.select("row", "doc_id", "words", F.filter(runs_of, lambda x: x["run"].isin(known)).alias("runs"))
            .select("row", "doc_id", "words", F.explode_outer("runs").alias("found"))
            .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.col("found.place").cast("long").alias("start"), F.col("found.run").alias("run"), F.slice("words", F.coalesce("found.place", F.lit(0)) + 1, RUN).alias("copy")))
    # The notices are the few lines above, so their runs go to every task. The words are compared too, not only their hash.
    votes = (each.join(F.broadcast(table), "run", "left")
             .withColumn("notice", F.when(F.col("copy") == F.array("w0", "w1", "w2"), F.col("notice")))
             .select("row", "doc_id", "n_words", "notice", "runs", "exact", "label", "start", "at", (F.col("start") - F.col("at")).alias("diagonal")))
    # One exchange by document serves all the steps below.
    diagonals = (votes.repartition("row").groupBy("row", "doc_id", "n_words", "notice", "runs", "exact", "label", "diagonal")
                 .agg(F.collect_set("at").alias("places"), F.max("at").alias("last"), F.min("start").alias("start"), (F.max("start") + RUN).alias("end")))
    order = Window.partitionBy("row", "notice").orderBy("start", "diagonal")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A diagonal continues the one before only if it gets further in the notice.
    apart = F.col("exact") | F.coalesce((F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > DRIFT) | (F.col("start") > reached + GAP) | (F.col("last") <= F.lag("last").over(order)), F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
              .groupBy("row", "doc_id", "n_words", "notice", "runs", "exact", "label", "span")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("runs")).alias("score")))
    enough = F.col("notice").isNotNull() & F.when(F.col("exact"), F.col("score") == 1).otherwise(F.col("score") >= COVERAGE)
    return (merged.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(F.when(enough, F.struct("start", "end", "label", "exact", "score")))).alias("spans"))
            .select("doc_id", "n_words", "spans"))
