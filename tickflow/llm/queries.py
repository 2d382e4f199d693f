"""The corpus operators as jobs over a corpus folder, one function ``(spark, root)`` each.

The folder holds one Parquet table per relation: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import exact_dedup, fingerprints, licenses, mixing, near_dedup, packing, phrases, ranking, repeats, secrets, toxicity, vectors, warc
from tickflow.llm.common import corpus_table
from tickflow.session import new_run_dir

#: Weights that sources get in turn, the mix's size against the corpus, and how often a source may be repeated.
MIX_WEIGHTS, MIX_BUDGET, MIX_EPOCHS = (3.0, 1.0, 2.0), 1.5, 2.0
SEQUENCE_LENGTH = 2048


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(corpus_table(spark, root, "documents"), tokenizer_path(), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs, _ = mixing.plan_mix(corpus_table(spark, root, "documents"), MIX_WEIGHTS, MIX_BUDGET, MIX_EPOCHS)
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def held_out_fold(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; the toxicity model never sees their labels."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The model fitted on the labelled documents outside the held-out fold."""
    return toxicity.fit_sample(toxicity.training_sample(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"), held_out_fold(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score and offending spans of every document."""
    scored = toxicity.toxicity_scores(corpus_table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(held_out_fold(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(corpus_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return exact_dedup.equal_texts(corpus_table(spark, root, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document's text names or quotes."""
    found = licenses.find_notices(corpus_table(spark, root, "documents"))
    base = F.filter("spans", lambda x: x["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda x: x["score"])), F.lit(0.0)).alias("score"), "spans")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in each document, and how many of them look live. A source owns its documents; each of its languages is a repository."""
    found = secrets.find_secrets(corpus_table(spark, root, "documents"), F.col("source"), F.struct("source", "lang"))
    base = F.filter("spans", lambda x: x["kind"] != "token")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda x: x["live"])).alias("n_live"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how well it tells an edited version from another document."""
    return fingerprints.edited_fingerprints(corpus_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the page archives hold, read back after writing them: one record per page."""
    folder = warc.archive_folder(spark, new_run_dir(spark, "archives"))
    index = warc.write_archives(corpus_table(spark, root, "pages"), folder)
    return warc.read_archives(index, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a checksum of what is left."""
    left = repeats.remove_repeats(corpus_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that belong together most, by language."""
    return phrases.collocations(corpus_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most like each fiftieth vector of the corpus."""
    return vectors.top_matches(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranking.search(ranking.build_index(corpus_table(spark, root, "documents")), corpus_table(spark, root, "benchmark"))
