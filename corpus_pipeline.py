"""From raw documents to packed training sequences.

Toxic documents go first, so that no later step spends work on them. Equal texts
are the cheapest duplicates to find and leave fewer rows to the near-duplicate
search. What is left is mixed to the sources' target weights and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from tickflow.llm.common import corpus_table, free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are more likely clean than toxic."""
    name = free_name(docs, "toxicity")
    scored = toxicity.toxicity_scores(docs, queries.toxicity_model(spark, sf_dir), into=name)
    return scored.filter(f"`{name}`.score < 0.5").drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target takes them."""
    return mixing.mix_sources(docs, queries.MIX_WEIGHTS, queries.MIX_BUDGET, queries.MIX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.SEQUENCE_LENGTH)


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies), ("source_mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to the shared folder before the next one reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
