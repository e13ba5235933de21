"""The training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes all documents that the one before kept. ``run`` writes each stage's result to the shared work
folder and reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm import bpe, languages, mixing, near_duplicates, toxicity
from lakeforge.llm.common import stored
from lakeforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted to the labelled ones, does not reject."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.TOXIC).select(*docs.columns)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return languages.drop_unidentified(docs, languages.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, and all documents without an id. Of rows that repeat an id and
    a text, one stays."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = docs.join(classes.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")  # none in a sound table
    return (kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
            .union(docs.where("doc_id is null")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources to their weights takes them, as many words as before in all."""
    return mixing.mixed_documents(docs, mixing.mix_plan(docs, share=1.0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_spec()).select(
        "doc_id", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
