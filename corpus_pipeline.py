"""Prepare a corpus for training: drop toxic texts and near copies, cut repeats, mix sources, encode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.byte_bpe import definition_of, encode_documents
from ledgerline.llm.mix import mixed_documents
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.repeats import cut_repeats, text_key
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity
from ledgerline.sources.lake import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    others = jaccard_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also stand elsewhere."""
    cut = cut_repeats(docs, whole_characters=True).where("n_removed > 0").select("key", F.col("kept").cast("string").alias("_kept"))
    joined = docs.withColumn("key", text_key()).join(cut, "key", "left").withColumn("text", F.coalesce("_kept", "text"))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the source mix, one row for each use."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, definition_of(), {"token_ids": (T.ArrayType(T.IntegerType()), lambda codec, ids: ids)})


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is kept as Parquet in the shared folder."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
