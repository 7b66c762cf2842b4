"""Clean and encode a document corpus in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame. All but the last
keep the columns of ``documents``. ``run`` writes every stage's result to the
shared scratch folder, reads it back as the next stage's input, and removes it
once that stage is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import byte_bpe, language_crf
from adpulse.llm.decontamination import contaminated
from adpulse.llm.repeated_passages import remove_repeats
from adpulse.llm.simhash import near_duplicates
from adpulse.session import discard_scratch, scratch_path
from adpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters; short and mixed ones stay, however small their main language's share."""
    model = language_crf.train(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_crf.language_of(spark, F.col("text"), model)["lang_pred"] != language_crf.UNDETERMINED)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id stay."""
    copies = (near_duplicates(docs, "doc_id", "text", shingle_words=4, max_bits=4)
              .where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave each shared passage in one document, and drop documents of which nothing is left."""
    cut = remove_repeats(docs, "doc_id", "text").where(F.btrim("text", F.lit(" \t\r\n")) != "")
    return cut.withColumns({c: F.length("text").cast("long") for c in docs.columns if c == "n_chars"})


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in place of the texts."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, "text", ranks)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs, path = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        before, path = path, scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard_scratch(spark, before)
    return docs
