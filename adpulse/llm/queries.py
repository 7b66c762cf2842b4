"""Named queries of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import byte_bpe, kneser_ney, language_crf
from adpulse.llm.ball_codes import compress
from adpulse.llm.decontamination import contaminated
from adpulse.llm.importance import resample
from adpulse.llm.polytope_search import nearest_vectors
from adpulse.llm.repeated_passages import repeated_passages
from adpulse.llm.simhash import near_duplicates
from adpulse.llm.token_counts import count_tokens
from adpulse.session import materialize
from adpulse.sources.tables import read_table

TOKEN_LIMIT = 2048


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % folds


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, by word position."""
    return repeated_passages(read_table(spark, root, "documents"), "doc_id", "text")


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))
    encoded = byte_bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), "text", ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (count_tokens(documents, "text", _tokenizer("word_bpe_49k.json", tokenizers))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a bigram model of six sevenths of the documents."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", (_fold("doc_id", 7) == 2).alias("held_out"))
    model = kneser_ney.train(documents.where("not held_out").select("text"))
    scored = documents.select("doc_id", "held_out", kneser_ney.score(spark, F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 4) == 2).alias("held_out"))
    model = language_crf.train(documents.where("not held_out"), "text", "lang", "doc_id")
    labelled = documents.select("doc_id", "held_out", language_crf.language_of(spark, F.col("text"), model).alias("l"))
    return labelled.select("doc_id", "held_out", "l.lang_pred", "l.score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and the first document of its group of near copies."""
    return near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", shingle_words=4, max_bits=4)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document's wording resembles the benchmark's, and which twentieth is drawn by it."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), "doc_id", "text", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, "vec_id", "embedding")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """An eight-part code for each embedding, with its error and that of all embeddings with the same label."""
    coded, books = compress(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    coded = materialize(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
