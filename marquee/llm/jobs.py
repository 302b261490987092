"""Corpus jobs: each reads its tables from a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, language_model, line_dedup, mixing, near_dedup, pieces, quality, sharding, top_k, url_filter
from marquee.llm.linking import saved

#: Documents whose score is lower are of poor quality.
ACCEPTED_SCORE = 0.3
SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BYTE_TOKENS = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def learning_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label) without the fifth of all documents held out for tests."""
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def held_out(of: int = 5):
    """True for one in ``of`` documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; 1 is predicted from a score of 0.3 on."""
    labels = learning_labels(table(spark, folder, "labels"))
    scores = quality.score_quality(table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return sharding.with_shard(table(spark, folder, "documents"), F.col("doc_id"), SHARDS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), words=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    taken = mixing.words_taken(*mixing.mix_sources(table(spark, folder, "documents")))
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's address by listed and mined rules."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the model in the folder TOKENIZER_DIR."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_texts(table(spark, folder, "documents"), model)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    x = F.col("embedding")
    finite = x.isNotNull() & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform(x, lambda c: F.floor(1024 * c.cast("double"))).alias("v")
    )
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' tokens in every document, and count how many
    documents share each of its links."""
    files = alignment.TokenizerFiles.read(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENS, PIECE_MODEL)))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align_texts(table(spark, folder, "documents"), files).withColumn("groups_sha256", digest)
    stored = saved(aligned.drop("groups").withColumn("row", F.monotonically_increasing_id()), "alignment")
    counted = alignment.with_link_counts(stored, len(alignment.tokens_of(files).a_bytes))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model of nine tenths of them."""
    documents = table(spark, folder, "documents")
    model = language_model.train(documents.where(~held_out(10)))
    scores = language_model.score_texts(documents, model)
    return scores.select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
