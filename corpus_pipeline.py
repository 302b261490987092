"""Prepare a document corpus for training: from raw documents to piece ids.

    python -c "import corpus_pipeline as p; p.run(spark, folder).write.parquet(out)"

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All but the last
keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import jobs, line_dedup, mixing, near_dedup, pieces, quality
from marquee.llm.linking import saved

#: Longer than most documents, so that the mix takes few of them in part.
MIX_BLOCK_WORDS = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = jobs.learning_labels(jobs.table(spark, folder, "labels"))
    scores = quality.score_quality(docs, labels)
    return _without(docs, scores.where(F.col("score") < jobs.ACCEPTED_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines; those with nothing else go."""
    out = line_dedup.without_repeated_lines(docs)
    left = out.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return _with_length(left).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of the rows that
    repeat both a doc_id and its text."""
    left = _without(docs, near_dedup.surplus_documents(docs))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    repeated = saved(rows.groupBy("doc_id", "text_hash").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return left
    copies = left.join(_keys(repeated), _same_document(), "left_semi").withColumn("_hash", F.xxhash64("text"))
    return _without(left, repeated).union(copies.dropDuplicates(["doc_id", "_hash"]).drop("_hash"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix of the sources by weight, as large as the documents left."""
    documents, slots = mixing.mix_sources(docs, block_words=MIX_BLOCK_WORDS)
    return mixing.mixed_texts(docs, documents, slots)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    return pieces.encode_texts(docs, model, ("doc_id", "lang", "source"))


def _keys(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id and text are not in ``dropped`` (doc_id,
    text_hash): ids may be null or repeat."""
    return docs.join(_keys(dropped), _same_document(), "left_anti")


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_by_source),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
