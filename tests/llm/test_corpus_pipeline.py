import corpus_pipeline
from marquee.llm import quality

SCHEMA = "doc_id long, text string, source string"
ONE = "the quick brown fox jumps over the lazy dog while the cat looks on"
TWO = "seven ships sailed north past the old harbour before the first winter storm"
THREE = "bread needs flour water salt and a warm place to rise for some hours"


def texts(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_near_duplicates_leave_by_row(spark):
    rows = [(None, ONE), (None, TWO), (5, ONE), (5, THREE), (5, THREE), (None, TWO), (6, THREE), (7, ""), (7, ""), (8, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    assert texts(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == [(0, TWO), (5, THREE), (5, ONE), (7, ""), (8, "")]


def test_poor_texts_leave_by_row(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(None, ONE, "own"), (None, TWO, "own"), (5, TWO, "own"), (5, THREE, "own")], SCHEMA)
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def fit(features, labels):
        net = quality.Network(0, 1, None, None)
        net.probability = lambda rows: (abs(rows - poor).max(axis=1) > 1e-6).astype(float)
        return net

    vectors = quality.word_vectors(docs)
    poor = quality.pooled(docs.where(docs.text == TWO).limit(1), vectors).first().features
    monkeypatch.setattr(quality.Network, "fit", fit)
    assert texts(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))) == [(0, ONE), (5, THREE)]
