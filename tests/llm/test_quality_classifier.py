import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm import quality_classifier as Q
from starloom.llm.text import read_table


def test_features_of_whole_texts(monkeypatch, odd_rows):
    texts = [t for _, t in odd_rows] + ["a b a a", "A,1"]

    def plain(text):
        data = (text or "").encode()
        pairs = np.zeros(Q.KINDS ** 2)
        for before, byte in zip(b"\n" + data, data):
            pairs[Q._KIND[before] * Q.KINDS + Q._KIND[byte]] += 1
        words = data.lower().split()
        again = [[w in words[max(0, i - n): i] for i, w in enumerate(words)] for n in (Q.NEARBY, 1)]
        rest = [sum(again[0]), sum(again[1]), sum(map(len, words)) / 100]
        return np.sqrt(np.concatenate((pairs / max(1, len(data)), np.array(rest) / max(1, len(words)))))

    expected = np.array([plain(t) for t in texts])
    for piece in (Q.PIECE, 7):
        monkeypatch.setattr(Q, "PIECE", piece)
        assert np.allclose(Q.features(pa.array(texts)), expected)
        assert np.allclose(Q.features(pa.array(texts).slice(3, 9)), expected[3:12])


def test_prior_and_scores_without_bad_examples():
    draw = np.random.default_rng(1)
    sample = lambda n, at: draw.normal(at, 1, (n, Q.N_FEATURES)) * (np.arange(Q.N_FEATURES) < 5)
    for share in (0.3, 0.8):
        model = Q.fitted(sample(4000, 1), np.concatenate((sample(int(8000 * share), 1), sample(int(8000 * (1 - share)), -1))))
        assert abs(model.prior - share) < 0.06
        assert (model.scores(sample(2000, 1)) > 0.5).mean() > 0.95 and (model.scores(sample(2000, -1)) < 0.5).mean() > 0.95


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    got = Q.run_quality_scores(spark, folder).join(read_table(spark, folder, "labels").filter("quality is not null"), "doc_id").filter("held_out")
    right = {r.quality: r.right for r in got.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.99 and right[0] > 0.9, right


def test_odd_rows_and_no_labels(spark, odd_rows):
    docs = spark.createDataFrame([(*r, "replaced") for r in odd_rows], "doc_id long, text string, Score string")
    for good in (docs, docs.limit(0)):
        scores = [r.score for r in Q.with_scores(docs, Q.learn(docs, good)).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    assert Q.with_scores(docs.limit(0), Q.learn(docs.limit(0), docs)).count() == 0
