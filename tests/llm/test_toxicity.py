import os

from pyspark.sql import functions as F

from starloom.llm import toxicity as X
from starloom.llm.text import read_table


def test_folding():
    assert X.folded_words("Ｓtup1d iԁі0t, $cum! m0r0n 42 été") == ["stupid", "idiot", "scum", "moron", "été"]


def test_exceptions_and_length():
    matcher = X.Matcher({" trash ": 4.0, " idiot": 4.0})
    assert matcher.features("the trash can is full") == matcher.features("") == (0.0, 0.0)
    short, long = matcher.features("you idiots"), matcher.features("you idiots " + "and so on " * 50)
    assert short[0] == long[0] > 0 and short[1] > long[1]


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    got = X.run_toxicity(spark, folder).join(read_table(spark, folder, "labels").filter("toxic is not null"), "doc_id").filter("held_out")
    n, right, toxic, caught, false = got.select(
        F.count("*"), F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.sum("toxic"), F.sum(F.col("toxic") * F.col("predicted")),
        F.sum((1 - F.col("toxic")) * F.col("predicted"))).first()
    print(n, right, toxic, caught, false)
    assert right / n > 0.95 and caught / toxic > 0.8 and false / n < 0.02


def test_odd_rows_and_no_labels(spark, odd_rows):
    docs = spark.createDataFrame([(*r, "clash") for r in odd_rows], "doc_id long, text string, Features string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.score for r in X.with_scores(docs, X.learn(docs, labels)).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
