"""Rows that caps, clocks or stops must not lose. All inputs are made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from tagloom.operators import ml
from tagloom.sources import fs

LINE = '{guid} 10.0.0.1 - - {time} "GET {page} HTTP/1.1" 200 12 "-" "agent"'


def _lines(spark, root, rows):
    spark.createDataFrame([(LINE.format(guid=g, time=t, page=p), d) for g, t, p, d in rows], "line string, dt string") \
        .write.mode("overwrite").parquet(f"{root}/access_lines.parquet")


def test_small_text_is_replaced_in_one_step(spark, scratch):
    fs.write_text(spark, f"{scratch}/_state", "old")
    make, path = fs._fs_and_path(spark, f"{scratch}/_state.tmp")
    out = make.create(path, True)  # a stop while the next text is written
    out.write(bytearray(b"ha"))
    out.close()
    assert fs.read_text(spark, f"{scratch}/_state") == "old"
    fs.write_text(spark, f"{scratch}/_state", "new")
    assert fs.read_text(spark, f"{scratch}/_state") == "new"


def test_area_under_roc_is_exact_with_many_probabilities(spark):
    rows = spark.range(6000).select((F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003).alias("probability"),
                                    (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))).cast("double").alias("label"))
    rows = rows.withColumn("prediction", F.lit(1.0))
    table = rows.toPandas()
    ones = table.probability.rank()[table.label == 1]
    n1, n0 = len(ones), len(table) - len(ones)
    exact = (ones.sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert abs(ml.evaluate_classifier(rows).first()["auc"] - exact) < 1e-12


def test_category_absent_from_training_is_predicted(spark):
    train = spark.createDataFrame([(k, float(k % 2), k % 3, k % 2) for k in range(40)], "line_id int, label double, colour int, kind int")
    test = spark.createDataFrame([(100, 0.0, 9, 0)], train.schema)
    _, scored = ml.classify_tree(train, test, ["colour", "kind"])
    assert scored.count() == 1
