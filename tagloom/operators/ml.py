"""Machine learning on tables with pyspark.ml: features, clustering, classifiers.

Models are fitted on executors; only centres and a few counts reach the
driver. Cluster ids are never compared across fits: segments are named by
the rank of their centre.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import xor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import BisectingKMeans, KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (IndexToString, MinMaxScaler, MinMaxScalerModel, OneHotEncoder, PCA, StringIndexer,
                                VectorAssembler, VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage
from tagloom.sources import fs
from tagloom.sources.store import POINTER

# Colours and product types encoded by shopping features (1-based positions),
# and those that label a line as bought by a female shopper.
COLOURS = ("black", "white", "grey", "silver", "rose", "pink", "purple", "gold", "blue", "navy", "red",
           "green", "champagne", "brown")
PRODUCT_TYPES = ("phone", "laptop", "tv", "fridge", "washer", "aircon", "oven", "juicer", "hair dryer",
                 "beauty device", "rice cooker", "speaker")
FEMALE_COLOURS = ("rose", "pink", "purple", "champagne")
FEMALE_TYPES = ("beauty device", "hair dryer", "juicer")


# ---- splitting and features --------------------------------------------------

def train_flag(key: Column, fraction: float, salt: str = "") -> Column:
    """Deterministic train/test flag from a hash of (key, salt), independent of partitioning."""
    bucket = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))


def split_train_test(df: DataFrame, key: str, fraction: float = 0.7, salt: str = "") -> DataFrame:
    return df.withColumn("is_train", train_flag(F.col(key), fraction, salt))


def shopping_features(lines: DataFrame, orders: DataFrame, colours=COLOURS, types=PRODUCT_TYPES,
                      female_colours=FEMALE_COLOURS, female_types=FEMALE_TYPES) -> DataFrame:
    """Per order line: colour and type codes, a shopper label from the listed values, and the buyer."""
    colour = F.lower(F.trim("og_color"))
    ptype = F.lower(F.trim("product_type"))
    coded = lines.select(
        F.col("id").alias("line_id"), "c_order_sn",
        F.array_position(F.array(*[F.lit(c) for c in colours]), colour).cast("int").alias("colour_code"),
        F.array_position(F.array(*[F.lit(t) for t in types]), ptype).cast("int").alias("type_code"),
        (colour.isin(*female_colours) | ptype.isin(*female_types)).alias("female"),
    ).where((F.col("colour_code") > 0) & (F.col("type_code") > 0))
    buyers = orders.select(F.col("order_sn").alias("c_order_sn"), "member_id")
    return coded.join(buyers, "c_order_sn").select(
        "line_id", "member_id", "colour_code", "type_code",
        F.when(F.col("female"), 1.0).otherwise(0.0).alias("label"))


def one_hot_array(code: Column, size: int) -> Column:
    """Dense 0/1 array with a 1.0 at 1-based position ``code``."""
    return F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.when(i == code, 1.0).otherwise(0.0))


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="skip").transform(df)


def prepare_features(df: DataFrame, columns: list[str], label: str) -> tuple[DataFrame, PipelineModel]:
    """Vector of numeric columns (invalid rows skipped) and a frequency-ordered label index."""
    clean = df
    for c in columns:
        clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    clean = clean.where(F.col(label).isNotNull() & (F.trim(F.col(label)) != ""))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="features_v", handleInvalid="skip"),
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc"),
    ])
    model = pipeline.fit(clean)
    out = model.transform(clean)
    back = IndexToString(inputCol="label_index", outputCol="label_text",
                         labels=model.stages[1].labels)
    return back.transform(out), model


# ---- scaling -----------------------------------------------------------------

def scale_min_max(df: DataFrame, columns: list[str], model_path: str | None = None) -> DataFrame:
    """Each column rescaled to [0, 1] over the whole table; a constant column gives 0.5."""
    staged = assemble(df, columns, "_v")
    scaler = MinMaxScaler(inputCol="_v", outputCol="_s")
    model = fit_or_load(scaler, staged, model_path, MinMaxScalerModel)
    out = model.transform(staged).withColumn("_a", vector_to_array("_s"))
    return out.select(*[c for c in df.columns if c not in columns],
                      *[F.col("_a")[i].alias(c) for i, c in enumerate(columns)])


def normalize_columns(df: DataFrame, columns: list[str], p: float = 1.0, names=None) -> DataFrame:
    """Divide each row's vector by its p-norm (1, 2, ... or infinity); a zero vector stays zero."""
    vals = [F.col(c).cast("double") for c in columns]
    if math.isinf(p):
        norm = F.greatest(*[F.abs(v) for v in vals])
    elif p == 1:
        norm = sum((F.abs(v) for v in vals), F.lit(0.0))
    else:
        norm = F.pow(sum((F.pow(F.abs(v), p) for v in vals), F.lit(0.0)), 1.0 / p)
    names = names or columns
    keep = [c for c in df.columns if c not in columns]
    return df.withColumn("_norm", norm).select(
        *keep, *[F.when(F.col("_norm") == 0, v).otherwise(v / F.col("_norm")).alias(n) for v, n in zip(vals, names)])


# ---- clustering --------------------------------------------------------------

def fit_or_load(estimator, df: DataFrame, path: str | None, model_class):
    """The model published under ``path``, else one fitted on ``df``, which is then saved and published there.

    A model is published once it is complete, so what a stop leaves behind is never loaded.
    """
    spark = df.sparkSession
    saved = fs.read_text(spark, f"{path}/{POINTER}") if path else None
    if saved:
        return model_class.load(f"{path}/{saved}")
    model = estimator.fit(df)
    if path:
        name = uuid.uuid4().hex
        model.save(f"{path}/{name}")
        fs.write_text(spark, f"{path}/{POINTER}", name)
    return model


def weighted_points(points: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct point once, as ``features``, with its number of rows as ``weight``; scores have few distinct points."""
    return assemble(points.groupBy(*columns).agg(F.count("*").cast("double").alias("weight")), columns)


def kmeans(points: DataFrame, columns: list[str], k: int, seed: int = 1, max_iter: int = 20,
           tol: float = 1e-4, model_path: str | None = None) -> tuple[DataFrame, KMeansModel]:
    """Fit (or load) k-means on the columns and assign every row: adds 'cluster'."""
    distinct = weighted_points(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    est = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, weightCol="weight", predictionCol="cluster")
    model = fit_or_load(est, distinct, model_path, KMeansModel)
    distinct.unpersist()
    return model.transform(assemble(points, columns)).drop("features"), model


def nearest(columns: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties to the lowest index."""
    d2 = [sum(((F.col(c).cast("double") - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)), F.lit(0.0))
          for centre in centres]
    arr = F.array(*d2)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def settled_centres(points: DataFrame, columns: list[str], model: KMeansModel) -> list[list[float]]:
    """The model's centres after as many Lloyd steps as it takes until each is the mean of the rows nearest to it.

    A step is one aggregation of the distinct points to k rows. The steps end when an assignment comes back: either no
    point has moved, or tied points would swing for ever by rounding.
    """
    distinct = cut_lineage(weighted_points(points, columns).drop("features"))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    seen: set[int] = set()
    while True:
        cluster, _ = nearest(columns, centres)
        means = [(F.sum(F.col(c).cast("double") * F.col("weight")) / F.sum("weight")).alias(c) for c in columns]
        rows = distinct.withColumn("cluster", cluster).groupBy("cluster").agg(
            *means, F.bit_xor(F.xxhash64("cluster", *columns)).alias("members")).orderBy("cluster").collect()
        assignment = reduce(xor, (r["members"] for r in rows), 0)
        if assignment in seen or not rows:
            return centres
        seen.add(assignment)
        centres = [[r[c] for c in columns] for r in rows]


def centre_ranks(centres: list[list[float]], used: list[int]) -> dict[int, int]:
    """Rank of each used cluster: highest coordinate sum first, ties to the lower cluster id."""
    order = sorted(used, key=lambda c: (-sum(centres[c]), c))
    return {c: r + 1 for r, c in enumerate(order)}


def segment_tags(df: DataFrame, model: KMeansModel, values, entity: str, dimension_id: int) -> DataFrame:
    """Rank clusters by centre sum and give rank r the value whose rule is r."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    try:
        sizes = model.summary.clusterSizes
        used = [i for i, n in enumerate(sizes) if n > 0]
    except Exception:
        used = [r[0] for r in df.select("cluster").distinct().collect()]
    ranks = centre_ranks(centres, used)
    by_rule = {}
    for v in values:
        by_rule.setdefault(v.rule.strip(), v.tag_id)
    rank_expr = None
    for cluster, rank in ranks.items():
        cond = F.col("cluster") == F.lit(cluster)
        rank_expr = F.when(cond, F.lit(rank)) if rank_expr is None else rank_expr.when(cond, F.lit(rank))
    tag_expr = None
    for cluster, rank in ranks.items():
        tag = by_rule.get(str(rank))
        if tag is None:
            continue
        cond = F.col("cluster") == F.lit(cluster)
        tag_expr = F.when(cond, F.lit(tag)) if tag_expr is None else tag_expr.when(cond, F.lit(tag))
    return df.select(
        F.col(entity).alias("entity_id"), F.lit(dimension_id).cast("bigint").alias("dimension_id"),
        tag_expr.cast("bigint").alias("tag_id"), rank_expr.cast("int").alias("rank"),
    ).where(F.col("tag_id").isNotNull())


def sweep_k(points: DataFrame, columns: list[str], ks=range(2, 11), seed: int = 1) -> DataFrame:
    """k-means cost for each k, with the elbow (largest second difference) chosen."""
    staged = weighted_points(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    costs = {}
    for k in ks:
        model = KMeans(k=k, seed=seed, weightCol="weight").fit(staged)
        costs[k] = float(model.summary.trainingCost)
    staged.unpersist()
    inner = [k for k in ks if k - 1 in costs and k + 1 in costs]
    chosen = max(inner, key=lambda k: (costs[k - 1] - 2 * costs[k] + costs[k + 1], -k)) if inner else min(costs)
    return points.sparkSession.createDataFrame(
        [(k, costs[k], k == chosen) for k in sorted(costs)], "k int, cost double, chosen boolean")


def bisecting(points: DataFrame, columns: list[str], k: int = 4, seed: int = 1) -> DataFrame:
    staged = weighted_points(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    model = BisectingKMeans(k=k, seed=seed, weightCol="weight", predictionCol="cluster").fit(staged)
    staged.unpersist()
    return model.transform(assemble(points, columns)).drop("features")


def rank_clusters(assigned: DataFrame, columns: list[str], values) -> DataFrame:
    """Per cluster: rank by centre sum (highest first), paired tag, size and score-sum range."""
    score = sum((F.col(c) for c in columns), F.lit(0))
    per = assigned.groupBy("cluster").agg(
        *[F.avg(c).alias(f"_c{i}") for i, c in enumerate(columns)],
        F.count("*").alias("members"), F.min(score).cast("int").alias("min_score"),
        F.max(score).cast("int").alias("max_score"))
    centre_sum = sum((F.col(f"_c{i}") for i in range(len(columns))), F.lit(0.0))
    tags = F.array(*[F.lit(v.tag_id) for v in values])
    w = Window.orderBy(F.desc("centre_sum"), F.asc("cluster"))
    return per.withColumn("centre_sum", centre_sum).select(
        F.col("cluster").cast("int"), F.row_number().over(w).cast("int").alias("rank"),
        "centre_sum", "members", "min_score", "max_score",
    ).select("cluster", "rank", F.try_element_at(tags, F.col("rank")).cast("bigint").alias("tag_id"),
             "centre_sum", "members", "min_score", "max_score")


# ---- classifiers -------------------------------------------------------------

def _categorical_pipeline(classifier, columns: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="_raw"),
        VectorIndexer(inputCol="_raw", outputCol="features", maxCategories=32, handleInvalid="keep"),
        classifier,
    ])


def _scored(model, df: DataFrame, keep: list[str]) -> DataFrame:
    out = model.transform(df)
    return out.select(*keep, "prediction", vector_to_array("probability")[1].alias("probability"))


def classify_tree(train: DataFrame, test: DataFrame, columns: list[str], label: str = "label",
                  max_depth: int = 7, max_bins: int = 24, keep=("line_id", "label")):
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins)
    model = _categorical_pipeline(tree, columns).fit(train)
    return model, _scored(model, test, list(keep))


def classify_forest(train: DataFrame, test: DataFrame, columns: list[str], label: str = "label",
                    trees: int = 20, seed: int = 7, keep=("line_id", "label")):
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, seed=seed,
                                    maxBins=32)
    model = _categorical_pipeline(forest, columns).fit(train)
    return model, _scored(model, test, list(keep))


def naive_bayes(train: DataFrame, test: DataFrame, features: str = "features", label: str = "label",
                smoothing: float = 1.0, keep=("line_id", "label")) -> DataFrame:
    """Multinomial naive Bayes over a non-negative count array column.

    Priors are the train class shares; per class, feature weights are
    (count + smoothing) / (total + smoothing * n_features). The fitted
    parameters (two small vectors per class) are aggregated on the executors.
    """
    n = train.select(F.size(features)).first()[0]
    sums = train.groupBy(label).agg(
        F.count("*").alias("rows"),
        *[F.sum(F.col(features)[i]).alias(f"f{i}") for i in range(n)],
    ).collect()
    total_rows = sum(r["rows"] for r in sums)
    classes = sorted(float(r[label]) for r in sums)
    params = {}
    for r in sums:
        counts = [float(r[f"f{i}"] or 0.0) for i in range(n)]
        total = sum(counts)
        params[float(r[label])] = (
            math.log(r["rows"] / total_rows),
            [math.log((c + smoothing) / (total + smoothing * n)) for c in counts],
        )
    scores = {}
    for c in classes:
        prior, logs = params[c]
        scores[c] = F.lit(prior) + sum((F.col(features)[i] * F.lit(logs[i]) for i in range(n)), F.lit(0.0))
    lp0 = scores.get(0.0, F.lit(float("-inf")))
    lp1 = scores.get(1.0, F.lit(float("-inf")))
    prob1 = F.lit(1.0) / (F.lit(1.0) + F.exp(lp0 - lp1))
    return test.select(*keep, F.when(lp1 > lp0, 1.0).otherwise(0.0).alias("prediction"),
                       prob1.alias("probability"))


def evaluate_classifier(scored: DataFrame, label: str = "label") -> DataFrame:
    """Rows, accuracy, error and ROC area (ties counted half; null with one class)."""
    spark = scored.sparkSession
    stats = scored.agg(F.count("*").alias("rows"),
                       F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"),
                       F.count_distinct(label).alias("classes")).first()
    auc = None
    if stats["classes"] == 2:
        ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label,
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(scored.select(F.col("probability").cast("double"), F.col(label).cast("double"))))
    acc = stats["accuracy"]
    return spark.createDataFrame(
        [(stats["rows"], acc, None if acc is None else 1.0 - acc, auc)],
        "rows bigint, accuracy double, error double, auc double")


def tag_by_vote(rows: DataFrame, key: str = "member_id", prediction: str = "prediction",
                threshold: float = 0.6) -> DataFrame:
    """Class 1 when at least ``threshold`` of an entity's rows predict 1, class 0 likewise, else no row."""
    per = rows.groupBy(key).agg(F.count("*").alias("rows"),
                                F.count_if(F.col(prediction) == 1.0).alias("ones"))
    share = F.col("ones") / F.col("rows")
    zero_share = (F.col("rows") - F.col("ones")) / F.col("rows")
    cls = F.when(share >= threshold, F.lit(1)).when(zero_share >= threshold, F.lit(0))
    return per.select(key, cls.alias("class"), "rows", share.alias("share")).where(F.col("class").isNotNull())


def project_pca(df: DataFrame, columns: list[str], k: int = 2) -> DataFrame:
    staged = assemble(df, columns, "_v")
    model = PCA(k=k, inputCol="_v", outputCol="_pc").fit(staged)
    return model.transform(staged).select(*[c for c in df.columns if c not in columns],
                                          vector_to_array("_pc").alias("pc"))


def encode_one_hot(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Index categories by descending frequency (ties by text), one-hot with the last dropped."""
    staged = df.select(key, *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in columns])
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", stringOrderType="frequencyDesc") for c in columns]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in columns], outputCols=[f"{c}_oh" for c in columns],
                                dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in columns], outputCol="_v"))
    model = Pipeline(stages=stages).fit(staged)
    return model.transform(staged).select(key, vector_to_array("_v").alias("features"))


def regress_forest(train: DataFrame, test: DataFrame, columns: list[str], label: str,
                   max_depth: int = 5, seed: int = 7, keep=("member_id",)) -> DataFrame:
    rf = RandomForestRegressor(labelCol=label, featuresCol="_v", maxDepth=max_depth, seed=seed)
    model = rf.fit(assemble(train, columns, "_v"))
    return model.transform(assemble(test, columns, "_v")).select(*keep, F.col(label).alias("label"), "prediction")
