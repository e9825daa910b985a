"""Customer scores, segments and the machine-learning jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import as_date
from tagloom.operators import ml as M
from tagloom.operators import scores as S
from tagloom.operators.weblogs import member_hits
from tagloom.plans.common import DEFAULT_AS_OF, Tables, merge_into_store
from tagloom.session import cut_lineage, work_dir
from tagloom.sources import fs

RFM_POINTS = ["r_score", "f_score", "m_score"]
RFE_POINTS = ["r_score", "f_score", "e_score"]
SHOPPING_FEATURES = ["colour_code", "type_code"]


def rfm_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.rfm_metrics(Tables(spark, root).shop_orders, as_of)


def rfm_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.rfm_scores(rfm_metrics(spark, root, as_of))


def rfe_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    hits = member_hits(Tables(spark, root).page_logs, as_of, columns=("loc_url",))
    return S.rfe_metrics(hits, as_of)


def rfe_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.rfe_scores(rfe_metrics(spark, root, as_of))


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return S.price_sensitivity(Tables(spark, root).shop_orders)


def activity_score(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.activity_score(member_hits(Tables(spark, root).page_logs, as_of), as_of)


def _segments(t: Tables, points: DataFrame, columns, dimension: str, seed: int, max_iter: int,
              model_path: str | None, store: str | None, scale: bool = False, scaler_path: str | None = None):
    dim = t.dimension(dimension)
    if scale:
        points = M.scale_min_max(points, columns, scaler_path)
    assigned, model = M.kmeans(points, columns, k=len(dim.values), seed=seed, max_iter=max_iter,
                               model_path=model_path)
    rows = M.segment_tags(assigned, model, dim.values, "member_id", dim.id)
    merge_into_store(t, store or work_dir(t.spark, "profiles"), rows.select("entity_id", "dimension_id", "tag_id"),
                     [dim.id])
    return rows


def rfm_segments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None,
                 store: str | None = None) -> DataFrame:
    """Customer value: k-means (k = number of values, seed 10, 10 iterations) on RFM scores.

    The model is saved under ``models``/rfm_segments/<as_of> and reused when present.
    """
    t = Tables(spark, root)
    models = models or work_dir(spark, "models")
    points = S.rfm_scores(S.rfm_metrics(t.shop_orders, as_of)).select("member_id", *RFM_POINTS)
    return _segments(t, points, RFM_POINTS, "customer value", 10, 10, f"{models}/rfm_segments/{as_of}", store)


def rfe_segments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None,
                 store: str | None = None) -> DataFrame:
    """Engagement: min-max scaled RFE scores, k-means with k = 4 and seed 20."""
    t = Tables(spark, root)
    models = models or work_dir(spark, "models")
    hits = member_hits(t.page_logs, as_of, columns=("loc_url",))
    points = S.rfe_scores(S.rfe_metrics(hits, as_of)).select(
        "member_id", *[F.col(c).cast("double") for c in RFE_POINTS])
    return _segments(t, points, RFE_POINTS, "engagement", 20, 20, f"{models}/rfe_segments/{as_of}/kmeans",
                     store, scale=True, scaler_path=f"{models}/rfe_segments/{as_of}/scaler")


def price_segments(spark: SparkSession, root: str, store: str | None = None, seed: int = 5) -> DataFrame:
    """Price sensitivity: k-means with k = 5 on the one-dimensional score."""
    t = Tables(spark, root)
    points = S.price_sensitivity(t.shop_orders).select("member_id", "score")
    return _segments(t, points, ["score"], "price sensitivity", seed, 50, None, store)


def rfm_raw_clusters(spark: SparkSession, root: str, k: int = 3, normalize: bool = False,
                     seed: int = 1) -> DataFrame:
    """k-means on unscored (last pay time, paid orders, amount), raw or L1-normalised, run to a fixed point."""
    orders = Tables(spark, root).shop_orders
    per = orders.where(F.col("pay_time") > 0).groupBy("member_id").agg(
        F.max("pay_time").cast("double").alias("last_pay"), F.count("*").cast("double").alias("orders"),
        F.sum("order_amount").cast("double").alias("amount"))
    cols = ["last_pay", "orders", "amount"]
    if normalize:
        per = M.normalize_columns(per, cols, 1.0)
    assigned, model = M.kmeans(per, cols, k=k, seed=seed, max_iter=100, tol=0.0)
    cluster, _ = M.nearest(cols, M.settled_centres(assigned, cols, model))
    return assigned.select("member_id", *cols, cluster.alias("cluster"))


def _rfm_points(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.rfm_scores(S.rfm_metrics(t.shop_orders, as_of)).select("member_id", *RFM_POINTS)


def score_with_saved_model(spark: SparkSession, root: str, model_path: str | None = None,
                           k: int = 7, seed: int = 10) -> DataFrame:
    """Clusters from the model at ``model_path``: loaded when present, else fitted on all points and saved."""
    t = Tables(spark, root)
    model_path = model_path or work_dir(spark, "saved-kmeans")
    assigned, _ = M.kmeans(_rfm_points(t), RFM_POINTS, k=k, seed=seed, model_path=model_path)
    return assigned.select("member_id", F.col("cluster").cast("int"))


def cluster_kmeans(spark: SparkSession, root: str, k: int = 4, seed: int = 1) -> DataFrame:
    """k-means on RFM scores run to a fixed point, with each row's distance to its centre."""
    t = Tables(spark, root)
    assigned, model = M.kmeans(_rfm_points(t), RFM_POINTS, k=k, seed=seed, max_iter=100, tol=0.0)
    cluster, d2 = M.nearest(RFM_POINTS, M.settled_centres(assigned, RFM_POINTS, model))
    return assigned.select("member_id", cluster.alias("cluster"), F.sqrt(d2).alias("distance"))


def sweep_k(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    return M.sweep_k(_rfm_points(Tables(spark, root)), RFM_POINTS, range(2, 11), seed)


def cluster_bisecting(spark: SparkSession, root: str, k: int = 4, seed: int = 1) -> DataFrame:
    out = M.bisecting(_rfm_points(Tables(spark, root)), RFM_POINTS, k, seed)
    return out.select("member_id", F.col("cluster").cast("int"))


def rank_clusters(spark: SparkSession, root: str, k: int = 7, seed: int = 10) -> DataFrame:
    t = Tables(spark, root)
    assigned, _ = M.kmeans(_rfm_points(t), RFM_POINTS, k=k, seed=seed, max_iter=10)
    return M.rank_clusters(assigned, RFM_POINTS, t.dimension("customer value").values)


def scale_min_max(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    metrics = rfe_metrics(spark, root, as_of).select(
        "member_id", *[F.col(c).cast("double") for c in ("recency", "frequency", "engagement")])
    return M.scale_min_max(metrics, ["recency", "frequency", "engagement"])


def normalize_vectors(spark: SparkSession, root: str, p: float = 1.0, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    metrics = rfm_metrics(spark, root, as_of)
    return M.normalize_columns(metrics.select("member_id", "recency", "frequency", "monetary"),
                               ["recency", "frequency", "monetary"], p, ["v1", "v2", "v3"])


def project_pca(spark: SparkSession, root: str, k: int = 2, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    metrics = rfm_metrics(spark, root, as_of).select(
        "member_id", *[F.col(c).cast("double") for c in ("recency", "frequency", "monetary")])
    return M.project_pca(metrics, ["recency", "frequency", "monetary"], k)


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    orders = Tables(spark, root).shop_orders.select(
        "id", *[F.col(c).cast("double") for c in ("order_amount", "coupon_code_value", "product_amount")],
        F.lower(F.trim("payment_code")).alias("label"))
    out, _ = M.prepare_features(orders, ["order_amount", "coupon_code_value", "product_amount"], "label")
    return out.select("id", F.array("order_amount", "coupon_code_value", "product_amount").alias("features"),
                      "label_index", "label_text")


def shopping_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.shopping_features(t.order_goods, t.shop_orders)


def split_train_test(spark: SparkSession, root: str, fraction: float = 0.7, salt: str = "") -> DataFrame:
    lines = Tables(spark, root).order_goods.select("id")
    return M.split_train_test(lines, "id", fraction, salt)


def _split_features(spark, root, fraction=0.7):
    feats = M.split_train_test(shopping_features(spark, root), "line_id", fraction)
    return feats.where("is_train"), feats.where(~F.col("is_train"))


def classify_tree(spark: SparkSession, root: str) -> DataFrame:
    train, test = _split_features(spark, root)
    _, scored = M.classify_tree(train, test, SHOPPING_FEATURES)
    return scored


def classify_forest(spark: SparkSession, root: str, trees: int = 20, seed: int = 7) -> DataFrame:
    train, test = _split_features(spark, root)
    _, scored = M.classify_forest(train, test, SHOPPING_FEATURES, trees=trees, seed=seed)
    return scored


def _one_hot(df: DataFrame) -> DataFrame:
    return df.withColumn("features", F.concat(M.one_hot_array(F.col("colour_code"), len(M.COLOURS)),
                                              M.one_hot_array(F.col("type_code"), len(M.PRODUCT_TYPES))))


def classify_bayes(spark: SparkSession, root: str) -> DataFrame:
    train, test = _split_features(spark, root)
    return M.naive_bayes(_one_hot(train), _one_hot(test))


def evaluate_classifier(spark: SparkSession, root: str) -> DataFrame:
    return M.evaluate_classifier(classify_bayes(spark, root))


def tag_by_vote(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    rows = shopping_features(spark, root).select("member_id", F.col("label").alias("prediction"))
    return M.tag_by_vote(rows, "member_id", "prediction", threshold)


def tag_shopping_gender(spark: SparkSession, root: str, threshold: float = 0.6, gate: float = 0.8,
                        store: str | None = None) -> DataFrame:
    """Decision tree on shopping features, per-member vote, written only when both accuracies pass."""
    t = Tables(spark, root)
    dim = t.dimension("shopping gender")
    feats = M.split_train_test(M.shopping_features(t.order_goods, t.shop_orders), "line_id", 0.7)
    model, _ = M.classify_tree(feats.where("is_train"), feats.where(~F.col("is_train")), SHOPPING_FEATURES)
    scored = cut_lineage(model.transform(feats).select(
        "line_id", "member_id", "label", "is_train", "prediction",
        M.vector_to_array("probability")[1].alias("probability")))
    quality = scored.groupBy("is_train").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).collect()
    acc = {r["is_train"]: r["accuracy"] for r in quality}
    passed = acc.get(True, 0.0) > gate and acc.get(False, 0.0) > gate
    votes = M.tag_by_vote(scored, "member_id", "prediction", threshold)
    by_rule = {v.rule.strip(): v.tag_id for v in reversed(dim.values)}
    tag = F.when(F.col("class") == 1, F.lit(by_rule.get("1"))).when(F.col("class") == 0, F.lit(by_rule.get("0")))
    rows = votes.select(F.col("member_id").alias("entity_id"), F.lit(dim.id).cast("bigint").alias("dimension_id"),
                        tag.cast("bigint").alias("tag_id")).where(F.col("tag_id").isNotNull())
    store = store or work_dir(spark, "profiles")
    test_auc = M.evaluate_classifier(scored.where(~F.col("is_train"))).first()["auc"]
    report = {"train_accuracy": acc.get(True), "test_accuracy": acc.get(False), "test_auc": test_auc,
              "gate": gate, "written": passed}
    fs.write_text(spark, f"{store}/_reports/shopping_gender.json", json.dumps(report))
    if not passed:
        return rows.limit(0)
    merge_into_store(t, store, rows, [dim.id])
    return rows


def clean_missing(spark: SparkSession, root: str, max_null_share: float = 0.5) -> DataFrame:
    from tagloom.operators.relational import clean_missing as clean

    members = Tables(spark, root).members.select(
        "id", "gender", "job", "political_face", "marriage", "nationality", "email", "mobile", "qq")
    return clean(members, "id", max_null_share)


def encode_one_hot(spark: SparkSession, root: str) -> DataFrame:
    members = Tables(spark, root).members
    return M.encode_one_hot(members, ["gender", "job", "marriage", "political_face"], "id")


def regress_forest(spark: SparkSession, root: str, seed: int = 7, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    metrics = rfm_metrics(spark, root, as_of).select(
        "member_id", F.col("recency").cast("double"), F.col("frequency").cast("double"),
        F.col("monetary").cast("double").alias("target"))
    split = M.split_train_test(metrics, "member_id", 0.7)
    return M.regress_forest(split.where("is_train"), split.where(~F.col("is_train")),
                            ["recency", "frequency"], "target", 5, seed)


def value_migration(spark: SparkSession, root: str, first: str = "2018-11-01", last: str = "2019-10-01") -> DataFrame:
    """Month by month, the members that move from one customer-value score to another."""
    start, end = as_date(first), as_date(last)
    months = [f"{m // 12}-{m % 12 + 1:02}-01" for m in range(12 * start.year + start.month - 1, 12 * end.year + end.month)]
    moves = S.score_moves(S.monthly_scores(Tables(spark, root).shop_orders, months))
    return moves.where(F.col("month") > F.lit(start))
