"""Laws of the clustering, scaling and classifier jobs on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from tagloom.operators import ml as M
from tagloom.plans import segments as G
from tagloom.plans.common import Tables
from tagloom.sources import fs
from tagloom.sources.store import POINTER


def _points(spark, root):
    return {r["member_id"]: (r["r_score"], r["f_score"], r["m_score"]) for r in G.rfm_scores(spark, root).collect()}


def test_cluster_kmeans_fixed_point(spark, sf001):
    pts = _points(spark, sf001)
    rows = G.cluster_kmeans(spark, sf001, k=4).collect()
    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append(pts[r["member_id"]])
    assert len(by) <= 4
    centres = {c: np.mean(np.array(v, dtype=float), axis=0) for c, v in by.items()}
    for r in rows:
        p = np.array(pts[r["member_id"]], dtype=float)
        d = {c: np.linalg.norm(p - m) for c, m in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
        assert abs(d[r["cluster"]] - r["distance"]) < 1e-6
    seen = {}
    for r in rows:
        seen.setdefault(pts[r["member_id"]], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in seen.values())


@pytest.mark.parametrize("normalize", [False, True])
def test_raw_clusters_nearest_mean(spark, sf001, normalize):
    rows = G.rfm_raw_clusters(spark, sf001, normalize=normalize).collect()
    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append((r["last_pay"], r["orders"], r["amount"]))
    assert len(by) <= 3
    centres = {c: np.mean(np.array(v), axis=0) for c, v in by.items()}
    for r in rows:
        p = np.array((r["last_pay"], r["orders"], r["amount"]))
        d = {c: np.linalg.norm(p - m) for c, m in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-9) + 1e-9


def _check_segments(rows, points, model, values):
    """Equal points share a tag, each is in the cluster of a nearest centre, and ranks and tags follow the sums of the centres."""
    centres = np.array(model.clusterCenters())
    assert {r["entity_id"] for r in rows} == set(points)
    members = {}
    for r in rows:
        members.setdefault((r["rank"], r["tag_id"]), set()).add(tuple(map(float, points[r["entity_id"]])))
    assert sorted(rank for rank, _ in members) == list(range(1, len(members) + 1))
    assert sum(map(len, members.values())) == len(set().union(*members.values()))
    by_rule = {v.rule: v.tag_id for v in values}
    sums = []
    for (rank, tag), held in sorted(members.items()):
        assert tag == by_rule[str(rank)]
        away = np.linalg.norm(np.array(sorted(held))[:, None] - centres[None], axis=2)
        own = np.flatnonzero((away <= away.min(axis=1, keepdims=True) + 1e-9).all(axis=0))
        assert len(own)
        sums.append(centres[own].sum(axis=1).max())
    assert all(high >= low - 1e-9 for high, low in zip(sums, sums[1:]))


def _published(spark, path):
    return KMeansModel.load(f"{path}/{fs.read_text(spark, path + '/' + POINTER)}")


def test_rfm_segments_laws(spark, sf001, scratch):
    rows = G.rfm_segments(spark, sf001, models=scratch).collect()
    _check_segments(rows, _points(spark, sf001), _published(spark, f"{scratch}/rfm_segments/2019-10-01"),
                    Tables(spark, sf001).dimension("customer value").values)


def test_rfe_segments_laws(spark, sf001, scratch):
    rows = G.rfe_segments(spark, sf001, models=scratch).collect()
    scores = {r["member_id"]: [r["r_score"], r["f_score"], r["e_score"]] for r in G.rfe_scores(spark, sf001).collect()}
    table = np.array(list(scores.values()), dtype=float)
    low, width = table.min(axis=0), np.ptp(table, axis=0)
    scaled = np.where(width > 0, (table - low) / np.where(width > 0, width, 1), 0.5)
    _check_segments(rows, dict(zip(scores, scaled.tolist())), _published(spark, f"{scratch}/rfe_segments/2019-10-01/kmeans"),
                    Tables(spark, sf001).dimension("engagement").values)


def test_half_saved_model_is_not_loaded(spark, scratch, monkeypatch):
    points = spark.createDataFrame([(float(k % 5), float(k % 3)) for k in range(30)], "a double, b double")
    monkeypatch.setattr(M.fs, "write_text", lambda *_: 1 / 0)  # a stop just before the model is published
    with pytest.raises(ZeroDivisionError):
        M.kmeans(points, ["a", "b"], 2, model_path=scratch + "/m")
    monkeypatch.undo()
    first, _ = M.kmeans(points, ["a", "b"], 2, model_path=scratch + "/m")
    again, _ = M.kmeans(points, ["a", "b"], 5, model_path=scratch + "/m")
    assert sorted(first.collect()) == sorted(again.collect())


def test_price_segments_are_contiguous_and_ordered(spark, sf001):
    scores = {r["member_id"]: r["score"] for r in G.price_sensitivity(spark, sf001).collect()}
    rows = G.price_segments(spark, sf001).collect()
    ranges = {}
    for r in rows:
        ranges.setdefault(r["rank"], []).append(scores[r["entity_id"]])
    ordered = [ranges[k] for k in sorted(ranges)]
    for hi, lo in zip(ordered, ordered[1:]):
        assert min(hi) >= max(lo)


def test_sweep_k_one_elbow(spark, sf001):
    rows = G.sweep_k(spark, sf001).collect()
    assert [r["k"] for r in sorted(rows, key=lambda r: r["k"])] == list(range(2, 11))
    assert sum(r["chosen"] for r in rows) == 1
    pts = np.array(list(_points(spark, sf001).values()), dtype=float)
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert all(0 <= r["cost"] <= total + 1e-6 for r in rows)


def test_saved_model_is_reused(spark, sf001, scratch):
    a = G.score_with_saved_model(spark, sf001, model_path=scratch + "/m")
    b = G.score_with_saved_model(spark, sf001, model_path=scratch + "/m", k=3, seed=99)
    assert sorted(a.collect()) == sorted(b.collect())


def test_bisecting_splits_points_apart(spark, sf001):
    pts = _points(spark, sf001)
    clusters = {}
    for r in G.cluster_bisecting(spark, sf001, k=4).collect():
        clusters.setdefault(r["cluster"], []).append(pts[r["member_id"]])
    assert 2 <= len(clusters) <= 4 and sum(map(len, clusters.values())) == len(pts)
    # equal points stay together, and clusters are tighter than the whole
    assert sum(len(set(c)) for c in clusters.values()) == len(set(pts.values()))
    spread = [((np.array(c, float) - np.mean(c, axis=0)) ** 2).sum() for c in (*clusters.values(), list(pts.values()))]
    assert sum(spread[:-1]) < 0.7 * spread[-1]


def test_rank_clusters_order(spark, sf001):
    rows = sorted(G.rank_clusters(spark, sf001).collect(), key=lambda r: r["rank"])
    sums = [r["centre_sum"] for r in rows]
    assert sums == sorted(sums, reverse=True)
    assert all(r["min_score"] <= r["max_score"] for r in rows)


def test_scale_min_max_bounds(spark, sf001):
    rows = G.scale_min_max(spark, sf001).collect()
    for c in ("recency", "frequency", "engagement"):
        vals = [r[c] for r in rows]
        assert min(vals) in (0.0, 0.5) and max(vals) in (1.0, 0.5)


@pytest.mark.parametrize("p", [1.0, math.inf])
def test_normalize_vectors_norms(spark, sf001, p):
    for r in G.normalize_vectors(spark, sf001, p=p).collect():
        v = [abs(r["v1"]), abs(r["v2"]), abs(r["v3"])]
        norm = sum(v) if p == 1.0 else max(v)
        assert norm == 0 or abs(norm - 1) < 1e-9


def test_pca_matches_numpy(spark, sf001):
    m = G.rfm_metrics(spark, sf001).orderBy("member_id").collect()
    x = np.array([[r["recency"], r["frequency"], float(r["monetary"])] for r in m])
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    top = v[:, np.argsort(w)[::-1][:2]]
    want = {r["member_id"]: np.abs(x[i] @ top) for i, r in enumerate(m)}
    for r in G.project_pca(spark, sf001).collect():
        assert np.allclose(np.abs(r["pc"]), want[r["member_id"]], rtol=1e-6, atol=1e-6)


def test_split_is_deterministic_and_balanced(spark):
    from tagloom.operators.ml import split_train_test

    df = spark.range(200_000).withColumnRenamed("id", "line_id")
    a = split_train_test(df, "line_id", 0.7)
    b = split_train_test(df.repartition(13), "line_id", 0.7)
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(share - 0.7) < 0.01
    assert a.exceptAll(b).count() == 0


def test_tree_laws(spark, sf001):
    rows = G.classify_tree(spark, sf001).collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    assert acc == 1.0


def test_forest_accuracy(spark, sf001):
    rows = G.classify_forest(spark, sf001).collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) >= 0.8


def test_bayes_matches_counts(spark, sf001):
    feats = G.shopping_features(spark, sf001)
    from tagloom.operators.ml import split_train_test

    split = split_train_test(feats, "line_id", 0.7).collect()
    train = [r for r in split if r["is_train"]]
    prior = {c: sum(r["label"] == c for r in train) / len(train) for c in (0.0, 1.0)}
    counts = {c: np.zeros(26) for c in (0.0, 1.0)}
    for r in train:
        counts[r["label"]][r["colour_code"] - 1] += 1
        counts[r["label"]][14 + r["type_code"] - 1] += 1
    theta = {c: np.log((counts[c] + 1) / (counts[c].sum() + 26)) for c in counts}
    scored = {r["line_id"]: r for r in G.classify_bayes(spark, sf001).collect()}
    for r in split:
        if r["is_train"]:
            continue
        lp = {c: math.log(prior[c]) + theta[c][r["colour_code"] - 1] + theta[c][14 + r["type_code"] - 1] for c in theta}
        p1 = 1 / (1 + math.exp(lp[0.0] - lp[1.0]))
        assert abs(scored[r["line_id"]]["probability"] - p1) < 1e-9


def test_auc_is_mann_whitney(spark, sf001):
    scored = G.classify_bayes(spark, sf001).collect()
    pos = [r["probability"] for r in scored if r["label"] == 1.0]
    neg = [r["probability"] for r in scored if r["label"] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = G.evaluate_classifier(spark, sf001).first()
    assert abs(got["auc"] - wins / (len(pos) * len(neg))) < 1e-9
    assert abs(got["accuracy"] + got["error"] - 1) < 1e-12


def test_shopping_gender_equals_vote(spark, sf001):
    tags = {r["entity_id"]: r["tag_id"] for r in G.tag_shopping_gender(spark, sf001).collect()}
    votes = {r["member_id"]: r["class"] for r in G.tag_by_vote(spark, sf001).collect()}
    tag_of = {int(v.rule): v.tag_id for v in Tables(spark, sf001).dimension("shopping gender").values if v.rule in ("0", "1")}
    assert tags == {member: tag_of[int(vote)] for member, vote in votes.items()}


def test_regression_within_train_range(spark, sf001):
    rows = G.regress_forest(spark, sf001).collect()
    m = G.rfm_metrics(spark, sf001).collect()
    test_ids = {r["member_id"] for r in rows}
    train = [float(r["monetary"]) for r in m if r["member_id"] not in test_ids]
    assert all(min(train) - 1e-6 <= r["prediction"] <= max(train) + 1e-6 for r in rows)


def test_one_hot_blocks(spark, sf001):
    rows = G.encode_one_hot(spark, sf001).collect()
    assert len({len(r["features"]) for r in rows}) == 1
    assert all(set(r["features"]) <= {0.0, 1.0} for r in rows)


def test_clean_missing_fills(spark, sf001):
    rows = G.clean_missing(spark, sf001).collect()
    assert rows and all(v is not None for r in rows for v in r)


def test_deterministic_ml_steps_match_sql(spark, sf001):
    from tagloom.plans import segments_sql as GS
    from tests.oracle import assert_same

    assert_same(G.normalize_vectors(spark, sf001), GS.NORMALIZE_VECTORS_L1, sf001)
    assert_same(G.scale_min_max(spark, sf001), GS.SCALE_MIN_MAX, sf001)
    assert_same(G.clean_missing(spark, sf001), GS.CLEAN_MISSING_FILLED, sf001)
    assert_same(G.shopping_features(spark, sf001), GS.SHOPPING_FEATURES, sf001)
    assert_same(G.prepare_features(spark, sf001), GS.PREPARE_FEATURES, sf001)
