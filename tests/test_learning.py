"""Learned models meet their quality bar on held-out videos."""

from tests.conftest import sf_dir
from vidcat.operators import learning as ml
from vidcat.plans import learning, reports


def test_likes_model_held_out_error(spark):
    videos = reports.clean_videos(spark, sf_dir("sf0.01"))
    train, test = videos.randomSplit([0.8, 0.2], seed=11)
    model = ml.fit_likes_model(train)
    err = ml.median_abs_log_error(ml.predict_likes(model, test), test).collect()[0][0]
    assert err <= 0.35


def test_likes_predictions_cover_every_video(spark, scratch):
    d = sf_dir("sf0.001")
    pred = learning.predict_likes_from_views(spark, d, model_path=scratch + "/model")
    assert pred.count() == reports.clean_videos(spark, d).count()
    assert pred.filter("predicted_likes < 0 OR predicted_likes IS NULL").count() == 0


def test_clusters_and_outliers_run(spark):
    d = sf_dir("sf0.01")
    clusters = learning.cluster_videos_by_engagement(spark, d)
    assert clusters.select("cluster").distinct().count() > 1
    assert learning.engagement_outliers(spark, d).filter("likes IS NULL AND dislikes IS NULL AND comments IS NULL").count() == 0


def made_up_videos(spark, rows):
    return spark.createDataFrame(
        rows, "video_id string, views long, likes long, dislikes long, comments long, category string, published_at timestamp_ntz"
    )


def test_outliers_find_a_planted_video_and_spare_hidden_counters(spark):
    rows = [(f"v{i}", 10_000 + 97 * i, 100 + i % 13, 10 + i % 3, 20 + i % 5, "x", None) for i in range(200)]
    rows += [("planted", 10_000, 9_900, 10, 20, "x", None), ("hidden", 10_000, None, None, 20, "x", None)]
    found = {r.video_id for r in ml.engagement_outliers(made_up_videos(spark, rows)).collect()}
    assert "planted" in found and "hidden" not in found


def test_classifier_learns_separable_categories_and_scores_unlabelled_videos(spark):
    rows = [(f"v{i}", 10 ** (2 + 4 * (i % 2)) + i, 5, 5, 5, ("small", "large")[i % 2], None) for i in range(200)]
    _, scored = ml.classify_categories(made_up_videos(spark, [*rows, ("new", 1_000_000, 5, 5, 5, None, None)]))
    found = {r.video_id: r.predicted_category for r in scored.collect()}
    assert len(found) == 201 and found["new"] == "large"
    assert all(found[r[0]] == r[5] for r in rows)
