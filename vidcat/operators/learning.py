"""Models over the clean video table, built with Spark ML pipelines.

Counters span nine orders of magnitude, so every model works on
log10(1 + counter).  Category and year enter as one-hot vectors; a NULL
year becomes its own level.  Fitting is distributed by Spark ML; scoring
is a plain DataFrame transformation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_counter(c: str) -> F.Column:
    return F.log10(F.greatest(F.col(c), F.lit(0)).cast("double") + 1.0)


def with_features(videos: DataFrame) -> DataFrame:
    return videos.select(
        "*",
        log_counter("views").alias("lg_views"),
        log_counter("likes").alias("lg_likes"),
        log_counter("dislikes").alias("lg_dislikes"),
        log_counter("comments").alias("lg_comments"),
        F.coalesce(F.year("published_at").cast("string"), F.lit("none")).alias("year_level"),
        F.coalesce(F.month("published_at"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.hour("published_at"), F.lit(0)).cast("double").alias("hour"),
    )


def likes_model() -> Pipeline:
    """Linear model of log likes on log views, log comments, category and year."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
        StringIndexer(inputCol="year_level", outputCol="year_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix", "year_ix"], outputCols=["category_vec", "year_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["lg_views", "lg_comments", "category_vec", "year_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="lg_likes", predictionCol="lg_pred", regParam=1e-4),
    ])


def fit_likes_model(videos: DataFrame) -> PipelineModel:
    return likes_model().fit(with_features(videos))


def predict_likes(model: PipelineModel, videos: DataFrame) -> DataFrame:
    scored = model.transform(with_features(videos))
    pred = F.greatest(F.pow(F.lit(10.0), F.col("lg_pred")) - 1.0, F.lit(0.0))
    return scored.select("video_id", pred.alias("predicted_likes"))


def category_model(max_iter: int = 50) -> Pipeline:
    """Multinomial logistic model of the category on log counters, ratios and publication time."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCol="year_level", outputCol="year_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["year_ix"], outputCols=["year_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["lg_views", "lg_likes", "lg_dislikes", "lg_comments", "like_ratio", "comment_ratio", "month", "hour", "year_vec"],
            outputCol="raw_features",
        ),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, family="multinomial"),
    ])


def with_ratio_features(videos: DataFrame) -> DataFrame:
    f = with_features(videos)
    return f.withColumn("like_ratio", F.col("lg_likes") - F.col("lg_views")).withColumn(
        "comment_ratio", F.col("lg_comments") - F.col("lg_views")
    )


def classify_categories(videos: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the category model on labelled videos and score every video: predicted category and its probability."""
    data = with_ratio_features(videos)
    model = category_model().fit(data.filter("category IS NOT NULL"))
    labels = model.stages[0].labels
    scored = model.transform(data)
    label_map = F.array(*[F.lit(x) for x in labels])
    prob = vector_to_array("probability")
    out = scored.select(
        "video_id", "category",
        F.element_at(label_map, F.col("prediction").cast("int") + 1).alias("predicted_category"),
        F.array_max(prob).alias("confidence"),
    )
    return model, out


ENGAGEMENT_RATIOS = ("like_rate", "dislike_rate", "comment_rate")
OUTLIER_Z = 3.5
MAD_SCALE = 1.4826


def engagement_ratios(videos: DataFrame) -> DataFrame:
    f = with_features(videos)
    return f.select(
        "video_id", "category", "views", "likes", "dislikes", "comments",
        F.when(F.col("likes").isNotNull() & F.col("views").isNotNull(), F.col("lg_likes") - F.col("lg_views")).alias("like_rate"),
        F.when(F.col("dislikes").isNotNull() & F.col("views").isNotNull(), F.col("lg_dislikes") - F.col("lg_views")).alias("dislike_rate"),
        F.when(F.col("comments").isNotNull() & F.col("views").isNotNull(), F.col("lg_comments") - F.col("lg_views")).alias("comment_rate"),
    )


def engagement_outliers(videos: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """Videos whose log engagement ratios sit far from their category's median.

    Distance is a robust z-score: (ratio - median) / (1.4826 * MAD), with
    median and MAD per category from bounded quantile sketches, joined back
    on the category.  A video is flagged when any ratio's |z| exceeds
    `threshold`; the largest |z| is its score.  A missing counter has no ratio.
    """
    r = engagement_ratios(videos)
    med = r.groupBy("category").agg(*[F.percentile_approx(c, 0.5, 10000).alias(f"{c}_med") for c in ENGAGEMENT_RATIOS])
    dev = r.join(med, "category").select(
        "*", *[F.abs(F.col(c) - F.col(f"{c}_med")).alias(f"{c}_dev") for c in ENGAGEMENT_RATIOS]
    )
    mad = dev.groupBy("category").agg(*[F.percentile_approx(f"{c}_dev", 0.5, 10000).alias(f"{c}_mad") for c in ENGAGEMENT_RATIOS])
    scored = dev.join(mad, "category")
    zs = []
    for c in ENGAGEMENT_RATIOS:
        scale = F.greatest(F.col(f"{c}_mad") * MAD_SCALE, F.lit(1e-9))
        zs.append(((F.col(c) - F.col(f"{c}_med")) / scale).alias(f"{c}_z"))
    z = scored.select("video_id", "category", "views", "likes", "dislikes", "comments", *zs)
    score = F.greatest(*[F.abs(F.col(f"{c}_z")) for c in ENGAGEMENT_RATIOS])
    return z.withColumn("score", score).filter(F.col("score") > threshold)


def engagement_clusters(videos: DataFrame, k: int = 6, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """K-means clusters of standardized log engagement profiles.

    Each video is placed by log views and its three log engagement ratios;
    the distance to its cluster centre is returned alongside the cluster.
    """
    r = engagement_ratios(videos).withColumn("lg_views", log_counter("views"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["lg_views", *ENGAGEMENT_RATIOS], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipe.fit(r)
    centers = model.stages[-1].clusterCenters()
    center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    scored = model.transform(r)
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(center_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    ))
    out = scored.select(
        "video_id", "category", F.col("cluster").cast("int").alias("cluster"),
        "views", "like_rate", "dislike_rate", "comment_rate", dist.alias("distance"),
    )
    return model, out


def median_abs_log_error(pred: DataFrame, videos: DataFrame) -> DataFrame:
    """Median of |log10(1 + predicted) - log10(1 + likes)|, the quality measure of the likes model."""
    j = pred.join(videos.select("video_id", "likes"), "video_id")
    err = F.abs(F.log10(F.col("predicted_likes") + 1.0) - F.log10(F.greatest(F.col("likes"), F.lit(0)).cast("double") + 1.0))
    return j.agg(F.percentile_approx(err, 0.5, 10000).alias("median_abs_log_error"))


