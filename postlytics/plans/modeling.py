"""Learned reports with Spark ML: category prediction from post text, location clusters.

Both train distributed estimators (multinomial naive Bayes over hashed term
counts, k-means|| clustering); nothing is collected to the driver but
the fitted model parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_text(posts: DataFrame) -> DataFrame:
    """Title, description and tags of each post as one text column (NULL parts skipped)."""
    tags = F.regexp_replace(F.col("tag_list"), ",", " ")
    return posts.withColumn("text", F.concat_ws(" ", F.col("title"), F.col("description"), tags))


def normalized_category(c: str = "category"):
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


@dataclass
class CategoryModel:
    """A fitted classifier with its accuracy on held-out posts and the accuracy of always
    guessing the most common held-out category, for comparison."""

    model: PipelineModel
    holdout_accuracy: float | None
    holdout_majority: float | None


def in_holdout(key: str = "ind", percent: int = 20):
    """A stable split by hashed post number, so repeats of a post never straddle train and test."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def train_category_model(posts: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0) -> CategoryModel:
    """Fit a text classifier on all posts with a category; report accuracy on a held-out fifth.

    The accuracy is that of a first model which did not see the held-out posts.

    Multinomial naive Bayes over hashed term counts: one aggregation pass per
    fit, a model of fixed size (labels x ``num_features``), and no iteration.
    """
    labelled = post_text(posts.where(F.col("category").isNotNull())).withColumn("label_text", normalized_category())
    labelled = labelled.dropDuplicates(["ind", "label_text"])
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    train = labelled.where(~in_holdout())
    test = labelled.where(in_holdout())
    fitted = Pipeline(stages=stages).fit(train)
    scored = fitted.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    sizes = test.groupBy("label_text").count().agg(F.max("count").alias("top"), F.sum("count").alias("n")).first()
    majority = None if sizes is None or not sizes["n"] else sizes["top"] / sizes["n"]
    fitted = Pipeline(stages=stages).fit(labelled)
    labels = fitted.stages[2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    model = PipelineModel(stages=fitted.stages + [to_text])
    return CategoryModel(model, None if acc is None else acc["a"], majority)


def fill_categories(posts: DataFrame, model: CategoryModel) -> DataFrame:
    """Every post with its predicted category and the category filled in where it was missing."""
    scored = model.model.transform(post_text(posts))
    return scored.select(
        "ind",
        "category",
        "predicted_category",
        F.coalesce(F.col("category"), F.col("predicted_category")).alias("filled_category"),
    )


def location_clusters(geo: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Cluster valid post coordinates into ``k`` groups by k-means; one row per located record."""
    points = geo.select(
        "ind", F.col("coordinates")[0].alias("latitude"), F.col("coordinates")[1].alias("longitude")
    ).where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("ind", "latitude", "longitude", F.col("cluster").cast("int"))
