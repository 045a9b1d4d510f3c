"""Supervised and unsupervised models of trading style from managers' yearly portfolio traits."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holderscope.analytics.trading import TRAITS, manager_year_traits
from holderscope.functions.numbers import square
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.regression import Moments
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.classes import (
    MANAGER_YEAR_KEY,
    TRADING_CLASSES,
    get_unambiguous_classes,
)
from holderscope.sources.schemas import DOUBLE, INT, STRING, make_schema
from holderscope.sources.storage import checkpoint, create_literal_df, materialize
from holderscope.sources.tables import read_table

LAST_TRAINING_YEAR = 2023
SEED = 7
CLUSTERING_ATTEMPTS = 10


def predict_classes(
    traits: DataFrame, classes: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict each manager-year's trading class with multinomial logistic regression on six traits.

    ``row_use`` is 'train' for labelled years through ``last_training_year``, 'test' for later
    labelled years, which are held out, and 'unlabelled' where the class is missing or ambiguous.
    """
    row_use = (
        F.when(F.isnull("known_tqi"), "unlabelled")
        .when(F.col("year") <= last_training_year, "train")
        .otherwise("test")
    )
    known_classes = get_unambiguous_classes(classes).withColumnRenamed(
        "tqi", "known_tqi"
    )
    labelled = traits.join(known_classes, list(MANAGER_YEAR_KEY), "left")
    dataset = materialize(labelled.withColumn("row_use", row_use))
    is_train = F.col("row_use") == "train"
    train_classes = sorted(
        dataset.filter(is_train).agg(F.collect_set("known_tqi")).first()[0]
    )
    if len(train_classes) > 1:
        dataset = dataset.withColumn("features", array_to_vector(F.array(*TRAITS)))
        label = F.array_position(F.lit(train_classes), F.col("known_tqi")) - 1
        estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-5)
        dataset = estimator.fit(
            dataset.filter(is_train).withColumn("label", label)
        ).transform(dataset)
        predicted = F.lit(train_classes)[F.col("prediction").cast("int")]
    else:
        predicted = F.lit(train_classes[0] if train_classes else None).cast("string")
    return dataset.select(
        *MANAGER_YEAR_KEY, "known_tqi", "row_use", predicted.alias("predicted_tqi")
    )


def compute_principal_components(traits: DataFrame) -> DataFrame:
    """Return the eigenvalues and loadings of the traits' correlation matrix.

    Each component is signed so that its largest-magnitude loading is positive. The result is empty
    if any trait is constant.
    """
    moments = Moments.of(traits, TRAITS)
    rows = []
    if moments.deviations.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component, idx in enumerate(np.argsort(-eigenvalues), start=1):
            eigenvector = eigenvectors[:, idx]
            loadings = eigenvector * np.sign(
                eigenvector[np.argmax(np.abs(eigenvector).round(12))]
            )
            for trait, loading in zip(TRAITS, loadings, strict=True):
                rows.append((component, trait, eigenvalues[idx], loading))
    schema = make_schema(component=INT, trait=STRING, eigenvalue=DOUBLE, loading=DOUBLE)
    return create_literal_df(traits.sparkSession, rows, schema)


def cluster_styles(
    traits: DataFrame, num_clusters: int = len(TRADING_CLASSES)
) -> DataFrame:
    """Run k-means on the standardised traits and return each row's cluster and centroid distance.

    Clusters are numbered from 1 in ascending order of turnover. There are fewer than
    ``num_clusters`` only if there are fewer distinct rows.
    """
    clustered = _assign_clusters(_standardise(traits), num_clusters)
    means = aggregate_by_keys(
        clustered, ["prediction"], centre=F.array(*map(F.avg, TRAITS))
    ).collect()
    means.sort(key=lambda row: (row.centre[TRAITS.index("turnover")], row.centre))
    centroids = create_literal_df(
        traits.sparkSession,
        [(*row, cluster_id) for cluster_id, row in enumerate(means, start=1)],
        make_schema(prediction=INT, centre=ArrayType(DOUBLE), style_cluster=INT),
    )
    offsets = (F.col(name) - F.col("centre")[idx] for idx, name in enumerate(TRAITS))
    distance = F.sqrt(sum(map(square, offsets)))
    return clustered.join(F.broadcast(centroids), "prediction").select(
        *MANAGER_YEAR_KEY, "style_cluster", distance.alias("distance")
    )


def _standardise(traits: DataFrame) -> DataFrame:
    # K-means initialisation samples rows by position, so fix the order for reproducible clusters.
    ordered = checkpoint(
        traits.repartition("mgrno").sortWithinPartitions(*MANAGER_YEAR_KEY)
    )
    moments = Moments.of(ordered, TRAITS)
    stats = zip(TRAITS, moments.means.tolist(), moments.scales.tolist(), strict=True)
    return ordered.withColumns(
        {name: (F.col(name) - mean) * scale for name, mean, scale in stats}
    )


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    k = min(num_clusters, points.select(*TRAITS).distinct().count())
    if k < 2:
        return points.withColumn("prediction", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.array(*TRAITS)))
    # A poor initialisation can leave a cluster empty; if so, retry with the next seed.
    for seed in range(SEED, SEED + CLUSTERING_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            break
    return model.transform(vectors)


def manager_class_prediction(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Predict trading classes, including for manager-years missing from the classification."""
    traits = manager_year_traits(spark, folder, period)
    return predict_classes(traits, read_table(spark, folder, "manager_classes"))


def manager_trait_factors(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the principal components of manager traits as a basis for custom classifications."""
    return compute_principal_components(manager_year_traits(spark, folder, period))


def manager_style_clusters(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Cluster manager-years into three trading styles using only portfolio traits."""
    return cluster_styles(manager_year_traits(spark, folder, period))
