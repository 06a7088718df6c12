"""Out-of-fold predictions from MLlib models, with folds grouped by case to avoid label leakage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    var_pop,
    when,
    xxhash64,
)

from tilewright.frames import union_all
from tilewright.functions.finite import finite_or_zero
from tilewright.session import run_concurrently
from tilewright.sinks.partitioned import store_table
from tilewright.workspace import materialize

log = logging.getLogger(__name__)

NUM_FOLDS = 4


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble an MLlib feature vector, replacing missing and infinite values with 0."""
    return array_to_vector(array(*map(finite_or_zero, features)))


def _assign_folds(labelled_df: DataFrame) -> tuple[Column, set[int]]:
    """Return a column that assigns folds by case, and the ids of the folds that have labels.

    The first labelled case gets its own extra fold, so multiple labelled cases never all end
    up in the same fold.
    """
    hash_fold = pmod(xxhash64("case_id"), lit(NUM_FOLDS))
    case_ranges = (
        labelled_df.groupBy(hash_fold).agg(F.min("case_id"), F.max("case_id")).collect()
    )
    if not case_ranges:
        return hash_fold, set()
    first_case = min(min_case for _, min_case, _ in case_ranges)
    labelled_folds = {NUM_FOLDS} | {
        fold_id for fold_id, _, max_case in case_ranges if max_case != first_case
    }
    return (
        when(col("case_id") == first_case, NUM_FOLDS).otherwise(hash_fold),
        labelled_folds,
    )


def _cross_fit(
    df: DataFrame,
    features: Sequence[Column],
    label: str,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add ``prediction`` by calling ``fit_predict(train_df, test_df)`` for each fold.

    The prediction is null only if no other case has labels.
    """
    features_df = materialize(df).withColumn("features", feature_vector(features))
    labelled_df = features_df.filter(col(label).isNotNull())
    fold, labelled_folds = _assign_folds(labelled_df)

    def predict_fold(fold_id: int) -> DataFrame:
        test_df = features_df.filter(fold == fold_id)
        if labelled_folds - {fold_id}:
            return fit_predict(labelled_df.filter(fold != fold_id), test_df).select(
                *df.columns, "prediction"
            )
        null_prediction = lit(None).cast(df.schema[label].dataType)
        return test_df.select(*df.columns, null_prediction.alias("prediction"))

    return union_all(
        run_concurrently(df.sparkSession, predict_fold, range(NUM_FOLDS + 1))
    )


def _report_metrics(
    predictions: DataFrame, label: str, report_path: str | None, **metrics: Column
) -> DataFrame:
    """Materialize and return the predictions, writing metrics to ``report_path`` if given.

    The report has one row per held-out case, plus an overall row with a null ``case_id``.
    """
    predictions = materialize(predictions)
    if report_path:
        eval_df = predictions.filter(
            col(label).isNotNull() & col("prediction").isNotNull()
        )
        metric_aggs = (metric.alias(name) for name, metric in metrics.items())
        store_table(
            eval_df.rollup("case_id").agg(count("*").alias("tested"), *metric_aggs),
            report_path,
        )
        log.info(
            "how well %s is predicted on held-out cases is stored in %s",
            label,
            report_path,
        )
    return predictions


def classify_held_out(
    df: DataFrame,
    features: Sequence[Column],
    label: str,
    report_path: str | None = None,
) -> DataFrame:
    """Add a string ``prediction`` using Gaussian naive Bayes; write ``accuracy`` to ``report_path``."""

    def fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        indexer = StringIndexer(inputCol=label, outputCol="class").fit(train_df)
        classifier = NaiveBayes(
            labelCol="class", predictionCol="chosen", modelType="gaussian"
        )
        decoder = IndexToString(
            inputCol="chosen", outputCol="prediction", labels=indexer.labels
        )
        return decoder.transform(
            classifier.fit(indexer.transform(train_df)).transform(test_df)
        )

    accuracy = avg((col("prediction") == col(label)).cast("int"))
    return _report_metrics(
        _cross_fit(df, features, label, fit_predict),
        label,
        report_path,
        accuracy=accuracy,
    )


def regress_held_out(
    df: DataFrame,
    features: Sequence[Column],
    label: str,
    report_path: str | None = None,
) -> DataFrame:
    """Add a numeric ``prediction`` using ridge regression; write error metrics to ``report_path``."""

    def fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        ridge = LinearRegression(labelCol=label, regParam=1e-4, solver="normal")
        return ridge.fit(train_df).transform(test_df)

    mse = avg(F.pow(col("prediction") - col(label), 2))
    predictions = _cross_fit(df, features, label, fit_predict)
    return _report_metrics(
        predictions, label, report_path, mean_squared_error=mse, variance=var_pop(label)
    )
