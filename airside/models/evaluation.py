"""Evaluation metrics for predictions on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from airside.sources.literals import create_literal_df


def forecast_quality(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with ``scored_rows``, ``mean_abs_error`` and ``mean_error``.

    A positive ``mean_error`` indicates overprediction.
    """
    error = col(predicted) - col(actual)
    return scored.agg(
        count("*").alias("scored_rows"),
        avg(F.abs(error)).alias("mean_abs_error"),
        avg(error).alias("mean_error"),
    )


def risk_quality(scored: DataFrame, outcome: str, risk: str = "risk") -> DataFrame:
    """Return one row with ``scored_rows``, ``positives`` and ``roc_auc``.

    ``roc_auc`` is null unless both classes are present.
    """
    row_count, positive_count = scored.agg(count("*"), count_if(outcome)).first()
    roc_auc = None
    if 0 < positive_count < row_count:
        labelled = scored.select(risk, col(outcome).cast("double").alias("label"))
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol=risk).evaluate(
            labelled
        )
    schema = "scored_rows bigint, positives bigint, roc_auc double"
    return create_literal_df(
        scored.sparkSession, [(row_count, positive_count, roc_auc)], schema
    )
