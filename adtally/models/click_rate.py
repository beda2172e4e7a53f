"""Expected click-through rate (CTR), used as a baseline for newly delivered metrics."""

from __future__ import annotations

import logging
from datetime import date
from itertools import chain

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.datasets.lines import line_setups
from adtally.functions.measures import sum_measures
from adtally.functions.text import clean_label
from adtally.operators.frames import literal_frame, union_by_name
from adtally.operators.joins import lookup
from adtally.operators.revisions import RECORD_KEY
from adtally.runtime.scratch import materialize
from adtally.sources.tables import ENGAGEMENT
from adtally.sources.warehouse import Warehouse, LocationsLike

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("impressions", "clicks")
_AUDIENCE_COLUMNS = ("age_band", "gender", "device")
_FEATURES = (*_AUDIENCE_COLUMNS, "objective")
_NUM_HASH_FEATURES = 1 << 14

# A line's own history outweighs the baseline model once its expected clicks exceed this value.
_PRIOR_CLICKS = 20.0

_MIN_RATE = 1e-9


def click_rate_model(
    spark: SparkSession, where: LocationsLike, train_through: date = date(2024, 6, 16)
) -> DataFrame:
    """Train on records through ``train_through`` and predict the CTR of every later record.

    A logistic regression on age band, gender, device and line objective gives a baseline rate.
    This is scaled by the line's lift over the baseline in training, shrunk toward 1, so a new line
    gets the baseline rate. Records with no impressions or an invalid click count are excluded.
    """
    warehouse = Warehouse(spark, where)
    engagement = (
        warehouse.current(ENGAGEMENT)
        .where(
            (F.col("impressions") > 0)
            & F.col("clicks").between(0, F.col("impressions"))
        )
        .withColumns({name: clean_label(name) for name in _AUDIENCE_COLUMNS})
    )
    is_training = F.col("report_date") <= F.lit(train_through)
    objectives = line_setups(warehouse, "objective")
    line_totals = (
        engagement.where(is_training)
        .groupBy("line_id", *_AUDIENCE_COLUMNS)
        .agg(*sum_measures(*_COUNT_COLUMNS))
    )
    training_df = materialize(
        _with_line_attributes(line_totals, objectives), "click-training"
    )

    model = _fit(training_df)
    expected_clicks = F.sum(F.col("impressions") * F.col("general_rate"))
    lift = (F.sum("clicks") + _PRIOR_CLICKS) / (expected_clicks + _PRIOR_CLICKS)
    lifts = (
        _with_baseline_rate(training_df, model)
        .groupBy("line_id")
        .agg(lift.alias("lift"))
    )

    # Add all line attributes in a single join, where Spark can split a skewed line_id.
    holdout_df = _with_line_attributes(
        engagement.where(~is_training), objectives.join(lifts, "line_id", "full")
    )
    rate = F.col("general_rate") * F.coalesce("lift", F.lit(1.0))
    return _with_baseline_rate(holdout_df, model).select(
        *RECORD_KEY,
        *_COUNT_COLUMNS,
        F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE)).alias(
            "predicted_rate"
        ),
    )


def _with_line_attributes(df: DataFrame, lines: DataFrame) -> DataFrame:
    return lookup(df, lines, ["line_id"]).withColumn(
        "objective", clean_label("objective")
    )


def _fit(training_df: DataFrame) -> PipelineModel:
    """Fit the model on two weighted examples (click and non-click) per feature combination.

    A pseudocount of one for each class keeps the fit defined when there are no clicks or no rows.
    """
    feature_totals = training_df.groupBy(*_FEATURES).agg(*sum_measures(*_COUNT_COLUMNS))
    prior = literal_frame(
        training_df.sparkSession, [(2, 1)], "impressions bigint, clicks bigint"
    )
    outcomes = F.posexplode(F.array(F.col("impressions") - F.col("clicks"), "clicks"))
    examples = union_by_name([feature_totals, prior]).select(
        *_FEATURES, outcomes.alias("label", "weight")
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=1e-6, tol=1e-7
    )
    model = Pipeline(stages=[hasher, regression]).fit(examples)
    if model.stages[-1].summary.totalIterations >= regression.getMaxIter():
        logger.warning(
            "the click model had not settled after %d steps", regression.getMaxIter()
        )
    return model


def _with_baseline_rate(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score from the coefficients. The fitted model holds the session, which may not serialize."""
    hasher, regression = model.stages
    coefficients = regression.coefficients.toArray().tolist()
    nonzero_coefs = {index: coef for index, coef in enumerate(coefficients) if coef}
    coef_map = F.create_map(*map(F.lit, chain(*({0: 0.0} | nonzero_coefs).items())))
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: value * F.coalesce(coef_map[index], F.lit(0.0)),
    )
    log_odds = F.aggregate(
        terms, F.lit(regression.intercept), lambda acc, term: acc + term
    )
    rate = 1 / (1 + F.exp(-log_odds))
    return hasher.transform(df).select(*df.columns, rate.alias("general_rate"))
