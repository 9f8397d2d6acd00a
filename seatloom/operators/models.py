"""Models for check-in prediction, booking class imputation and demand forecasting.

Each model is evaluated on a holdout set and returns its metrics along with its predictions.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import sum_columns, all_not_null
from seatloom.operators.relational import union_all
from seatloom.schema import BOOKED_FLIGHT_KEY
from seatloom.scratch import materialize, scratch_path

# Every fifth booking ID is held out.
HOLD_OUT_EVERY = 5
FORECAST_DAYS = 180
# Flights whose log demand is at least this far from the route median are excluded from seasonality estimates.
OUTLIER_THRESHOLD = 1.0

_ROUTE = ["source", "dest"]


@dataclass(frozen=True)
class Predictions:
    """Scored rows and holdout metrics. A metric is None if there is no data to compute it."""

    rows: DataFrame
    quality: dict[str, float | None]


def predict_checkin(
    bookings: DataFrame, checkins: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> Predictions:
    """Predict check-in `probability` for bookings with check-in rows. `label` is true if most rows are checked in."""
    majority_checked_in = 2 * F.count_if("check_in") > F.count("*")
    labels = checkins.groupBy("passenger_id").agg(
        majority_checked_in.cast("int").alias("label")
    )
    features = _booking_features() | {"class_level": _class_level(layout)}
    examples = _build_examples(bookings.join(labels, "passenger_id"), features)
    model, scored = _fit_classifier(examples, list(features), n_labels=2)
    test_df = scored.filter("held_out")

    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    label_counts = dict(test_df.groupBy("label").sum("count").collect())
    auc = evaluator.evaluate(test_df) if len(label_counts) == 2 else None
    probability = F.col("chances")[1].alias("probability")
    result_df = _score(model, examples).select(
        "passenger_id", "held_out", F.col("label").cast("boolean"), probability
    )
    return Predictions(
        result_df, {"n_held_out": sum(label_counts.values()), "area_under_roc": auc}
    )


def impute_class(bookings: DataFrame, layout: Layout = STANDARD_LAYOUT) -> Predictions:
    """Predict each booking's class, with its `role` (train, test or unknown) and `p_<class>` probabilities."""
    features = _booking_features()
    examples = _build_examples(
        bookings.withColumn("label", _class_level(layout)), features
    )
    model, scored = _fit_classifier(
        examples.filter(F.isnotnull("label")), list(features), len(layout.classes)
    )

    role = (
        F.when(F.isnull("label"), "unknown")
        .when(F.col("held_out"), "test")
        .otherwise("train")
    )
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    result_df = _score(model, examples).select(
        "passenger_id",
        role.alias("role"),
        *(
            F.col("chances")[level].alias(f"p_{name}")
            for level, name in enumerate(layout.classes)
        ),
        F.element_at(F.lit(layout.classes), argmax_position).alias("predicted_class"),
    )
    return Predictions(result_df, _log_losses(scored))


def forecast_demand(
    bookings: DataFrame, horizon_days: int = FORECAST_DAYS
) -> Predictions:
    """Return `n_bookings` and its `forecast` for each booked flight, holding out the last `horizon_days` days.

    The forecast is the route's baseline demand multiplied by weekday and month factors. Medians make it
    robust to a single demand spike or mistyped flight. Unseen routes use the baseline of routes seen only
    once, estimated separately for those with and without valid airport codes.
    """
    flights = materialize(
        bookings.filter(all_not_null(BOOKED_FLIGHT_KEY))
        .groupBy(BOOKED_FLIGHT_KEY)
        .agg(F.count("*").alias("n_bookings"))
    )
    last_day = flights.agg(F.max(F.unix_date("travel_date"))).first()[0] or 0
    is_valid_route = F.concat_ws("-", *_ROUTE).rlike(r"\A[A-Z]{3}-[A-Z]{3}\z") & (
        F.col("source") != F.col("dest")
    )
    flights = flights.withColumns(
        {
            "held_out": last_day - F.unix_date("travel_date") < horizon_days,
            "regular": is_valid_route,
        }
    )
    train_df = flights.filter("NOT held_out")

    seasonality = _seasonal_effect(train_df)
    routes = train_df.groupBy(*_ROUTE, "regular").agg(
        _median(F.log("n_bookings") - seasonality).alias("level"),
        F.count("*").alias("n_flights"),
    )
    single_flight_level = F.when(F.col("n_flights") == 1, F.col("level"))
    valid_level, invalid_level, global_level = routes.agg(
        _median(F.when(F.col("regular"), single_flight_level)),
        _median(F.when(~F.col("regular"), single_flight_level)),
        _median(F.col("level")),
    ).first()
    level = F.coalesce(
        "level",
        F.when(F.col("regular"), valid_level).otherwise(invalid_level),
        F.lit(global_level or 0.0),
    )
    result_df = materialize(
        flights.join(routes, [*_ROUTE, "regular"], "left").select(
            *BOOKED_FLIGHT_KEY,
            "held_out",
            "n_bookings",
            F.exp(level + seasonality).alias("forecast"),
        )
    )
    median = train_df.agg(_median(F.col("n_bookings"))).scalar()
    errors = result_df.filter("held_out").select(
        F.abs(F.col("forecast") - F.col("n_bookings")).alias("model"),
        F.abs(median - F.col("n_bookings")).alias("naive"),
    )
    metrics = errors.agg(
        F.count("*").alias("n_held_out"),
        F.avg("model").alias("mean_absolute_error"),
        F.avg("naive").alias("mean_absolute_error_of_median"),
    )
    return Predictions(result_df, metrics.first().asDict())


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _seasonal_effect(train_df: DataFrame) -> Column:
    """Estimate the weekday and month effects of `travel_date` on log demand, using residuals from route medians."""
    medians = train_df.groupBy(_ROUTE).agg(
        F.median(F.log("n_bookings")).alias("usual"), F.count("*").alias("n")
    )
    residuals = train_df.join(medians.filter("n > 1"), _ROUTE).withColumn(
        "distance", F.log("n_bookings") - F.col("usual")
    )
    periods = [
        F.concat(F.lit("weekday "), F.dayofweek("travel_date")),
        F.concat(F.lit("month "), F.month("travel_date")),
    ]
    effects = (
        residuals.filter(F.abs("distance") < OUTLIER_THRESHOLD)
        .select(F.explode(F.array(*periods)).alias("period"), "distance")
        .groupBy("period")
        .agg(F.sum("distance") / (F.count("*") + 1))
        .collect()
    )
    effect_by_period = F.create_map(
        *(F.lit(item) for effect in effects for item in effect)
    ).cast("map<string, double>")
    return sum_columns(
        F.coalesce(F.try_element_at(effect_by_period, period), F.lit(0.0))
        for period in periods
    )


def _class_level(layout: Layout) -> Column:
    """Encode the requested class as an ordinal starting at 0 for the lowest class, or null if unknown."""
    return (
        F.nullif(
            F.array_position(F.lit(layout.classes), F.lower("requested_class")),
            F.lit(0),
        ).cast("int")
        - 1
    )


def _booking_features() -> dict[str, Column]:
    """Return bucketed booking features. Low cardinality keeps the number of combinations small at any table size."""
    return {
        "decade": F.when(
            F.col("age").between(1, 120), F.floor(F.least("age", F.lit(80)) / 10)
        ),
        "hour_band": F.when(
            F.col("booking_secs").between(0, 86_399),
            F.floor(F.col("booking_secs") / 7_200),
        ),
        "party": F.when(F.col("npass") > 0, F.least("npass", F.lit(5))),
        "weekday": F.dayofweek("travel_date"),
    }


def _build_examples(labelled_df: DataFrame, features: dict[str, Column]) -> DataFrame:
    feature_cols = (
        F.coalesce(value.cast("string"), F.lit("unknown")).alias(name)
        for name, value in features.items()
    )
    held_out = (F.col("passenger_id") % HOLD_OUT_EVERY == 0).alias("held_out")
    return labelled_df.select("passenger_id", held_out, "label", *feature_cols)


def _fit_classifier(
    examples: DataFrame, feature_names: list[str], n_labels: int
) -> tuple[PipelineModel, DataFrame]:
    """Fit a logistic regression on the training set and return it with scores for the training and holdout sets.

    Identical examples are first aggregated into one row weighted by `count`, so the table is scanned once and
    the cost of a solver iteration does not depend on table size.
    """
    weighted_examples = materialize(
        examples.groupBy("held_out", "label", *feature_names).count()
    )
    # Add one featureless example per label so that unobserved labels still get a nonzero probability.
    prior = examples.sparkSession.range(n_labels, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS count"
    )
    stages = [
        FeatureHasher(inputCols=feature_names, outputCol="features", numFeatures=2_048),
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=30, tol=1e-4),
    ]
    # Save and reload to drop the training summary: it references the SparkSession, which can break task serialization.
    path = scratch_path(examples.sparkSession, "model")
    Pipeline(stages=stages).fit(
        union_all([weighted_examples.filter("NOT held_out"), prior])
    ).save(path)
    model = PipelineModel.load(path)
    return model, _score(model, weighted_examples)


def _score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score `examples` and add `chances`, an array of per-label probabilities."""
    return model.transform(examples).withColumn(
        "chances", vector_to_array(F.col("probability"))
    )


def _log_losses(scored: DataFrame) -> dict[str, float | None]:
    """Compute holdout log loss for the model and for a baseline that predicts the training class frequencies."""
    loss = -F.log(F.get("chances", "label")) * F.col("count")
    per_class = (
        scored.groupBy("held_out", "label")
        .agg(F.sum("count").alias("n"), F.sum(loss).alias("loss"))
        .collect()
    )
    test_rows = [row for row in per_class if row.held_out]
    train_counts = {row.label: row.n for row in per_class if not row.held_out}
    baseline_loss = {
        label: math.log(sum(train_counts.values()) / n)
        for label, n in train_counts.items()
    }
    n_test = sum(row.n for row in test_rows)
    if not n_test:
        return {"n_held_out": 0, "log_loss": None, "log_loss_of_class_shares": None}
    return {
        "n_held_out": n_test,
        "log_loss": sum(row.loss for row in test_rows) / n_test,
        "log_loss_of_class_shares": sum(
            row.n * baseline_loss.get(row.label, math.inf) for row in test_rows
        )
        / n_test,
    }
