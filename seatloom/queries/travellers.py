"""Traveller entity resolution and prediction queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators import identity, models
from seatloom.schema import CHECKINS, PASSENGERS
from seatloom.session import create_small_dataframe
from seatloom.sources.datasets import load
from seatloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each booking to a household by linking bookings that share a family home or a person."""
    return identity.link_households(load(spark, data_dir, PASSENGERS))


def match_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each booking to a traveller, tolerating spelling variants, missing fields and address changes."""
    return identity.match_travellers(load(spark, data_dir, PASSENGERS))


def predict_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the check-in probability of each booking and log holdout metrics."""
    predictions = models.predict_checkin(
        load(spark, data_dir, PASSENGERS), load(spark, data_dir, CHECKINS)
    )
    return _report_model_quality("Check-in model", predictions)


def impute_requested_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the requested class of each booking, including where it is missing, and log holdout metrics."""
    return _report_model_quality(
        "Class model", models.impute_class(load(spark, data_dir, PASSENGERS))
    )


def forecast_flight_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the booking count of each flight and log metrics on a holdout set of the last 180 days."""
    return _report_model_quality(
        "Demand forecast", models.forecast_demand(load(spark, data_dir, PASSENGERS))
    )


def _report_model_quality(
    model_name: str, predictions: models.Predictions
) -> DataFrame:
    """Log a model's metrics, write them to the `model_quality` table, and return the predictions."""
    spark = predictions.rows.sparkSession
    warehouse = Warehouse.temporary(spark)
    warehouse.store(
        "model_quality",
        create_small_dataframe(
            spark, predictions.quality.items(), "measure string, value double"
        ),
    )
    logger.info(
        "%s on held-out rows: %s (stored in %s)",
        model_name,
        predictions.quality,
        warehouse.root,
    )
    return predictions.rows
