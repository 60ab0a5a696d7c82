"""A model of the time that an aircraft still needs to arrive, for every point of its flight.

The model is a random forest over the flight features. It learns from four fifths of the flights; a
flight is held out whole, so the error on held-out flights is that on flights never seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_greatest
from quayside.plans.flights import CLEAN_FIELDS, FLIGHT_COLUMNS, clean_state_vectors, feature_vectors, validate_flights
from quayside.plans.tracks import known_flights, points_of_flights
from quayside.sources.storage import run_folder
from quayside.sources.tables import read_table

AIRPORTS = ["departure_airport", "arrival_airport"]
MEASURES = ["altitude", "velocity", "vertical_rate", "seconds_since_departure", "hour_of_day", "day_of_week", "current_latitude",
            "current_longitude", "distance_to_dest_km"]
UNKNOWN_MEASURE = -1e6  # far from every real value, so that trees can split it off
KEY = ["icao24", "first_seen", "last_contact"]
ROWS_PER_PART = 200_000


def _renamed(prefix: str, columns: list[str]) -> list[Column]:
    return [F.col(c).alias(prefix + c) for c in columns]


def arrival_features(flights: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per flight and point: its key, ``remaining_seconds``, ``held_out`` and the features."""
    known = known_flights(flights)
    states = keep_greatest(clean, ["icao24", "last_contact"], [F.col("offset"), F.col("partition")])
    flight = [*_renamed("flight_", ["partition", "offset"]), *_renamed("f_", FLIGHT_COLUMNS)]
    state = [*_renamed("state_", ["partition", "offset"]), *_renamed("s_", CLEAN_FIELDS)]
    pairs = points_of_flights(known.select("icao24", "firstSeen", "lastSeen", *flight), states.select("icao24", "last_contact", *state))
    nested = feature_vectors(pairs, keep=["f_firstSeen", "f_lastSeen"])
    flat = nested.select("icao24", F.col("f_firstSeen").alias("first_seen"), F.col("timestamp").alias("last_contact"),
                         (F.col("f_lastSeen") - F.col("timestamp")).alias("remaining_seconds"), (F.col("f_firstSeen") % 5 == 0).alias("held_out"),
                         "intent_features.*", "kinematic_features.*", "engineered_temporal_features.*", "engineered_spatial_features.*")
    return flat.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN_MEASURE)) for c in MEASURES})


def fit_arrival_model(features: DataFrame) -> PipelineModel | None:
    """A model of ``remaining_seconds``, learned from the rows that are not held out; None without any."""
    training = features.where("not held_out")
    rows = training.count()
    if not rows:
        return None
    # Rows lie the same way whatever else the table holds, so the same training rows give the same trees.
    training = training.repartition(max(8, rows // ROWS_PER_PART), *KEY).sortWithinPartitions(*KEY)
    return Pipeline(stages=[
        FeatureHasher(inputCols=AIRPORTS, outputCol="airports", numFeatures=128),
        VectorAssembler(inputCols=[*MEASURES, "airports"], outputCol="features"),
        RandomForestRegressor(labelCol="remaining_seconds", numTrees=20, maxDepth=8, seed=1),
    ]).fit(training)


def predict_arrivals(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every row with ``predicted_seconds``, at least 0; null everywhere without a model."""
    if model is None:
        return features.select(*KEY, "remaining_seconds", "held_out", F.lit(None).cast("double").alias("predicted_seconds"))
    return model.transform(features).select(*KEY, "remaining_seconds", "held_out",
                                            F.greatest("prediction", F.lit(0.0)).alias("predicted_seconds"))


def flight_arrival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model, store it and read it back to predict every point of every flight."""
    root = run_folder(spark, "flight-arrivals")
    arrival_features(validate_flights(read_table(spark, folder, "flight_messages")),
                     clean_state_vectors(read_table(spark, folder, "state_messages"))).write.parquet(f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    model = fit_arrival_model(features)
    if model is not None:
        model.save(f"{root}/model")
        model = PipelineModel.load(f"{root}/model")
    return predict_arrivals(features, model)
