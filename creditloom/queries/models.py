"""Feature scaling, anomaly detection, score refinement and end-to-end scoring pipelines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import to_aliased_columns
from creditloom.models import anomalies, drift, evaluation, scaling
from creditloom.models.scoring import ModelSettings, fit_and_score
from creditloom.operators.features import FEATURES, wallet_features
from creditloom.plans import scoring
from creditloom.queries.inputs import (
    home_transactions,
    other_transactions,
    stored_features,
    unpack_archived_exports,
)
from creditloom.sources.tables import table_path
from creditloom.storage.scratch import checkpoint, scratch_folder

log = logging.getLogger(__name__)

# Example custom features. Any numeric aggregate over a wallet's transactions is supported.
EXAMPLE_FEATURES = {
    "largest_borrow": "max(amount) FILTER (WHERE action = 'borrow')",
    "longest_pause_hours": "max(gap_micros) / 3.6e9",
    "zero_amount_ratio": "avg(int(amount = 0))",
    "rapid_repay_ratio": "avg(int(is_rapid)) FILTER (WHERE action = 'repay')",
}


def score_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the main job on the JSON exports to produce ranked scores, an analysis document and chart data."""
    job = scoring.ScoringJob(spark, scratch_folder(spark, "scoring"))
    job.score_exports(unpack_archived_exports(spark, tables_dir))
    return job.ranked_scores().select(
        "wallet", "base_score", "is_anomaly", "model_score", "final_score", "score_rank"
    )


def score_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full, resumable scoring pipeline on the transaction table, and return its summary."""
    job = scoring.ScoringJob(spark, scratch_folder(spark, "scoring"))
    job.score_history(table_path(tables_dir, "wallet_txns"))
    return job.summary()


def score_with_added_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full scoring pipeline with custom features, passed as is to the random forest refiner."""
    job = scoring.ScoringJob(
        spark, scratch_folder(spark, "scoring"), added_features=EXAMPLE_FEATURES
    )
    job.score_history(table_path(tables_dir, "wallet_txns"))
    return job.ranked_scores().select(
        "wallet",
        *EXAMPLE_FEATURES,
        "base_score",
        "is_anomaly",
        "model_score",
        "final_score",
        "score_rank",
    )


def _scores_from_feature_table(
    spark: SparkSession, tables_dir: str, settings: ModelSettings
) -> DataFrame:
    output_dir = scratch_folder(spark, "scoring")
    scoring.FeatureTable(spark, f"{output_dir}/features").replace(
        wallet_features(home_transactions(spark, tables_dir))
    )
    scores = scoring.score_feature_table(
        spark, f"{output_dir}/features", f"{output_dir}/scored_wallets", settings
    )
    return scores.select(
        "wallet",
        "base_score",
        "is_anomaly",
        "penalised_score",
        "model_score",
        "final_score",
    )


def final_scores_from_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute final scores from a saved feature table using the random forest refiner."""
    return _scores_from_feature_table(
        spark, tables_dir, ModelSettings(refiner="forest")
    )


def boosted_refiner_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute final scores from a saved feature table using the boosted tree refiner."""
    return _scores_from_feature_table(
        spark, tables_dir, ModelSettings(refiner="boosted")
    )


def _other_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wallet_features(
        other_transactions(spark, tables_dir), tie_break=["event_id"]
    )


def score_with_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit models on the primary protocol's history, save them, and use them to score other protocols' wallets."""
    output_dir = scratch_folder(spark, "scoring")
    scoring.ModelStore(spark, f"{output_dir}/models").save(
        fit_and_score(stored_features(spark, tables_dir)).models
    )
    features = _other_features(spark, tables_dir)
    scores = scoring.score_with_saved_models(
        features, f"{output_dir}/models", f"{output_dir}/scored_wallets"
    )
    return scores.select(
        "wallet",
        "base_score",
        "anomaly_score",
        "is_anomaly",
        "model_score",
        "final_score",
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure feature drift between primary-protocol wallets (the training data) and other protocols' wallets."""
    return drift.compute_feature_drift(
        stored_features(spark, tables_dir), _other_features(spark, tables_dir), FEATURES
    )


def robust_scaler_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact quartiles and scaling divisor for each of the 32 features."""
    return scaling.compute_scaler_parameters(
        stored_features(spark, tables_dir), FEATURES
    )


def _anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wallet_features(
        home_transactions(spark, tables_dir), anomalies.ANOMALY_FEATURES
    )


def robust_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each wallet's six anomaly features, centred on the median and scaled by the interquartile range."""
    features = checkpoint(_anomaly_features(spark, tables_dir))
    scaler = scaling.RobustScaling.fit(features, anomalies.ANOMALY_FEATURES)
    return features.select(
        "wallet",
        *to_aliased_columns({name: scaler.scaled(name) for name in scaler.names}),
    )


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each wallet's isolation forest score and flag the most anomalous 10%."""
    flagged = anomalies.flag_anomalies(_anomaly_features(spark, tables_dir))
    return flagged.select("wallet", "anomaly_score", "is_anomaly")


def anomaly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the features of anomalous and normal wallets."""
    return anomalies.anomaly_profile(
        anomalies.flag_anomalies(_anomaly_features(spark, tables_dir))
    )


def anomaly_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each flagged wallet's most anomalous feature, to explain its 200-point penalty."""
    return anomalies.anomaly_reasons(_anomaly_features(spark, tables_dir))


def refiner_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the random forest refiner's top ten features by importance."""
    top_features = fit_and_score(
        stored_features(spark, tables_dir)
    ).models.top_features()
    rows = [
        (rank, name, importance)
        for rank, (name, importance) in enumerate(top_features, 1)
    ]
    return spark.createDataFrame(
        rows, "importance_rank int, feature string, importance double"
    )


def refiner_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a random forest with 25% of wallets held out, log evaluation metrics, and return the predictions."""
    scores = evaluation.holdout_predictions(stored_features(spark, tables_dir))
    predictions = checkpoint(
        scores.select(
            "wallet", "base_score", "penalised_score", "is_held_out", "model_score"
        )
    )
    for is_held_out, wallet_count, mse, r_squared in evaluation.prediction_quality(
        predictions
    ).collect():
        split_name = "held-out" if is_held_out else "training"
        log.info(
            "%d %s wallets: mean squared error %s, R-squared %s",
            wallet_count,
            split_name,
            mse,
            r_squared,
        )
    return predictions
