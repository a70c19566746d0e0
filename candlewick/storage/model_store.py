"""Versioned storage for training outputs: each symbol's models and their metadata."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.models.tables import MODEL_COLUMNS
from candlewick.session import pin, run_concurrently
from candlewick.storage.keyed_table import DELETED, VERSION, KeyedTable

FEATURE_SCHEMA = "feature_rank int, feature string, score double, n_samples bigint"
RUN_RECORD_SCHEMA = (
    "optimal_threshold double, n_features int, n_samples bigint, "
    "fold_accuracies array<double>, fold_aucs array<double>, n_positives bigint, "
    "first_ts timestamp, last_ts timestamp, trained_from timestamp, trained_until timestamp"
)
PREDICTION_SCHEMA = (
    "fold int, ts timestamp, label int, p_rf double, p_et double, p_gb double, p double, "
    "confidence double, threshold double, prediction int"
)
OUTCOME_SCHEMA = (
    "symbol string, status string, reason string, missing array<string>, doubled array<string>, "
    "n_bars bigint, first_ts timestamp, last_ts timestamp, n_samples bigint"
)
_RELEASE_SCHEMA = "symbol string, fit string, validation string, fingerprint string"


@dataclass(frozen=True)
class TrainingArtifacts:
    """A matching set of training outputs for any number of symbols."""

    models: DataFrame
    features: DataFrame
    records: DataFrame
    predictions: DataFrame

    def pinned(self) -> TrainingArtifacts:
        """Return a copy with the scoring inputs materialized, for jobs that reuse them."""
        return replace(
            self,
            models=pin(self.models),
            features=pin(self.features),
            records=pin(self.records),
        )


class VersionedOutputTable:
    """A table for one artifact type that retains every saved `version`."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        self._columns = f"symbol string, {columns}, version string"
        self._table = KeyedTable(
            spark, path, ["symbol"], self._columns, keep_history=True
        )

    def save(self, df: DataFrame, version: str | None = None) -> None:
        """Save a new version for the symbols in `df`, filling missing columns with nulls."""
        versioned_df = df.withColumn("version", F.lit(version or uuid.uuid4().hex))
        self._table.upsert(_add_missing_columns(versioned_df, self._columns))

    def read(self) -> DataFrame:
        """Return the latest saved version for each symbol, published or not."""
        return self._table.read().drop("version")

    def read_versions(self, versions: DataFrame) -> DataFrame:
        """Return the rows for each `symbol` and `version`, even if a newer version exists."""
        df = self._table.history().join(versions, ["symbol", "version"], "left_semi")
        return df.drop("version", DELETED, VERSION)


class ModelStore:
    """Saves and loads training artifacts per symbol.

    A symbol's release references two versions: `fit` (the models and their input feature list) and
    `validation` (a run record and its predictions). Only versions referenced by a release are
    loaded, and the release is written last, so neither an interrupted run nor saving a single
    artifact type can corrupt the published state.

    `outcomes` holds each symbol's status from the latest run that requested it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.models = VersionedOutputTable(spark, f"{folder}/models", MODEL_COLUMNS)
        self.features = VersionedOutputTable(
            spark, f"{folder}/features", FEATURE_SCHEMA
        )
        self.records = VersionedOutputTable(
            spark, f"{folder}/records", RUN_RECORD_SCHEMA
        )
        self.predictions = VersionedOutputTable(
            spark, f"{folder}/predictions", PREDICTION_SCHEMA
        )
        self.releases = KeyedTable(
            spark, f"{folder}/releases", ["symbol"], _RELEASE_SCHEMA
        )
        self.outcomes = KeyedTable(
            spark, f"{folder}/outcomes", ["symbol"], OUTCOME_SCHEMA
        )

    def publish(self, artifacts: TrainingArtifacts) -> None:
        """Publish all artifacts. A `fingerprint` in the records identifies their inputs."""
        version = uuid.uuid4().hex
        records, *_ = run_concurrently(
            artifacts.records.sparkSession,
            lambda: pin(artifacts.records),
            lambda: self.models.save(artifacts.models, version),
            lambda: self.features.save(artifacts.features, version),
            lambda: self.predictions.save(artifacts.predictions, version),
        )
        self.records.save(records, version)
        releases = records.withColumns(
            {"fit": F.lit(version), "validation": F.lit(version)}
        )
        self.releases.upsert(_add_missing_columns(releases, _RELEASE_SCHEMA))

    def publish_models(self, models: DataFrame, features: DataFrame) -> None:
        """Publish refitted models with their feature lists, leaving run records unchanged."""
        version = uuid.uuid4().hex
        self.models.save(models, version)
        self.features.save(features, version)
        self._amend_releases(features, "fit", version)

    def publish_records(self, records: DataFrame) -> None:
        """Publish run records, including thresholds, without predictions. Models are unchanged."""
        version, records = uuid.uuid4().hex, pin(records)
        self.records.save(records, version)
        self._amend_releases(records, "validation", version)

    def save_outcomes(self, outcomes: DataFrame) -> None:
        self.outcomes.upsert(_add_missing_columns(outcomes, OUTCOME_SCHEMA))

    def load(self) -> TrainingArtifacts:
        """Return a snapshot of the published artifacts; later runs do not change the result."""
        releases = self.releases.read()
        fit_versions = releases.selectExpr("symbol", "fit AS version")
        validation_versions = releases.selectExpr("symbol", "validation AS version")
        return TrainingArtifacts(
            self.models.read_versions(fit_versions),
            self.features.read_versions(fit_versions),
            self.records.read_versions(validation_versions),
            self.predictions.read_versions(validation_versions),
        )

    def _amend_releases(
        self, saved_df: DataFrame, version_col: str, version: str
    ) -> None:
        """Set `version_col` to `version` in the release of each symbol in `saved_df`.

        The fingerprint is cleared because the release no longer comes from a single run.
        """
        releases = (
            saved_df.select("symbol")
            .distinct()
            .join(self.releases.read(), "symbol", "left")
        )
        updates = {version_col: F.lit(version), "fingerprint": F.lit(None)}
        self.releases.upsert(releases.withColumns(updates))


def _add_missing_columns(df: DataFrame, columns: str) -> DataFrame:
    missing = set(StructType.fromDDL(columns).names) - set(df.columns)
    return df.withColumns(dict.fromkeys(sorted(missing), F.lit(None)))
