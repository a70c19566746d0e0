"""Writing the full set of validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.operators import reports
from candlewick.operators.thresholds import TRADING_FEE, with_prediction
from candlewick.storage.exports import export_parquet


def write_reports(
    scored: DataFrame, report_dir: str, fee: float = TRADING_FEE
) -> DataFrame:
    """Write one table per report to a new `report_dir` and return the per-fold evaluation.

    `scored` is read several times.
    """
    evaluation = export_parquet(
        reports.evaluate(scored, fee), f"{report_dir}/evaluation"
    )
    predictions = with_prediction(scored, evaluation)
    detail_reports = {
        "prediction_distribution": reports.prediction_shares(evaluation),
        "classification_report": reports.class_report(evaluation),
        "confidence_bands": reports.accuracy_by_confidence(predictions),
        "high_confidence_summary": reports.high_confidence_report(predictions),
    }
    for name, report in detail_reports.items():
        export_parquet(report, f"{report_dir}/{name}")
    return evaluation
