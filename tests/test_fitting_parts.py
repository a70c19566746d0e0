"""Test that training rows are replicated only for fits that would otherwise be stragglers."""

from pyspark.sql import functions as F

from candlewick.models import fitting
from candlewick.models.specs import ExtraTrees


def test_only_skewed_fits_are_split(spark, monkeypatch):
    training_df = spark.range(11_000).selectExpr(
        "if(id < 1000, 'long', 'S' || id div 20) AS symbol",
        "1 AS fold",
        "if(id < 1000, 1000L, 20L) AS n_train",
        "if(id < 1000, id, id % 20) AS sample_no",
        "int(id % 2) AS label",
        "array(double(id)) AS feature_values",
    )
    n_parts = {}
    original_spread = fitting.spread_largest_first

    def spy_spread(parts_df, *args, **kwargs):
        n_parts.update(parts_df.select("symbol", "n_parts").collect())
        return original_spread(parts_df, *args, **kwargs)

    monkeypatch.setattr(fitting, "ROWS_PER_PART", 10)
    monkeypatch.setattr(fitting, "spread_largest_first", spy_spread)
    fitting.fit_models(training_df, [ExtraTrees(16)])
    assert n_parts.pop("long") == fitting.MAX_PARTS
    assert list(n_parts.values()) == [1] * 500


def test_symbol_replication_is_bounded_by_workload_share(spark, monkeypatch):
    training_df = spark.range(300).selectExpr(
        "'A' AS symbol",
        "id AS sample_no",
        "int(id % 2) AS label",
        "array(1D) AS feature_values",
    )
    folds_expr = F.expr(
        "transform(array(1, 2, 3), fold -> struct(fold, 100L * fold AS n_train))"
    )
    folds_by_part = {}
    original_spread = fitting.spread_largest_first

    def spy_spread(parts_df, *args, **kwargs):
        folds_by_part.update(parts_df.select("part", "boosters.fold").collect())
        return original_spread(parts_df, *args, **kwargs)

    monkeypatch.setattr(fitting, "ROWS_PER_PART", 10)
    monkeypatch.setattr(fitting, "spread_largest_first", spy_spread)
    total_rows = 300 * fitting.PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    fitting.fit_models(
        training_df,
        fits=fitting.FitPlan(["symbol"], folds_expr),
        most_rows=300,
        total_rows=total_rows,
    )
    assert folds_by_part == {0: [1, 3], 1: [2]}


def test_unused_training_rows_are_not_packed(spark, monkeypatch):
    training_df = spark.range(600).selectExpr(
        "'A' AS symbol",
        "id AS sample_no",
        "int(id % 2) AS label",
        "array(1D) AS feature_values",
    )
    packed_counts = []
    original_pack_rows = fitting.pack_rows

    def spy_pack_rows(df, keys):
        packed_counts.append(df.count())
        return original_pack_rows(df, keys)

    monkeypatch.setattr(fitting, "pack_rows", spy_pack_rows)
    folds_expr = F.expr("array(struct(5 AS fold, 500L AS n_train))")
    fitting.fit_models(training_df, fits=fitting.FitPlan(["symbol"], folds_expr))
    assert packed_counts == [500]
