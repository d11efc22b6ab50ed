"""Metrics and cluster summaries on stand-in scores, against check SQL."""

from __future__ import annotations

import numpy as np
import pytest
from clickscope.plans import evaluation as jobs
from tests.helpers import assert_matches_sql, run_sql

EXACT = [
    ("threshold_scores", "THRESHOLD_SCORES_SQL"),
    ("classifier_accuracy", "CLASSIFIER_ACCURACY_SQL"),
    ("confusion_matrix", "CONFUSION_MATRIX_SQL"),
    ("classification_report", "CLASSIFICATION_REPORT_SQL"),
    ("roc_curve", "ROC_CURVE_SQL"),
    ("roc_auc", "ROC_AUC_SQL"),
    ("regression_metrics", "REGRESSION_METRICS_SQL"),
    ("compare_regressors", "COMPARE_REGRESSORS_SQL"),
    ("compare_classifiers", "COMPARE_CLASSIFIERS_SQL"),
    ("segment_sizes", "SEGMENT_SIZES_SQL"),
    ("segment_profiles", "SEGMENT_PROFILES_SQL"),
    ("segment_scatter_points", "SEGMENT_SCATTER_POINTS_SQL"),
    ("cluster_wcss", "CLUSTER_WCSS_SQL"),
    ("cluster_davies_bouldin", "CLUSTER_DAVIES_BOULDIN_SQL"),
]


@pytest.mark.parametrize("job,sql", EXACT)
def test_metric_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(getattr(jobs, job)(spark, odd_dir), odd_dir, getattr(jobs, sql))


LABELLED = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.3), (0, 0.1)]


def test_scaled_features_have_unit_deviation(spark, sf_tiny):
    scaled = jobs._scaled_stand_in(spark, sf_tiny)
    stats = run_sql(sf_tiny, "SELECT 1 AS one")
    assert len(stats) == 1
    from pyspark.sql import functions as F

    row = scaled.agg(*[F.stddev_pop(c).alias(c) for c in ["total_clicks", "price"]]).first()
    assert row.total_clicks == pytest.approx(1.0) and row.price == pytest.approx(1.0)
