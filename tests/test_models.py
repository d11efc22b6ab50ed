"""Linear models, the spending model and segmentation."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from clickscope.models import regression
from clickscope.plans.features import cleaned_table
from clickscope.runtime import table_version


def test_new_files_change_a_table_version(spark, tmp_path):
    path = str(tmp_path / "clicks.parquet")
    spark.range(3).write.parquet(path)
    before = table_version(spark, str(tmp_path), "clicks")
    assert before == table_version(spark, str(tmp_path), "clicks")
    spark.range(3).write.mode("append").parquet(path)
    assert before != table_version(spark, str(tmp_path), "clicks")


def test_planted_feature_ranks_first(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    data = spark.createDataFrame([(Vectors.dense(p), float(p[1] > 0)) for p in x], ["features", "label"])
    ranked = regression.rank_by_importance(data, ["a", "planted", "b"], n_trees=5)
    assert ranked[0][0] == "planted" and sum(share for _, share in ranked) == pytest.approx(1.0)
