"""Metric and cluster-summary jobs on stand-in scores built from the clicks.

The metric operators take any scored table.  These jobs feed them simple,
fully specified scores derived from the click log, so every metric can be
checked exactly and timed at scale without a trained model:

* classifier stand-in: label = page >= 3, score = location / 6;
* regressor stand-ins: label = session mean price, predictions = the click's
  own price, the median price, or the mean label of its main category;
* cluster stand-in: cluster = (location - 1) div 3 + 2 * (photography - 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import clusters, evaluation
from clickscope.operators import features as feat
from clickscope.plans.features import cleaned_table, written_clicks, written_sessions
from clickscope.plans.shared_sql import CLEANED_CTE, CLICKS_CTE, SESSIONS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.schema import CLEANED_NUMERIC, SEGMENT_FEATURES
from clickscope.sources.click_log import load_clicks


def stand_in_scores(clicks: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Clicks with page 1..5 and location 1..6, label page >= 3, score location / 6."""
    rows = clicks.where(F.col("page").between(1, 5) & F.col("location").between(1, 6))
    scored = rows.select(
        "click_id",
        F.when(F.col("page") >= 3, 1).otherwise(0).cast("int").alias("label"),
        (F.col("location") / 6.0).alias("score"),
    )
    return evaluation.threshold_scores(scored, "score", threshold)


STAND_IN_CTE = """
scored AS (
  SELECT click_id, CAST(CASE WHEN page >= 3 THEN 1 ELSE 0 END AS INTEGER) AS label,
         location / 6.0 AS score,
         CAST(CASE WHEN location / 6.0 > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM clicks
  WHERE page BETWEEN 1 AND 5 AND location BETWEEN 1 AND 6
)"""


def threshold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in scores turned into hard labels at 0.5."""
    return stand_in_scores(load_clicks(spark, tables_dir))


THRESHOLD_SCORES_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + "SELECT * FROM scored"


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stand-in hard predictions."""
    return evaluation.accuracy(stand_in_scores(load_clicks(spark, tables_dir)))


CLASSIFIER_ACCURACY_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + """
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM scored
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the stand-in scores."""
    return evaluation.confusion_matrix(stand_in_scores(load_clicks(spark, tables_dir)))


CONFUSION_MATRIX_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + """
SELECT l.label, p.prediction, count(s.click_id) AS rows
FROM (VALUES (0), (1)) AS l(label) CROSS JOIN (VALUES (0), (1)) AS p(prediction)
LEFT JOIN scored AS s ON s.label = l.label AND s.prediction = p.prediction
GROUP BY l.label, p.prediction
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support with averages, stand-in scores."""
    return evaluation.classification_report(stand_in_scores(load_clicks(spark, tables_dir)))


CLASSIFICATION_REPORT_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + """
, counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
         count(*) FILTER (WHERE prediction = 0) AS pp0, count(*) FILTER (WHERE prediction = 1) AS pp1,
         count(*) FILTER (WHERE label = 0) AS ap0, count(*) FILTER (WHERE label = 1) AS ap1
  FROM scored
), pr AS (
  SELECT *, coalesce(tp0 / nullif(pp0, 0), 0) AS p0, coalesce(tp1 / nullif(pp1, 0), 0) AS p1,
            coalesce(tp0 / nullif(ap0, 0), 0) AS r0, coalesce(tp1 / nullif(ap1, 0), 0) AS r1
  FROM counts
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
  FROM pr
)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, ap0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, ap1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * ap0 + p1 * ap1) / nullif(n, 0), 0),
                 coalesce((r0 * ap0 + r1 * ap1) / nullif(n, 0), 0),
                 coalesce((f0 * ap0 + f1 * ap1) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp0 + tp1) / nullif(n, 0), 0), n FROM f
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the stand-in scores."""
    return evaluation.roc_curve(stand_in_scores(load_clicks(spark, tables_dir)))


ROC_CURVE_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + """
, totals AS (
  SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM scored
), per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), cum AS (
  SELECT score, row_number() OVER (ORDER BY score DESC) AS point,
         sum(pos) OVER (ORDER BY score DESC) AS cpos, sum(neg) OVER (ORDER BY score DESC) AS cneg
  FROM per
)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS tpr
FROM totals
UNION ALL
SELECT CAST(point AS INTEGER), score, CASE WHEN P > 0 AND N > 0 THEN cneg / N END,
       CASE WHEN P > 0 AND N > 0 THEN cpos / P END
FROM cum CROSS JOIN totals
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the stand-in scores and of their hard predictions."""
    return evaluation.roc_auc(stand_in_scores(load_clicks(spark, tables_dir)))


def _auc_sql(col: str, name: str) -> str:
    return f"""
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS {name}
FROM (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS neg_below
  FROM (SELECT {col} AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM scored GROUP BY {col}) AS per
) AS cum"""


ROC_AUC_SQL = with_ctes(CLICKS_CTE, STAND_IN_CTE) + f"""
SELECT a.auc_scores, b.auc_labels, c.positives, c.negatives
FROM ({_auc_sql("score", "auc_scores")}) AS a
CROSS JOIN ({_auc_sql("prediction", "auc_labels")}) AS b
CROSS JOIN (SELECT count(*) FILTER (WHERE label = 1) AS positives,
                   count(*) FILTER (WHERE label = 0) AS negatives FROM scored) AS c
"""


def _regression_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_table(spark, tables_dir).where(
        F.col("price").isNotNull() & F.col("avg_price").isNotNull()
    ).withColumn("label", F.col("avg_price"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of price as a predictor of the session mean price."""
    rows = _regression_rows(spark, tables_dir).withColumn("prediction", F.col("price"))
    return evaluation.regression_metrics(rows)


REG_ROWS_CTE = """
reg AS (SELECT *, avg_price AS label FROM cleaned WHERE price IS NOT NULL AND avg_price IS NOT NULL)"""

REGRESSION_METRICS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, REG_ROWS_CTE) + """
SELECT count(*) AS rows, avg((label - price) * (label - price)) AS mse,
       sqrt(avg((label - price) * (label - price))) AS rmse, avg(abs(label - price)) AS mae,
       CASE WHEN min(label) < max(label)
            THEN 1 - sum((label - price) * (label - price)) / (var_pop(label) * count(label)) END AS r2
FROM reg
"""


def compare_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the three stand-in regressors by R²."""
    out = new_run_dir(spark, "regressor_scores")
    clicks = written_clicks(spark, tables_dir, out)
    feat.cleaned_clicks(clicks, written_sessions(clicks, out)).where("price IS NOT NULL AND avg_price IS NOT NULL").select(
        F.col("avg_price").alias("label"), "price", F.col("page1_main_category").alias("category")
    ).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    # a handful of main categories
    means = F.broadcast(rows.groupBy(F.col("category").alias("_of")).agg(F.avg("label").alias("category_mean")))
    median = F.broadcast(feat.median_price(clicks).select("median_price"))
    predictions = {"click_price": "price", "median_price": "median_price", "category_mean": "category_mean"}
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("prediction")) for m, c in predictions.items()])
    scored = rows.join(means, F.col("category").eqNullSafe(F.col("_of"))).crossJoin(median).select("label", F.inline(models))
    return evaluation.regression_leaderboard(scored)


COMPARE_REGRESSORS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, REG_ROWS_CTE) + """
, scored AS (
  SELECT 'click_price' AS model, label, price AS prediction FROM reg
  UNION ALL SELECT 'median_price', label, (SELECT coalesce(median(price), 100.0) FROM clicks) FROM reg
  UNION ALL SELECT 'category_mean', r.label, m.cat_mean
  FROM reg AS r JOIN (SELECT page1_main_category, avg(label) AS cat_mean FROM reg GROUP BY page1_main_category) AS m
    ON r.page1_main_category IS NOT DISTINCT FROM m.page1_main_category
), per AS (
  SELECT model, avg((label - prediction) * (label - prediction)) AS mse,
         sqrt(avg((label - prediction) * (label - prediction))) AS rmse, avg(abs(label - prediction)) AS mae,
         CASE WHEN min(label) < max(label)
              THEN 1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(label)) END AS r2
  FROM scored GROUP BY model
)
SELECT *, CAST(row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) = 1 AS is_best
FROM per
"""


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of three stand-in classifiers by accuracy."""
    clicks = load_clicks(spark, tables_dir).where(
        F.col("page").between(1, 5) & F.col("location").between(1, 6)
        & F.col("colour").between(1, 14) & F.col("model_photography").between(1, 2)
    )
    models = F.array(
        F.struct(F.lit("by_location").alias("model"), (F.col("location") / 6.0).alias("score")),
        F.struct(F.lit("by_colour").alias("model"), (F.col("colour") / 14.0).alias("score")),
        F.struct(F.lit("by_photography").alias("model"), (F.col("model_photography") / 2.0).alias("score")),
    )
    scored = clicks.select(
        F.when(F.col("page") >= 3, 1).otherwise(0).alias("label"), F.inline(models)
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
    return evaluation.classification_leaderboard(scored)


COMPARE_CLASSIFIERS_SQL = with_ctes(CLICKS_CTE) + """
, rows AS (
  SELECT CASE WHEN page >= 3 THEN 1 ELSE 0 END AS label, location, colour, model_photography FROM clicks
  WHERE page BETWEEN 1 AND 5 AND location BETWEEN 1 AND 6 AND colour BETWEEN 1 AND 14
    AND model_photography BETWEEN 1 AND 2
), scored AS (
  SELECT 'by_location' AS model, label, CASE WHEN location / 6.0 > 0.5 THEN 1 ELSE 0 END AS prediction FROM rows
  UNION ALL SELECT 'by_colour', label, CASE WHEN colour / 14.0 > 0.5 THEN 1 ELSE 0 END FROM rows
  UNION ALL SELECT 'by_photography', label, CASE WHEN model_photography / 2.0 > 0.5 THEN 1 ELSE 0 END FROM rows
), per AS (
  SELECT model, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
              THEN (count(*) FILTER (WHERE label = 1 AND prediction = 1) / count(*) FILTER (WHERE label = 1)
                    + count(*) FILTER (WHERE label = 0 AND prediction = 0) / count(*) FILTER (WHERE label = 0)) / 2
         END AS roc_auc
  FROM scored GROUP BY model
)
SELECT *, CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model) = 1 AS is_best
FROM per
"""


def stand_in_clusters(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with location 1..6 and photography 1..2, cluster 0..3."""
    return cleaned.where(F.col("location").between(1, 6) & F.col("model_photography").between(1, 2)).withColumn(
        "cluster",
        (F.floor((F.col("location") - 1) / 3) + 2 * (F.col("model_photography") - 1)).cast("int"),
    )


CLUSTERED_CTE = """
clustered AS (
  SELECT *, CAST((location - 1) // 3 + 2 * (model_photography - 1) AS INTEGER) AS cluster
  FROM cleaned WHERE location BETWEEN 1 AND 6 AND model_photography BETWEEN 1 AND 2
)"""


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per stand-in cluster."""
    return clusters.sizes(stand_in_clusters(cleaned_table(spark, tables_dir)))


SEGMENT_SIZES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, CLUSTERED_CTE) + """
SELECT cluster, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM clustered GROUP BY cluster
"""


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every numeric cleaned column per stand-in cluster."""
    return clusters.profiles(stand_in_clusters(cleaned_table(spark, tables_dir)), CLEANED_NUMERIC)


SEGMENT_PROFILES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, CLUSTERED_CTE) + "\nUNION ALL\n".join(
    f"SELECT cluster, '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean FROM clustered GROUP BY cluster"
    for c in CLEANED_NUMERIC
)


def segment_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points behind the clicks-vs-mean-price chart, by stand-in cluster."""
    rows = stand_in_clusters(cleaned_table(spark, tables_dir)).where(
        F.col("total_clicks").isNotNull() & F.col("avg_price").isNotNull()
    )
    return clusters.scatter_points(rows, ["total_clicks", "avg_price", "cluster", "page1_main_category"])


SEGMENT_SCATTER_POINTS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, CLUSTERED_CTE) + """
SELECT total_clicks, avg_price, cluster, page1_main_category, count(*) AS points
FROM clustered WHERE total_clicks IS NOT NULL AND avg_price IS NOT NULL
GROUP BY total_clicks, avg_price, cluster, page1_main_category
"""


def _scaled_stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stand_in_clusters(cleaned_table(spark, tables_dir))
    complete = F.lit(True)
    for c in SEGMENT_FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = rows.where(complete).select("click_id", "cluster", *SEGMENT_FEATURES)
    return clusters.standardize(rows, SEGMENT_FEATURES)


def cluster_wcss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares per stand-in cluster and in total."""
    return clusters.wcss(_scaled_stand_in(spark, tables_dir), SEGMENT_FEATURES)


def _scaled_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in SEGMENT_FEATURES)
    stats = ", ".join(
        f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) < max({c}) AS v_{c}" for c in SEGMENT_FEATURES
    )
    zs = ", ".join(
        f"CASE WHEN v_{c} AND s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in SEGMENT_FEATURES
    )
    return f"""
kept AS (SELECT click_id, cluster, {", ".join(SEGMENT_FEATURES)} FROM clustered WHERE {complete}),
stats AS (SELECT {stats} FROM kept),
scaled AS (SELECT click_id, cluster, {zs} FROM kept CROSS JOIN stats)"""


SCALED_CTE = _scaled_sql()

CLUSTER_WCSS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, CLUSTERED_CTE, SCALED_CTE) + f"""
, per AS (
  SELECT cluster, count(*) AS rows, ({" + ".join(f"coalesce(var_pop({c}), 0)" for c in SEGMENT_FEATURES)}) * count(*)
         AS wcss
  FROM scaled GROUP BY cluster
)
SELECT * FROM per UNION ALL SELECT -1, CAST(sum(rows) AS BIGINT), sum(wcss) FROM per
"""


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette per stand-in cluster and overall."""
    return clusters.silhouette(_scaled_stand_in(spark, tables_dir), SEGMENT_FEATURES)


def cluster_davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index of the stand-in clustering."""
    return clusters.davies_bouldin(_scaled_stand_in(spark, tables_dir), SEGMENT_FEATURES)


def _db_sql() -> str:
    cent = ", ".join(f"avg({c}) AS {c}" for c in SEGMENT_FEATURES)
    dist = " + ".join(f"(s.{c} - c.{c}) * (s.{c} - c.{c})" for c in SEGMENT_FEATURES)
    cdist = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in SEGMENT_FEATURES)
    return f"""
, cents AS (SELECT cluster, {cent} FROM scaled GROUP BY cluster),
scatter AS (
  SELECT s.cluster, avg(sqrt({dist})) AS si FROM scaled AS s JOIN cents AS c USING (cluster) GROUP BY s.cluster
),
pairs AS (
  SELECT a.cluster AS i, (sa.si + sb.si) / sqrt({cdist}) AS ratio, sqrt({cdist}) AS m
  FROM cents AS a JOIN cents AS b ON a.cluster <> b.cluster
  JOIN scatter AS sa ON sa.cluster = a.cluster JOIN scatter AS sb ON sb.cluster = b.cluster
),
worst AS (SELECT i, max(ratio) AS r FROM pairs GROUP BY i)
SELECT CASE WHEN (SELECT count(*) FROM cents) >= 2 AND (SELECT min(m) FROM pairs) > 0
            THEN (SELECT avg(r) FROM worst) END AS davies_bouldin,
       CAST((SELECT count(*) FROM cents) AS INTEGER) AS clusters
"""


CLUSTER_DAVIES_BOULDIN_SQL = (
    with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, CLUSTERED_CTE, SCALED_CTE) + _db_sql()
)
