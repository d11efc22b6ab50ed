"""Declared schemas and the column lists shared by the jobs.

Every table is read with one of these schemas, never an inferred one, so a
type drift in the source fails loudly instead of changing results.
"""

from pyspark.sql import types as T

CLICK_LOG = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("click_order", T.IntegerType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("page1_main_category", T.IntegerType()),
        T.StructField("page2_clothing_model", T.StringType()),
        T.StructField("colour", T.IntegerType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("model_photography", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FORM_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("click_order", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("clothing_model", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("model_photography", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("page", T.StringType()),
    ]
)

CLICK_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("csv_text", T.StringType()),
    ]
)

CODE_LABELS = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("app_label", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "shop_click_log": CLICK_LOG,
    "form_entries": FORM_ENTRIES,
    "click_uploads": CLICK_UPLOADS,
    "code_labels": CODE_LABELS,
}

# Click columns without the delivery timestamp, in stored order.
CLICK_COLUMNS = [f.name for f in CLICK_LOG.fields if f.name != "received_at"]

# The per-session metrics attached to every click.
SESSION_METRICS = ["total_clicks", "avg_price", "unique_products", "browsing_depth"]

# Columns of the cleaned click table, in order.
CLEANED_COLUMNS = CLICK_COLUMNS + SESSION_METRICS + [
    "weekday",
    "weekend",
    "high_price_preference",
]

# Numeric columns of the cleaned table, in the order correlations use.
CLEANED_NUMERIC = [
    "year",
    "month",
    "day",
    "click_order",
    "country",
    "session_id",
    "page1_main_category",
    "colour",
    "location",
    "model_photography",
    "price",
    "page",
    "total_clicks",
    "avg_price",
    "unique_products",
    "browsing_depth",
    "weekday",
    "weekend",
    "high_price_preference",
]

# Numeric click columns profiled by describe_numeric (click_id excluded).
CLICK_NUMERIC = CLEANED_NUMERIC[:12]

# Extra columns the app derives from the cleaned table.
APP_FEATURES = [
    "clicks_per_product",
    "price_per_click",
    "price_browsing_interaction",
    "weekend_clicks",
    "log_total_clicks",
    "log_unique_products",
    "log_avg_price",
]

# Basic features a scored batch may carry; the fallback classifier uses them.
BASIC_FEATURES = [
    "total_clicks",
    "avg_price",
    "unique_products",
    "browsing_depth",
    "page",
    "price",
    "high_price_preference",
    "weekday",
    "weekend",
]

# The spending model's fifteen numeric features.
SPENDING_FEATURES = BASIC_FEATURES + [
    "clicks_per_product",
    "price_per_click",
    "price_browsing_interaction",
    "log_total_clicks",
    "log_unique_products",
    "log_avg_price",
]

# Segmentation features, in centre order.
SEGMENT_FEATURES = [
    "total_clicks",
    "avg_price",
    "unique_products",
    "browsing_depth",
    "price",
    "high_price_preference",
]

# The preprocessor's scaled numeric columns and one-hot coded columns.
PREPROCESS_NUMERIC = ["browsing_depth", "avg_price", "unique_products", "weekend"]
PREPROCESS_CODES = [
    "page1_main_category",
    "colour",
    "location",
    "model_photography",
    "page",
    "country",
]

# Regression features for the session mean price.
REGRESSION_FEATURES = [
    "total_clicks",
    "unique_products",
    "browsing_depth",
    "page",
    "weekday",
    "weekend",
    "page1_main_category",
    "colour",
    "location",
    "model_photography",
    "country",
]

# Columns shown next to a prediction in the app's result view.
RESULT_VIEW = [
    "page1_main_category",
    "colour",
    "location",
    "model_photography",
    "page",
    "high_price_preference",
]
