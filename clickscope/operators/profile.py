"""Profiles of the click table: shape, summaries, counts and quality checks.

Each profile is one aggregation pass whose partial results combine map-side;
only a handful of rows reach the final task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import calendar
from clickscope.operators.quantiles import exact_quantiles
from clickscope.sources import codes
from clickscope.sources.click_log import clicks_from_log


def _rows_from_one(row: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct."""
    return row.select(F.inline(F.array(*structs)))


def table_shape(raw: DataFrame) -> DataFrame:
    """One row per stored column: name, 1-based position, row and column counts."""
    n_cols = len(raw.columns)
    counted = raw.agg(F.count(F.lit(1)).alias("n"))
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(pos).cast("int").alias("position"),
            F.col("n").alias("row_count"),
            F.lit(n_cols).cast("int").alias("column_count"),
        )
        for pos, name in enumerate(raw.columns, start=1)
    ]
    return _rows_from_one(counted, structs)


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` clicks with the smallest click_id; only their deliveries are compared."""
    ids = raw.select(F.col("click_id").alias("_id")).distinct().orderBy("_id").limit(n)
    shown = raw.join(F.broadcast(ids), F.col("click_id").eqNullSafe(F.col("_id")), "left_semi")
    return clicks_from_log(shown).orderBy("click_id")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per column.

    Quartiles are exact, and no task holds all distinct values of a column
    (see :func:`~clickscope.operators.quantiles.exact_quantiles`).
    """
    aggs, structs = [], []
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    for c in columns:
        aggs += [measure(F.col(c).cast("double")).alias(f"{c}__{name}") for name, measure in measures.items()]
        structs.append(F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{name}").alias(name) for name in measures]))
    basics = _rows_from_one(df.agg(*aggs), structs)
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("v")) for c in columns]))
    )
    names = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    quartiles = exact_quantiles(long, list(names.values())).groupBy(F.col("key").alias("column_name")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in names.items()]
    )
    return basics.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *names, "max")


def label_counts(clicks: DataFrame, code_labels: DataFrame, column: str, dimension: str, out: str) -> DataFrame:
    """Clicks per decoded label; NULL and unknown codes are not counted.

    Clicks are counted per code first (map-side combined), so the join with
    the dictionary touches one row per code, and labels shared by several
    codes are added up.
    """
    per_code = clicks.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("clicks"))
    lookup = codes.labels_for(code_labels, dimension)
    return (
        per_code.join(lookup, per_code[column] == lookup["code"], "inner")
        .groupBy(F.col("label").alias(out))
        .agg(F.sum("clicks").cast("long").alias("clicks"))
    )


def monthly_activity(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct sessions per stored month number (year ignored)."""
    return (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("month")
        .agg(F.count("*").alias("clicks"), F.countDistinct("session_id").alias("sessions"))
    )


def daily_activity(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct sessions per real calendar date."""
    return (
        clicks.where(F.col("session_id").isNotNull() & calendar.is_valid_date())
        .groupBy(calendar.click_date().alias("activity_date"))
        .agg(F.count("*").alias("clicks"), F.countDistinct("session_id").alias("sessions"))
    )


def top_countries(clicks: DataFrame, code_labels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` country codes with the most clicks, ranked, then decoded."""
    counts = clicks.where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("clicks"))
    top = counts.orderBy(F.desc("clicks"), F.asc("country")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("clicks"), F.asc("country"))).cast("int").alias("rank"),
        "country",
        "clicks",
    )
    named = codes.decode(ranked, code_labels, "country", "country", "country_name")
    return named.select("rank", "country", "country_name", "clicks")


def decode_click_codes(clicks: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Each click's country, category and colour codes with their labels."""
    out = clicks.select("click_id", "country", "page1_main_category", "colour")
    out = codes.decode(out, code_labels, "country", "country", "country_label")
    out = codes.decode(out, code_labels, "page1_main_category", "page1_main_category", "category_label")
    out = codes.decode(out, code_labels, "colour", "colour", "colour_label")
    return out.select(
        "click_id", "country", "country_label", "page1_main_category", "category_label", "colour", "colour_label"
    )


def class_balance(cleaned: DataFrame, label: str = "high_price_preference") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = cleaned.groupBy(F.col(label).cast("int").alias("label")).agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


@dataclass(frozen=True)
class FormRanges:
    """Value ranges of the shop's entry form (inclusive bounds)."""

    year: tuple[int, int] = (2008, 2008)
    month: tuple[int, int] = (1, 12)
    day: tuple[int, int] = (1, 31)
    session_id: tuple[int, int] = (1000, 99999)
    click_order: tuple[int, int] = (1, 200)
    country: tuple[int, int] = (1, 47)
    page1_main_category: tuple[int, int] = (1, 4)
    colour: tuple[int, int] = (1, 14)
    location: tuple[int, int] = (1, 6)
    model_photography: tuple[int, int] = (1, 2)
    price: tuple[float, float] = (10.0, 200.0)
    page: tuple[int, int] = (1, 5)


def domain_rules(ranges: FormRanges | None = None) -> list[tuple[str, F.Column]]:
    """(rule, predicate that is true when a click breaks the rule)."""
    r = ranges or FormRanges()

    def outside(column: str, bounds) -> F.Column:
        x = F.col(column)
        broken = ~x.between(bounds[0], bounds[1])
        if column == "price":
            broken = broken | F.isnan(x)
        return F.coalesce(broken, F.lit(True))

    rules = [(c, outside(c, getattr(r, c))) for c in ["year", "month", "day"]]
    rules.append(("valid_date", ~calendar.is_valid_date()))
    rules += [
        (c, outside(c, getattr(r, c)))
        for c in [
            "session_id",
            "click_order",
            "country",
            "page1_main_category",
            "colour",
            "location",
            "model_photography",
            "price",
            "page",
        ]
    ]
    product = F.col("page2_clothing_model")
    rules.append(("page2_clothing_model", F.coalesce(F.trim(product) == "", F.lit(True))))
    return rules


def check_domains(clicks: DataFrame, ranges: FormRanges | None = None) -> DataFrame:
    """Per rule: the clicks breaking it and their share of all clicks."""
    rules = domain_rules(ranges)
    row = clicks.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(pred).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)],
    )
    structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"_r{i}").alias("violations"),
            F.try_divide(F.col(f"_r{i}").cast("double"), F.col("_n")).alias("share"),
        )
        for i, (name, _) in enumerate(rules)
    ]
    return _rows_from_one(row, structs)


# Rank error allowed to the approximate quantiles, as a fraction of n.
APPROX_ACCURACY = 10_000


def approx_median(clicks: DataFrame, default: float = 100.0, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Bounded-memory median of prices (rank error about n / accuracy)."""
    return clicks.agg(
        F.coalesce(F.percentile_approx("price", 0.5, accuracy), F.lit(default)).cast("double").alias("median_price"),
        F.count("price").alias("n_prices"),
    )


def approx_quartiles(
    clicks: DataFrame, group: str = "page1_main_category", value: str = "price", accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per group: exact count, min and max; sketched quartiles."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        clicks.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            q.alias("_q"),
            F.max(value).alias("max"),
        )
        .select(
            group,
            "n",
            "min",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q75"),
            "max",
        )
    )
