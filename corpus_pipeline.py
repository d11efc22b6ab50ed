"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads back for the next stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.jobs import rank_file
from clickscope.llm.mixing import mix_sources, stored_weights
from clickscope.llm.packing import pack_documents
from clickscope.llm.privacy import find_personal_data, redact
from clickscope.llm.repetition import repetition_rules
from clickscope.llm.simhash import near_duplicates
from clickscope.llm.store import saved
from clickscope.runtime import table_path

BALANCE = 0.5  # a source counts by the square root of its size


def apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses, and the new name of each column."""
    names = {name: f"_column{k}" for k, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def as_given(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Only the columns of the documents, under their own names again."""
    return rows.select(*names.values()).toDF(*names)


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the repetition rules; null and very short texts do not."""
    rows, names = apart(docs)
    return as_given(repetition_rules(rows, text=names["text"]).where("kept"), names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: that of smallest id, or the first row if ids repeat or are null."""
    rows, names = apart(docs)
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "documents")
    id_ = F.col(names["doc_id"])
    key = F.struct(id_.isNull().alias("no_id"), id_.alias("id"), "_row").alias("key")
    groups = near_duplicates(rows.select(key, F.col(names["text"]).alias("text")), "key")
    copies = groups.where("key._row != component_id._row").select("key._row")
    return as_given(rows.join(saved(copies, "copies"), "_row", "left_anti"), names)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind, and count the characters anew."""
    rows, names = apart(docs)
    text = names["text"]
    clean = find_personal_data(rows, text=text).withColumn(text, redact(F.col(text), F.col("spans")))
    return as_given(clean.withColumn(names["n_chars"], F.length(text).cast("long")), names)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of a mixture that lifts small sources."""
    rows, names = apart(docs)
    mixed = mix_sources(rows, source=names["source"], text=names["text"], balance=BALANCE)
    order = ["slot", "queue_start", names["doc_id"]]
    return as_given(mixed.repartitionByRange(*order).sortWithinPartitions(*order), names)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences that each hold the sources as the order of the documents mixes them."""
    return pack_documents(docs, rank_file(), weights=stored_weights(docs))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus")
    return docs
