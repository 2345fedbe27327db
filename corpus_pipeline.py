"""Prepares the documents of a data folder for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns token ids.  ``run``
writes each stage's result to the shared scratch folder and reads it back, so a
lost executor never repeats an earlier stage.  Ids may be missing or repeated: rows
are matched by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.byte_bpe import default_ranks, encode_texts
from cellpulse.llm.decontamination import contained_items
from cellpulse.llm.jaccard_join import jaccard_groups
from cellpulse.llm.language import UNDETERMINED, identify_language, train_language_model
from cellpulse.llm.personal_data import mask_personal_data
from cellpulse.llm.text_tasks import only_ids, stored
from cellpulse.plans.tables import read_table
from cellpulse.session import scratch_folder


KEY = "_row"


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``KEY``, stored so that it never changes."""
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "pipeline-rows")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or text: their language can't be told.

    A missing ``lang`` is filled with the predicted one.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    found = identify_language(docs.select(others, "text"), train_language_model(docs), "doc", keep_text=True)
    columns = {c: F.col("doc")[c] for c in docs.columns if c != "text"} | {"text": F.col("_text")}
    columns["lang"] = F.coalesce(columns["lang"], "lang_pred")
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    return known.select(*[columns[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id from each group of exact and near copies."""
    keyed = _with_key(docs)
    groups = stored(jaccard_groups(keyed, KEY).select(KEY, "component_id"), "pipeline-groups")
    copies = groups.where(f"{KEY} != component_id").select("component_id").distinct()
    members = groups.join(copies, "component_id").join(keyed.select(KEY, "doc_id"), KEY)
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY].alias("first")
    )
    repeated = stored(members.join(first, "component_id").where(f"{KEY} != first").select(KEY), "pipeline-copies")
    return only_ids(keyed, repeated, KEY, "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _with_key(docs)
    leaks = contained_items(keyed, read_table(spark, sf_dir, "benchmark"), KEY)
    leaking = stored(leaks.select(KEY).distinct(), "pipeline-leaks")
    return only_ids(keyed, leaking, KEY, "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; all documents stay."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) of each document."""
    return encode_texts(docs, default_ranks(), decoded=False).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
