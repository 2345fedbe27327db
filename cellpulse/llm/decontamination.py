"""Benchmark items found inside documents, with Spark expressions alone.

An item counts as contained when a document has at least three quarters of the
item's word shingles.  Containment is one-sided, so a short item stands out even
in a very long document.  Items are partitioned by size.  From each item come its
least shingle hashes (its MinHash sample), as many as an item of its size needs
for the guarantee that any document containing it has one of them.  Documents
that hold a sampled shingle become candidates, and for those the exact
containment is counted.

Words are runs of letters and digits, lower-cased, so punctuation doesn't hide an
item.  Shingles are five words long; an item or document of fewer words has its
whole word sequence as its one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import BROADCAST_ROWS, only_ids
from cellpulse.plans.tables import read_table
from cellpulse.session import scratch_folder

WORDS = 5


def shingles_of(text: str | Column) -> Column:
    """64-bit hashes of a text's word shingles, in order and with repeats; null: none.

    The word list is bound to a lambda variable, so that no optimizer rule can
    copy the splitting into the loop over its words.
    """

    def hashes(words: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(words) - WORDS),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]),
        )
        return (
            F.when(F.size(words) >= WORDS, runs)
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.flatten(F.transform(F.array(words), hashes))


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    least_percent: int = 75,
) -> DataFrame:
    """``id_column, item_column, n_shingles, n_found, containment`` of each contained item.

    ``n_shingles`` counts the item's distinct shingles and ``n_found`` those in the
    document.  Null or wordless texts contain nothing and are contained nowhere.
    Rows that share an id are joined as one document that has all their shingles.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text).alias("text")).where(
        "text is not null"
    )
    folder = scratch_folder(spark, "benchmark-shingles")
    items.select(
        F.col(item_column).alias("item"),
        F.array_sort(F.array_distinct(shingles_of(item_text))).alias("shingles"),
    ).where(F.col(item_text).isNotNull()).write.parquet(folder)
    known = spark.read.schema("item " + dict(items.dtypes)[item_column] + ", shingles array<bigint>").parquet(folder)

    # An item of n shingles may miss n - ceil(n * percent / 100) of them: one more is sure to be there.
    size = F.size("shingles")
    sampled = (size - F.ceil(size * least_percent / 100) + 1).cast("int")
    sample = known.select("item", F.explode(F.slice("shingles", 1, sampled)).alias("shingle"))
    wanted = known.select("item", size.alias("n_shingles"), F.explode("shingles").alias("shingle"))
    if wanted.count() <= BROADCAST_ROWS:
        sample, wanted = F.broadcast(sample), F.broadcast(wanted)

    folder = scratch_folder(spark, "benchmark-candidates")
    (
        texts.select("doc", F.explode_outer(shingles_of("text")).alias("shingle"))
        .join(sample, "shingle")
        .select("doc", "item")
        .distinct()
        .write.parquet(folder)
    )
    candidates = spark.read.schema(
        f"doc {dict(texts.dtypes)['doc']}, item {dict(items.dtypes)[item_column]}"
    ).parquet(folder)

    found = (
        only_ids(texts, candidates.select("doc").distinct(), "doc")
        .select("doc", F.explode_outer(F.array_distinct(shingles_of("text"))).alias("shingle"))
        .join(wanted, "shingle")
        .join(candidates, ["doc", "item"], "left_semi")
        .groupBy("doc", "item", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_found"))
        .where(F.col("n_found") * 100 >= F.col("n_shingles") * least_percent)
    )
    return found.select(
        F.col("doc").alias(id_column),
        F.col("item").alias(item_column),
        F.col("n_shingles").cast("bigint").alias("n_shingles"),
        "n_found",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
