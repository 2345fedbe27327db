"""Exact histogram of encoded document lengths, and what follows from it for any context limit.

Documents are aggregated by their number of tokens.  Sums over the histogram from
a length upwards say how many documents and tokens lie at or beyond it, so one
small table answers totals, quantiles and truncated totals for every limit.
"""

from __future__ import annotations

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.byte_bpe import SPLIT, default_ranks
from cellpulse.llm.text_tasks import add_from_text, stored
from cellpulse.plans.tables import read_table

BLOCK = 1024  # neighbouring lengths summed in one task


def token_counts(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id_column`` and ``n_tokens`` of every row; a null text counts as empty, with 0 tokens."""

    def start():
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [[len(encoding.encode_ordinary((t or b"").decode())) for t in texts]]

    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", "n_tokens bigint", start)


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per occurring ``n_tokens``, taken as a context limit.

    * ``documents``, ``tokens``: of exactly this length
    * ``documents_up_to``, ``tokens_up_to``: of this length or less
    * ``documents_from``, ``tokens_from``: of this length or more
    * ``truncated_tokens``: all tokens left if longer documents are cut to this length
    * ``quantile``: share of documents of this length or less

    Between two occurring lengths L < x < M, the total cut to x is
    ``tokens_up_to(L) + x * documents_from(M)``.  No rows for an empty input.
    """
    # Stored, as both the sums over blocks and the lengths themselves start from it.
    histogram = (
        stored(counts.groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-histogram")
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    )
    # Sums within a block of lengths, and over the far fewer blocks after it.
    blocks = histogram.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beyond = blocks.select(
        "block",
        *[F.coalesce(F.sum(f"block_{c}").over(later), F.lit(0)).alias(f"later_{c}") for c in ("documents", "tokens")],
        *[F.sum(f"block_{c}").over(whole).alias(f"all_{c}") for c in ("documents", "tokens")],
    )
    onwards = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    sums = histogram.join(beyond, "block").select(
        "n_tokens",
        "documents",
        "tokens",
        "all_documents",
        "all_tokens",
        *[(F.sum(c).over(onwards) + F.col(f"later_{c}")).alias(f"{c}_from") for c in ("documents", "tokens")],
    )
    up_to = {c: F.col(f"all_{c}") - F.col(f"{c}_from") + F.col(c) for c in ("documents", "tokens")}
    return sums.select(
        "n_tokens",
        "documents",
        "tokens",
        up_to["documents"].alias("documents_up_to"),
        up_to["tokens"].alias("tokens_up_to"),
        "documents_from",
        "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias(
            "truncated_tokens"
        ),
        (up_to["documents"] / F.col("all_documents")).alias("quantile"),
    )


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of all documents, encoded whole."""
    return length_histogram(token_counts(read_table(spark, data_dir, "documents"), default_ranks()))
