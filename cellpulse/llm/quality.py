"""Text quality scored by how well good and bad example text compress a text.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text is cut into windows, and each window is compressed
with either dictionary: familiar text shrinks more.  The difference of the two
sizes and their mean, both as a share of the text's length, go through a
logistic curve fitted on labelled texts, which gives a score from 0 to 1.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text, only_ids
from cellpulse.plans.tables import read_table

WINDOW = 1000  # bytes compressed at a time, so that a long text can't become its own dictionary
DICTIONARY_BYTES = 120_000
PIECES_PER_TEXT = 4
PIECE = 250  # characters of example text that enter a dictionary together
LEVEL = 6


class CompressionClassifier:
    """Dictionaries and the fitted curve; small, and sent to every task."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [_dictionary(good), _dictionary(bad)]
        self.curve = np.zeros(4)

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """Per text: 1, size difference, mean size (both per byte), and their product."""
        tools = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=_prepared(d),
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            for d in self.dictionaries
        ]
        rows = np.zeros((len(texts), 4))
        rows[:, 0] = 1
        for i, text in enumerate(texts):
            if text:
                good, bad = (
                    sum(len(c.compress(text[j : j + WINDOW])) for j in range(0, len(text), WINDOW))
                    for c in tools
                )
                rows[i, 1] = (bad - good) / (bad + good)
                rows[i, 2] = (bad + good) / (2 * len(text))
        rows[:, 3] = rows[:, 1] * rows[:, 2]
        return rows

    def fit(self, measures: np.ndarray, labels: np.ndarray) -> CompressionClassifier:
        """Logistic regression by Newton steps with a slight pull towards zero."""
        for _ in range(30):
            odds = 1 / (1 + np.exp(-np.clip(measures @ self.curve, -30, 30)))
            weight = odds * (1 - odds) + 1e-9
            slope = measures.T @ (labels - odds) - 1e-3 * self.curve
            bend = (measures * weight[:, None]).T @ measures + 1e-3 * np.eye(4)
            self.curve = self.curve + np.linalg.solve(bend, slope)
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.curve, -30, 30)))


def _dictionary(samples: list[bytes]) -> bytes:
    """Sample text end to end, evenly taken from all samples up to the size limit."""
    step = max(1, sum(map(len, samples)) // DICTIONARY_BYTES)
    return b"\n".join(samples[::step])[:DICTIONARY_BYTES]


def _prepared(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    data = zstandard.ZstdCompressionDict(
        dictionary or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    data.precompute_compress(level=LEVEL)
    return data


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    texts_per_label: int = 2000,
) -> CompressionClassifier | None:
    """Build dictionaries and curve from about ``texts_per_label`` texts of each label.

    Texts are chosen by a hash of their id.  Half of them serve the dictionaries,
    with a few short pieces each, and the other half the curve.  Only these pieces
    and four numbers per text reach the driver.  None without labelled texts of
    both kinds.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("label") == 1, min(1.0, texts_per_label / counts[1])).otherwise(
        min(1.0, texts_per_label / counts[0])
    )
    chosen = known.where(place < share).dropDuplicates(["id"])
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(
        "text != ''"
    )
    sample = only_ids(texts, chosen, "id", "inner").withColumn(
        "for_dictionary", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    )
    starts = F.transform(
        F.sequence(F.lit(1), F.lit(PIECES_PER_TEXT)),
        lambda k: F.pmod(F.xxhash64("id", k), F.greatest(F.length("text") - PIECE, F.lit(1))),
    )
    pieces = (
        sample.where("for_dictionary")
        .select("id", "label", "text", F.explode(starts).alias("start"))
        .select(
            "label",
            F.substring("text", F.col("start").cast("int") + 1, F.lit(PIECE)).alias("piece"),
            F.xxhash64("id", "start").alias("place"),
        )
        .orderBy("place", "piece")
        .collect()
    )
    model = CompressionClassifier(
        *([r["piece"].encode() for r in pieces if r["label"] == k] for k in (1, 0))
    )

    def measured():
        return lambda texts: [model.measures(texts).tolist()]

    rows = (
        add_from_text(sample.where("not for_dictionary"), "text", "m array<double>", measured)
        .select("id", "label", "m")
        .orderBy("id", "m")
        .collect()
    )
    if not rows:
        return None
    return model.fit(np.array([r["m"] for r in rows]), np.array([r["label"] for r in rows]))


def score_quality(
    documents: DataFrame,
    model: CompressionClassifier | None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``id_column`` and ``score``: how likely each text is good, from 0 to 1.

    A null text counts as empty; empty texts get the curve's value for a text
    that says nothing either way.  Without a model every score is 0.5.
    """

    def start():
        def derive(texts):
            if model is None:
                return [[0.5] * len(texts)]
            return [model.scores([t or b"" for t in texts]).tolist()]

        return derive

    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", "score double", start)


def is_held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str, good_from: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = train_quality_model(documents, labels.where(~is_held_out()))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= good_from).cast("int").alias("predicted"),
    )
