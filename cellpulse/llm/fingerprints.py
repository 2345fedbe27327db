"""MinHash fingerprints of texts, and the near-duplicate pairs they lead to.

Each of 128 universal hash functions permutes the hash range; a fingerprint keeps
the least permuted shingle of each, shortened to 16 bits.  The share of equal
places in two fingerprints estimates the Jaccard similarity of their shingle sets.
The least of many values is close to zero, so its bits are mixed before they are
shortened; otherwise all long texts would look alike.

Near duplicates agree in all places of at least one band.  Spark joins texts on
their bands, and the exact shingle sets confirm each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cellpulse.llm.components import components
from cellpulse.llm.jaccard_join import ODD_WORDS, odd_bins
from cellpulse.llm.shingles import mix, shingle_sets
from cellpulse.llm.text_tasks import add_from_text, only_ids, stored, text_slices

PLACES = 128
BAND = 5  # places; a pair of similarity 0.75 shares one of the 25 bands with 99.9 %
DIGITS = 4  # hexadecimal, of each place

_random = np.random.default_rng(8)
_FACTORS = _random.integers(0, 2**62, PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, PLACES).astype(np.uint64)


def fingerprint(shingles: np.ndarray) -> str:
    """Hexadecimal fingerprint; a set without shingles has an empty one."""
    if not len(shingles):
        return ""
    least = np.full(PLACES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):  # bounds the table of permuted values
        permuted = shingles[i : i + 512, None] * _FACTORS + _OFFSETS
        np.minimum(least, permuted.min(axis=0), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Replace the column ``text`` by its fingerprint; a null text counts as empty."""

    def start():
        return lambda texts: [[fingerprint(s) for s in shingle_sets(texts)]]

    return add_from_text(rows, text, f"{name} string", start)


def likeness(a: str, b: str) -> float:
    """Share of equal places of two fingerprints, from 0 to 1; two empty ones are equal."""
    if not a or not b:
        return float(a == b)
    return float((np.frombuffer(bytes.fromhex(a), ">u2") == np.frombuffer(bytes.fromhex(b), ">u2")).mean())


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns by fingerprints, and tell how like ``text`` the ``others`` are.

    ``text`` becomes ``fingerprint``; each other text X becomes ``X_fingerprint``, with
    its likeness from 0 to 1 in ``near_X``.  A null text counts as empty.  An empty
    table stays empty.
    """
    texts = [text, *others]
    kept = [c for c in rows.columns if c not in texts]
    names = ["fingerprint", *(f"{x}_fingerprint" for x in others), *(f"near_{x}" for x in others)]
    types = [StringType()] * len(texts) + [DoubleType()] * len(others)
    schema = StructType([*(rows.schema[c] for c in kept), *map(StructField, names, types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(kept)):
                prints = []
                for column in part.columns[len(kept) :]:
                    prints.append([fingerprint(s) for s in shingle_sets(column.cast(pa.binary()).to_pylist())])
                near = [list(map(likeness, prints[0], other)) for other in prints[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *map(pa.array, prints, [pa.string()] * len(prints)), *map(pa.array, near)],
                    names=schema.names,
                )

    return rows.select(*kept, *texts).mapInArrow(run, schema)


def _described():
    def derive(texts):
        sets = shingle_sets(texts)
        return [
            [fingerprint(s) for s in sets],
            [len(s) for s in sets],
            [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            [odd_bins(s) for s in sets],
        ]

    return derive


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    least_percent: int = 75,
) -> DataFrame:
    """Pairs ``a, b, similarity`` of texts whose exact similarity is high enough; ``a < b``.

    Texts with equal shingles form a class: each is paired with the class's least
    id, which stands for them in all other pairs.  Within a band, every class is
    compared with the band's least one, and then with those that are still in
    another group.  The pairs connect near duplicates to groups rather than
    listing every pair of a group.  Wordless and null texts have no pairs.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    described = stored(
        add_from_text(texts, "text", "print string, size bigint, content bigint, odd array<bigint>", _described)
        .where("size > 0 and id is not null"),
        "fingerprints",
    )
    heads = described.groupBy("size", "content").agg(
        F.min("id").alias("id"), F.first("print").alias("print"), F.first("odd").alias("odd")
    )
    copies = (
        described.select("size", "content", F.col("id").alias("b"))
        .join(heads.select("size", "content", F.col("id").alias("a")), ["size", "content"])
        .where("a != b")
        .select("a", "b", F.lit(1.0).alias("similarity"))
        .distinct()
    )
    width = BAND * DIGITS
    bands = stored(
        heads.select(
            "id",
            "size",
            "odd",
            F.posexplode(
                F.array(*[F.substring("print", 1 + i * width, width) for i in range(PLACES // BAND)])
            ).alias("band", "part"),
        ),
        "bands",
    )
    least = bands.groupBy("band", "part").agg(F.min("id").alias("a"), F.count("*").alias("n"))
    tried = stored(
        bands.join(least.where("n > 1"), ["band", "part"])
        .where("id != a")
        .select("a", F.col("id").alias("b"))
        .distinct(),
        "band-pairs",
    )
    links = stored(_similar(tried, texts, least_percent), "band-links")

    grouped = bands.join(components(links).toDF("id", "root"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    apart = grouped.groupBy("band", "part").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    rows = stored(grouped.join(apart.select("band", "part"), ["band", "part"]), "open-bands")
    x, y = rows.alias("x"), rows.alias("y")
    # Bins of which one text has an odd and the other an even number of shingles are sure differences.
    differing = sum(
        (F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(ODD_WORDS)), F.lit(0)
    )
    both = F.col("x.size") + F.col("y.size")
    across = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") == F.col("y.part")))
        .where("x.id < y.id and x.root != y.root")
        .where(differing * (100 + least_percent) <= both * (100 - least_percent))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    rest = stored(across.join(tried, ["a", "b"], "left_anti"), "open-pairs")
    return links.union(_similar(rest, texts, least_percent)).union(copies)


def _similar(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The stored ``pairs`` whose exact similarity is high enough, with it."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")

    def start():
        return lambda found: [[s.view(np.int64).tolist() for s in shingle_sets(found)]]

    sets = add_from_text(only_ids(texts, ids, "id"), "text", "shingles array<bigint>", start)
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .select("a", "b", (shared / (F.size("x") + F.size("y") - shared)).alias("similarity"))
        .where(F.col("similarity") * 100 >= least_percent)
    )
