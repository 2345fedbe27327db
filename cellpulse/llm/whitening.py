"""Whitening of embeddings by the covariance of their distinct values.

Entries are rounded down to steps of 1/256, which makes many vectors equal.  Equal
vectors are grouped first; mean and covariance are fitted on the distinct ones, each
counted once or as often as it occurs.  Each distinct vector is whitened once, and
the result is joined back to all rows that have it.

A vector may hold a large share of all rows.  Its rows are dealt over as many parts
as it has thousandths of them, so at most 1,000 vectors need such treatment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.llm.text_tasks import stored
from cellpulse.plans.tables import read_table

STEPS = 256
HEAVY = 1000  # a vector in more than one of so many rows is split
_WIDTHS = (1, 2, 4, 8)  # bytes an entry may take; each vector uses the least that holds all of its own


def _written(steps: np.ndarray) -> list[bytes]:
    """Each row of whole numbers as bytes of the least width."""
    top = np.maximum(steps.max(axis=1), ~steps.min(axis=1))
    rows: list[bytes] = [b""] * len(steps)
    width = np.select([top < 2**7, top < 2**15, top < 2**31], _WIDTHS[:3], _WIDTHS[3])
    for size in _WIDTHS:
        for k in np.flatnonzero(width == size).tolist():
            rows[k] = steps[k].astype(f"<i{size}").tobytes()
    return rows


def _read(rows: pa.Array, entries: int) -> np.ndarray:
    """The whole numbers that ``_written`` wrote, one row each."""
    sizes = pc.binary_length(rows).to_numpy()
    steps = np.empty((len(rows), entries), np.int64)
    for size in _WIDTHS:
        which = np.flatnonzero(sizes == size * entries)
        held = b"".join(rows.take(pa.array(which)).to_pylist())
        steps[which] = np.frombuffer(held, f"<i{size}").reshape(-1, entries)
    return steps


def _in_steps(rows: DataFrame, vector: str) -> DataFrame:
    """The other columns of ``rows`` with ``entries``, the vector's length, and ``x``, its entries in steps.

    Rows without a whole, finite vector are left out.
    """
    kept = [c for c in rows.columns if c != vector]
    schema = StructType([*(rows.schema[c] for c in kept), *StructType.fromDDL("entries int, x binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(len(kept))
            lengths = pc.list_value_length(vectors).to_numpy()
            for entries in np.unique(lengths[lengths > 0]).tolist():
                which = np.flatnonzero(lengths == entries)
                values = vectors.take(pa.array(which)).flatten()
                values = values.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, entries)
                finite = np.isfinite(values).all(axis=1)
                with np.errstate(over="ignore"):
                    steps = np.floor(values[finite] * STEPS)
                # The nearest numbers that fit stand for what 64 bits can't hold.
                steps = np.clip(steps, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                if len(steps):
                    others = batch.select(list(range(len(kept)))).take(pa.array(which[finite]))
                    yield pa.RecordBatch.from_arrays(
                        [*others.columns, pa.array([entries] * len(steps), pa.int32()), pa.array(_written(steps), pa.binary())],
                        names=schema.names,
                    )

    return rows.select(*kept, vector).where(F.col(vector).isNotNull()).mapInArrow(run, schema)


def _per_task(
    vectors: DataFrame, entries: int, schema: str, derive: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], Iterator[list]]
) -> DataFrame:
    """Columns that ``derive`` makes of a task's batches of vectors and their weights."""
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((_read(b.column(0), entries), b.column(1).to_numpy()) for b in batches if b.num_rows)
        for columns in derive(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return vectors.select("x", "weight").mapInArrow(run, schema)


def _sums(vectors: DataFrame, entries: int) -> tuple[int, list[int]]:
    """The total weight, and the exact weighted sum of each entry."""

    def derive(pairs):
        total, sums = 0, [0] * entries
        for steps, weight in pairs:
            total += int(weight.sum())
            largest = max(int(steps.max()), -int(steps.min())) * int(weight.sum())
            exact = steps if largest < 2**63 else steps.astype(object)
            sums = [a + int(b) for a, b in zip(sums, weight @ exact)]
        parts = [Decimal(v) for v in [total, *sums]]  # place -1 holds the total weight
        yield pa.array(range(-1, entries), pa.int32()), pa.array(parts, pa.decimal128(38, 0))

    parts = _per_task(vectors, entries, "place int, part decimal(38,0)", derive)
    found = {r["place"]: int(r["total"]) for r in parts.groupBy("place").agg(F.sum("part").alias("total")).collect()}
    return found[-1], [found[i] for i in range(entries)]


def _covariance(vectors: DataFrame, entries: int, total: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Weighted covariance of the vectors' projections on the columns of ``axes``."""
    size = axes.shape[1]
    i, j = np.triu_indices(size)

    def derive(pairs):
        products = np.zeros((size, size))
        for steps, weight in pairs:
            centred = (steps - mean) @ axes
            products += centred.T @ (centred * weight[:, None])
        yield i.astype(np.int32), j.astype(np.int32), products[i, j]

    parts = _per_task(vectors, entries, "i int, j int, part double", derive)
    table = parts.groupBy("i", "j").agg(F.sum("part").alias("part")).toArrow()
    covariance = np.zeros((size, size))
    i, j = table["i"].to_numpy(), table["j"].to_numpy()
    covariance[i, j] = covariance[j, i] = table["part"].to_numpy() / total
    return covariance


@dataclass(frozen=True)
class Whitening:
    """What is fitted: ``axes`` turn centred vectors into whitened ones."""

    entries: int
    total: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float | None]
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.total for s in self.sums])


def fit_whitening(distinct: DataFrame, entries: int, components: int = 4) -> Whitening:
    """Fit on stored vectors ``x`` of ``entries`` numbers with their ``weight``.

    Components are the unit eigenvectors of the covariance, by falling eigenvalue, so
    signed that their largest entry is positive.  One without variance has no
    whitened values; its axis is NaN.
    """
    total, sums = _sums(distinct, entries)
    mean = np.array([s / total for s in sums])
    covariance = _covariance(distinct, entries, total, mean, np.eye(entries))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    trace = float(np.trace(covariance))
    varied = values > trace * entries * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = np.where(varied, vectors / np.sqrt(values), np.nan)
    error = 0.0
    if varied.any():
        whitened = _covariance(distinct, entries, total, mean, axes[:, varied])
        error = float(np.abs(whitened - np.eye(int(varied.sum()))).max())
    explained = [max(float(v), 0.0) / trace if trace > 0 else None for v in values]
    return Whitening(entries, total, sums, axes, explained, error)


def _whitened(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """``deviation`` and ``whitened`` of each distinct vector, with the columns but ``x``."""
    kept = [c for c in distinct.columns if c != "x"]
    added = StructType.fromDDL("deviation bigint, whitened array<double>")
    schema = StructType([*(distinct.schema[c] for c in kept), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fit.sums, object)
        largest_sum = max(abs(s) for s in fit.sums)
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _read(batch.column(len(kept)), fit.entries)
            whitened = ((steps - fit.mean) @ fit.axes).tolist()
            largest = max(int(steps.max()), -int(steps.min())) * fit.total + largest_sum
            fits = fit.entries * largest**2 < 2**63
            exact = steps if fits else steps.astype(object)
            deviation = ((fit.total * exact - (sums.astype(np.int64) if fits else sums)) ** 2).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(kept)],
                    pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                    pa.array([[None if v != v else v for v in row] for row in whitened], pa.list_(pa.float64())),
                ],
                names=schema.names,
            )

    return distinct.select(*kept, "x").mapInArrow(run, schema)


def whiten(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    components: int = 4,
    count_copies: bool = False,
) -> DataFrame:
    """``id_column`` of every row with a usable vector, and what its vector becomes.

    Vectors that are null, empty or shorter than the longest, or hold a null or
    infinite entry or NaN, are left out.  The fit counts each distinct vector once, or with
    ``count_copies`` as often as it occurs.  Columns:

    * ``n``: the vectors fitted on;
    * ``deviation``: sum over all entries of (n * entry - sum of that entry) squared,
      exact, or null beyond 64 bits;
    * ``whitened``: an array with one value for each component, null for components
      without variance;
    * ``explained``: each component's share of the variance, null if there is none;
    * ``identity_error``: how far the covariance of the whitened vectors is from the
      identity, at most, measured on them.

    An empty table gives no rows.  Repeated and missing ids stay as they are.
    """
    distinct = stored(
        _in_steps(rows.select(vector), vector).groupBy("entries", "x").agg(F.count("*").alias("copies")),
        "distinct-vectors",
    )
    entries = distinct.agg(F.max("entries")).first()[0]
    columns = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if entries is None:
        schema = StructType([rows.schema[id_column], *StructType.fromDDL(columns)])
        return rows.sparkSession.createDataFrame([], schema)
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    distinct = distinct.where(F.col("entries") == entries).withColumn("weight", weight)
    fit = fit_whitening(distinct, entries, components)

    # Two independent 64-bit hashes of x stand for it in the join.
    key = [F.xxhash64("x").alias("k1"), F.xxhash64(F.lit(1), "x").alias("k2")]
    held = distinct.agg(F.sum("copies")).first()[0]
    parts = F.ceil(F.col("copies") * HEAVY / held).cast("int")
    heavy = distinct.where(F.col("copies") * HEAVY > held).select(*key, parts.alias("parts"))
    each = _in_steps(rows.select(id_column, vector), vector).where(F.col("entries") == entries)
    each = (
        each.select(id_column, *key)
        .join(F.broadcast(heavy), ["k1", "k2"], "left")
        .withColumn("part", F.coalesce(F.pmod(F.monotonically_increasing_id(), "parts"), F.lit(0)).cast("int"))
    )
    copies = F.when(F.col("copies") * HEAVY > held, parts).otherwise(1)
    once = _whitened(distinct.select(*key, F.sequence(F.lit(0), copies - 1).alias("all_parts"), "x"), fit)
    once = once.select("k1", "k2", F.explode("all_parts").alias("part"), "deviation", "whitened")
    return each.join(once, ["k1", "k2", "part"]).select(
        id_column,
        F.lit(fit.total).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(e).cast("double") for e in fit.explained]).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each component."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )
