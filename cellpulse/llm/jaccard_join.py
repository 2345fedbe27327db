"""Exact Jaccard join of word-shingle sets by partitioning the shingle universe.

Two texts link when they share at least three quarters of their shingles.  Such
a pair differs in few shingles, so if shingles are dealt into enough segments by
their hash, some segments must be equal in both texts.  The steps:

1. Texts with equal shingle sets form a class; one text stands for it.
2. *Segment subsets.*  Texts of similar size share a scheme of segments.  A text
   can differ from a partner of any size in at most D shingles, so it posts its
   first D + 1 + slack non-empty segments; a partner must post one of them too.
3. *Allocation.*  A segment subset that many texts post (a widespread passage, a
   large group of copies) costs much and tells little.  Such subsets are given
   no weight.  A text that has more of them than its slack allows moves on to
   larger segments, each of which may differ in one shingle: it posts the segment's
   subset and its one-deletion neighbourhood, until they make up for D + 1
   differences.  Shingles that many of these texts have are left out first.  Where
   the others don't suffice, the text also posts segments of all its shingles, and
   if need be every single shingle.
4. Texts that post the same key are candidates.  Each is first compared with one
   text of the key, the hub, and links are merged into groups.  Only texts of
   one key that are still in different groups are then compared pairwise.
   A shingle that no other text has is a sure difference from every partner.  A
   text's *room* is its size less seven times the number of these; a pair links
   only if its rooms add up to 0 or more.  The text with most room is the hub, so
   it ties a large group of near copies together, and texts that have no room to
   link even with the hub leave the key at once.
5. A candidate pair is dropped if the sizes of its sets, or the number of their
   shingles in each of a few bins, already prove too large a difference.  Pairs of
   step 4's pairwise part must first pass the same test on whether these numbers
   are odd or even, which takes one bit per bin and is made while joining.  For the
   others, the exact intersection of both sets is counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.components import components
from cellpulse.llm.shingles import mix, shingle_sets
from cellpulse.llm.text_tasks import add_from_text, only_ids, stored, text_slices
from cellpulse.plans.tables import read_table

COMMON = 16  # texts beyond which a segment subset or shingle gets no weight
COMMON_SHINGLES = 100_000  # of these, sent to every task
ODD_WORDS = 16  # 64-bit words with a bit for each bin
UNLIMITED = 1 << 40  # room of a text whose sure differences aren't known


# --- segments of one shingle set ----------------------------------------------

def difference_bound(size: int) -> int:
    """Most shingles in which a set can differ from any set it links with."""
    return (size + 4 * size // 3) // 7


def slack(size: int) -> int:
    return size // 32


def schemes(size: int) -> list[int]:
    """Schemes a set takes part in: its own, and the next one if a larger partner may be there.

    Scheme s serves sets of fewer than 4**s shingles.
    """
    own = (size.bit_length() + 1) // 2
    return [own, own + 1] if 4 * size // 3 >= 4**own else [own]


def _segments(shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Non-empty segment numbers and where each begins in the ascending shingles."""
    segment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    begins = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
    return segment[begins], begins


def _key(sums: np.ndarray, segment: np.ndarray, scheme: int, kind: int) -> np.ndarray:
    return mix(sums + mix(segment + np.uint64((scheme * 4 + kind) << 48)))


def _subset_segments(shingles: np.ndarray, scheme: int) -> tuple[np.ndarray, np.ndarray]:
    return _segments(shingles, 2 + 42 * 4**scheme // 100)


def wanted_subsets(size: int) -> int:
    return difference_bound(size) + 1 + slack(size)


def too_few_subsets(shingles: np.ndarray) -> bool:
    """Whether a set has fewer segment subsets than it has to post."""
    wanted = wanted_subsets(len(shingles))
    return any(len(_subset_segments(shingles, s)[1]) < wanted for s in schemes(len(shingles)))


def subset_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set's first segment subsets."""
    wanted = wanted_subsets(len(shingles))
    keys = []
    weights = mix(shingles + np.uint64(1))
    for scheme in schemes(len(shingles)):
        segment, begins = _subset_segments(shingles, scheme)
        sums = np.add.reduceat(weights, begins)[:wanted]
        keys.append(_key(sums, segment[:wanted], scheme, 0))
    return np.concatenate(keys)


def _neighbourhoods(shingles: np.ndarray, size: int, kind: int) -> tuple[np.ndarray, bool]:
    """Keys of larger segments, whole and with one shingle left out, and whether they suffice."""
    needed = difference_bound(size) + 1
    if not len(shingles):
        return shingles, False
    keys, enough = [], True
    weights = mix(shingles + np.uint64(1))
    for scheme in schemes(size):
        segment, begins = _segments(shingles, 1 + 20 * 4**scheme // 100)
        sizes = np.diff(begins, append=len(shingles))
        forgiven = np.cumsum(np.minimum(sizes, 2))
        stop = int(np.searchsorted(forgiven, needed)) + 1
        enough &= bool(forgiven[-1] >= needed)
        sums = np.add.reduceat(weights, begins)
        keys.append(_key(sums[:stop], segment[:stop], scheme, kind))
        of = np.repeat(np.arange(len(begins)), sizes)
        one_less = np.flatnonzero((sizes[of] > 1) & (of < stop))
        of = of[one_less]
        keys.append(_key(sums[of] - weights[one_less], segment[of], scheme, kind))
    return np.concatenate(keys), enough


def neighbourhood_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys of a set without its ``common`` shingles; where these don't suffice, of all of it."""
    size = len(shingles)
    keys, enough = _neighbourhoods(np.setdiff1d(shingles, common, assume_unique=True), size, 1)
    if not enough:
        whole, enough = _neighbourhoods(shingles, size, 2)
        keys = np.concatenate([keys, whole])
    if not enough:
        keys = np.concatenate([keys, _key(shingles, np.zeros(1, np.uint64), 0, 3)])
    return np.unique(keys)


def bin_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2**n equal parts of the hash range, up to 255."""
    bits = max(6, 2 * schemes(len(shingles))[0] - 2)
    bins = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=2**bits), 255).astype(np.uint8).tobytes()


def odd_bins(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``64 * ODD_WORDS`` bins: whether its number of shingles is odd.

    Where two sets differ in a bit, at least one shingle is in only one of them.
    """
    bins = ((shingles >> np.uint64(8)) % np.uint64(64 * ODD_WORDS)).astype(np.int64)
    counts = np.bincount(bins, minlength=64 * ODD_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the number of shingles in only one of two sets, from their bin counts."""
    if len(a) < len(b):
        a, b = b, a
    coarse = np.frombuffer(a, np.uint8).reshape(len(b), -1).sum(axis=1, dtype=np.int64)
    return int(np.abs(coarse - np.frombuffer(b, np.uint8)).sum())


# --- posting keys -------------------------------------------------------------

def _describe():
    def derive(texts):
        sizes, prints, short, bins, odd = [], [], [], [], []
        for s in shingle_sets(texts):
            sizes.append(len(s))
            prints.append(int(mix(s).sum(dtype=np.uint64).astype(np.int64)))
            short.append(bool(len(s)) and too_few_subsets(s))
            bins.append(bin_counts(s))
            odd.append(odd_bins(s))
        return [sizes, prints, short, bins, odd]

    return derive


def _post_subsets():
    """Rows (text, key, common): beyond ``COMMON`` texts of a batch, a key's texts only count it."""

    def derive(texts):
        sets = shingle_sets(texts)
        found = [subset_keys(s) if len(s) else s for s in sets]
        rows = np.repeat(np.arange(len(texts)), [len(k) for k in found])
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        first = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
        rank = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
        posted, counted = order[rank <= COMMON], order[rank > COMMON]
        common = np.bincount(rows[counted], minlength=len(texts))
        only = np.flatnonzero(common)
        own = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64))[only]
        return [
            np.concatenate([rows[posted], only]),
            pa.array(np.concatenate([keys[posted], own]).view(np.int64)),
            pa.array(np.concatenate([np.zeros(len(posted), int), common[only]]).astype(np.int32)),
        ]

    return derive


def shingle_counts(texts: DataFrame) -> DataFrame:
    """``shingle``, how many texts have it, and the least of their ids, unless a few texts share it."""

    def start():
        def derive(found):
            sets = shingle_sets(found)
            rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            return [rows, pa.array(every.view(np.int64))]

        return derive

    return (
        add_from_text(texts.select("id", "text"), "text", "shingle bigint", start, explode=True)
        .groupBy("shingle")
        .agg(F.count("*").alias("texts"), F.min("id").alias("id"))
        .where(f"texts = 1 or texts > {COMMON}")
    )


def common_shingles(counts: DataFrame) -> np.ndarray:
    """The most frequent shingles, which get no weight in the keys.

    Any choice of them leaves the result exact and only changes its cost, so the
    list is bounded.
    """
    found = (
        counts.where(f"texts > {COMMON}")
        .orderBy(F.desc("texts"), "shingle")
        .select("shingle")
        .limit(COMMON_SHINGLES)
        .collect()
    )
    return np.array([r["shingle"] for r in found], np.int64).view(np.uint64)


def rooms(counts: DataFrame, sets: DataFrame, moved: DataFrame) -> DataFrame:
    """``id`` and ``room`` of the moved texts; an id with several texts has unlimited room."""
    lone = counts.where("texts = 1").groupBy("id").agg(F.count("*").alias("lone"))
    return (
        moved.join(sets.select("id", "texts", "n_shingles"), "id")
        .join(lone, "id", "left")
        .select(
            "id",
            F.when(F.col("texts") > 1, UNLIMITED)
            .otherwise(F.col("n_shingles") - 7 * F.coalesce("lone", F.lit(0)))
            .alias("room"),
        )
    )


def _post_neighbourhoods(common: np.ndarray):
    def derive(texts):
        found = [neighbourhood_keys(s, common) if len(s) else s for s in shingle_sets(texts)]
        rows = np.repeat(np.arange(len(texts)), [len(k) for k in found])
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        return [rows, pa.array(keys.view(np.int64))]

    return derive


def _same_key(posts: DataFrame) -> DataFrame:
    """Add how many texts post the key."""
    return posts.withColumn("texts", F.count("*").over(Window.partitionBy("key")))


def _with_hub(posts: DataFrame) -> DataFrame:
    """Add the text of the key with most room, the hub.

    Most keys have one text only; without them, this costs little after ``_same_key``.
    """
    return posts.withColumn("hub", F.max(F.struct("room", "id")).over(Window.partitionBy("key")))


# --- comparing candidates -----------------------------------------------------

def _linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose exact shingle sets link.

    A pair travels with both texts in one string, separated by their lengths.
    """
    ids = stored(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-texts"
    )
    found = only_ids(texts, ids, "id")
    joined = pairs.join(found.toDF("b", "text_b"), "b").join(found.toDF("a", "text_a"), "a")
    both = joined.select(
        "a", "b", F.octet_length("text_a").alias("cut"), F.concat("text_a", "text_b").alias("both")
    )

    def start():
        def derive(rows, cuts):
            first = shingle_sets([t[:c] for t, c in zip(rows, cuts)])
            second = shingle_sets([t[c:] for t, c in zip(rows, cuts)])
            linked = []
            for x, y in zip(first, second):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= 75 * (len(x) + len(y) - common) > 0)
            return linked

        return derive

    return _filter_pairs(both, start)


def _filter_pairs(pairs: DataFrame, start) -> DataFrame:
    """``a`` and ``b`` of the pairs that a Python test over the other two columns keeps.

    The test gets the last column's byte strings and the third column's values.
    """

    def run(batches):
        keep = start()
        for batch in batches:
            for part in text_slices(batch, 3):
                kept = keep(part.column(3).cast(pa.binary()).to_pylist(), part.column(2).to_pylist())
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.mapInArrow(run, pairs.select("a", "b").schema)


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs whose set sizes or bin counts alone rule out a link."""
    # An id with several texts has no size or bins here, so its pairs stay.
    known = sets.select("id", *[F.when(F.col("texts") == 1, F.col(c)) for c in ("n_shingles", "bins")])
    sized = (
        pairs.join(known.toDF("a", "size_a", "bins_a"), "a")
        .join(known.toDF("b", "size_b", "bins_b"), "b")
        .where("coalesce(4 * size_a >= 3 * size_b and 4 * size_b >= 3 * size_a, true)")
        .select(
            "a",
            "b",
            F.struct(F.octet_length("bins_a").alias("cut"), F.expr("size_a + size_b").alias("both")).alias("sizes"),
            F.concat("bins_a", "bins_b").alias("bins"),
        )
    )

    def start():
        return lambda bins, sizes: [
            x is None or 7 * least_difference(x[: s["cut"]], x[s["cut"] :]) <= s["both"]
            for x, s in zip(bins, sizes)
        ]

    return _filter_pairs(sized, start)


def _across_groups(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of one key but different groups whose difference may be small enough."""
    alone = F.when(F.col("texts") == 1, F.col("n_shingles"))
    words = [F.col("odd")[i].alias(f"odd{i}") for i in range(ODD_WORDS)]
    rows = keyed.join(sets.select("id", alone.alias("size"), *words), "id")
    x, y = rows.alias("x"), rows.alias("y")
    differing = sum((F.bit_count(F.col(f"x.odd{i}").bitwiseXOR(F.col(f"y.odd{i}"))) for i in range(ODD_WORDS)), F.lit(0))
    return (
        x.join(y, F.col("x.key") == F.col("y.key"))
        .where("x.id < y.id and x.root != y.root and x.room + y.room >= 0")
        .where(F.coalesce(7 * differing <= F.col("x.size") + F.col("y.size"), F.lit(True)))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )


def jaccard_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the least id reachable over links, the row's own included.
    A text without words has no shingles and links with nothing.  Rows that share
    an id stand for one node that has the links of all of them; a null id takes
    part only through other rows with the same shingles.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    described = stored(
        add_from_text(texts, "text", "n_shingles bigint, print bigint, short boolean, bins binary, odd array<bigint>", _describe),
        "shingle-sets",
    )
    # Equal sets: one text stands for its class.
    classes = (
        described.where("n_shingles > 0")
        .groupBy("n_shingles", "print")
        .agg(F.min("id").alias("head"))
    )
    members = described.join(classes, ["n_shingles", "print"], "left")
    # An id whose texts belong to several classes stays, as it ties these together.
    copies = stored(
        members.where("head is not null and id is not null")
        .groupBy("id")
        .agg(F.min("head").alias("least"), F.max("head").alias("most"))
        .where("least = most and id != least")
        .select("id"),
        "copies",
    )
    sets = (
        described.where("n_shingles > 0 and id is not null")
        .groupBy("id")
        .agg(
            F.count("*").alias("texts"),
            F.min("n_shingles").alias("n_shingles"),
            F.max("short").alias("short"),
            F.first("bins").alias("bins"),
            F.first("odd").alias("odd"),
        )
    )
    heads = only_ids(texts.where("id is not null"), copies, "id", "left_anti")

    # Subsets of few texts give candidates; texts with too many common ones move on.
    posts = _same_key(add_from_text(heads, "text", "key bigint, common int", _post_subsets, explode=True))
    kept = posts.where("texts > 1 or common > 0").withColumn("room", F.lit(UNLIMITED))
    shared = stored(_with_hub(kept), "shared-subsets")
    crowded = (
        shared.groupBy("id")
        .agg(F.sum(F.col("common") + (F.col("texts") > COMMON).cast("int")).alias("common"))
        .join(sets, "id")
        .where("common > floor(ceil(n_shingles * 0.75) / 32)")
        .select("id")
    )
    moved = stored(
        crowded.union(sets.where("short").join(copies, "id", "left_anti").select("id")).distinct(),
        "moved-texts",
    )
    moving = only_ids(heads, moved, "id")
    counts = stored(shingle_counts(moving), "shingle-counts")
    common = common_shingles(counts)
    near = _same_key(
        add_from_text(
            moving.join(stored(rooms(counts, sets, moved), "rooms"), "id"),
            "text",
            "key bigint",
            lambda: _post_neighbourhoods(common),
            explode=True,
        )
    )
    columns = ["key", "id", "room", F.col("hub.id").alias("hub")]
    keyed = stored(
        shared.where(f"texts between 2 and {COMMON}")
        .select(*columns)
        .union(_with_hub(near.where("texts > 1")).where("room + hub.room >= 0").select(*columns)),
        "shared-keys",
    )

    # First against the hub of each key, then across groups that remain apart.
    tried = stored(
        _possible(
            keyed.where("id != hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
            .distinct(),
            sets,
        ),
        "first-pairs",
    )
    links = stored(_linked_pairs(tried, heads), "first-links")
    grouped = keyed.join(components(links).toDF("id", "root"), "id", "left").select(
        "key", "id", "room", F.coalesce("root", "id").alias("root")
    )
    apart = grouped.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    open_keys = stored(grouped.join(apart.select("key"), "key"), "open-keys")
    across = _across_groups(open_keys, sets)
    rest = stored(
        _possible(across.join(tried, ["a", "b"], "left_anti"), sets), "second-pairs"
    )
    links = links.union(_linked_pairs(rest, heads))

    roots = components(links).toDF("head", "root")
    return members.join(roots, "head", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("root", "head", "id").alias("component_id"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that exact n-gram Jaccard links connect."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))
