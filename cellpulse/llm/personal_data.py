"""Spans of personal data: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers have patterns and
checks of their own.  These certain finds are seeds: the words in front of them
are contexts in which identifiers appear.  Spark scores contexts and identifiers
in turn over the whole corpus: a context is as good as the identifiers it
introduces, and an identifier as good as its best context.  Whatever
identifier-like token follows a context of high score is a span as well; one
without digits only if the context keeps its score when such tokens count too.

Offsets count code points; the end is exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text, stored, text_slices
from cellpulse.plans.tables import read_table

KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL = "context"
LEAST_SCORE = 0.8  # of a context whose followers count as identifiers

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# A run of digits can only match from its start, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_REST = re.compile(r"\S{0,100}")
_LONG_WORD = re.compile(r"\S{6,}")
_EDGES = "\"'`()[]{}<>,;:!?.*#$%&"


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    """Leftmost addresses, found from the @ so that long words cost nothing."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = start = domain.start()
        while start > free:  # back from the @, in short steps
            part = text[max(free, start - 64) : start]
            taken = _LOCAL.match(part[::-1]).end()
            start -= taken
            if taken < len(part):
                break
        if start < at:
            free = domain.end()
            yield start, free


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all seeds, in that order."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words in front of ``start``, lower-cased, with digits as 0."""
    words = text[max(0, start - 80) : start].lower().rstrip(_EDGES + " ").split()[-2:]
    return _DIGIT.sub("0", " ".join(words))


def identifiers(text: str, seeds: list[tuple[int, int, int]]) -> list[tuple[str, str, int, int, bool]]:
    """(context, value, start, end, is a seed) of every seed and every token of 6 to 100 characters with a digit.

    A token that a seed covers only in part is left out.
    """
    found = [
        (context, text[s:e], s, e, True)
        for s, _, e in seeds
        if not _DIGIT.search(text, s, e) and (context := _context(text, s))
    ]
    at = k = 0
    while digit := _DIGIT.search(text, at):
        begin = max(at, digit.start() - 100)
        before = text[begin : digit.start()]
        start = begin + len(before) - len(before.split(" ")[-1].split("\n")[-1].split("\t")[-1])
        at = _REST.match(text, digit.start()).end()
        while k < len(seeds) and seeds[k][2] <= start:
            k += 1
        seed = k < len(seeds) and seeds[k][0] < at
        if seed:
            start, end = seeds[k][0], seeds[k][2]
            at = max(at, end)
        else:
            token = text[start:at]
            start += len(token) - len(token.lstrip(_EDGES))
            end = start + len(token.strip(_EDGES))
            if not 6 <= end - start <= 100:
                continue
        if context := _context(text, start):
            found.append((context, text[start:end], start, end, seed))
    return found


def digitless(text: str, contexts: frozenset[str]) -> list[tuple[str, str, int, int]]:
    """(context, value, start, end) of tokens of 6 to 100 characters without digits after ``contexts``."""
    found = []
    for m in _LONG_WORD.finditer(text) if contexts else ():
        token = m[0].lstrip(_EDGES)
        start = m.end() - len(token)
        token = token.rstrip(_EDGES)
        if 6 <= len(token) <= 100 and (context := _context(text, start)) in contexts and not _DIGIT.search(token):
            found.append((context, token, start, start + len(token)))
    return found


def all_spans(text: str, contexts: frozenset[str], strict: frozenset[str]) -> tuple[list, list]:
    """The seeds, and these with the finds by context, both as (start, kind number, end) in order.

    Tokens with a digit are found after ``contexts``, others after ``strict``.
    """
    seeds = base_spans(text)
    learned = [(s, len(KINDS), e) for c, _, s, e, seed in identifiers(text, seeds) if not seed and c in contexts]
    for _, _, start, end in digitless(text, strict):
        if not any(s < end and start < e for s, _, e in seeds):
            learned.append((start, len(KINDS), end))
    return seeds, sorted(seeds + learned)


def good_contexts(tokens: DataFrame, least_score: float = LEAST_SCORE, least_values: int = 5) -> DataFrame:
    """Contexts that reliably introduce identifiers, from rows ``context, value, seed``.

    Seeds always score 1 and other values start at 0.  A context's score is the
    mean over its distinct values, in thousandths.  A value that isn't a seed takes
    the score of its best context that has at least ``least_values`` distinct
    values, if that score is at least ``least_score``.  Scores only ever rise, and
    the scoring repeats until none does.
    """
    edges = tokens.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    enough = edges.groupBy("context").count().where(F.col("count") >= least_values).select("context")
    edges = stored(edges.join(enough, "context"), "context-values")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    before = None
    while True:
        scores = stored(
            scored.groupBy("context")
            .agg(F.round(F.avg("score"), 3).alias("score"), F.count("*").alias("found"))
            .where(F.col("score") >= least_score),
            "context-scores",
        )
        now = scores.agg(F.count("*"), F.sum(F.round(F.col("score") * 1000).cast("bigint"))).first()
        if now == before:
            return scores
        before = now
        values = edges.join(scores, "context").groupBy("value").agg(F.max("score").alias("learned"))
        scored = edges.join(values, "value", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0)))
        )


def learn_contexts(texts: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Contexts of identifiers with a digit, and those of them that serve for others too.

    ``texts`` has the one column ``text``.  A context serves for tokens without digits
    if its score stays high when each such token after it, seeds apart, counts as a
    value of score 0.
    """

    def start():
        def derive(found):
            rows = [
                (k, c, v, seed)
                for k, t in enumerate(found)
                if t
                for c, v, seed in dict.fromkeys(
                    (c, v, seed) for c, v, _, _, seed in identifiers(t.decode(), base_spans(t.decode()))
                )
            ]
            return [list(column) for column in zip(*rows)] or [[], [], [], []]

        return derive

    columns = "context string, value string, seed boolean"
    tokens = stored(add_from_text(texts, "text", columns, start, explode=True).distinct(), "identifiers")
    scores = good_contexts(tokens)
    contexts = frozenset(r["context"] for r in scores.select("context").collect())
    if not contexts:
        return contexts, contexts
    others = _digitless_counts(texts, contexts).groupBy("context").agg(F.sum("others").alias("others"))
    kept = F.col("score") * F.col("found") / (F.col("found") + F.coalesce("others", F.lit(0))) >= LEAST_SCORE
    strict = scores.join(others, "context", "left").where(kept).select("context").collect()
    return contexts, frozenset(r["context"] for r in strict)


def _digitless_counts(texts: DataFrame, contexts: frozenset[str]) -> DataFrame:
    """``context`` and ``others``: how many tokens without digits or seeds each task found after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch, 0):
                for text in filter(None, part.column(0).to_pylist()):
                    found = digitless(text, contexts)
                    seeds = base_spans(text) if found else []
                    counts.update(c for c, _, s, e in found if not any(a < e and s < b for a, _, b in seeds))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["context", "others"]
        )

    return texts.select("text").mapInArrow(run, "context string, others bigint")


def find_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id_column``, ``base`` and ``spans`` of every row.

    Both are arrays of ``start, kind, end`` in order of start and kind; kinds are
    numbered as in ``KINDS``, and ``len(KINDS)`` stands for a find by context.
    ``base`` holds the pattern finds, and ``spans`` these and the contextual ones.
    A null or empty text has no spans.  Rows are kept apart even if ids repeat.
    """
    span = "array<struct<start:bigint,kind:int,end:bigint>>"
    contexts, strict = learn_contexts(documents.select(F.col(text).alias("text")))

    def start():
        def listed(spans):
            return [{"start": s, "kind": k, "end": e} for s, k, e in spans]

        def derive(texts):
            found = [all_spans((t or b"").decode(), contexts, strict) for t in texts]
            return [[listed(base) for base, _ in found], [listed(spans) for _, spans in found]]

        return derive

    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", f"base {span}, spans {span}", start)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced together, by the kind of the first.  All columns
    and all rows stay, whatever their ids.
    """
    contexts, strict = learn_contexts(documents.select(F.col(text).alias("text")))
    names = [*KINDS, CONTEXTUAL]

    def start():
        def mask(text: str) -> str:
            parts, at = [], 0
            for s, kind, e in all_spans(text, contexts, strict)[1]:
                if s >= at:
                    parts += [text[at:s], f"<{names[kind]}>"]
                at = max(at, e)
            return "".join([*parts, text[at:]])

        return lambda texts: [pa.array([None if t is None else mask(t.decode()) for t in texts], pa.string())]

    masked = add_from_text(documents, text, "_masked string", start)
    return masked.withColumnRenamed("_masked", text).select(*documents.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the spans of personal data in every document."""
    names = F.array(*[F.lit(k) for k in (*KINDS, CONTEXTUAL)])

    def listed(spans: str):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
        )

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
