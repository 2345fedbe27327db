"""Words repeated over and over in a text, found through a grammar of the text.

Re-Pair compresses the word numbers of each text: pairs of neighbouring symbols that
occur more than once become a new symbol, the most frequent first.  A run lies across
the middle of some symbol, or between two symbols that are left at the end.  The runs
across the middle of a symbol are computed once, at its first occurrence, and moved to
all others.  Parts of a run that occur on their own inside smaller symbols are then
dropped in favour of the whole run.

All texts of a batch are handled together, as numpy arrays over their words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text

TOGETHER = 2_000_000  # bytes of text handled together
TESTS = 2_000_000  # periods tried at a time

RUN = "struct<start:bigint,length:bigint,period:bigint>"
_MODULI = (2**31 - 1, 2**31 - 19)  # primes; products of two remainders fit 64 bits
_BASES = (1_103_515_245, 1_664_525)


def _numbered(values: np.ndarray | list) -> tuple[np.ndarray, int]:
    """The values numbered from 0 in order of appearance, and how many differ."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)


class _Comparer:
    """Tells whether two stretches of words are equal, by polynomial hashes."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for modulus, base in zip(_MODULI, _BASES):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                step = pow(base, len(powers), modulus)
                powers = np.concatenate([powers, powers * step % modulus])
            terms = (words + 1) * powers[: len(words)] % modulus
            self.sums.append((modulus, powers, np.concatenate([[0], np.cumsum(terms) % modulus])))

    def same(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` recur ``shift`` words later."""
        equal = np.ones(len(at), bool)
        for modulus, powers, sums in self.sums:
            first = (sums[at + length] - sums[at]) % modulus
            later = (sums[at + shift + length] - sums[at + shift]) % modulus
            equal &= first * powers[shift] % modulus == later
        return equal

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words in a row, up to ``most``, recur ``shift`` words later, from ``at`` on or before it."""
        low, high = np.zeros_like(most), most.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_] + 1) // 2
            equal = self.same(at[open_] - middle * back, shift[open_], middle)
            low[open_] = np.where(equal, middle, low[open_])
            high[open_] = np.where(equal, high[open_], middle - 1)
        return low


def _re_pair(words: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, start, middle and end of every occurrence of every new symbol.

    ``linked`` tells which words have their successor in the same text; words of
    different texts must have different numbers.  In each round, all pairs are
    replaced that are more frequent than every pair they overlap.  A pair that
    occurs once can never become part of a repeated one, so its two symbols part.
    """
    symbol, start, link = words, np.arange(len(words)), linked.copy()
    end = start + 1
    made: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
    names = int(words.max(initial=0)) + 1
    random = np.random.default_rng(12)
    while True:
        at = np.flatnonzero(link)
        pair, different = _numbered(symbol[at] << 32 | symbol[at + 1])
        count = np.bincount(pair, minlength=different)
        repeated = count[pair] > 1
        link[at[~repeated]] = False
        at, pair = at[repeated], pair[repeated]
        if not len(at):
            return tuple(np.concatenate(column) for column in zip(*made))
        rank = count * different + random.permutation(different)  # ties in any order, but one order
        over = np.flatnonzero(np.diff(at) == 1)
        ahead, behind = rank[pair[over]], rank[pair[over + 1]]
        beaten = np.zeros(different, bool)
        beaten[pair[over[ahead < behind]]] = True
        beaten[pair[over[ahead > behind] + 1]] = True
        at, pair = at[~beaten[pair]], pair[~beaten[pair]]
        # Only equal pairs still overlap, as in "a a a": take every other one from the left.
        first = np.diff(at, prepend=-2) != 1
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        at, pair = at[place % 2 == 0], pair[place % 2 == 0]
        made.append((names + pair, start[at], start[at + 1], end[at + 1]))
        symbol = symbol.copy()
        symbol[at] = names + pair
        end[at] = end[at + 1]
        link[at] = link[at + 1]
        names += different
        stays = link.copy()
        stays[1:] |= link[:-1]
        stays[at + 1] = False
        symbol, start, end, link = symbol[stays], start[stays], end[stays], link[stays]


def _across(
    words: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    least_words: int,
    least_repeats: int,
) -> tuple[np.ndarray, ...]:
    """Stretch number, start, end and period of the runs across the middle of each stretch of words.

    At least half of a run lies on one side of the middle, so the words there recur
    one period before or after.
    """
    comparer = _Comparer(words)
    found = [(np.zeros(0, np.int64),) * 4]
    for left in (True, False):
        side = middle - low if left else high - middle
        periods = np.minimum(2 * side, high - low) // least_repeats
        periods[high - low < least_words] = 0
        tests = np.cumsum(periods)
        for n in range(0, int(tests[-1]) if len(tests) else 0, TESTS):
            test = np.arange(n, min(n + TESTS, int(tests[-1])))
            k = np.searchsorted(tests, test, "right")
            period = test - (tests[k] - periods[k]) + 1
            near = middle[k] - left  # the word next to the middle
            hit = words[near] == words[near - period if left else near + period]
            k, period = k[hit], period[hit]
            at = middle[k] - period * left
            half = (least_repeats * period + 1) // 2 - period
            hit = comparer.same(at - half * left, period, half)
            k, period, at = k[hit], period[hit], at[hit]
            start = at - comparer.reach(at, period, at - low[k], True)
            end = at + period + comparer.reach(at, period, high[k] - period - at, False)
            long = (end - start >= np.maximum(least_words, least_repeats * period)) & (start < middle[k]) & (middle[k] < end)
            found.append((k[long], start[long], end[long], period[long]))
    k, start, end, period = (np.concatenate(column) for column in zip(*found))
    # Multiples of a run's period give the same stretch; the least is the period.
    order = np.lexsort((period, end, start, k))
    k, start, end, period = k[order], start[order], end[order], period[order]
    new = (np.diff(k, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    return k[new], start[new], end[new], period[new]


def word_runs(
    words: np.ndarray, ends: np.ndarray, least_words: int = 6, least_repeats: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period.

    ``words`` numbers the words of several texts, one after the other; ``ends`` has
    the place after each text's last word.
    """
    text = np.searchsorted(ends, np.arange(len(words)), "right")
    own, _ = _numbered(text << 32 | words)
    symbol, low, middle, high = _re_pair(own, np.append(text[1:] == text[:-1], False)[: len(words)])

    # Symbols left at the end meet in a balanced tree over each text: the one at place t
    # has its middle where 2^z symbols end and begin, z being the zero bits t ends with.
    top = np.ones(len(words), bool)
    top[middle] = False
    tops = np.flatnonzero(top)
    last = np.searchsorted(tops, ends)  # tops before the end of each text
    first = np.concatenate([[0], last[:-1]])[text[tops]] if len(tops) else tops
    t = np.arange(len(tops)) - first
    between = np.flatnonzero(t)
    span = t[between] & -t[between]
    until = np.minimum(between + span, last[text[tops[between]]])
    borders = np.append(tops, len(words))  # a text ends where the next one begins
    order = np.argsort(symbol, kind="stable")
    symbol, low, middle, high = symbol[order], low[order], middle[order], high[order]
    once = np.flatnonzero(np.diff(symbol, prepend=-1))
    times = np.diff(np.append(once, len(symbol)))
    k, start, end, period = _across(
        words,
        np.concatenate([low[once], borders[between - span]]),
        np.concatenate([middle[once], tops[between]]),
        np.concatenate([high[once], borders[until]]),
        least_words,
        least_repeats,
    )
    inside = k < len(once)
    many = np.where(inside, times[np.where(inside, k, 0)] if len(once) else 1, 1)
    place = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
    k, start, end, period, inside = (np.repeat(x, many) for x in (k, start, end, period, inside))
    if len(once):
        occurrence = once[np.where(inside, k, 0)]
        moved = np.where(inside, low[occurrence + np.where(inside, place, 0)] - low[occurrence], 0)
        start, end = start + moved, end + moved

    # Of the stretches with one period, keep those that no other contains.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (len(words) + 1)
    whole = reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]]) if len(reach) else reach > 0
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of(texts: list[bytes | None], least_words: int, least_repeats: int) -> tuple[list, list]:
    """The runs of each text, and the text without the repetitions."""
    split = [(t or b"").split() for t in texts]
    ends = np.cumsum([len(words) for words in split])
    flat = [w for words in split for w in words]
    numbers, _ = _numbered(flat) if flat else (np.zeros(0, np.int64), 0)
    start, end, period = word_runs(numbers, ends, least_words, least_repeats)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change) == 0
    first = np.searchsorted(start, np.concatenate([[0], ends]))
    runs, collapsed = [], []
    for k, words in enumerate(split):
        a, b = first[k], first[k + 1]
        at = int(ends[k]) - len(words)
        runs.append(
            [
                {"start": s - at, "length": e - s, "period": p}
                for s, e, p in zip(start[a:b].tolist(), end[a:b].tolist(), period[a:b].tolist())
            ]
        )
        collapsed.append(b" ".join(compress(words, kept[at : at + len(words)].tolist()) if b > a else words))
    return runs, collapsed


def periodic_runs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    least_words: int = 6,
    least_repeats: int = 4,
) -> DataFrame:
    """``id_column``, ``runs`` and ``collapsed`` of every row.

    Words are separated by white space.  A run is a stretch in which words one period
    apart are equal, which no neighbouring word extends, and which holds at least
    ``least_words`` words and ``least_repeats`` (3 or more) times its least period.
    ``runs`` are in order of start and period.  ``collapsed`` has the words left when
    each run keeps its first period alone, joined by one space.  A null, empty or
    blank text has no runs and an empty ``collapsed``.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")

    def start():
        def derive(texts):
            runs, collapsed, at = [], [], 0
            while at < len(texts):
                until, held = at, 0
                while until < len(texts) and (until == at or held + len(texts[until] or b"") <= TOGETHER):
                    held += len(texts[until] or b"")
                    until += 1
                more = _runs_of(texts[at:until], least_words, least_repeats)
                runs += more[0]
                collapsed += more[1]
                at = until
            return [runs, pa.array(collapsed, pa.binary()).cast(pa.string())]

        return derive

    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", f"runs array<{RUN}>, collapsed string", start)


def run_summary(found: DataFrame) -> DataFrame:
    """One row for each row of ``periodic_runs``: its strongest run, and digests of all runs and of the text.

    The strongest run has the greatest ratio of length to period, compared exactly;
    the first one wins ties.  Its columns are null if there are no runs.
    """
    strongest = F.aggregate(
        "runs",
        F.lit(None).cast(RUN),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    others = [c for c in found.columns if c not in ("runs", "collapsed")]
    return (
        found.withColumn("best", strongest)
        .select(
            *others,
            F.size("runs").cast("bigint").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
