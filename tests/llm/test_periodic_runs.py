"""Periodic runs of words against a plain search, on small texts made up here."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.llm.periodic_runs import _re_pair, periodic_runs, run_summary, word_runs

rng = random.Random(12)


def plain_runs(words, least_words=6, least_repeats=4):
    """(start, length, period) of every run, trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_repeats * period):
                found.setdefault((start, end), period)  # periods rise: the least stays
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return [w for i, w in enumerate(words) if i not in dropped]


def periodic_text(letters: int) -> list[str]:
    """A text of short random stretches, most of them repeated, some inside others."""
    words = []
    while len(words) < 150:
        part = rng.choices("abcdefgh"[:letters], k=rng.randint(1, 7))
        if words and rng.random() < 0.3:
            part = words[-rng.randint(1, 30) :]
        words += (part * rng.randint(1, 6))[: rng.randint(1, 60)]
    return words


TEXTS = [periodic_text(letters) for letters in (1, 2, 2, 3, 4, 8) for _ in range(60)]
TEXTS += [[], ["a"], ["a"] * 5, ["a"] * 6, list("abababa"), list("abababab"), ["a"] * 997]


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def thue_morse(n):
    return [str(bin(i).count("1") % 2) for i in range(n)]


TEXTS += [fibonacci(400), thue_morse(400), thue_morse(64) * 5]


def test_runs_equal_a_plain_search():
    flat = [w for t in TEXTS for w in t]
    numbers = np.array([ord(w[0]) for w in flat], np.int64)
    ends = np.cumsum([len(t) for t in TEXTS])
    start, end, period = word_runs(numbers, ends)
    text = np.searchsorted(ends, start, "right")
    for k, words in enumerate(TEXTS):
        at = ends[k] - len(words)
        own = [(s - at, e - s, p) for s, e, p in zip(start[text == k], end[text == k], period[text == k])]
        assert own == plain_runs(words), words


@pytest.mark.parametrize("words,repeats", [(3, 3), (12, 5)])
def test_other_limits(words, repeats):
    for text in TEXTS[:100]:
        numbers = np.array([ord(w) for w in text], np.int64)
        start, end, period = word_runs(numbers, np.array([len(text)]), words, repeats)
        assert list(zip(start, end - start, period)) == plain_runs(text, words, repeats)


def test_grammar_leaves_no_repeated_pair():
    text = periodic_text(4)
    words = np.array([ord(w) for w in text], np.int64)
    symbol, low, middle, high = _re_pair(words, np.arange(len(words)) < len(words) - 1)
    for name in set(symbol):  # a symbol stands for the same words everywhere
        spans = {tuple(words[a:b]) for a, b in zip(low[symbol == name], high[symbol == name])}
        assert len(spans) == 1
    inner = set(middle)
    assert len(inner) == len(middle)  # each border between words vanishes once
    tops = [i for i in range(len(words)) if i not in inner] + [len(words)]
    parts = [tuple(words[a:b]) for a, b in zip(tops, tops[1:])]
    pairs = [p for p in zip(parts, parts[1:]) if p[0] != p[1]]
    assert len(set(pairs)) == len(pairs)


def test_tables_with_odd_rows(spark):
    texts = [None, "", " \n\t ", "one", "x " * 9 + "y", "a b\nc  a b c a\x0bb c a b c d é é é é é é", "x " * 9 + "y"]
    rows = spark.createDataFrame(
        [(None if i == 3 else i // 2, t, "r", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, runs string, period int"
    )
    found = run_summary(periodic_runs(rows)).collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(plain_collapsed(words, runs)).encode()).hexdigest()
    assert [found[5][c] for c in ("start", "length", "period", "exponent_milli")] == [13, 6, 1, 6000]
    assert found[0]["start"] is None and found[0]["exponent_milli"] is None
    assert run_summary(periodic_runs(rows.limit(0))).count() == 0


def test_a_long_text_takes_little_time(spark):
    words = ["w%d" % (i % 7919) for i in range(60_000)] + ["z"] * 100_000
    row = periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id int, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 60_000, 7919), (60_000, 100_000, 1)]
    assert len(row["collapsed"].split()) == 7920
