"""Packed token sequences: every piece once, in full sequences, with the library's own ids."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellpulse.llm import packing
from cellpulse.llm.packing import best_two_fit, pack, token_pieces

rng = random.Random(11)
VOCABULARY_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_places(lengths, number, offset, room):
    """Sequences are gapless from 0 and no longer than ``room``."""
    for sequence in np.unique(number):
        mine = np.flatnonzero(number == sequence)
        mine = mine[np.lexsort((lengths[mine], offset[mine]))]
        ends = np.cumsum(lengths[mine])
        assert ends[-1] <= room
        assert (offset[mine] == ends - lengths[mine]).all()


@pytest.mark.parametrize("room", [10, 64, 2048])
def test_pieces_fill_sequences(room):
    random_lengths = np.random.default_rng(room)
    for count in (0, 1, 2, 50, 2000):
        lengths = random_lengths.integers(1, room + 1, count)
        number, offset = best_two_fit(lengths, room)
        check_places(lengths, number, offset, room)
        if count == 2000:  # first fit by falling length needs no more than 11/9 of the least
            assert number.max() + 1 <= -(-lengths.sum() // room) * 11 / 9 + 1


def test_two_pieces_replace_the_shortest():
    # Taking the longest that fits gives 6 + 3 and 2 + 2; the pair fills the first sequence.
    number, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert number.tolist() == [0, 1, 0, 0]


def test_small_pieces_leave_no_padding():
    lengths = np.random.default_rng(3).integers(1, 900, 20_000)
    number, _ = best_two_fit(lengths)
    assert number.max() + 1 <= lengths.sum() / 2048 * 1.001 + 1


def test_longer_pieces_are_refused():
    with pytest.raises(ValueError):
        best_two_fit(np.array([11]), 10)


def test_groups_share_no_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    rows = [(None if i % 3 else i, rng.choice([None, 2048, 1, 300, 301, 700]), "old") for i in range(1000)]
    packed = pack(spark.createDataFrame(rows, "id int, length bigint, offset string")).toPandas()
    assert sorted(packed.length.fillna(0)) == sorted(n or 0 for _, n, _ in rows)
    check_places(packed.length.fillna(0).to_numpy(int), packed.sequence_id.to_numpy(), packed.offset.to_numpy(int), 2048)
    assert packed.sequence_id.nunique() > 100


@pytest.mark.skipif(not os.path.isfile(VOCABULARY_FILE), reason="TOKENIZER_DIR has no vocabulary")
def test_ids_equal_the_tokenizer_library(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOGETHER", 50)
    words = ["Hello", "wörld", "don't", "x" * 70, "<|endoftext|>", "12:30", "é", "\n", "  ", "日本語", "́a", "A.B-c", "Well,", "end.", "wait..,", "\0", "a\0b", "\u00c5s,", "it's."]
    texts = [None, "", " ", "\n\n", *(" ".join(rng.choices(words, k=n)) for n in (1, 5, 40, 300))]
    rows = spark.createDataFrame([(i // 2, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    with open(VOCABULARY_FILE, encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    expected = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i // 2, k // 64, k, zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
    found = token_pieces(rows, vocabulary, room=64)
    assert sorted(found.select("doc_id", "piece", "start", F.crc32("ids")).collect()) == sorted(expected)
    assert token_pieces(rows.limit(0), vocabulary).count() == 0
    assert pack(token_pieces(rows.limit(0), vocabulary)).count() == 0


@pytest.mark.skipif(not os.path.isfile(VOCABULARY_FILE), reason="TOKENIZER_DIR has no vocabulary")
def test_a_word_is_encoded_once_whatever_follows_it():
    with open(VOCABULARY_FILE, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    first = encoder.encode([b"well, well. well it's."])
    encoded = dict(encoder.parts)
    assert encoder.encode([b"well, well. well it's.", b"it's, well"])[0] == first[0]
    assert encoder.parts == encoded
