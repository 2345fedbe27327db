"""Token sequences for training: documents cut into pieces and packed with little padding.

Pieces are dealt at random over groups of bounded size, and every group is packed
by the best-two-fit rule.  A sequence takes the longest piece that fits until none
does.  Then its shortest piece makes way for the two unpacked pieces that fill the
widened gap best, if they fill more of it.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellpulse.llm.text_tasks import add_from_text, stored
from cellpulse.plans.tables import read_table

ROOM = 2048
GROUP_PIECES = 200_000  # packed together in one task; a group leaves about one sequence half full
TOGETHER = 1_000_000  # bytes of a text encoded at a time
REMEMBERED = 500_000  # words whose ids a Python worker keeps before it starts afresh
REMEMBERED_PARTS = 1_000_000  # the same for words without the punctuation after them
PUNCTUATION = string.punctuation.encode()
JOINED = 200  # new words encoded as one string, which is faster than one by one
MARK = b"\0"  # stands between them


def _parts(text: bytes) -> list[bytes]:
    """The text cut at spaces and line ends into parts of up to ``TOGETHER`` bytes, or one longer word."""
    if len(text) <= TOGETHER:
        return [text]
    return re.findall(rb"(?s).{1,%d}(?![^ \n])|[^ \n]+" % TOGETHER, text)


class WordEncoder:
    """Encodes each distinct word once, whatever punctuation follows it, for as long as it remembers the word."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True  # their names in a text are ordinary text
        (self.mark,) = self.encoder.encode(MARK.decode(), add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, joined from those of the word proper and its ending."""
        stems = [word.rstrip(PUNCTUATION) for word in words]
        stems = [stem if stem[-1:].isalnum() else word for stem, word in zip(stems, words)]
        endings = [word[len(stem) :] for stem, word in zip(stems, words)]
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        self._learn_parts(list(set(stems).union(endings).difference(self.parts)))
        parts = self.parts
        self.known.update(zip(words, [parts[a] + parts[b] if b else parts[a] for a, b in zip(stems, endings)]))

    def _learn_parts(self, new: list[bytes]) -> None:
        marked = [w for w in new if MARK in w]
        plain = [w for w in new if MARK not in w] if marked else new
        groups = [[w] for w in marked] + [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        joined = [(b" " + MARK + b" ").join(group).decode() for group in groups]
        for group, found in zip(groups, self.encoder.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(ids == self.mark) if len(group) > 1 else ids[:0]).tolist()
            ids = ids.tobytes()
            for word, a, b in zip(group, [-1, *ends], [*ends, len(ids) // 4]):
                self.parts[word] = ids[4 * a + 4 : 4 * b]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit numbers."""
        split = [text.split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, whose tasks share what it remembers."""
    return WordEncoder(tokenizer)


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text: str = "text",
    room: int = ROOM,
    end_token: int = 0,
) -> DataFrame:
    """``id_column``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces.

    ``tokenizer`` holds a vocabulary file's JSON.  It must drop white space and tell
    words apart there, and an ASCII letter or digit from punctuation after it, as each
    distinct word is encoded once.  Every document ends with
    ``end_token``; one of more than ``room`` tokens is cut into full pieces and a
    last, shorter one.  ``ids`` are little-endian unsigned 32-bit numbers.  A null or
    empty text is a piece of the end token alone; an empty table has no pieces.
    """

    def start():
        encode = _word_encoder(tokenizer).encode

        def derive(texts):
            end, step = np.array([end_token], "<u4").tobytes(), 4 * room
            texts = [text or b"" for text in texts]
            if len(texts) == 1:  # it may be long
                found = [b"".join([encode([part])[0] for part in _parts(texts[0])])]
            else:
                found = encode(texts)
            rows = [
                (k, at // step, at // 4, len(piece := ids[at : at + step]) // 4, piece)
                for k, ids in enumerate(ids + end for ids in found)
                for at in range(0, len(ids), step)
            ]
            return [list(column) for column in zip(*rows)]

        return derive

    columns = "piece int, start bigint, length bigint, ids binary"
    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", columns, start, explode=True)


def best_two_fit(lengths: np.ndarray, room: int = ROOM) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number, from 0, and offset of every piece; none may be longer than ``room``."""
    if len(lengths) and lengths.max() > room:
        raise ValueError(f"a piece is longer than {room}")
    left = np.bincount(lengths, minlength=room + 1).tolist()
    # Bit n of ``free`` is set while a piece of length n is left; ``mirror`` has it at room - n.
    free = sum(1 << n for n, count in enumerate(left) if count)
    mirror = sum(1 << (room - n) for n, count in enumerate(left) if count)
    taken: list[int] = []
    sizes: list[int] = []
    while free:
        gap, sequence = room, []
        while fitting := free & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            sequence.append(n)
            gap -= n
            left[n] -= 1
            if not left[n]:
                free ^= 1 << n
                mirror ^= 1 << (room - n)
        if gap and len(sequence) > 1:
            shortest = sequence[-1]
            for total in range(gap + shortest, shortest, -1):
                pairs = free & (mirror >> (room - total))
                if total % 2 == 0 and left[total // 2] == 1:
                    pairs &= ~(1 << (total // 2))  # it can't pair with itself
                if pairs:
                    longer = pairs.bit_length() - 1
                    sequence[-1:] = [longer, total - longer]
                    for n, change in ((longer, -1), (total - longer, -1), (shortest, 1)):
                        if left[n] == 0 or left[n] + change == 0:
                            free ^= 1 << n
                            mirror ^= 1 << (room - n)
                        left[n] += change
                    break
        taken += sequence
        sizes.append(len(sequence))
    # Pieces of equal length are interchangeable: hand them out in order.
    picked = np.array(taken, np.int64)
    number = np.repeat(np.arange(len(sizes)), sizes)
    before = np.cumsum(picked) - picked
    offset = before - before[np.cumsum(sizes, dtype=np.int64) - sizes][number] if len(sizes) else before
    places = np.empty((2, len(lengths)), np.int64)
    places[:, np.argsort(lengths, kind="stable")] = np.array([number, offset])[:, np.argsort(picked, kind="stable")]
    return places[0], places[1]


def pack(pieces: DataFrame, length: str = "length", room: int = ROOM) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most ``room`` tokens.

    Offsets have no gaps.  A null length counts as 0.  Columns that already have one
    of the two names are replaced.  All other columns should be narrow, as they
    travel with the pieces.
    """
    kept = pieces.drop("sequence_id", "offset")
    dealt = stored(kept.withColumn("_share", F.rand()), "pieces")
    groups = max(1, -(-dealt.count() // GROUP_PIECES))
    places = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sizes = rows.column(length).fill_null(0).to_numpy().astype(np.int64)
        number, offset = best_two_fit(sizes, room)
        number += key[0].as_py() * (GROUP_PIECES << 10)  # above any number of another group
        rows = rows.drop_columns(["_share", "_group"])
        return rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    grouped = dealt.withColumn("_group", F.floor(F.col("_share") * groups).cast("bigint")).groupBy("_group")
    return grouped.applyInArrow(place, StructType(kept.schema.fields + places.fields))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_table(spark, data_dir, "documents"), file.read())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
