"""Byte-level BPE: token ids of texts and texts from token ids, with NumPy and DuckDB in each task.

A split pattern cuts a text into pieces, which are encoded separately.  The
vocabulary becomes a table of mergeable token pairs.  The tokens of many pieces
lie in one array, where each piece's leftmost pair of least rank is contracted,
until no pair is left.  Very long pieces are encoded in blocks, which are then
joined exactly; DuckDB contracts their repetitive stretches.  Decoding looks up
the bytes of every token in order.

A task encodes each distinct piece once and remembers a bounded number of them.
The vocabulary is read on the driver and travels with the job, so executors need
no copy of the file.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text
from cellpulse.plans.tables import read_table

SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED = 150_000  # pieces a task keeps before it forgets those not in use
TOGETHER = 1_000_000  # bytes of text whose pieces are encoded together
CONTRACTED = 200_000  # bytes of new pieces contracted at once, which bounds the memory
APART = 1 << 30  # above any rank: two tokens that don't merge
# Longer pieces are encoded in blocks of this size.  Runs of one character often have tokens
# of 2, 4, 8... characters, and those of one to four bytes fit a block without a rest.
BLOCK = 192
SEAM = 4  # tokens on either side of a seam that are encoded anew at first
REPETITIVE = 1_000  # bytes from which a stretch around a seam must repeat itself

# One round for repetitive stretches: every occurrence of the least pair, left to right.
CONTRACT_LONG_SQL = """
CREATE OR REPLACE TEMP TABLE long_parts AS
WITH ranked AS (
  SELECT piece, pos, token, merges.rank
  FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS follower FROM long_parts)
  LEFT JOIN merges ON merges.pair = (token << 32) | follower
), hits AS (
  SELECT *, coalesce(rank = min(rank) OVER (PARTITION BY piece), false) AS hit,
         row_number() OVER (PARTITION BY piece ORDER BY pos) AS i
  FROM ranked
), runs AS (
  SELECT *, i - row_number() OVER (PARTITION BY piece, hit ORDER BY i) AS run FROM hits
), chosen AS (
  SELECT *, hit AND row_number() OVER (PARTITION BY piece, hit, run ORDER BY i) % 2 = 1 AS joins
  FROM runs
), marked AS (
  SELECT *, lag(joins, 1, false) OVER (PARTITION BY piece ORDER BY i) AS absorbed FROM chosen
)
SELECT piece, pos, if(joins, rank, token) AS token, joins FROM marked WHERE NOT absorbed
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: token bytes and their rank, which is the id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def default_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def mergeable_pairs(ranks: dict[bytes, int]) -> tuple[array, array]:
    """Every pair of tokens that merges, as one number, and the rank of the token it becomes."""
    pairs, merged = array("q"), array("q")
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            if token[:k] in ranks and token[k:] in ranks:
                pairs.append(ranks[token[:k]] << 32 | ranks[token[k:]])
                merged.append(rank)
    return pairs, merged


@cache
def _fast_split() -> re.Pattern:
    """``SPLIT`` for texts without characters above U+FFFF, for Python's faster ``re``."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def members(pattern: str) -> str:
        runs = (m[0] for m in regex.finditer(pattern + "+", plane))
        return "".join(f"{re.escape(r[0])}-{re.escape(r[-1])}" for r in runs)

    letter, number, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(
        f" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+"
        f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def _blocks(piece: bytes) -> list[bytes]:
    """A long piece cut into blocks; a space before it belongs to the first."""
    first = BLOCK + piece.startswith(b" ")
    return [piece[:first]] + [piece[i : i + BLOCK] for i in range(first, len(piece), BLOCK)]


class BytePairCodec:
    """Encodes and decodes texts; an in-memory DuckDB of one thread contracts repetitive stretches.

    ``encode`` also decodes the ids it finds, unless ``decoded`` is false.
    """

    def __init__(self, ranks: dict[bytes, int], merges: tuple[array, array] | None = None, decoded: bool = True):
        self.ranks = ranks
        self.decoded = decoded
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.fast_split = _fast_split()
        self.known: dict[str, bytes] = {}  # ids of pieces
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs, merged = map(np.array, merges or mergeable_pairs(ranks))
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)  # the last is no pair
        self.merged = np.append(merged[order], APART)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
        self.db.register("incoming", pa.table({"pair": pairs, "rank": merged}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def pieces(self, text: bytes) -> list[str]:
        beyond = text and np.frombuffer(text, np.uint8).max() >= 0xF0  # starts a character above U+FFFF
        return (self.split if beyond else self.fast_split).findall(text.decode())

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        raw = [p.encode() for p in pieces]
        ids = {p: self.ranks[p].to_bytes(4, "little") for p in raw if p in self.ranks}
        held = [p for p in raw if p not in ids]
        blocks = {p: _blocks(p) for p in held if len(p) > BLOCK}
        short = sorted({p for p in held if len(p) <= BLOCK}.union(*blocks.values()))
        ids |= zip(short, self._contract(short))
        ids |= zip(blocks, self._joined([[ids[b] for b in parts] for parts in blocks.values()]))
        self.known.update(zip(pieces, [ids[p] for p in raw]))

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as little-endian unsigned 32-bit integers."""
        found: list[bytes] = []
        start = held = 0
        for i, piece in enumerate([*pieces, None]):
            if i > start and (piece is None or held + len(piece) > CONTRACTED):
                found += self._contract_together(pieces[start:i])
                start, held = i, 0
            held += len(piece or b"")
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours become, or ``APART``."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], APART)

    def _contract_together(self, pieces: list[bytes]) -> list[bytes]:
        """Contract the leftmost pair of least rank in every piece at once, until none has a pair left."""
        number, sizes = np.arange(len(pieces)), np.array([len(p) for p in pieces])
        tokens = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._ranks(tokens, np.append(tokens[1:], 0))
        ranks[np.cumsum(sizes) - 1] = APART
        found = [b""] * len(pieces)
        while len(number):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), np.cumsum(sizes) - sizes)
            more = best < APART << 32
            stays = np.repeat(more, sizes)
            ids = tokens[~stays].astype("<u4").tobytes()
            ends = (4 * np.cumsum(sizes[~more])).tolist()
            for piece, start, end in zip(number[~more].tolist(), [0, *ends], ends):
                found[piece] = ids[start:end]
            place = best[more] & 0xFFFFFFFF
            tokens[place] = best[more] >> 32
            stays[place + 1] = False
            place = np.cumsum(stays)[place] - 1
            tokens, ranks = tokens[stays], ranks[stays]
            number, sizes = number[more], sizes[more] - 1
            ends = np.cumsum(sizes)
            ranks[place] = APART
            inner = place[place < ends - 1]
            ranks[inner] = self._ranks(tokens[inner], tokens[inner + 1])
            inner = place[place > ends - sizes]
            ranks[inner - 1] = self._ranks(tokens[inner - 1], tokens[inner])
        return found

    def _contract_repetitive(self, piece: bytes) -> bytes:
        """The same for one long piece that holds few different pairs."""
        start = pa.table(
            {"pos": np.arange(len(piece)), "token": self.single[np.frombuffer(piece, np.uint8)]}
        )
        self.db.register("start", start)
        self.db.execute(
            "CREATE OR REPLACE TEMP TABLE long_parts AS SELECT 0 AS piece, pos, token, true AS joins FROM start"
        )
        while self.db.execute("SELECT bool_or(joins) FROM long_parts").fetchone()[0]:
            self.db.execute(CONTRACT_LONG_SQL)
        found = self.db.execute("SELECT token FROM long_parts ORDER BY pos").fetchnumpy()
        return found["token"].astype("<u4").tobytes()

    def _joined(self, pieces: list[list[bytes]]) -> list[bytes]:
        """The token ids of pieces whose consecutive blocks were encoded one by one.

        Ids are a text's encoding exactly if every two neighbours are the encoding of
        their bytes.  So only a stretch around each seam is encoded anew, and it is
        wide enough once its first and last token stay as they were.
        """
        while any(len(blocks) > 1 for blocks in pieces):
            seams = [(blocks, k) for blocks in pieces for k in range(0, len(blocks) - 1, 2)]
            width = 4 * SEAM  # in bytes of ids
            while seams:
                around = [blocks[k][-width:] + blocks[k + 1][:width] for blocks, k in seams]
                texts = [b"".join([self.tokens[t] for t in array("I", stretch)]) for stretch in around]
                short = sorted({t for t in texts if len(t) <= REPETITIVE})
                anew = dict(zip(short, self._contract(short)))
                wider = []
                for (blocks, k), old, text in zip(seams, around, texts):
                    left, right = blocks[k], blocks[k + 1]
                    if text not in anew:
                        anew[text] = self._contract_repetitive(text)
                    new = anew[text]
                    starts = len(left) <= width or new[:4] == old[:4]
                    ends = len(right) <= width or new[-4:] == old[-4:]
                    if starts and ends:
                        blocks[k], blocks[k + 1] = left[:-width] + new + right[width:], None
                    else:
                        wider.append((blocks, k))
                seams, width = wider, 2 * width
            pieces = [[b for b in blocks if b is not None] for blocks in pieces]
        return [blocks[0] for blocks in pieces]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each little-endian run of 32-bit ids stands for; unknown ids stand for none."""
        return [b"".join(filter(None, map(self.tokens.get, array("I", i)))) for i in ids]

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, ...]]:
        """Per text, its ids as little-endian unsigned 32-bit integers, and the ids decoded if that is wanted."""
        found: list[tuple[bytes, ...]] = []
        group: list[list[str]] = []
        held = 0
        for text in [*texts, None]:
            if group and (text is None or held + len(text) > TOGETHER):
                used = set().union(*group)
                if len(self.known) > REMEMBERED:  # frequent pieces are among those in use
                    self.known = {p: self.known[p] for p in used.intersection(self.known)}
                new = used.difference(self.known)
                if new:
                    self._learn(sorted(new))
                ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in group]
                found += zip(ids, self.decode(ids)) if self.decoded else zip(ids)
                group, held = [], 0
            if text is not None:
                group.append(self.pieces(text))
                held += len(text)
        return found


def encode_texts(
    documents: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text: str = "text",
    decoded: bool = True,
) -> DataFrame:
    """``id_column``, ``token_ids`` and ``decoded`` of every row; no rows for an empty table.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, and
    ``decoded`` the bytes they decode to, unless that column isn't wanted.  A null
    text counts as empty and has no ids.  Special tokens are never produced; their
    strings are ordinary text.
    """
    merges = mergeable_pairs(ranks)  # once, not in every task

    def start():
        codec = BytePairCodec(ranks, merges, decoded)  # gone when the task ends, with all it remembers
        return lambda texts: [list(column) for column in zip(*codec.encode([t or b"" for t in texts]))]

    rows = documents.select(id_column, F.col(text).alias("_text"))
    return add_from_text(rows, "_text", "token_ids binary" + ", decoded binary" * decoded, start)


def decode_ids(
    tokens: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", token_ids: str = "token_ids"
) -> DataFrame:
    """``id_column`` and ``text``: the text that each row's token ids stand for; null: empty."""
    merges = mergeable_pairs(ranks)  # once, not in every task

    def start():
        codec = BytePairCodec(ranks, merges)  # gone when the task ends, with all it remembers
        return lambda ids: [[t.decode(errors="replace") for t in codec.decode([i or b"" for i in ids])]]

    rows = tokens.select(id_column, F.col(token_ids).alias("_ids"))
    return add_from_text(rows, "_ids", "text string", start)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    tokens = encode_texts(read_table(spark, data_dir, "documents"), default_ranks())
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
