"""Byte-level BPE encoding and decoding with a ready rank file.

Every task holds a small in-process DuckDB database with the merge table. A
recursive query starts from one row per byte of each distinct word, joins
neighbouring tokens to the merge table and contracts each word's leftmost pair
of the lowest rank until nothing merges. Decoding joins token positions to the
vocabulary and gathers the bytes in order. Words are encoded once per task and
their tokens put together per text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How texts are split before merging; merges never cross a piece.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. Pieces never reach past the end of a word, so texts are
# first cut here, quickly, and only distinct words see the whole pattern.
_BLANK = r"\t-\r \x85\xa0  -     　"
# Latin letters before a blank or an ASCII character that is no letter are a
# whole piece, so that a word is the same with and without a comma.
_CHUNKS = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[{_BLANK}!-@\[-`{{-~]|$)"
                     rf"| ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]")
_PIECES = regex.compile(PATTERN)

# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# Longer pieces contract all occurrences of their lowest pair in one step; one
# at a time would take as many steps as they have letters.
LONG_PIECE = 100
# Text taken at a time, and bytes of distinct pieces merged in one query: they
# bound a task's memory, whatever the sizes of batches and texts.
SLICE_BYTES = 1 << 20
MERGED_BYTES = 1 << 17

# A token's ``place`` packs its piece and its position there, so that one plain
# order serves all pieces; ``next`` packs the next token, of 24 bits, and its place. ``pair``
# packs the rank, the position and the next token's position, in this order, so
# that its minimum is the leftmost pair of the lowest rank. A piece that merges
# no more is put out once more as ``done``.
_MERGE_ONE = """
WITH RECURSIVE state AS (
  SELECT place, token, lead((place << 24) | token) OVER (ORDER BY place) AS next, false AS done
  FROM (SELECT (piece::BIGINT << 8) | pos AS place, token::BIGINT AS token FROM start)
  UNION ALL
  SELECT place, token, lead((place << 24) | token) OVER (ORDER BY place), done
  FROM (
    SELECT s.place, CASE WHEN (s.place & 255) = ((best.pair >> 8) & 255) THEN best.pair >> 16 ELSE s.token END AS token,
           best.pair IS NULL AS done
    FROM state s LEFT JOIN (
      SELECT s.place >> 8 AS piece, min((m.rank << 16) | ((s.place & 255) << 8) | ((s.next >> 24) & 255)) AS pair
      FROM state s JOIN merges m ON ((s.token << 24) | (s.next & 16777215)) = m.both
      WHERE (s.next >> 32) = (s.place >> 8) AND NOT s.done
      GROUP BY s.place >> 8) best ON (s.place >> 8) = best.piece
    WHERE NOT s.done AND (best.pair IS NULL OR (s.place & 255) <> (best.pair & 255))))
SELECT place >> 8 AS piece, token FROM state WHERE done ORDER BY place
"""

_MERGE_ALL = """
WITH RECURSIVE state AS (
  SELECT piece, pos, token, 0 AS step FROM start
  UNION ALL
  SELECT piece, (row_number() OVER (PARTITION BY piece ORDER BY pos))::INT, CASE WHEN taken THEN best ELSE token END::INT, step + 1
  FROM (
    SELECT *, lag(taken, 1, false) OVER (PARTITION BY piece ORDER BY pos) AS gone
    FROM (
      -- In a run of overlapping occurrences every other one is taken.
      SELECT *, rank = best AND (pos - coalesce(max(CASE WHEN rank IS DISTINCT FROM best THEN pos END)
                                                OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS taken
      FROM (
        SELECT s.*, m.rank, min(m.rank) OVER (PARTITION BY piece) AS best
        FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS next FROM state) s
        LEFT JOIN merges m ON s.token = m.first AND s.next = m.second)
      WHERE best IS NOT NULL))
  WHERE NOT gone)
SELECT piece, token FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
ORDER BY piece, pos
"""

_DECODE = """
SELECT text, string_agg(v.characters, '' ORDER BY t.pos) FROM tokens t JOIN vocabulary v USING (token) GROUP BY text
"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes and decodes within one Python process."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if max(self.ranks.values()) >= 1 << 24:
            raise ValueError("ranks of 2**24 or more are not supported")
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        first, second, rank = np.array(merges, np.int64).reshape(-1, 3).T
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        # Without a spill folder nothing is left behind on an executor's disk.
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._table("merges", first=first, second=second, both=(first << 24) | second, rank=rank)
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32),
                    characters=pa.array([t.decode("latin-1") for t in self.ranks]))
        self._forget()

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def merge(self, pieces: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and how many each has."""
        sizes = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        pos = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        self.db.register("start", pa.table({"piece": piece, "pos": pos.astype(np.int32),
                                            "token": self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]}))
        found = self.db.execute(query).fetchnumpy()
        self.db.unregister("start")
        return found["token"].astype(np.int32), np.bincount(found["piece"], minlength=len(pieces))

    def _learn(self, words: list[str]) -> None:
        """Encode new words and append their tokens to what is remembered."""
        split = [[p.encode() for p in _PIECES.findall(w)] for w in words]
        distinct = dict.fromkeys(p for pieces in split for p in pieces)
        # A piece that is a token as a whole needs no merging.
        tokens = {p: (self.ranks[p],) for p in distinct if p in self.ranks}
        for query, wanted in ((_MERGE_ONE, range(LONG_PIECE)), (_MERGE_ALL, range(LONG_PIECE, 1 << 40))):
            pieces = [p for p in distinct if p not in self.ranks and len(p) in wanted]
            turn = np.cumsum([len(p) for p in pieces]) // MERGED_BYTES
            for group in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(turn)) + 1) if pieces else []:
                some = [pieces[i] for i in group]
                flat, counts = self.merge(some, query)
                ends = np.cumsum(counts).tolist()
                flat = flat.tolist()
                tokens.update({p: flat[b - n:b] for p, b, n in zip(some, ends, counts.tolist(), strict=True)})
        ids = [t for pieces in split for p in pieces for t in tokens[p]]
        sizes = [sum(len(tokens[p]) for p in pieces) for pieces in split]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.tokens = np.append(self.tokens, np.array(ids, np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; none for a missing or empty one."""
        words = [_CHUNKS.findall(t or "") for t in texts]
        flat = [w for found in words for w in found]
        new = set(flat).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = set(flat)
        if new:
            self._learn(sorted(new))
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.append(0, np.cumsum(sizes))
        source = np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], sizes)
        per_text = np.append(0, np.cumsum([len(found) for found in words]))
        return pa.ListArray.from_arrays(pa.array(ends[per_text].astype(np.int32)), pa.array(self.tokens[source]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row's tokens stand for; empty for no tokens."""
        flat = ids.flatten()
        sizes = np.array(pc.fill_null(pc.list_value_length(ids), 0))
        self.db.register("tokens", pa.table({"text": np.repeat(np.arange(len(ids)), sizes),
                                             "pos": np.arange(len(flat)), "token": flat}))
        out = [b""] * len(ids)
        # One character stands for each byte: a token may end within a letter.
        for text, characters in self.db.execute(_DECODE).fetchall():
            out[text] = characters.encode("latin-1")
        self.db.unregister("tokens")
        return pa.array(out, pa.binary())


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    """One codec for each process and rank file, kept between batches."""
    return Codec(ranks)


def _slices(values: pa.Array, unit: int) -> list[pa.Array]:
    """Runs of rows of about ``SLICE_BYTES``, however long single rows are."""
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    total = np.cumsum(np.array(pc.fill_null(sizes, 0), np.int64) * unit)
    cuts = [0, *(np.flatnonzero(np.diff(total // SLICE_BYTES)) + 1).tolist(), len(values)]
    return [values.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file (under a megabyte for 50,000 tokens) to all executors."""
    return spark.sparkContext.broadcast(read_ranks(path))


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of ``text``, an array of ints; empty for NULL."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.concat_arrays([codec.encode(part.to_pylist()) for part in _slices(texts, 1)])

    return run.asNondeterministic()(text)  # keeps Spark from encoding once for each use


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes (binary) that an array of token ids stands for."""

    @F.arrow_udf("binary")
    def run(rows: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.concat_arrays([codec.decode(part) for part in _slices(rows, 4)])

    return run.asNondeterministic()(ids)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``decoded``, the bytes
    that these ids stand for. One Python process does both, where ``encode``
    followed by ``decode`` keeps two for each task."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        parts = []
        for part in _slices(texts, 1):
            ids = codec.encode(part.to_pylist())
            parts.append(pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return run.asNondeterministic()(text)
