"""Token sequences in a random training order that any reader can resume.

Texts become token ids, laid end to end and cut into sequences of one length.
A keyed permutation gives every sequence its slot in the training order: a
Feistel network over the next power of four, walked on while it leaves the
range, so no table of random numbers has to be stored or sorted. Shards hold a
fixed number of slots of fixed size, so slot s lies in shard s // slots, at byte
(s % slots) * stride.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import hashing
from playmart.operators.numbering import number_rows

_U = np.uint64
ROUNDS = 6
#: How the rank files' tokens split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of ``index`` (0 to n - 1) in the permutation of ``n`` numbers that ``key`` names."""
    half = _U(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (_U(1) << half) - _U(1)
    keys = hashing.mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15) + _U(key & (2**64 - 1)))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (hashing.mix(right + k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= _U(n)]
    return out.astype(np.int64)


def byte_encoder() -> Callable[[str], np.ndarray]:
    """Token ids that are the UTF-8 bytes of a text."""
    return lambda text: np.frombuffer(text.encode(), np.uint8).astype(np.uint16)


def rank_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """Token ids by a file of byte-pair ranks (``base64-token rank`` lines).

    Most words repeat, so each piece from one space to the next is encoded once
    per task. Splitting there changes nothing: no token holds a space after its first character,
    except in runs of white space, and texts with these are encoded whole.
    """
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                               mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}).encode_ordinary
    known: dict[str, bytes] = {}

    def run(text: str) -> np.ndarray:
        pieces = text.split(" ")
        out = []
        for i, piece in enumerate(pieces):
            ids = known.get(piece) if i else None
            if ids is None:
                if not piece or piece[0].isspace() or piece[-1].isspace():
                    return np.array(encode(text), np.uint16)
                ids = np.array(encode(" " + piece if i else piece), np.uint16).tobytes()
                if i:
                    if len(known) > 500_000:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.uint16)
    return run


def _sequences(length: int, end: int, ranks) -> Callable[[Iterator], Iterator]:
    """Lay a task's texts end to end and cut them; only the last sequence of a task is filled up."""
    def run(batches):
        encode = rank_encoder(ranks.value) if ranks else byte_encoder()
        rest = np.empty(0, np.uint16)
        stop = np.array([end], np.uint16)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 200):
                parts = [rest]
                for text in texts.slice(at, 200).to_pylist():
                    parts += [encode(text or ""), stop]
                ids = np.concatenate(parts)
                whole = len(ids) // length
                if whole:
                    yield _rows(ids[:whole * length].reshape(whole, length))
                rest = ids[whole * length:]
        if len(rest):
            yield _rows(np.append(rest, np.full(length - len(rest), end, np.uint16))[None])
    return run


def _rows(sequences: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sequences], pa.binary())], ["tokens"])


def _place(n: int, key: int, slots: int):
    def run(batches):
        for batch in batches:
            slot = permute(batch.column("position").to_numpy(), n, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot // slots), pa.array(slot), batch.column("tokens")],
                                             ["shard", "slot", "tokens"])
    return run


def _join(batches):
    """Put each shard's sequences, which come in slot order, into one value."""
    shard, first, parts = None, None, []
    row = lambda: pa.RecordBatch.from_arrays([pa.array([x]) for x in (shard, first, len(parts), b"".join(parts))],
                                             ["shard", "first_slot", "n_sequences", "tokens"])
    for batch in batches:
        for s, slot, tokens in zip(*(c.to_pylist() for c in batch.columns)):
            if s != shard:
                if parts:
                    yield row()
                shard, first, parts = s, slot, []
            parts.append(tokens)
    if parts:
        yield row()


def training_shards(docs: DataFrame, key: int, length: int = 1024, slots: int = 1024, ranks: bytes | None = None,
                    end: int | None = None) -> DataFrame:
    """All texts as shards of token sequences in the order that ``key`` names.

    Reads ``text``; a null text counts as empty. Each text is followed by the
    ``end`` id (by default the first id that the vocabulary leaves free). Without ``ranks``,
    the content of a byte-pair rank file, ids are UTF-8 bytes. Returns one row
    per shard: shard, first_slot, n_sequences and tokens, the ids as
    little-endian 16-bit numbers. All shards but the last hold ``slots`` sequences.
    Write the result as Parquet, where ``read_from`` resumes at any slot, or with ``write_shard_files``.
    """
    if end is None:
        end = len(ranks.split(b"\n")) - ranks.endswith(b"\n") if ranks else 256
    shared = docs.sparkSession.sparkContext.broadcast(ranks) if ranks else None
    numbered = number_rows(docs.select("text").mapInArrow(_sequences(length, end, shared), "tokens binary"))
    n = numbered.count()
    placed = numbered.mapInArrow(_place(n, key, slots), "shard long, slot long, tokens binary")
    return placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(
        _join, "shard long, first_slot long, n_sequences long, tokens binary")


def write_shard_files(shards: DataFrame, path: str) -> None:
    """Write each shard as one file of nothing but its sequences, uncompressed, in the folder ``shard=`` and its number.

    Slot s starts at byte (s % slots) * 2 * length of the file of shard s // slots, so any reader can seek to it.
    """
    # A text file holds the bytes of its rows; the one row's line end comes after the last sequence.
    raw = shards.select(F.col("tokens").cast("string").alias("value"), "shard")
    raw.write.partitionBy("shard").option("compression", "none").text(path)


def read_from(shards: DataFrame, slot: int, length: int = 1024, slots: int = 1024) -> DataFrame:
    """Sequences from ``slot`` on, in order: columns slot and tokens. Earlier shards are not read."""
    stride = 2 * length
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_sequences") - 1)).alias("i")
    rows = shards.where(F.col("shard") >= slot // slots).select("first_slot", "tokens", step)
    return (rows.select((F.col("first_slot") + F.col("i")).alias("slot"),
                        F.expr(f"substring(tokens, cast(i * {stride} + 1 as int), {stride})").alias("tokens"))
            .where(F.col("slot") >= slot).orderBy("slot"))
