"""Align the tokens of two tokenizers over the same texts, and count which token ids stand for each other.

Both tokenizers cut a text's bytes, with a space before them, into tokens. Looking up, for each
token's start, the other side's token that covers it gives all overlaps. Where two overlapping tokens
end at the same byte, a group ends: the smallest stretch that both sides cut out. Within a group,
every token of one side is linked with every token of the other.

How often two ids are linked is counted over the whole corpus, as the number of documents that hold
the link. The most frequent pairs are sent to every task, as their number is bounded. Each other pair
occurs in a small share of the documents only, so that joining by pair loads all tasks alike.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.hashing import slices
from playmart.session import stage_table

#: Pairs that are sent to every task, at most.
FREQUENT_PAIRS = 1 << 18
#: Bytes of encoded words that a task keeps for reuse, about.
KEPT = 32 << 20
#: Bytes of text aligned at once; a longer text is aligned as a whole.
SLICE = 1 << 20
#: Token ids lie below this power of two.
ID_BITS = 20

#: New words that are encoded together.
TOGETHER = 256

_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
_WHITE_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_SPACE_RUNS = [c + " " for c in _WHITE_SPACE] + [" " + c for c in _WHITE_SPACE]


def words(text: str) -> list[str]:
    """Cut a text that begins with a space before every single space between two words."""
    if text.endswith(" ") or any(run in text for run in _SPACE_RUNS):
        return _BEFORE_WORD.split(text)
    return [" " + word for word in text[1:].split(" ")]


class Encoder:
    """Turns texts that begin with a space into token ids, given as joined 32-bit numbers.

    ``vocabulary`` holds the bytes of each id. Unless some token reaches from one word into the next,
    texts are encoded word by word, and a repeated word only once.
    """

    def __init__(self, vocabulary: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.vocabulary, self.encode = vocabulary, encode
        self.sizes = np.array([len(v) for v in vocabulary], np.int64)
        self.by_word = not any(_BEFORE_WORD.search(v.decode(errors="replace")) for v in vocabulary)
        self.known: dict[str, bytes | None] = {}
        self.kept = 0

    def _spelled(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text, or None where they do not spell it out."""
        ids = [np.array(i, np.int32) for i in self.encode(texts)]
        return [i if b"".join([self.vocabulary[x] for x in i.tolist()]) == t.encode() else None for i, t in zip(ids, texts)]

    def _learn(self, new: list[str]) -> None:
        # Encoding many words as one text is faster than calling the tokenizer for each. White space at a word's
        # edge could join with the next word's into one token, so such words are encoded by themselves.
        plain = [word for word in new if not (word[-1].isspace() or word[1].isspace())]
        apart = [word for word in new if word[-1].isspace() or word[1].isspace()]
        self.known.update((word, None if i is None else i.tobytes()) for word, i in zip(apart, self._spelled(apart)))
        runs = [plain[at:at + TOGETHER] for at in range(0, len(plain), TOGETHER)]
        for run, ids in zip(runs, self._spelled(["".join(run) for run in runs])):
            if ids is None:
                self.known.update((word, None if i is None else i.tobytes()) for word, i in zip(run, self._spelled(run)))
            else:
                ends = np.cumsum([len(word.encode()) for word in run])
                at = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")).tolist()]
                joined = ids.tobytes()
                self.known.update((word, joined[x:y]) for word, x, y in zip(run, at, at[1:]))
        self.kept += 200 * len(new) + 5 * sum(map(len, new))

    def __call__(self, texts: list[list[str]]) -> list[bytes | None]:
        """The ids of each text, given as its words, or None where the tokens do not spell it out."""
        if not self.by_word:
            return [None if ids is None else ids.tobytes() for ids in self._spelled(["".join(text) for text in texts])]
        if self.kept > KEPT:
            self.known, self.kept = {}, 0
        known = self.known
        self._learn([word for word in set(chain.from_iterable(texts)) if word not in known])
        found = [[known[word] for word in text] for text in texts]
        return [None if None in ids else b"".join(ids) for ids in found]


# A Python worker keeps its encoders, and the words they know, from one task to the next.
@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str) -> Encoder:
    """Encoder for a byte-level tokenizer file. Special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = tokenizer.get_vocab()
    vocabulary = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        vocabulary[i] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return Encoder(vocabulary, lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)])


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> Encoder:
    """Encoder for a SentencePiece model that itself puts a space before each text."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=model)
    vocabulary = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                  else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return Encoder(vocabulary, lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1))


def _tokens(side: str, encoded: list[bytes], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: the text's number, the token's place, id, first byte and end, counted over all texts."""
    ids = np.frombuffer(b"".join(encoded), np.int32)
    ends = np.cumsum(sizes[ids])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded]),
                         "start": ends - sizes[ids], f"id_{side}": ids, f"end_{side}": ends})


def shared_ends(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """The bytes at which tokens of both sides end, found among all overlaps of a token with one of the other side."""
    overlaps = pd.concat([pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")])
    ends = overlaps["end_a"].to_numpy()
    return _counted(ends[ends == overlaps["end_b"].to_numpy()])[0]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs. Faster than np.unique on nearly sorted values."""
    ranked = np.sort(values, kind="stable")
    first = np.flatnonzero(np.diff(ranked, prepend=-1))
    return ranked[first], np.diff(first, append=len(ranked))


def _digests(a: pd.DataFrame, b: pd.DataFrame, group_a, group_b, n_a, n_b, last, per_doc) -> list[str]:
    """SHA-256 of each text's groups, written as 'ids of a|ids of b;...'. """
    total = len(a) + len(b)
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    ids, marks = np.empty(total, np.int64), np.zeros(total, np.int8)
    ids[np.arange(len(a)) + before_b[group_a]] = a["id_a"]
    ids[np.arange(len(b)) + (before_a + n_a)[group_b]] = b["id_b"]
    ends = np.cumsum(n_a + n_b) - 1
    marks[ends - n_b] = 1
    marks[ends] = np.where(last, 3, 2)
    marks = pa.array([",", "|", ";", ""], pa.large_string()).take(pa.array(marks))
    joined = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), marks, pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    offsets, data = np.frombuffer(offsets, np.int64), memoryview(data)
    at = offsets[np.append(0, np.cumsum(per_doc))].tolist()
    return [hashlib.sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


def _pairs(a: pd.DataFrame, b: pd.DataFrame, group_a, group_b, doc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each text (its number, the pair, and its number of links), in order."""
    # Equal ids within a group are counted first, so that a long group of repeated tokens stays small.
    ids_a, times_a = _counted(group_a << ID_BITS | a["id_a"].to_numpy())
    ids_b, times_b = _counted(group_b << ID_BITS | b["id_b"].to_numpy())
    first_b = np.searchsorted(ids_b, np.arange(len(doc) + 1) << ID_BITS)
    group = ids_a >> ID_BITS
    reach = (first_b[1:] - first_b[:-1])[group]
    x = np.repeat(np.arange(len(ids_a)), reach)
    y = np.arange(len(x)) - np.repeat(np.cumsum(reach) - reach, reach) + first_b[group[x]]
    low = (1 << ID_BITS) - 1
    key = doc[group[x]] << 2 * ID_BITS | (ids_a[x] & low) << ID_BITS | ids_b[y] & low
    order = np.argsort(key)
    key, times = key[order], (times_a[x] * times_b[y])[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[first]
    return key >> 2 * ID_BITS, key & (1 << 2 * ID_BITS) - 1, np.add.reduceat(times, first) if len(first) else times


def align(encoded_a: list[bytes], encoded_b: list[bytes], sizes_a: np.ndarray, sizes_b: np.ndarray) -> dict:
    """Align the token ids of texts: their numbers of tokens and groups, the groups' digests, and linked id pairs."""
    n = len(encoded_a)
    a, b = _tokens("a", encoded_a, sizes_a), _tokens("b", encoded_b, sizes_b)
    ends = shared_ends(a, b)
    group_a, group_b = np.searchsorted(ends, a["end_a"]), np.searchsorted(ends, b["end_b"])
    n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    doc = a["doc"].to_numpy()[np.cumsum(n_a) - 1] if len(ends) else np.zeros(0, np.int64)
    tokens_a, tokens_b = np.bincount(a["doc"], minlength=n), np.bincount(b["doc"], minlength=n)
    digests = _digests(a, b, group_a, group_b, n_a, n_b, np.diff(doc, append=n) > 0, tokens_a + tokens_b)
    of, pair, times = _pairs(a, b, group_a, group_b, doc)
    return {"n_a": tokens_a, "n_b": tokens_b, "n_groups": np.bincount(doc, minlength=n),
            "digests": digests, "of": of, "pair": pair, "times": times}


def _aligned(files):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"]

    def run(batches):
        first, second = byte_level_encoder(files.value[0]), piece_encoder(files.value[1])
        for batch in batches:
            for x, y in slices(batch.column("text").cast(pa.binary()).to_pylist(), SLICE):
                texts = [words(" " + t) if t else None for t in batch.column("text")[x:y].to_pylist()]
                ids_a, ids_b = (iter(encoder([t for t in texts if t])) for encoder in (first, second))
                pairs = [(next(ids_a), next(ids_b)) if t else (None, None) for t in texts]
                pairs = [(b"", b"") if None in p else p for p in pairs]
                found = align([p[0] for p in pairs], [p[1] for p in pairs], first.sizes, second.sizes)
                ends = np.searchsorted(found["of"], np.arange(len(texts) + 1)).astype(np.int32)
                linked = pa.StructArray.from_arrays([pa.array(found["pair"]), pa.array(found["times"])], ["pair", "times"])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[x:y], *(pa.array(found[c]) for c in ("n_a", "n_b", "n_groups", "digests")),
                    pa.ListArray.from_arrays(pa.array(ends), linked)], columns)
    return run


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align every text's tokens under a byte-level tokenizer (a) and a SentencePiece model (b).

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``; the
    numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links ``n_links``; ``n_best``, links
    found in as many documents as any link of the same a id; ``count_sum``, over all links the number of
    documents that hold the link; and ``groups_sha256``, a digest of the aligned ids. A text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no tokens: its numbers are 0, its digest ''.
    Repeated rows count as documents of their own.
    """
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    aligned = docs.select("doc_id", "text").mapInArrow(
        _aligned(files), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                         "pairs array<struct<pair: long, times: long>>")
    aligned = stage_table(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")
    links = aligned.select("row", F.inline("pairs"))

    counts = stage_table(links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "pair_counts")
    counts = counts.withColumn("id_a", F.shiftright("pair", ID_BITS))
    most = counts.groupBy("id_a").agg(F.max("documents").alias("most"))
    ranked = counts.join(most, "id_a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    # No more than FREQUENT_PAIRS pairs can each hold this share of all documents' links.
    least = counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0] / FREQUENT_PAIRS
    frequent = F.broadcast(ranked.where(F.col("documents") >= least))
    rare = ranked.where(F.col("documents") < least)

    def sums(linked: DataFrame) -> DataFrame:
        return linked.groupBy("row").agg(F.sum("times").alias("links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("top"),
                                         F.sum(F.col("times") * F.col("documents")).alias("held"))
    both = sums(links.join(frequent, "pair")).unionByName(sums(links.join(frequent, "pair", "left_anti").join(rare, "pair")))
    totals = both.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("links", "top", "held")])
    none = F.lit(0).cast("long")
    return aligned.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.coalesce("links", none).alias("n_links"), F.coalesce("top", none).alias("n_best"),
        F.coalesce("held", none).alias("count_sum"), "groups_sha256")
