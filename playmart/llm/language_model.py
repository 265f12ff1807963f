"""Log-probabilities of texts under a language model of word sequences learned from the corpus.

The model is a weighted automaton. Its states are the root and the sequences of
up to ``order`` - 1 words, meaning "these words were just read". A state has an arc for each
word seen after it in the training texts, weighted by a smoothed probability, and a
failure arc to the state without its first word; the root's arcs are the words alone. With c(u) and c(u w)
counts in the training texts, p(w) the probability from the state that the failure arc leads to and k ``SMOOTHING``:

    arc        (c(u w) + k p(w)) / (c(u) + k)
    failure    k / (c(u) + k)

so the probabilities after each state sum to one. A text is read once from left to right.

The automaton is as large as the corpus, so no task holds it whole. Texts are
kept in chunks; each chunk asks for the states and arcs it needs, words and longer sequences being
dealt out to buckets by hash. A bucket adds up the counts of all chunks and
answers each, and every chunk then runs its texts through its own part.
A chunk asks once however often a word occurs in it, so frequent words weigh
no more than rare ones, and it asks only buckets that hold some of its words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import hashing
from playmart.session import stage_table

SMOOTHING = 200.0
#: Bytes of text in a chunk, and bytes of text for each bucket.
CHUNK_BYTES, BUCKET_BYTES = 8 << 20, 16 << 20
_END = hashing.mix(np.array([1], np.uint64))[0]


def _chunks(batches):
    """Pack rows of doc_id, held_out, text into one row per chunk."""
    def pack(ids, held, texts):
        data = pa.array(texts, pa.large_binary())
        sink = pa.BufferOutputStream()
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "held_out": pa.array(held, pa.bool_()), "text": data})
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        raw = sink.getvalue().to_pybytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([sum(map(len, texts))]), pa.array([zstandard.compress(raw, 3)])], ["bytes", "data"])

    ids, held, texts, size = [], [], [], 0
    for batch in batches:
        rows = zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                   batch.column("text").cast(pa.binary()).to_pylist())
        for doc, out, text in rows:
            ids.append(doc)
            held.append(out)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield pack(ids, held, texts)
                ids, held, texts, size = [], [], [], 0
    if ids:
        yield pack(ids, held, texts)


class _Chunk:
    """A chunk's tokens, its distinct words and longer sequences, and where each token finds its own.

    ``runs`` holds the sequences of 2 to ``order`` words that end at each token, one length after the other.
    """

    def __init__(self, data: bytes, buckets: int, order: int):
        table = pa.ipc.open_stream(zstandard.decompress(data)).read_all()
        self.ids, held = table.column("doc_id"), table.column("held_out")
        self.held = held.to_numpy()
        texts = table.column("text").to_pylist()
        words, sizes = [], []
        for a, b in hashing.slices(texts):
            h, offsets = hashing.word_hashes(texts[a:b])
            words.append(np.insert(h, offsets[1:], _END))
            sizes.append(np.diff(offsets) + 1)
        tokens, self.sizes = np.concatenate(words), np.concatenate(sizes)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.words = self._dealt(tokens, buckets)
        runs, run = [np.empty(0, np.uint64)], tokens
        for _ in range(order - 1):
            run = hashing.mix(self.before(run) * np.uint64(3) + tokens)
            runs.append(run)
        self.runs = self._dealt(np.concatenate(runs), buckets)

    def before(self, values: np.ndarray) -> np.ndarray:
        """What the token before each one has; 0 where a text starts."""
        out = np.roll(values, 1)
        out[self.first] = 0
        return out

    @staticmethod
    def _dealt(keys: np.ndarray, buckets: int):
        """Distinct keys ordered by bucket, each key's place there, and where each bucket begins."""
        unique, place = hashing.distinct(keys)
        bucket = (unique % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return unique[order], back[place], np.searchsorted(bucket[order], np.arange(buckets + 1))

    def counts(self, place: np.ndarray, size: int) -> np.ndarray:
        """How often the training texts of this chunk have each key."""
        training = np.repeat(~self.held, self.sizes)
        training = np.tile(training, len(place) // len(training))
        return np.bincount(place[training], minlength=size).astype(np.uint32)


def _pack(keys: np.ndarray, buckets: int) -> bytes:
    """Five bytes for each key: within a bucket, forty more bits tell sequences apart."""
    keys = keys // np.uint64(buckets)
    return keys.astype(np.uint32).tobytes() + (keys >> np.uint64(32)).astype(np.uint8).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 5
    return np.frombuffer(data, np.uint32, n).astype(np.uint64) | (
        np.frombuffer(data, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32))


def _ask(buckets: int, order: int):
    def run(batches):
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("data").to_pylist()):
                c = _Chunk(data, buckets, order)
                words, at, edges = c.words
                runs, run_at, run_edges = c.runs
                n, m = c.counts(at, len(words)), c.counts(run_at, len(runs))
                rows = [(b, chunk, words[i:j].tobytes(), n[i:j].tobytes(), _pack(runs[k:l], buckets), m[k:l].tobytes())
                        for b, (i, j, k, l) in enumerate(zip(edges, edges[1:], run_edges, run_edges[1:])) if j > i or l > k]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                 ["bucket", "chunk", "words", "n", "runs", "m"])
    return run


def _totals(keys: list[np.ndarray], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Each chunk's keys with their counts over all chunks."""
    unique, place = hashing.distinct(np.concatenate(keys))
    given = np.frombuffer(b"".join(counts), np.uint32)
    total = np.bincount(place, weights=given, minlength=len(unique)).astype(np.int64)
    ends = np.cumsum([0, *map(len, keys)])
    answer = total[place].astype(np.uint32 if total.max(initial=0) < 2**32 else np.uint64)
    return [answer[a:b].tobytes() for a, b in zip(ends, ends[1:])], total


def _answer(table: pa.Table) -> pa.Table:
    column = lambda name: table.column(name).to_pylist()
    words, total = _totals([np.frombuffer(w, np.uint64) for w in column("words")], column("n"))
    runs, _ = _totals([_unpack(p) for p in column("runs")], column("m"))
    n = table.num_rows
    once = lambda value: pa.array([int(value)] + [0] * (n - 1), pa.int64())
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "words": pa.array(words, pa.binary()),
                     "runs": pa.array(runs, pa.binary()), "tokens": once(total.sum()), "types": once((total > 0).sum())})


def _counted(answers: pa.Table, name: str, edges: np.ndarray) -> np.ndarray:
    """The counts that the buckets sent, in order. A bucket sends 64-bit numbers only where some count needs them."""
    parts = [np.zeros(0)]
    for bucket, data in zip(answers.column("bucket").to_pylist(), answers.column(name).to_pylist()):
        if n := int(edges[bucket + 1] - edges[bucket]):
            parts.append(np.frombuffer(data, f"u{len(data) // n}").astype(np.float64))
    return np.concatenate(parts)


def _read_through(buckets: int, order: int, tokens: int, types: int):
    """Run a chunk's texts through the part of the automaton that the buckets sent."""
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _SCORES.empty_table()
        c = _Chunk(chunk.column("data")[0].as_py(), buckets, order)
        answers = answers.sort_by("bucket")
        alone = _counted(answers, "words", c.words[2])[c.words[1]]
        longer = _counted(answers, "runs", c.runs[2])[c.runs[1]].reshape(order - 1, len(alone))
        root = (alone + 1) / (tokens + 1.0 * (types + 1))
        read = np.arange(len(alone)) - np.repeat(c.first, c.sizes)  # words of the text before this one
        weight, state = root, alone
        for words, seen in enumerate(longer, 1):
            # A text's first words have no longer state behind them.
            weight = np.where(read < words, weight, (seen + SMOOTHING * weight) / (c.before(state) + SMOOTHING))
            state = seen
        add = lambda x: np.add.reduceat(x, c.first)
        return pa.table([c.ids.combine_chunks(), pa.array(c.held), pa.array(c.sizes), pa.array(add((alone > 0).astype(np.int64))),
                         pa.array(np.full(len(c.sizes), tokens)), pa.array(add(np.log10(root))),
                         pa.array(add(np.log10(weight)))], schema=_SCORES)
    return run


_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """Learn from the documents where ``held_out`` is false, and score all of them.

    Reads ``doc_id`` and ``text``; a null text counts as empty, a null
    ``held_out`` as false. ``order`` is the number of words in the longest sequences that are counted, 1 or more. Tokens are the words between white space, A-Z
    lower-cased, and one end of text. Returns one row per input row: doc_id,
    held_out, n_tokens, n_known (tokens that the training texts have),
    train_tokens, base_score (base-10 logarithm of the text's probability from
    words alone) and score (from the whole automaton).
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    packed = (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
              .mapInArrow(_chunks, "bytes long, data binary").withColumn("chunk", F.monotonically_increasing_id()))
    chunks = stage_table(packed, "chunks")
    size = chunks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    asked = chunks.select("chunk", "data").mapInArrow(
        _ask(buckets, order), "bucket long, chunk long, words binary, n binary, runs binary, m binary")
    answers = stage_table(asked.groupBy("bucket").applyInArrow(
        _answer, "chunk long, bucket long, words binary, runs binary, tokens long, types long"), "counts")
    tokens, types = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    return chunks.select("chunk", "data").groupBy("chunk").cogroup(
        answers.select("chunk", "bucket", "words", "runs").groupBy("chunk")).applyInArrow(
        _read_through(buckets, order, tokens, types),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
