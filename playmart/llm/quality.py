"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from texts labelled good and bad. Every
text is compressed with each, block by block, as a dictionary helps most where a
stretch begins; so a long text is judged like the short ones it could be cut into.
The difference of the two sizes over their sum says which examples it resembles. A logistic curve fitted on other labelled
texts turns this, with the compressed share of the text, into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled texts of each kind that the dictionaries are built from, whole.
EXAMPLES = 1500
#: Bytes of text that are compressed at a time.
BLOCK = 4096
#: Labelled texts of each kind that the curve is fitted on, whole.
CALIBRATION = 3000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of bad and good examples, and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def _blocks(text: bytes) -> list[bytes]:
    return [text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    data = [block for t in texts for block in _blocks(t.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"\n".join(data)[-DICTIONARY_BYTES:]


def _features(texts: list[bytes | None], compressors) -> np.ndarray:
    out = np.zeros((len(texts), 4))
    for i, t in enumerate(texts):
        if t:
            bad, good = (sum(len(c.compress(block)) for block in _blocks(t)) for c in compressors)
            share = (bad + good) / (2 * len(t))
            out[i] = 1, 20 * (bad - good) / (bad + good), max(0.0, 0.3 - share) * 20, 20 / (20 + len(t))
        else:
            out[i, 0] = 1
    return out


def _compressors(dictionaries):
    plain = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
    for d in dictionaries:
        data = zstandard.ZstdCompressionDict(d)
        data.precompute_compress(level=LEVEL)
        yield zstandard.ZstdCompressor(dict_data=data, **plain)


def _measure(dictionaries):
    def run(batches):
        tools = list(_compressors(dictionaries))
        for batch in batches:
            x = _features(batch.column("text").cast(pa.binary()).to_pylist(), tools)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("label")],
                                             ["x", "label"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, with a slight pull towards zero."""
    def loss(w):
        z = x @ w
        return (weight * (np.logaddexp(0, z) - y * z)).sum() + 0.05 * w @ w

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and abs(step).max() > 1e-9:
            step /= 2
        w = w + step
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Fit on a bounded sample of the labelled documents for which ``usable`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    left out. At most ``EXAMPLES`` + ``CALIBRATION`` documents of each label are
    used, chosen by a hash of doc_id. Without labels of both kinds every text
    scores the share of good ones, or 0.5.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("quality").cast("long").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == q).orderBy(F.xxhash64("doc_id", F.lit(6)), "doc_id")
              .limit(EXAMPLES + CALIBRATION) for q in (0, 1)]
    # The sample is bounded by the limits above, so it fits a broadcast at any table size.
    sample = docs.select("doc_id", "text").where("text <> ''").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(EXAMPLES + CALIBRATION)) < EXAMPLES
    texts = {0: [], 1: []}
    for r in sample.where(part).select("label", "text").toLocalIterator():
        texts[r["label"]].append(r["text"])
    total = sum(counts.values())
    if not texts[0] or not texts[1]:
        share = min(max(counts.get(1, 0) / total, 0.01), 0.99) if total else 0.5
        return QualityModel((b"", b""), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    dictionaries = (_dictionary(sorted(texts[0])), _dictionary(sorted(texts[1])))
    rows = sample.where(~part).select("text", "label").mapInArrow(
        _measure(dictionaries), "x array<double>, label long").toArrow()
    if not rows.num_rows:
        return QualityModel(dictionaries, np.array([0.0, 1.0, 0.0, 0.0]))
    x, y = np.array(rows.column("x").to_pylist()), rows.column("label").to_numpy()
    # Both labels are sampled alike; weights bring back their true shares.
    weight = np.array([counts[q] / max(1, (y == q).sum()) for q in (0, 1)])[y] * len(y) / total
    return QualityModel(dictionaries, _logistic(x, y, weight))


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is good.

    Empty and null texts get the curve's value for no evidence. All columns of
    ``docs`` are kept, but for one called ``name``, which is replaced; only ``text`` is looked at.
    """
    docs = docs.drop(name)
    columns = docs.columns

    def run(batches):
        tools = list(_compressors(model.dictionaries)) if any(model.dictionaries) else None
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            x = _features(texts, tools) if tools else np.eye(1, 4).repeat(len(texts), 0)
            score = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(score)], [*columns, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
