"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: runs of numbers turn into one placeholder, units and
names into theirs. Windows of template words from each question are joined by hash with
those of the documents. What the placeholders stand for must agree: within an
occurrence, one value of the question always answers to one value of the text.
A document may hold a question several times with different values, so each
occurrence is judged by itself. Questions with too few words for a template, such as
sums, must occur word for word.

A fixed-size bit array of the questions' windows goes to every task first, so only
windows that a question may have enter the join.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import hashing
from playmart.session import stage_table

_U = np.uint64
WINDOW = 8
#: Bits of the array of known windows; its size is fixed.
FILTER_BITS = 1 << 23
#: Share of a question's windows that a document must have.
COVERAGE = 0.5
#: A window needs this many words besides placeholders.
PLAIN_WORDS = 4
#: Share of a question's values that must each answer to one value of the text.
STEADY = 0.8
#: An occurrence may have up to 2**DRIFT_BITS words more or fewer than the question.
DRIFT_BITS = 3
#: Units of measure and currencies, as words.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years mph kph percent dollar dollars cent cents euro euros usd eur gbp "
         "degree degrees celsius fahrenheit kelvin watt watts volt volts amp amps joule joules newton newtons")
_UNIT_HASHES = np.sort(hashing.scan([UNITS.encode()]).hashes)
_NUMBER, _UNIT, _NAME = hashing.mix(np.array([11, 12, 13], np.uint64))
#: Number of the form in which texts keep all their words; the others are templates without and with names.
VERBATIM = 2
#: In that form, signs of arithmetic are words, and a decimal point is part of its number.
_SIGN, _POINT = re.compile(rb"[-+*/^=<>%()|]"), re.compile(rb"(?<=[0-9])\.(?=[0-9])")
_BETWEEN = hashing.PUNCTUATION & ~np.isin(np.arange(256), np.frombuffer(b"\x01-+*/^=<>%()|", np.uint8))
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:;\n\"'(", np.uint8))


def _templates(texts: list[bytes | None], names: bool):
    """Template words of all texts, the values that fill placeholders (else 0), and where each text begins."""
    found = hashing.scan(texts, hashing.PUNCTUATION)
    words, data, start = found.hashes.copy(), found.data, found.start
    text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    number, unit = _DIGIT[data[start]], np.isin(words, _UNIT_HASHES)
    name = np.zeros(len(words), bool)
    if names:
        # A capital says nothing at the start of a text, line, sentence or quotation.
        opens = _STOP[data[np.maximum(start - 1, 0)]] | _STOP[data[np.maximum(start - 2, 0)]]
        name = _UPPER[data[start]] & ~opens & ~number & ~unit
        name[:1] = False
    values = np.where(number | unit | name, words, _U(0))
    words[unit], words[name], words[number] = _UNIT, _NAME, _NUMBER
    kept = np.ones(len(words), bool)
    # Numbers such as 3.50 or 1 000 fill one placeholder.
    kept[1:] = ~(number[1:] & number[:-1] & (text[1:] == text[:-1]))
    return words[kept], values[kept], text[kept]


def _verbatim(texts: list[bytes | None]):
    """All words of all texts, in the shape of ``_templates``."""
    found = hashing.scan([t and _SIGN.sub(rb" \g<0> ", _POINT.sub(b"\x01", t)) for t in texts], _BETWEEN)
    return found.hashes, np.zeros(len(found.hashes), np.uint64), np.repeat(np.arange(len(texts)), np.diff(found.offsets))


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    h = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        h = h * _U(0x9E3779B97F4A7C15) + words[i:i + len(h)]
    return hashing.mix(h + _U(width))


def _cut(id_name: str, widths: dict[int, list[int]], known=None):
    """Emit windows of every text: id, form, hash, place, width and what fills the placeholders.

    ``widths`` has the widths wanted for each form.
    With ``known``, a bit array, only windows that may be among the known ones
    come out. Without it, texts shorter than ``WINDOW`` come out as one window,
    and only texts without any template window come out verbatim.
    Places count template words from a start of the text's own, so that places in
    different texts are far apart.
    """
    def run(batches):
        bits = known.value if known else None
        for batch in batches:
            ids, texts = batch.column(id_name), batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in hashing.slices(texts):
                rows = []
                # Capitals tell names; the form without names ignores case, also of letters beyond A-Z.
                lowered = [t and t.decode(errors="replace").lower().encode() for t in texts[a:b]]
                usable = np.zeros(b - a, bool)
                for form in sorted(widths):
                    words, values, text = _verbatim(lowered) if form == VERBATIM else _templates(
                        texts[a:b] if form else lowered, form == 1)
                    plain = np.concatenate([[0], np.cumsum(values == 0)])
                    lengths = np.bincount(text, minlength=b - a)
                    first = np.cumsum(lengths) - lengths
                    for width in widths[form]:
                        if len(words) < width:
                            continue
                        h = _windows(words, width)
                        good = (text[width - 1:] == text[:len(h)]) & (
                            (form == VERBATIM) | (plain[width:] - plain[:len(h)] >= PLAIN_WORDS))
                        if bits is None:
                            good &= (lengths[text[:len(h)]] == width) | (width == WINDOW)
                            if form == VERBATIM:
                                good &= ~usable[text[:len(h)]]
                        else:
                            at = h & _U(FILTER_BITS - 1)
                            good &= (bits[at >> _U(6)] >> (at & _U(63))) & _U(1) == 1
                        found = np.flatnonzero(good)
                        if form != VERBATIM:
                            usable[text[found]] = True
                        starts = {t: (zlib.crc32(texts[a + t]) << 30) - int(first[t]) for t in set(text[found].tolist())}
                        for i in found.tolist():
                            filled = values[i:i + width]
                            t = int(text[i])
                            rows.append((ids[a + t].as_py(), form, int(h[i].view(np.int64)), starts[t] + i, width,
                                         filled[filled != 0].view(np.int64).tolist()))
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                                     [id_name, "form", "window", "place", "width", "filled"])
    return run


def _spots(shift):
    """The parts of a document that a window counts for, given its place in the text less that in the question.

    Windows of one occurrence share their shift, or nearly so if words were added or
    left out; two ranges overlap at every shift, so one of them holds the whole
    occurrence. The document as a whole also counts, for questions in scattered parts.
    """
    near = F.shiftright(shift, DRIFT_BITS)
    return F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in (
        (0, F.lit(0).cast("long")), (1, shift), (2, near), (2, near + 1))])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose question the document contains.

    Reads ``doc_id``, ``text`` and ``item_id``, ``text``. Returns doc_id, item_id,
    coverage (share of the item's windows found, at least ``COVERAGE``) and
    ``exact`` (in some occurrence, every placeholder holds the item's own value). An item shorter than
    a window is one window. An item without a window of ``PLAIN_WORDS`` words besides
    placeholders must occur word for word. Null and empty texts match nothing. Rows that share a
    doc_id count as one document.
    """
    schema = "{} long, form long, window long, place long, width long, filled array<long>"
    asked = stage_table(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _cut("item_id", {form: list(range(1 if form == VERBATIM else PLAIN_WORDS, WINDOW + 1)) for form in range(3)}), schema.format("item_id")), "windows")
    # At most FILTER_BITS / 64 numbers, however many questions there are.
    words = (asked.groupBy(F.shiftright(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("i"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(window & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words.column("i").to_numpy()] = words.column("bits").to_numpy()
    known = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
    widths = {}
    for r in asked.select("form", "width").distinct().collect():  # at most WINDOW for each form
        widths.setdefault(r["form"], []).append(r["width"])

    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut("doc_id", widths, known), schema.format("doc_id"))
    pairs = hits.select("doc_id", "form", "window", F.col("place").alias("there"), F.col("filled").alias("theirs")).join(
        asked.select("item_id", "form", "window", "place", F.col("filled").alias("ours")), ["form", "window"])
    spot = ["doc_id", "item_id", "form", "spot"]
    # Word for word means every window in its place, also one that the question repeats.
    verbatim = F.col("form") == VERBATIM
    part = F.when(verbatim, F.col("place")).otherwise(F.col("window"))
    pairs = stage_table(pairs.withColumn("spot", F.explode(_spots(F.col("there") - F.col("place")))).groupBy(*spot, part.alias("part")).agg(
        F.min(F.struct("theirs", "ours")).alias("w")), "leaks")
    total = asked.groupBy("item_id", "form").agg(F.count_distinct(part).alias("total"))
    found = (pairs.groupBy(spot).agg(F.count(F.lit(1)).alias("n")).join(total, ["item_id", "form"])
             .withColumn("coverage", F.col("n") / F.col("total")).where(F.col("coverage") >= COVERAGE)
             .where(~verbatim | ((F.col("coverage") == 1) & (F.col("spot.kind") == 1))))
    # A value of the question that answers to several values of the text is unsteady.
    value = F.explode_outer(F.arrays_zip("w.ours", "w.theirs")).alias("v")
    values = (pairs.select(*spot, value).groupBy(*spot, F.col("v.ours").alias("ours"))
              .agg(F.min("v.theirs").alias("low"), F.max("v.theirs").alias("high")))
    slots = values.groupBy(spot).agg(
        F.avg(F.when(F.col("low").eqNullSafe(F.col("high")), 1).otherwise(0)).alias("steady"),
        F.min(F.col("low").eqNullSafe(F.col("ours")) & F.col("high").eqNullSafe(F.col("ours"))).alias("exact"))
    # A question may match as it stands or only with its names replaced, and in several places; the best counts.
    return (found.join(slots, spot).where(F.col("steady") >= STEADY)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("exact").alias("exact")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark question, with all their columns."""
    own = F.xxhash64("text")
    # Once stored, the few leaks are known to be few, so Spark need not move the texts to drop them.
    leaks = stage_table(find_leaks(docs.select(own.alias("doc_id"), "text"), benchmark).select(
        F.col("doc_id").alias("_text")).distinct(), "leaked")
    return docs.join(leaks, own == F.col("_text"), "left_anti")
