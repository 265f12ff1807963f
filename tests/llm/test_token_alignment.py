"""Aligned tokens equal a plain Python alignment of every document by itself."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from playmart.llm.token_alignment import Encoder, align_tokens, byte_level_encoder, piece_encoder, words

FOLDER = Path(os.environ.get("TOKENIZER_DIR", "absent"))
pytestmark = pytest.mark.skipif(not FOLDER.is_dir(), reason="TOKENIZER_DIR names no folder")


@pytest.fixture(scope="module")
def files():
    return (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def plain(files):
    """Groups of one text as lists of (a ids, b ids), from whole-text encodings and sets of ends."""
    tokenizer = Tokenizer.from_str(files[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    spelling = byte_level_encoder(files[0]).vocabulary

    def spell(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = [(i, spelling[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, spell(i)) for i in pieces.encode(text)]
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
            return []
        ends = []
        for side in (a, b):
            at, out = 0, []
            for i, s in side:
                at += len(s)
                out.append((at, i))
            ends.append(out)
        out, low = [], 0
        for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
            out.append(tuple([i for e, i in side if low < e <= end] for side in ends))
            low = end
        return out
    return groups


TEXTS = ["", None, "one", "Two  spaces", " leading", "trailing ", "tab\tand\nline ends\n", "naïve café – “quoted”", "数学の問題です。",
         "<|endoftext|> </s> <s> are plain text", "👩‍👩‍👧 emoji", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, "a b   c", "x\x00y\x1cz",
         "ﬁ ligature ① ", "it's 12345.678 == 90%", "word " * 50 + "end"]


def expected(rows, plain):
    found = [plain(text) for _, text in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in found]
    held = Counter(pair for c in links for pair in c)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    out = []
    for (doc_id, _), g, c in zip(rows, found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        out.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(c.values()),
                    sum(n for p, n in c.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in c.items()),
                    hashlib.sha256(text.encode()).hexdigest() if g else ""))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_equals_plain_python(spark, data, files, plain, monkeypatch, frequent):
    from playmart.llm import token_alignment
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.read.parquet(str(data / "sf0.001" / "documents.parquet")).select("doc_id", "text").limit(60).collect()
    rows = [(r["doc_id"], r["text"][:2000]) for r in docs] + [(1000 + i, t) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id"), (1, "same id"), (1, "same id")]
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, pair long").repartition(4)
    assert sorted(map(tuple, align_tokens(df, *files).collect()), key=str) == expected(rows, plain)


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_words_join_to_text():
    for text in [" " + t for t in TEXTS if t]:
        assert "".join(words(text)) == text
    assert words(" a bc  d\n e f") == [" a", " bc  d\n e", " f"]


def test_tokens_across_words():
    """Made-up vocabulary with a token over two words: texts are encoded whole."""
    encoder = Encoder([b" a b", b" a", b" b"], lambda texts: [[0] if t == " a b" else [1] for t in texts])
    assert not encoder.by_word
    assert encoder([[" a", " b"], [" c"]]) == [b"\0\0\0\0", None]


def test_white_space_at_text_edges(files):
    """Made-up texts that begin and end with no-break spaces, which one token can join across two texts."""
    encoder = byte_level_encoder(files[0])
    texts = [f" x{i} \xa0" for i in range(50)] + [f" \xa0y{i}" for i in range(50)]
    whole = [ids.tobytes() for ids in encoder._spelled(texts)]
    assert encoder([words(t) for t in texts]) == whole
