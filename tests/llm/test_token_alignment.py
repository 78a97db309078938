"""Token alignment against a plain walk over both tokenizers' byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import duckdb
import pytest
import sentencepiece
import tokenizers

from feedworks.llm import jobs, token_alignment


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    bpe = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
    alphabet = {chr(c): c for c in shown}
    alphabet |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}

    def both(text: str):
        a = [(i, bytes(alphabet[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = b" " + text.encode()
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])

    return both


def groups(a: list, b: list) -> list[tuple[list[int], list[int]]]:
    found, at, left, right = [], [0, 0], [], []
    a, b = a[::-1], b[::-1]
    while a or b:
        side = int(at[0] > at[1])
        number, text = (a, b)[side].pop()
        (left, right)[side].append(number)
        at[side] += len(text)
        if at[0] == at[1]:
            found.append((left, right))
            left, right = [], []
    return found


def expected(texts: list[tuple], sides) -> list[tuple]:
    rows, held = [], Counter()
    for doc, text in texts:
        a, b = sides(text) if text else ([], [])
        found = groups(a, b)
        links = Counter((x, y) for left, right in found for x in left for y in right)
        held.update(links.keys())
        rows.append((doc, len(a), len(b), found, links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    result = []
    for doc, n_a, n_b, found, links in rows:
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        result.append((
            doc, n_a, n_b, len(found), links.total(), sum(n for p, n in links.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in links.items()), hashlib.sha256(shown.encode()).hexdigest() if found else "",
        ))
    return sorted(result, key=repr)


#: Made-up texts: marks of tokenizers, odd white space, long runs, letters that need several bytes.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "a"), (4, "a"), (None, "ab ab"), (6, "<|endoftext|></s><0x41> ok"),
    (7, "two  spaces\tand\n\nlines "), (8, "x" * 3001), (9, "▁ already marked"), (10, "naïve Straße 漢字テスト 🙂🙂‍↕️"),
    (11, "é decomposed"), (12, "1234567890" * 30), (13, "\x00 null"), (14, "=-" * 500 + "==" * 501), (15, "ﬁne ½"),
]


@pytest.mark.parametrize(("at_once", "listed", "sent"), [(1 << 20, 64, 10**6), (40, 0, 0)])
def test_odd_texts(spark, sides, monkeypatch, at_once, listed, sent):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in ODD], "doc_id bigint, text string, row int, pairs string")
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    got = token_alignment.alignment_report(docs, *files).collect()
    assert sorted(map(tuple, got), key=repr) == expected(ODD, sides)
    assert token_alignment.alignment_report(docs.limit(0), *files).collect() == []
    # Batches and large groups are settled inside the tasks, so they are tried here directly.
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", listed)
    monkeypatch.setattr(token_alignment, "BYTES_AT_ONCE", at_once)
    a, b = (kind(open(f, "rb").read()) for kind, f in zip(
        (token_alignment.ByteLevelTokenizer, token_alignment.PieceTokenizer), files, strict=True))
    import numpy as np

    lengths = [np.array([len(x) for x in t.bytes]) for t in (a, b)]
    texts = [t for _, t in ODD]
    rows = []
    for start, length in token_alignment._slices([len(t or "") for t in texts]):
        rows += token_alignment._align(texts[start:start + length], a, b, *lengths).to_pylist()
    for text, row in zip(texts, rows, strict=True):
        found = groups(*sides(text)) if text else []
        links = Counter((x << 32) + y for left, right in found for x in left for y in right)
        assert dict(zip(row["pairs"], row["links"], strict=True)) == links


def test_documents(spark, odd_dir, sides):
    docs = duckdb.execute(f"SELECT doc_id, text FROM '{odd_dir}/documents.parquet'").fetchall()
    got = jobs.token_alignment(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, sides)
