"""Aligned tokens against a plain Python version. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from medallion.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def shown_bytes():
    """What each character of a byte-level vocabulary stands for."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def by_token(texts):
    """(n_a, n_b, n_groups, n_best, count_sum, groups) of each text, token by token."""
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    chars, all_groups = shown_bytes(), []
    for text in texts:
        encoded = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a = [(k, bytes(chars[c] for c in a_side.id_to_token(k))) for k in encoded.ids]
        b = []
        for k in b_side.encode(text or ""):
            piece = b_side.id_to_piece(k)
            b.append((k, bytes([int(piece[3:5], 16)]) if b_side.is_byte(k) else piece.replace("▁", " ").encode()))
        want = (" " + (text or "")).encode()
        groups, group, a_bytes, b_bytes = [], ([], []), 0, 0
        if text and b"".join(x for _, x in a) == want == b"".join(x for _, x in b):
            while a:
                side = a_bytes > b_bytes
                k, data = (b if side else a).pop(0)
                group[side].append(k)
                a_bytes, b_bytes = a_bytes + len(data) * (not side), b_bytes + len(data) * side
                while a_bytes > b_bytes:
                    k, data = b.pop(0)
                    group[1].append(k)
                    b_bytes += len(data)
                if a_bytes == b_bytes:
                    groups.append(group)
                    group = ([], [])
        all_groups.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in all_groups for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for groups in all_groups:
        found = [(counts[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        yield n_a, n_b, len(groups), sum(n == top for n, top in found), sum(n for n, _ in found), written


@pytest.mark.parametrize("steps", [1, 3, 7, 256])
def test_merged_pieces_equal_an_intersection(steps):
    rng = np.random.default_rng(steps)
    for a_size, b_size in [(0, 0), (0, 5), (5, 0), (1, 1), (50, 60), (400, 3), (1000, 900)]:
        a, b = (np.unique(rng.integers(1, 1500, n)) for n in (a_size, b_size))
        _, i, j = np.intersect1d(a, b, return_indices=True)
        got = alignment.merge_pieces(a, b, steps)
        assert (got[0].tolist(), got[1].tolist()) == (i.tolist(), j.tolist())


def test_groups_and_counts_equal_a_walk_over_tokens(spark):
    rng = random.Random(1)
    parts = ["the", "ing", " a", "Word", " ", "  ", "\n", "é", "漢字", "😀", "12", "'s", "!", "<|endoftext|>", "<s>", "<0x41>", "\0"]
    texts = ["".join(rng.choices(rng.sample(parts, 6), k=rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "a ▁ b", "ﬁ", "long text with words and 12 numbers. " * 3000, "ab" * 5000, texts[0], texts[0]]
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "k int, text string, groups string, n_best int")
    aligned = alignment.align(df, "text", f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    got = alignment.with_link_counts(aligned).orderBy("k").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups) for r in got] == list(by_token(texts))
    assert alignment.with_link_counts(aligned.limit(0)).count() == 0


def test_registered_columns(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = [
        (r.doc_id, a, b, n, n, best, total, hashlib.sha256(groups.encode()).hexdigest() if a else "")
        for r, (a, b, n, best, total, groups) in zip(rows, by_token([r.text for r in rows]))
    ]
    df = alignment.aligned_documents(spark, sf001)
    assert df.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, df.collect())) == sorted(want)
