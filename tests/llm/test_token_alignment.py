"""Alignment of two tokenizers against brute force. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rankfolio.llm import token_alignment
from rankfolio.llm.token_alignment import align_tokenizers

SCHEMA = "doc_id long, text string, row string, n_a int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def made_up_rows():
    rng = np.random.default_rng(4)
    words = ["the", "Größe", "unbelievable", "12345", "naïve\n", "  x", "日本語", "don't", "<|endoftext|>", "</s>", "a\tb", "🙂"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(40)]
    odd = [None, "", " ", "a", "has a ▁ mark", "\x00", "the " * 50, texts[0], "\n", "x" * 3000]
    return [(i, t) for i, t in enumerate(texts + odd)] + [(0, "the same id"), (None, "no id")]


def brute_force(rows, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    links, groups, sizes = [], [], []
    for _, text in rows:
        text = text or ""
        encoded = first.encode(" " + text, add_special_tokens=False)
        # characters that are split over tokens have no offsets of their own, so lengths come from the token's spelling
        a = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
        if not text or "▁" in text:
            a, b = [], []
        ends_a, ends_b = np.cumsum([n for _, n in a]).tolist(), np.cumsum([n for _, n in b]).tolist()
        common = sorted(set(ends_a) & set(ends_b))
        links.append([(a[ends_a.index(e)][0], b[ends_b.index(e)][0]) for e in common])
        parts, low = [], 0
        for e in common:
            parts.append("|".join(",".join(str(i) for (i, _), end in zip(side, ends) if low < end <= e)
                                  for side, ends in ((a, ends_a), (b, ends_b))))
            low = e
        groups.append(hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
        sizes.append((len(a), len(b)))
    count = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = [(doc, *size, len(found), len(found), sum(count[p] == highest[p[1]] for p in found), sum(count[p] for p in found), digest)
            for (doc, _), size, found, digest in zip(rows, sizes, links, groups)]
    return rows, [(a, b, n, n == highest[b]) for (a, b), n in count.items()]


def test_equals_brute_force(spark, files):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found, pairs = align_tokenizers(docs, *files)
    want, want_pairs = brute_force(rows, files)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, pairs.collect())) == sorted(want_pairs)


def test_parts_of_long_texts_are_encoded_as_the_whole(files, monkeypatch):
    text = " ".join(t for _, t in made_up_rows() if t and "▁" not in t).encode()
    pair = token_alignment.TokenPair(*files)
    whole = pair.encode(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 10)
    assert all(np.array_equal(a, b) and len(a) for a, b in zip(whole, pair.encode(text)))


def test_no_documents(spark, files):
    found, pairs = align_tokenizers(spark.createDataFrame([], SCHEMA), *files)
    assert found.collect() == [] and pairs.collect() == []
