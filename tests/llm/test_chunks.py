"""Words are looked up once by a worker. All texts are made up for the tests."""

import base64
import os
import random
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import byte_pairs, chunks

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def definition(name: str) -> str:
    with open(os.path.join(VOCABULARIES, name)) as f:
        return f.read()


@needs_vocabulary
@pytest.mark.parametrize("name", FILES)
def test_a_known_word_is_not_looked_up_again(name, monkeypatch):
    real, looked_up = Tokenizer.from_str(definition(name)), []

    def encode_batch_fast(texts, **options):
        looked_up.extend(texts)
        return real.encode_batch_fast(texts, **options)

    counted = SimpleNamespace(normalizer=real.normalizer, pre_tokenizer=real.pre_tokenizer, encode=real.encode, encode_batch_fast=encode_batch_fast,
                              model=SimpleNamespace(tokenize=lambda word: looked_up.append(word) or real.model.tokenize(word)))
    monkeypatch.setattr(chunks, "Tokenizer", SimpleNamespace(from_str=lambda _: counted))
    encode = chunks.library_encode(definition(name), 100)
    encode([" größe", " house", "été", ".", " a,", " a."])
    looked_up.clear()
    encode([" größe,", " house.\nété", " größe.", " house,"])
    assert looked_up == []


@needs_vocabulary
@pytest.mark.parametrize("name", FILES)
def test_words_and_lines_equal_the_library(name):
    rng, tokenizer = random.Random(5), Tokenizer.from_str(definition(name))
    tokenizer.encode_special_tokens = True
    bits = ["a", "It", "'s", "'", "ß", "É", "ñ", "ÿ", "×", "µ", "ª", "é", "Σ", "İ", "\n", "\n", " ", "\t", "\r", ".", ",", "!?", "7", "<|endoftext|>", " ", "ö"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(20_000)] + ["".join(x) for x in product(bits, repeat=2)]
    ids, ends = chunks.library_encoder(definition(name))(pa.array(texts))
    for text, got in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_merged_words_are_remembered_between_batches(monkeypatch):
    ranks = "\n".join(f"{base64.b64encode(bytes([b])).decode()} {b}" for b in range(256)).encode()
    merged, merge = [], byte_pairs.merge
    monkeypatch.setattr(byte_pairs, "merge", lambda pieces, ranks: merged.append(len(pieces)) or merge(pieces, ranks))
    encode = byte_pairs.rank_encoder(ranks)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(x) for x in product(letters, letters, letters, letters[:4])]
    for mark in ",.":
        encode(pa.array([" ".join(f"{word}{mark}" for word in words)]))
    assert merged[0] >= len(words) and sum(merged[3:]) <= 2
