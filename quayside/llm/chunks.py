"""Tokenise batches of texts part by part, each distinct part once.

A single space between two characters that are not white space always starts a new token in
the tokenizers used here, so a text can be cut there, each part encoded by itself, and the
ids put together again. Words recur: a batch has far fewer distinct parts than words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Parts that one Python worker remembers between batches (about 60 MB), and words and marks that they are made of (about 110 MB).
REMEMBERED = 200_000
REMEMBERED_WORDS = 600_000
ROWS = 1024
TOGETHER = 128  # texts that the library encodes at once; its results are many times larger than the ids

#: A word of Latin letters and the punctuation behind it, which any pattern used here splits just there.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"( ?[{LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class ChunkEncoder:
    """Texts to token ids, equal to encoding each text in one go.

    ``encode`` turns a list of strings into their ids, as bytes of unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's end; a null text has none."""
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        parts, unit = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().astype(np.int64)
        cuts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        firsts, at = np.unique(unit[cuts[:-1]], return_inverse=True)
        # A text in which a space touches other white space, or an end, is encoded whole.
        odd = np.array([not part or part[0].isspace() or part[-1].isspace() for part in parts], bool)
        whole = np.flatnonzero(np.add.reduceat(odd[unit], cuts[:-1])) if len(texts) else np.empty(0, np.int64)
        coded = [*self._after_space(parts), *self._encode([parts[i] for i in firsts]), b"",
                 *self._encode([texts[int(i)].as_py() for i in whole])]
        unit[cuts[:-1]] = len(parts) + at
        nothing = len(parts) + len(firsts)
        for n, text in enumerate(whole):
            unit[cuts[text]:cuts[text + 1]] = nothing
            unit[cuts[text]] = nothing + 1 + n

        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        table, counts = np.frombuffer(b"".join(coded), np.uint32), sizes[unit]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[unit] - (ends - counts)
        ids = table[np.repeat(shift, counts) + np.arange(len(counts) and ends[-1])]
        return ids, ends[cuts[1:] - 1]

    def _after_space(self, parts: list[str]) -> list[bytes]:
        ids = list(map(self._known.get, parts))
        new = [i for i, known in enumerate(ids) if known is None]
        for i, coded in zip(new, self._encode([f" {parts[i]}" for i in new])):
            ids[i] = coded
            if len(self._known) < REMEMBERED:
                self._known[parts[i]] = coded
        return ids


def encoded_texts(encode: ChunkEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Batches of (id, text) as the ids of rows, their token ids in a row, and where each row's begin and end."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            tokens, ends = encode(rows.column(1))
            yield rows.column(0), tokens, np.concatenate(([0], ends))


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkEncoder:
    """Encoder by the ``tokenizers`` library from a tokenizer's JSON definition; no special tokens."""
    return ChunkEncoder(library_encode(definition, REMEMBERED_WORDS))


def library_encode(definition: str, remembered: int = 0) -> Callable[[list[str]], list[bytes]]:
    """Strings to their ids, as bytes of unsigned 32-bit integers; the ids of so many words are remembered."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def written(text: str) -> str:
        """How the tokenizer writes a text of one pre-token before it looks up merges."""
        return tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)[-1][0]

    table = {letter: written(chr(letter)) for letter in range(256) if re.match(f"[{LETTERS}]", chr(letter))}
    table[ord(" ")] = written(" a")[:-1]
    line_end = array("I", tokenizer.encode("\n", add_special_tokens=False).ids).tobytes()
    known: dict[str, bytes] = {}

    def merged(word: str) -> bytes:
        ids = array("I", [t.id for t in tokenizer.model.tokenize(word.translate(table))]).tobytes()
        if len(known) < remembered:
            known[word] = ids
        return ids

    def of_words(texts: list[str]) -> bytes | None:
        """Ids of lines that are a plain word each; none if there are others."""
        coded = []
        for text in texts:
            if not (plain := PLAIN.fullmatch(text)):
                return None
            word, marks = plain.groups()
            ids = known.get(word) or merged(word)
            coded.append(ids + (known.get(marks) or merged(marks)) if marks else ids)
        return line_end.join(coded)

    def encode(texts: list[str]) -> list[bytes]:
        coded = [of_words(text.split("\n")) for text in texts]
        others = [i for i, ids in enumerate(coded) if ids is None]
        for at in range(0, len(others), TOGETHER):
            some = others[at:at + TOGETHER]
            for i, found in zip(some, tokenizer.encode_batch_fast([texts[i] for i in some], add_special_tokens=False)):
                coded[i] = array("I", found.ids).tobytes()
        return coded

    return encode
