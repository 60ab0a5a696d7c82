"""Token alignment against walking both tokenizers' ends over whole texts."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quayside.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def texts():
    """Made-up texts with odd white space, special tokens' names, scripts, copies, and what a tokenizer can't reproduce."""
    rng = random.Random(3)
    words = ["the", "Straße", "naïve,", "don't", "数据处理", "👍🏽", "x" * 90, "3.14", "<s>", "<|endoftext|>", "a\nb", "　", "end.", "thtion"]
    rows = [None, "", " ", "a  b ", " lead", "tail\n", "\x00", "one ▁ two", "▁", "é é", "<0x41>", "a b c"]
    return rows + [rng.choice([" ", " ", " ", "  ", "\n", " \t"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)] + ["same text"] * 5


def whole_texts():
    """For each text its counts, groups and links, without cutting it into parts."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as f:
        first = Tokenizer.from_str(definition := f.read())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    entries = alignment.byte_level_entries(definition), alignment.piece_entries(second)
    out = []
    for text in texts():
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        written = [b"".join(known[i] for i in ids) for known, ids in zip(entries, sides)]
        if not text or written != [f" {text}".encode()] * 2:
            out.append((0, 0, "", []))
            continue
        at, size, groups, links = [0, 0], [0, 0], [([], [])], []
        while at != [len(sides[0]), len(sides[1])]:
            side = int(size[1] < size[0] or at[0] == len(sides[0]))  # the side that is behind moves
            token = sides[side][at[side]]
            groups[-1][side].append(token)
            size[side] += len(entries[side][token])
            at[side] += 1
            if size[0] == size[1]:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        out.append((len(sides[0]), len(sides[1]), ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups[:-1]), links))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts())], "doc_id long, text string, links string, row int").repartition(3)


def test_groups_and_links(documents):
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, [divmod(link, 1 << 32) for link in r.links]) for r in alignment.align_tokens(documents).collect()}
    assert got == dict(enumerate(whole_texts()))


def test_link_counts_over_all_documents(documents):
    links = [links for *_, links in whole_texts()]
    counts = Counter(link for some in links for link in some)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {i: (len(some), sum(counts[link] == most[link[1]] for link in some), sum(counts[link] for link in some))
            for i, some in enumerate(links) if some}
    aligned = alignment.align_tokens(documents).withColumnRenamed("doc_id", "row")
    assert {r[0]: tuple(r)[1:] for r in alignment.link_counts(aligned, "row").collect()} == want


def test_empty_table(documents):
    assert alignment.link_counts(alignment.align_tokens(documents.limit(0)), "doc_id").count() == 0
