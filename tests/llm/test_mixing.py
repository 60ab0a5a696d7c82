"""The mix of sources against its promises, on small invented documents."""

from collections import defaultdict

import pytest

from quayside.llm import mixing
from quayside.llm.ordering import numbered


def rows():
    """Made-up documents: a hot source, a null one, one without words, repeated rows, null ids and texts."""
    out = [(i, " ".join(["w"] * (i % 40 + 1)), "b" if i % 3 else "a") for i in range(600)]
    out += [(i, "one  two\tthree\n", None) for i in range(600, 620)] + [(1000 + i, None, "empty") for i in range(3)]
    return out + [(7, "again and again", "é")] * 4 + [(None, "no id", "é"), (None, None, "é")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows()], "doc_id long, text string, source string, place string").repartition(5)


def expected_targets():
    sizes = defaultdict(int)
    for _, text, source in rows():
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not full:
            return sizes, targets | share
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
        open_ -= full


def test_sources_come_near_their_targets(documents):
    got = mixing.mix_documents(documents).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.size) for r in got if r.doc_id) == sorted(
        (False, i, len((t or "").split())) for i, t, _ in rows() if i)
    sizes, targets = expected_targets()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_reruns_agree_however_rows_are_dealt(documents):
    again = mixing.mix_documents(documents.repartition(2))
    assert mixing.mix_documents(documents).exceptAll(again).count() == 0


def test_empty_table(documents):
    assert mixing.mix_documents(documents.limit(0)).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000).selectExpr("id", "id % 7 as of").repartition(9), ["of", "id"]).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.place)] == sorted(range(1000), key=lambda i: (i % 7, i))
    assert {r.place for r in rows} == set(range(1000))
