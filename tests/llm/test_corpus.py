"""Corpus operators against plain restatements of their rules, on small invented rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import (byte_pairs, components, exact_dedup, packing, quality, sharding, simhash, substring_dedup, token_files,
                          url_rules, vector_links)

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")


def texts():
    """Made-up documents: copies, near copies, shared passages, odd white space, empty and null texts, one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = some(60), some(300)
    rows = [None, "", " ", "one two", "One Two", "a  b\n\n c ", "x" * 5000, " ".join(some(20_000)), " ".join(["again"] * 120)]
    rows += [" ".join(base)] * 5 + [" ".join(base).upper()]
    for i in range(12):
        changed = list(base)
        changed[20 * i] = "changed"
        rows += [" ".join(changed), " ".join(some(30) + passage + some(10)), " ".join(some(80))]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark):
    schema = "doc_id long, text string, id long, score double, part int"  # names that the operators use inside
    return spark.createDataFrame([(i, text, -i, None, 1) for i, text in texts()], schema).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def least_reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5), *((100, i) for i in range(101, 160))]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = least_reachable({i for link in links for i in link}, links)
    assert got == {i: c for i, c in want.items() if i != 5}


def test_golomb_code_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5], np.unique(rng.integers(0, 1 << 48, 5000)), np.arange(100)):
        assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(np.array(values, np.uint64))).tolist() == list(values)


def test_exact_groups(documents, nothing):
    groups = defaultdict(list)
    for i, text in texts():
        groups[(text or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_groups(documents).collect()} == want
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_repeated_rows_and_missing_ids_share_a_decision(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == {
        (1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}


def test_near_groups(documents, nothing):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in texts()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = least_reachable(prints, links)
    assert {r[0]: tuple(r)[1:] for r in simhash.near_groups(documents).collect()} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert simhash.near_groups(nothing).count() == 0


def test_copies_go_by_row_whatever_their_ids(spark):
    rng = random.Random(9)
    long = [str(rng.random()) for _ in range(400)]
    near = " ".join([*long, "end"])
    rows = [(1, "a"), (2, "a"), (1, "b"), (None, "c"), (None, "c"), (3, "d"), (3, "d"), (None, "a"), (4, " ".join(long)), (None, near), (4, near)]
    left = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(2, "a"), (1, "b"), (None, "c"), (3, "d"), rows[8], rows[10]])
    rows = [(5, rows[8][1]), (4, near), (None, near), (4, "unlike"), (None, "other"), (None, "other")]
    left = corpus_pipeline.dissimilar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(4, near), (4, "unlike"), (None, "other")])


def test_repeated_passages_go(documents, nothing):
    seen, want = {}, {}
    for i, text in texts():
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        want[i] = len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
    whole, cut = substring_dedup.split_repeats(documents)
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in cut.collect()} == {i: w for i, w in want.items() if w[1]}
    assert {r.id: r.words_sha256 for r in whole.collect()} == {
        i: hashlib.sha256(w[2].encode()).hexdigest() for i, w in want.items() if not w[1]}
    assert all(part.count() == 0 for part in substring_dedup.split_repeats(nothing))


def test_repeated_id_with_a_cut_and_a_whole_text(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage), (2, f"{passage} end"), (2, "another text")]
    whole, cut = substring_dedup.split_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.id, r.n_words) for r in whole.collect()) == [(1, 60), (2, 2)]
    assert [(r.id, r.kept) for r in cut.collect()] == [(2, "end")]


def test_shards_hold_equal_bytes(documents, nothing):
    rows = sharding.assign_shards(documents, 4).collect()
    sizes, slots, held = dict((i, len((text or "").encode()) + 8) for i, text in texts()), defaultdict(list), Counter()
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.text_crc32 == zlib.crc32((dict(texts())[r.doc_id] or "").encode())
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    assert len(rows) == len(sizes) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - sum(sizes.values()) / 4 <= max(sizes.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_written_shards_keep_every_row(spark, documents, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(documents, path, 4)
    assert spark.read.parquet(path).select("doc_id").distinct().count() == len(texts())


def test_url_rules(spark):
    urls = ["http://a.com/", "http://a.com", "https://WWW.example.com/en/x?q", "http://example.com/en/", "http://x.example.com/en/a#b",
            "http://example.com/de/", "http://net/es/", "http://b.net/fr/", "http://b.net/frx", "http://notcom/", "http://.com/", "com/", "", None,
            "http://example.com:80/en/", "http://a.com/", "x://com./"]
    rules = [*url_rules.CRAWL_RULES, ("com", None, "block"), (None, "/", "block")]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
                               spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.CRAWL_RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert got.count() == len(urls)


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    rows = [(i, (centre + 0.05 * rng.normal(size=16) if i % 3 else rng.normal(size=16)).tolist(), i % 2) for i in range(80)]
    rows += [(80, None, 1), (81, [0.0] * 16, 1), (82, [float("nan")] * 16, 1), (83, [None] * 16, 1), (84, rows[1][1], None), (85, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:80]}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    counts, least = Counter(i for link in links for i in link), least_reachable(range(86), links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r)[1:] for r in vector_links.similar_vectors(frame).collect()}
    assert got == {i: (counts[i], least[i], i == least[i]) for i in range(86)}
    assert vector_links.similar_vectors(frame.limit(0)).count() == 0


def test_copies_of_a_vector_count_without_being_compared(spark, monkeypatch):
    """Made-up vectors: one that 3000 rows hold, 3000 rows of a near one, one far from both, and the first under another label."""
    monkeypatch.setattr(vector_links, "PAIRS_AT_ONCE", 1)
    one, near, far = [1.0, 0.0, 0.5, 0.0], [1.0, 0.0, 0.52, 0.01], [-1.0, 3.0, 0.0, 0.0]
    rows = [(i, near if i % 2 else one, "a") for i in range(6000)] + [(6000, far, "a"), (6001, one, "b"), (None, one, "a")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = {r[0]: tuple(r)[1:] for r in vector_links.similar_vectors(frame).collect()}
    assert got == {i: (5999, 0, i == 0) for i in range(6000)} | {6000: (0, 6000, True), 6001: (0, 6001, True), None: (0, None, True)}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("!!" if i % 2 else "") for _ in range(40))) for i in range(300)]
    frame = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_quality(frame, quality.fit_quality(frame, labels)).collect()}
    assert all((scored[i] > 0.5) == (i % 2 == 0) for i in range(200, 300)) and scored[300] == scored[301]
    assert quality.score_quality(frame, quality.fit_quality(frame, labels.limit(0))).where("score <> 0.5").count() == 0


def test_all_documents_stay_without_usable_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    held_out = [r.doc_id for r in docs.where(quality.held_out()).collect()]
    for name, labels in {"none": [], "nulls": [(1, None), (None, 1)], "held-out": [(i, 1) for i in held_out]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.good_documents(spark, docs, str(tmp_path / name)).count() == 20


def test_long_words_count_whole(monkeypatch):
    monkeypatch.setattr(quality, "SLICE", 100)
    word = random.Random(6).randbytes(1234).translate(None, b" \t\n\r\v\f")
    marked, model = b"<" + word + b">", np.random.default_rng(6).normal(size=quality.BUCKETS + 2).astype(np.float32)
    want = [zlib.crc32(part) % quality.BUCKETS for part in [marked, *(marked[i:i + n] for n in (2, 3, 4) for i in range(len(marked) - n + 1))]]
    features, weights = quality.document_features(word)
    assert dict(zip(features.tolist(), weights.tolist())) == pytest.approx({f: n / len(want) for f, n in Counter(want).items()})
    assert quality.WordScores(model)[word] == pytest.approx(model[want].mean(dtype=np.float64))


def test_quality_of_texts_without_spaces(spark):
    """Made-up texts that only differ after their first 900 bytes."""
    rng = random.Random(8)
    rows = [(i, "的" * 300 + "".join(rng.choice("天地玄黄" if i % 2 else "宇宙洪荒") for _ in range(300))) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_quality(frame, quality.fit_quality(frame, labels)).collect()}
    assert all((scored[i] > 0.5) == (i % 2 == 1) for i in range(80, 120))


def test_byte_pairs_merge_the_lowest_rank_first():
    """Against rescanning after every merge, with invented ranks in which a new pair may outrank older ones."""
    rng = random.Random(3)
    for _ in range(60):
        pairs = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))).encode() for _ in range(40)}, key=lambda _: rng.random())
        ranks = {token: rank for rank, token in enumerate([*(bytes([b]) for b in range(256)), *pairs])}
        pieces = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 15))).encode() for _ in range(30)]
        for piece, ids in zip(pieces, byte_pairs.merge(pieces, ranks), strict=True):
            parts = [bytes([b]) for b in piece]
            while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                _, i = min(found)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            assert np.frombuffer(ids, np.uint32).tolist() == [ranks[part] for part in parts]


@needs_vocabulary
def test_byte_pairs_equal_the_library(documents, nothing):
    with open(os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=byte_pairs.read_ranks(f.read()), special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(documents)).collect()}
    for i, text in texts():
        assert list(got[i].token_ids) == library.encode_ordinary(text or "") and bytes(got[i].decoded).decode() == (text or "")
    assert byte_pairs.encode_texts(nothing).count() == 0


def test_id_coder_round_trip():
    rng = np.random.default_rng(4)
    for ids in ([], [7], [3] * 5000, rng.zipf(1.3, 300_000) % 50_000):
        ids = np.array(ids, np.uint32)
        coded = token_files.encode_ids(ids)
        assert (token_files.decode_ids(coded) == ids).all()
    middle = len(coded) // 2
    with pytest.raises(ValueError):
        token_files.decode_ids(coded[:middle] + bytes([coded[middle] ^ 1]) + coded[middle + 1:])


def library_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts()}


@needs_vocabulary
def test_token_files_hold_the_stream(spark, documents, nothing, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "ids"))
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}, 0
    for i, ids in library_ids("byte_bpe_50k.json").items():
        assert got[i].start == start and np.frombuffer(got[i].token_bytes, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(nothing, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@needs_vocabulary
def test_packing_places_every_piece_once(documents, nothing):
    rows, sequences = packing.pack_documents(documents, 256).collect(), defaultdict(list)
    want = {(i, at // 256): (at, len(ids[at:at + 256]), zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
            for i, ids in library_ids("word_bpe_49k.json").items() for at in range(0, len(ids), 256)}
    assert {(r.doc_id, r.piece): (r.start, r["length"], r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(nothing).count() == 0


def test_quality_scores_leave_other_columns_alone(spark):
    """Also where a column has a name that could serve inside."""
    rows = [(1, "good words", 5), (2, None, None)]
    model = np.zeros(quality.BUCKETS + 2, np.float32)
    scored = quality.score_quality(spark.createDataFrame(rows, "_text int, text string, other int"), model)
    assert [tuple(r) for r in scored.orderBy("_text").collect()] == [(*row, 0.5) for row in rows]
