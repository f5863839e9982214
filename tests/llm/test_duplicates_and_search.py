"""Near-duplicate components and nearest codes against brute force."""

import random

import numpy as np
import pytest
import xxhash

from hawkerlens.llm import hamming_search, simhash
from hawkerlens.operators import components

DOCS = "doc_id long, text string, lang string, fp int"


def plain_simhash(text):
    """The fingerprint bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(ids, linked):
    """Smallest id reachable, by flooding."""
    parent = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one Two three", "a b c d", "a b c d " * 9, "Ä b c d e É", "x y " * 40_000])
def test_fingerprint_equals_bitwise_count(text):
    assert simhash.simhash(text) == plain_simhash(text)


def test_spark_hash_is_the_same(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_links_join_all_fingerprints_within_four_bits(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(values)[:12]:
        for _ in range(rng.randrange(1, 7)):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                seed ^= 1 << bit
            values.add(seed)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    close = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 4]
    assert close
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {r.node: r.component for r in components.connected_components(simhash.fingerprint_links(prints, 4)).collect()}
    assert {v: found.get(v, v) for v in signed} == plain_components(signed, close)


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_dense_groups_keep_their_components_when_thinned(spark):
    rng = random.Random(8)
    linked = {(a, b) for group in range(5) for _ in range(300)
              for a, b in [sorted(rng.sample(range(group * 50, group * 50 + 40), 2))]}
    links = spark.createDataFrame(sorted(linked), "a long, b long")
    left = [tuple(r) for r in components.thinned(links).collect()]
    nodes = {n for pair in linked for n in pair}
    assert len(left) < 1.5 * len(nodes) < len(linked) / 2
    assert plain_components(nodes, left) == plain_components(nodes, linked)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == plain_components(nodes, linked)


@pytest.mark.parametrize("hot_share", [2, 1000])
def test_frequent_fingerprints_join_like_others(spark, monkeypatch, hot_share):
    monkeypatch.setattr(simhash, "_HOT_SHARE", hot_share)
    texts = ["the same text in most rows"] * 8 + ["another text found two times"] * 2 + ["and one text found once"]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {
        **{i: 0 for i in range(8)}, 8: 8, 9: 8, 10: 10}


def test_near_duplicates_with_odd_rows(spark):
    words = [f"word{i}" for i in range(400)]
    near = " ".join(words[:399] + ["changed"])
    rows = [(5, " ".join(words), "en", 1), (3, near, None, 1), (9, " ".join(words).upper(), "en", 1),
            (7, None, "en", 1), (2, "", "en", 1), (8, " \n", None, None), (None, " ".join(words), "en", 1),
            (4, "nothing like the others at all", "en", 1), (4, "nothing like the others at all", "en", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    prints = {i: plain_simhash(t) for i, t, *_ in rows if i is not None}
    close = [(a, b) for a in prints for b in prints if bin((prints[a] ^ prints[b]) % (1 << 64)).count("1") <= 4]
    expected = plain_components(prints, close)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    stay = [r.doc_id for r in kept.collect()]
    assert None not in stay and sorted(stay) == sorted(set(expected.values()))


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    copied, alone = "this text was copied to several rows", "nothing else is at all like these words"
    rows = [(None, copied), (None, copied), (1, "first of all a text with the lowest id"), (2, "first of all a text with the lowest id"),
            (2, alone), (7, "one more pair of equal rows here"), (7, "one more pair of equal rows here")]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([], "fp long"), 3)


@pytest.mark.parametrize("blocks", [1_000_000, 90])
def test_nearest_codes_equal_brute_force(spark, blocks):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63, 6)
    codes = [(i, int(centres[i % 6] ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 9), False)))) for i in range(300)]
    codes += [(1000 + i, codes[0][1]) for i in range(60)] + [(None, 1), (2000, None), codes[3]]
    table = spark.createDataFrame(codes, "id long, code long")
    queries = table.filter("id % 20 = 0")
    found = {}
    for r in hamming_search.nearest_codes(table, queries, 5, codes_per_block=blocks, queries_per_group=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.distance, r.neighbour_id))
    rows = {i: c for i, c in codes if i is not None and c is not None}
    expected = {q: [(n, *x) for n, x in enumerate(sorted(
        (bin((rows[q] ^ c) % (1 << 64)).count("1"), i) for i, c in rows.items() if i != q)[:5], 1)]
        for q in rows if q % 20 == 0}
    assert {q: sorted(v) for q, v in found.items()} == expected


def test_sign_code(spark):
    vectors = spark.createDataFrame([([1.0, -1.0, 2.0],), ([],), (None,), ([-1.0] * 63 + [1.0],), ([None, 3.0],)],
                                    "embedding array<float>")
    assert [r.c for r in vectors.select(hamming_search.sign_code().alias("c")).collect()] == [5, 0, 0, -2**63, 2]


def test_fewer_rows_than_asked(spark):
    table = spark.createDataFrame([(1, 5), (20, 4)], "id long, code long")
    assert [tuple(r) for r in hamming_search.nearest_codes(table, table.filter("id = 20")).collect()] == [(20, 1, 1, 1)]
    assert hamming_search.nearest_codes(table.limit(0), table.limit(0)).collect() == []
