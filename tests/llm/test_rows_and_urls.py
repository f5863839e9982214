"""Sharding, packing, URL rules and mixing against plain versions."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hawkerlens.llm import mixing, packing, queries, sharding, url_filter


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_its_inverse(n):
    out = sharding.permute(np.arange(n), n, seed=7)
    assert sorted(out) == list(range(n))
    assert (sharding.permute(out, n, seed=7, inverse=True) == np.arange(n)).all()
    if n > 100:
        assert (sharding.permute(np.arange(n), n, seed=8) != out).any()


def test_shards_are_even_and_computable(spark):
    rows = [(i * 3, f"t{i}") for i in range(205)] + [(None, "x"), (3, "t1"), (3, "t1")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.assign_shards(df, "doc_id", 40, seed=1).collect()
    assert len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(r.slot)
        assert sharding.row_number_at(r.shard, r.slot, len(rows), 40, 1) == r.row_number
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    again = sharding.assign_shards(df.repartition(7), "doc_id", 40, seed=1).collect()
    place = lambda found: sorted((r.doc_id or -1, r.text, r.shard, r.slot) for r in found)
    assert place(again) == place(placed)
    assert sharding.assign_shards(df.limit(0), "doc_id", 40).collect() == []


def test_written_shards_hold_whole_rows_in_order(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(30)], "doc_id long, text string")
    placed = sharding.assign_shards(df.select("doc_id"), "doc_id", 4)
    sharding.write_shards(df, placed, "doc_id", str(tmp_path / "shards"))
    one = spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    assert [r.slot for r in one] == list(range(len(one))) and all(r.text == f"text {r.doc_id}" for r in one)


TEXTS = ["", " ", "plain words, here", "a  b   c\n\n d \n \n e\t\tf", "It's we'll 'tis", "naïve Ünï—code 東京 🙂🙂", "<|endoftext|>",
         "x y   z", "ctl\x1c \x1d!\x1f a", "tail  ", "\n\n", "1234 5,678.9 $$$ ###", "word " * 5000, "a" * 5000]


def test_tokens_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    encoder = packing.PartEncoder(open(queries.byte_vocabulary(), "rb").read())
    rng = random.Random(1)
    mixed = ["".join(rng.choice([" ", "  ", "\n", "\t", "ab", "C", "!", "é", "7", "'s", " "]) for _ in range(60)) for _ in range(300)]
    for text in TEXTS + mixed + mixed[:5]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_keeps_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (50, None), (2, TEXTS[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, queries.byte_vocabulary(), capacity=64, open_sequences=3).collect()
    encoder = packing.PartEncoder(open(queries.byte_vocabulary(), "rb").read())
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        by_doc.setdefault(p.doc_id, []).append(p)
        assert p.offset == sum(by_sequence.setdefault(p.sequence_id, []))
        by_sequence[p.sequence_id].append(p.length)
        assert len(p.ids) == 4 * p.length
    assert max(map(sum, by_sequence.values())) <= 64
    for doc_id, text in rows:
        if doc_id == 2:
            continue
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        assert b"".join(p.ids for p in own) == encoder.encode(text or "") + bytes(4)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.length == 64 for p in own[1:])
    assert len(by_doc[2]) == 2


def test_sequences_are_nearly_full():
    rng = random.Random(2)
    pieces = [(i, bytes(4 * rng.choice([rng.randrange(1, 2049), rng.randrange(1, 300)]))) for i in range(4000)]
    sequences = list(packing.pack_pieces(iter(pieces), 2048, 256))
    assert sorted(p[0] for s in sequences for p in s) == list(range(4000))
    assert len(sequences) <= 1.01 * sum(len(p[1]) for p in pieces) / 4 / 2048 + 1


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("org", "/fr/x", "block"), ("a.b.org", "", "block"), (None, "/", "block"), ("net", "/", "allow")]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_url_rules_equal_a_scan_of_all_rules(spark):
    urls = ["http://x.net/", "http://x.net", "http://EXAMPLE.net/en/1", "https://www.example.net/en", "http://example.com/de/a/b/c",
            "http://example.com/den", "http://notexample.com/de/", "https://t.org/fr/x1?q=/", "https://t.org/fr/y", "http://a.b.org",
            "http://z.a.b.org#f", None, "", "no scheme", "://", "http://net/a", "http://a.net/://b.com/", "http://x.net?u=/en/",
            "http://" + "a." * 3000 + "net/" + "p/" * 3000, "http://x..net//", "http://org/fr/\nx"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "again")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id]), urls[r.page_id]
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_raking_meets_all_targets(spark):
    rng = random.Random(4)
    cells = spark.createDataFrame([(s, l, t, rng.randrange(50, 5000)) for s in "abc" for l in ("en", "de") for t in "xy"],
                                  "source string, lang string, topic string, tokens long")
    targets = [mixing.Target("source", 0.0), mixing.Target("lang", shares={"en": 0.7}), mixing.Target("topic", 1.0)]
    raked = mixing.rake(cells, targets, tolerance=1e-6).toPandas()
    held = raked.assign(held=raked.tokens * raked.weight)
    share = lambda c, column="held": (held.groupby(c)[column].sum() / held[column].sum()).to_dict()
    assert share("source") == pytest.approx({s: 1 / 3 for s in "abc"}, abs=1e-4)
    assert share("lang") == pytest.approx({"en": 0.7, "de": 0.3}, abs=1e-4)
    assert share("topic") == pytest.approx(share("topic", "tokens"), abs=1e-4)


def test_raking_never_gathers_the_cells_of_a_value(spark, monkeypatch):
    cells = spark.createDataFrame([(f"s{i}", "en", "x", 10 + i) for i in range(50)], "source string, lang string, topic string, tokens long")
    plans, checkpoint = [], type(cells).checkpoint
    monkeypatch.setattr(type(cells), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    assert mixing.rake(cells, queries.MIXTURE).count() == 50
    assert "partial_sum" in plans[-1] and not any("Window" in p or "SortMergeJoin" in p for p in plans)


def test_mixture_of_odd_documents(spark):
    rows = [(i, f"some words {i} " * (i % 7), ("en", "de", None)[i % 3], f"s{i % 4}", i) for i in range(900)]
    rows += [(None, None, None, None, None), (5, "a@b.org", "en", "s1", 1), (5, "a@b.org", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight int")
    plan = mixing.sampling_plan(docs, queries.MIXTURE)
    found = plan.collect()
    assert len(found) == len(rows) and all(0 <= r.probability <= 1 and r.tokens >= 1 for r in found)
    assert max(r.probability for r in found) == pytest.approx(1.0)
    expected = sum(r.probability for r in found)
    assert sum(r.sampled for r in found) == pytest.approx(expected, abs=5 * expected ** 0.5)
    kept = mixing.sample_mixture(docs, queries.MIXTURE)
    assert kept.columns == docs.columns and kept.count() == sum(r.copies for r in found)
    assert mixing.sampling_plan(docs.limit(0), queries.MIXTURE).collect() == []


def test_rare_source_takes_nothing_from_the_others(spark):
    rows = [(i, "six words are in this text", "en", f"s{i % 2}") for i in range(2000)]
    schema = "doc_id long, text string, lang string, source string"
    targets = [mixing.Target("source", 0.5)]
    docs = spark.createDataFrame(rows + [(-1, "", "en", None)], schema)
    plan = {r.doc_id: r for r in mixing.sampling_plan(docs, targets).collect()}
    assert sum(plan[i].sampled for i, *_ in rows) > 0.97 * len(rows)
    # Shares go by the root of the tokens: 1 beside twice the root of 6,000, of 12,001 tokens.
    assert plan[-1].copies == pytest.approx(12_001 / (1 + 2 * 6000 ** 0.5), abs=1)
    assert mixing.sample_mixture(docs, targets).filter("doc_id = -1").count() == plan[-1].copies


@pytest.mark.parametrize("budget", [3000, 30_000])
def test_mixture_fills_its_token_budget(spark, budget):
    docs = spark.createDataFrame([(i, "six words are in this text", "en", f"s{i % 5 // 4}") for i in range(2000)],
                                 "doc_id long, text string, lang string, source string")
    plan = mixing.sampling_plan(docs, [mixing.Target("source", 0.0)], token_budget=budget).toPandas()
    held = (plan.tokens * plan.copies).groupby(plan.source).sum()
    assert held.to_dict() == pytest.approx({"s0": budget / 2, "s1": budget / 2}, rel=0.15)


def test_checksums_of_packed_tokens(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    row = queries.packing_digest(packing.pack_documents(docs, queries.byte_vocabulary())).first()
    encoder = packing.PartEncoder(open(queries.byte_vocabulary(), "rb").read())
    assert row.ids_crc32 == zlib.crc32(encoder.encode("two words") + bytes(4))
