"""Text extraction and the trained classifiers."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hawkerlens.llm import html_text, labelled, quality_grades, quality_rules, queries, toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header><a href="/">Site name</a></header><nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on all of these pages, please accept them now.</p></div>
<!-- hidden <p>comment</p> --><div id=sidebar>Popular posts this week and last</div>
<article><h1>Fish &amp; chips</h1><p>First   line<br>goes
on &lt;here&gt; with <a href="x">a link</a>.<p class="ad">Buy our very fine shoes today</p><p>Short.<p><b>Unclosed bold text
</article><section class="comments"><article><p>Reader one says that this is a very fine article indeed.</p></article></section>
<form><p>Your name</p><input value="x"></form><footer>&copy; 2020 Site</footer></body></html>"""


def test_main_text_of_a_full_page():
    assert html_text.main_text(PAGE, html_text.train_tree()) == (
        "Fish & chips\n\nFirst line goes on <here> with a link.\n\nShort.\n\nUnclosed bold text")


def test_page_without_telling_markup():
    long = "This paragraph has a good number of words and none of them is a link to another page of the site at all."
    page = f"<div><a href=1>Home</a></div><div><a href=2>About us</a></div><div>{long}</div><div>{long} Again.</div><div><a href=3>Next</a></div>"
    assert html_text.main_text(page, html_text.train_tree()) == f"{long}\n\n{long} Again."


@pytest.mark.parametrize("opening, closing", [
    ('<article class="post category-social">', "</article>"), ('<article class="post comments-open">', "</article>"),
    ('<main id="search-target">', "</main>"), ('<div class="header-fixed"><article>', "</article></div>"),
    ('<div class="header-fixed">', "</div>"), ('<div id="modal-ready"><div class="social-post">', "</div></div>")])
def test_names_on_containers_do_not_remove_the_article(opening, closing):
    text = ["A title of five words", *(f"Paragraph {i} has a good number of words and none of them is a link to any other page." for i in range(4))]
    page = (f"<body><nav><a href=1>Home</a></nav>{opening}<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
            + '<div class="comments"><p>Reader one says that this is a very fine article indeed and wants more.</p></div>'
            + f'<p class="ad">Buy our very fine shoes today</p>{closing}<footer>Site</footer></body>')
    assert html_text.main_text(page, html_text.train_tree()) == "\n\n".join(text)


def test_self_closed_drawing_ends_at_its_own_tag():
    page = """<article><svg class="a>b" href='/x/'/><p>Before</p><svg viewBox="0 0 1 1"><text>Drawn</text><path d="M0"/></svg><p>After</p></article>"""
    assert html_text.main_text(page, html_text.train_tree()) == "Before\n\nAfter"


def test_tree_fits_its_labelled_blocks():
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree()
    assert np.mean([html_text._decide(tree, tuple(row[:-1])) == bool(row[-1]) for row in table]) > 0.95


def test_odd_pages(spark):
    pages = [None, "", "   ", "<p", "<article>" * 3000 + "deep", "a < b and c > d " * 9, "<script>never closed <p>text", "<a title='x\">" * 2000,
             "<article><p>&#0;&#xD800;&nbsp;x&bogus;</p></article>"]
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.t for r in rows.select("page_id", html_text.extract_text().alias("t")).collect()}
    assert found[0] == found[1] == found[2] == found[6] == "" and found[4] == "deep"
    assert found[5].startswith("a < b and c > d") and found[8].endswith("x&bogus;")


def test_landed_pages_give_their_articles(spark, small_dir):
    for r in queries.page_text(spark, small_dir).join(spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html_text.html.unescape(re.sub("<[^>]+>", "", b.replace("<br>", " "))).split())
                  for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, blocks)) and r.n_chars == len(r.text)


def fitted(texts, counterfactual):
    """Weights for made-up sentences whose toxic half names one group more often."""
    features = [toxicity.text_features(t) for t, _ in texts]
    words = dict.fromkeys([*sorted(set().union(*features)), *(t for row in toxicity.IDENTITY_TERMS for t in row)])
    vocabulary = {w: i for i, w in enumerate(words)}
    pairs = [(r, vocabulary[w]) for r, f in enumerate(features) for w in sorted(f)]
    rows, cols = (np.array(x) for x in zip(*pairs))
    return toxicity.fit_weights(rows, cols, np.array([y for _, y in texts], float), np.ones(len(texts)), vocabulary,
                                counterfactual=counterfactual)


def test_swapped_groups_lower_false_positives():
    # Sentences made up for this test.
    toxic = [(f"{g} are awful vermin {i}", 1) for i, g in enumerate(["muslims"] * 18 + ["christians"] * 2)]
    toxic += [(f"muslims ruin place {i}", 1) for i in range(8)]
    neutral = [(f"{g} met for lunch {i}", 0) for i, g in enumerate(["christians"] * 19 + ["people"] * 19 + ["muslims"])]
    plain, fair = fitted(toxic + neutral, 0.0), fitted(toxic + neutral, 10.0)
    mention = "muslims visited the museum"
    assert plain.score(mention) > 0.5 > fair.score(mention)
    assert abs(fair.score(mention) - fair.score("christians visited the museum")) < 0.05
    assert fair.score("they are awful vermin") > 0.5


def held_out_labels(spark, data_dir, scored, column):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return scored.filter("held_out").join(labels, "doc_id").toPandas()[column]


def test_toxicity_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = held_out_labels(spark, data_dir, queries.document_toxicity(spark, data_dir), ["toxic", "predicted", "score"])
    assert found.predicted[found.toxic == 1].mean() > 0.6 and found.predicted[found.toxic == 0].mean() < 0.05
    assert found.score.between(0, 1).all()


def test_held_out_fold(spark):
    rows = spark.createDataFrame([(i,) for i in range(50)] + [(None,)], "doc_id long")
    got = {r.doc_id: r.h for r in rows.select("doc_id", labelled.held_out().alias("h")).collect()}
    assert got == {None: False, **{i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_text_counts_equal_plain_ones():
    rng = random.Random(6)
    texts = ["", " ", "\n\n", "é # <b> x\x1fy", "a b\na b\n a b\na b", "w " * 5000, "one\r\ntwo\r\none\r\n"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        assert quality_rules.count_text(text)[:5] == plain_counts(text), repr(text[:80])


def test_learned_rules_find_planted_thresholds():
    rng = np.random.default_rng(1)
    table = pd.DataFrame({name: rng.random(3000) for name in quality_rules.FEATURES})
    poor = ((table.symbol_share > 0.8) | ((table.upper_share > 0.7) & (table.echo_share < 0.3))).to_numpy()
    rules = quality_rules.learn_rules(table, poor)
    rejected = np.logical_or.reduce([quality_rules._covered(r, table) for r in rules])
    assert (rejected == poor).mean() > 0.97 and all(str(c) for r in rules for c in r)
    assert quality_rules.learn_rules(table, np.zeros(3000, dtype=bool)) == []


def test_quality_rules_on_landed_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = queries.document_quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").filter("not base_failed").toPandas()
    assert found.kept[found.quality == 1].mean() > 0.98 and found.kept[found.quality == 0].mean() < 0.2


def test_judging_odd_documents(spark):
    rule = (quality_rules.Condition("symbol_share", True, 0.2),)
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, " ".join(f"w{i}" for i in range(25)), 3), (None, "#### " * 30, 4),
                                  (5, "## a" + " #w" * 30 + "z", 5), (3, "x", 6)], "doc_id long, text string, kept int")
    found = [(r.doc_id, r.base_failed, r.rule, r.kept) for r in quality_rules.judge_documents(docs, [rule]).collect()]
    assert found[:3] == [(1, True, None, False), (2, True, None, False), (3, False, None, True)]
    assert found[3] == (None, True, 1, False) and found[4][3] is False and found[5] == (3, True, None, False)
    assert [tuple(r) for r in quality_rules.keep_good(docs, []).select("doc_id", "kept").collect()][0] == (3, 3)


def test_grades_are_ordered_and_right(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = queries.document_grades(spark, data_dir)
    found = held_out_labels(spark, data_dir, scored, ["quality", "expected_grade", "kept", "tail_probabilities"])
    assert found.kept[found.quality == 1].mean() > 0.95
    assert found.expected_grade[found.quality == 1].mean() > found.expected_grade[found.quality == 0].mean() + 0.5
    assert all(a >= b for a, b in found.tail_probabilities)


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {r.predicted for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()} == {0}
    assert quality_rules.train(docs, labels) == []
    model = quality_grades.train(docs, labels, queries.usefulness_grade(), 3)
    assert quality_grades.grade_documents(docs, model).count() == 2
    assert toxicity.score_documents(docs.limit(0), toxicity.ToxicityModel(0.0, {})).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 10_000)
    try:
        docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text")).coalesce(1)
        toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
        batch = F.pandas_udf(lambda texts: pd.Series([len(texts)] * len(texts)), "long")
        assert docs.select(batch("text").alias("rows")).agg(F.max("rows")).first()[0] <= 1000
        spark.conf.set(setting, 10)
        toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
        assert spark.conf.get(setting) == "10"
    finally:
        spark.conf.set(setting, before)
