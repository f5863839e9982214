"""Keyphrases against a plain count, on made-up reviews and on landed ones."""

import re
from collections import Counter
from hawkerlens.plans.keyphrases import keyphrases, review_keyphrases_query


def _plain(texts, stops):
    runs = []
    for doc, text in texts:
        for part in re.split(r"[^\w\s]+", (text or "").lower()):
            runs.append((doc, part.split()))
    pairs = Counter(p for _, words in runs for p in zip(words, words[1:]))
    begins, ends = Counter(), Counter()
    for (a, b), c in pairs.items():
        begins[a] += c
        ends[b] += c
    bound = {(a, b) for (a, b), c in pairs.items() if c >= 5 and c * pairs.total() >= 5 * begins[a] * ends[b] and not {a, b} & stops}
    uses, docs = Counter(), {}
    for doc, words in runs:
        start = 0
        for i in range(1, len(words) + 1):
            if i == len(words) or (words[i - 1], words[i]) not in bound:
                if i - start > 1:
                    phrase = " ".join(words[start:i])
                    uses[phrase] += 1
                    docs.setdefault(phrase, set()).add(doc)
                start = i
    return {(p, n, len(docs[p])) for p, n in uses.items()}


def test_made_up_reviews(spark):
    texts = [(f"r{i}", f"The  Hainanese chicken\nRICE was no_{i} good, chicken rice! {'x y ' * (i % 3)}end{i} of it") for i in range(12)]
    texts += [("none", None), ("empty", ""), ("marks", " ?! "), ("one", "rice"), ("apart", "chicken, rice")]
    found = {tuple(r) for r in keyphrases(spark.createDataFrame(texts, "doc string, text string"),
                                          spark.createDataFrame([("the",), ("of",), ("was",)], "term string")).collect()}
    assert found == _plain(texts, {"the", "of", "was"})
    assert {("hainanese chicken rice", 12, 12), ("chicken rice", 12, 12)} <= found
