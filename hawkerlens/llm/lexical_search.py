"""The best-matching documents of every item, ranked by shared terms.

A dual-tree search. Documents and items each form a hierarchy whose nodes hold
the largest value below them for every term. The product of two nodes bounds
the score of every document under one for every item under the other. If that
is below the weakest k-th best score among these items, the whole batch is
skipped, and no result is lost.

Documents are tokenised once, into counts of the terms that items use. Every
task searches its own documents and keeps ``k`` for each item, and the task
results are merged per item. Items are searched in blocks of bounded text size,
so what a task is sent does not grow with the documents or the items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hawkerlens.operators.relational import top_n_per_group
from hawkerlens.sources import store

# Terms are runs of ASCII letters and digits and of everything outside ASCII, with A-Z lower-cased.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))

ITEMS_PER_LEAF, DOCS_PER_LEAF, PARTS = 8, 16, 8
# Terms times documents that are compared at once, which bounds a task's memory.
_CELLS = 4_000_000
# Float products of whole numbers are exact below this.
_EXACT = 2 ** 53


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class CorpusCounts:
    """Documents with a term, all their terms, and every item term's documents."""

    docs: int
    terms: int
    docs_with: np.ndarray

    def weights(self) -> np.ndarray:
        """Weight of every item term: rarer ones count more."""
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * int(df) + 1))) for df in self.docs_with], dtype=np.int64)

    def damping(self, lengths: list[int]) -> np.ndarray:
        """How much a document's length, against the mean, damps its counts."""
        return np.array([25 + 75 * n * self.docs // self.terms for n in lengths], dtype=np.int64)


@dataclass(frozen=True)
class Node:
    """A run of rows with their largest value for every term, and the parts it splits into."""

    start: int
    end: int
    peak: np.ndarray
    parts: tuple[Node, ...] = ()


def hierarchy(rows: np.ndarray, per_leaf: int) -> Node:
    """The tree over successive rows of a matrix with at least one row."""
    level = [Node(a, min(a + per_leaf, len(rows)), rows[a:a + per_leaf].max(axis=0)) for a in range(0, len(rows), per_leaf)]
    while len(level) > 1:
        groups = [tuple(level[a:a + PARTS]) for a in range(0, len(level), PARTS)]
        level = [Node(g[0].start, g[-1].end, np.max([n.peak for n in g], axis=0), g) for g in groups]
    return level[0]


def strongest_first(rows: np.ndarray) -> np.ndarray:
    """An order of the rows in which those with the same strongest term are neighbours."""
    return np.argsort(rows.argmax(axis=1), kind="stable")


class DualTreeSearch:
    """Keeps the ``k`` best documents of every item over all batches it is given."""

    def __init__(self, items: list[tuple[object, Counter]], weights: np.ndarray, k: int) -> None:
        uses = np.zeros((len(items), len(weights)))
        for row, (_, counts) in enumerate(items):
            uses[row, list(counts)] = list(counts.values())
        # No document adds more than 1,000,000 times a term's weight.
        if (uses @ weights.astype(float)).max() * 1e6 >= _EXACT:
            uses = uses.astype(np.int64)
        order = strongest_first(uses * weights)
        self._uses, self._k = uses[order], k
        self._ids = [items[i][0] for i in order]
        self._tree = hierarchy(self._uses, ITEMS_PER_LEAF)
        self._best: list[list[tuple]] = [[] for _ in items]
        # A document needs this score to be among an item's results.
        self._needed = np.ones(len(items), dtype=np.int64)

    def add(self, doc_ids: list, scores: np.ndarray) -> None:
        """Search a batch: ``scores`` has a row per document and a column per term."""
        order = strongest_first(scores)
        self._docs, self._scores = [doc_ids[i] for i in order], scores[order].astype(self._uses.dtype)
        self._visit(self._tree, hierarchy(self._scores, DOCS_PER_LEAF))

    def _visit(self, items: Node, docs: Node) -> None:
        if items.peak @ docs.peak < self._needed[items.start:items.end].min():
            return
        if items.parts or docs.parts:
            for doc_part in docs.parts or (docs,):
                for item_part in items.parts or (items,):
                    self._visit(item_part, doc_part)
            return
        found = self._uses[items.start:items.end] @ self._scores[docs.start:docs.end].T
        enough = found >= self._needed[items.start:items.end, None]
        for row in np.flatnonzero(enough.any(axis=1)):
            item = items.start + row
            new = [(-int(found[row, d]), self._docs[docs.start + d]) for d in np.flatnonzero(enough[row])]
            self._best[item] = sorted(self._best[item] + new, key=lambda hit: (hit[0], hit[1] is not None, hit[1]))[:self._k]
            if len(self._best[item]) == self._k:
                self._needed[item] = -self._best[item][-1][0]

    def results(self) -> Iterator[tuple[object, object, int]]:
        """(item, doc_id, score) of all kept documents."""
        for item, best in zip(self._ids, self._best):
            yield from ((item, doc_id, -negative) for negative, doc_id in best)


def _term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the number and count of every known term, for documents with a term."""
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("n_terms", pa.int64()),
                        ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if words := terms(text.as_py()):
                    found = Counter(map(known.get, words))
                    found.pop(None, None)
                    rows.append((doc_id, len(words), list(found), list(found.values())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(count, f"doc_id {id_type}, n_terms long, terms array<int>, counts array<long>"))


def _counted(vectors: DataFrame, n_known: int) -> CorpusCounts:
    totals = vectors.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    docs_with = np.zeros(n_known, dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        docs_with[row.term] = row["count"]
    return CorpusCounts(totals.docs, totals.terms, docs_with)


def _search_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """item (its number), doc_id and score of each task's ``k`` best documents per item."""
    known: dict[bytes, int] = {}
    used = [(number, Counter(known.setdefault(t, len(known)) for t in terms(text))) for number, text in items]
    vectors = store.stage(_term_counts(docs, known), "term-counts")
    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("item", pa.int64()), ("doc_id", to_arrow_type(id_type)), ("score", pa.int64())])
    corpus = _counted(vectors, len(known))
    weights = corpus.weights()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, step = DualTreeSearch(used, weights, k), max(1, _CELLS // len(known))
        for batch in (b.slice(a, step) for b in batches for a in range(0, b.num_rows, step)):
            term, count = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
            damping = corpus.damping(batch["n_terms"].to_pylist())
            scores = np.zeros((batch.num_rows, len(known)))
            scores[row, term] = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[row]))
            found.add(batch["doc_id"].to_pylist(), scores)
        if rows := list(found.results()):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (vectors.filter(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts")
            .mapInArrow(search, f"item long, doc_id {id_type.simpleString()}, score long"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_bytes: int = 2_000_000) -> DataFrame:
    """item_id, rank, doc_id and score of every item's ``k`` best documents with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document scores,
    for each of the item's terms and each repeat of it, the term's weight times
    its damped count in the document. Equal scores rank by doc_id, NULL first.
    A NULL or empty text has no terms. Repeated document rows all take part;
    repeated item rows count once, and an item_id with several texts is ranked
    for all of them together, as one item. Each ``items_bytes`` of item text
    take one more pass over the documents.
    """
    spark = docs.sparkSession
    merged = (items.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
              .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text")))
    listed = store.stage(merged.withColumn("item", F.monotonically_increasing_id()), "items")
    size = listed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // items_bytes))
    result = None
    for block in range(blocks):
        chosen = listed.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        texts = [(r.item, r.text.encode()) for r in chosen.select("item", "text").collect()]
        texts = [(item, text) for item, text in texts if terms(text)]
        if texts:
            found = _search_block(docs, texts, k)
            result = found if result is None else result.unionAll(found)
    if result is None:
        id_types = {name: df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (items, "item_id"))}
        return spark.createDataFrame([], f"item_id {id_types['item_id']}, rank int, doc_id {id_types['doc_id']}, score long")
    best = top_n_per_group(result, ["item"], [F.desc("score"), F.asc_nulls_first("doc_id")], k)
    return (best.join(listed.select("item", "item_id"), "item")
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
