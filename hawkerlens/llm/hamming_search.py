"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments. If two codes differ in at most ``m * (a + 1) - 1``
bits over ``m`` segments, they differ in at most ``a`` bits in one of them. So a
search looks up all segment values within ``a`` bits of the query's, verifies
the whole codes it finds, and lets ``a`` grow until the k-th smallest verified
distance is within the bound, when no unseen code can be closer.

Spark deals distinct codes into blocks and query codes into groups of bounded
size; each pair of block and group is one search over local segment tables.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64


def sign_code(vector: str = "embedding") -> Column:
    """A 64-bit code: bit i is set when component i of the vector is positive.

    Components beyond 64 are folded onto the bits by exclusive or. A missing
    component or vector leaves its bits 0.
    """
    bits = F.transform(F.coalesce(F.col(vector), F.array().cast("array<float>")), lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(i, F.lit(BITS)))).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda seen, bit: seen.bitwiseXOR(bit))


def _flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with exactly ``radius`` of them set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(width), radius)], dtype=np.uint64)


class SegmentIndex:
    """Local segment tables over distinct codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes.astype(np.int64).view(np.uint64)
        # A segment of about log2(n) bits holds about one code per value.
        self.segments = max(1, round(BITS / max(8, min(24, len(codes).bit_length()))))
        edges = [BITS * i // self.segments for i in range(self.segments + 1)]
        self._spans = list(zip(edges, edges[1:]))
        self._flips: dict[tuple[int, int], np.ndarray] = {}
        self._tables = []
        for low, high in self._spans:
            values = self._part(self.codes, low, high)
            order = np.argsort(values, kind="stable")
            self._tables.append((values[order], order))

    @staticmethod
    def _part(codes: np.ndarray, low: int, high: int) -> np.ndarray:
        return (codes >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)

    def _found(self, query: np.uint64, radius: int) -> np.ndarray:
        """Positions of codes with a segment exactly ``radius`` bits from the query's."""
        out = []
        for (low, high), (values, order) in zip(self._spans, self._tables):
            if (high - low, radius) not in self._flips:
                self._flips[high - low, radius] = _flips(high - low, radius)
            wanted = self._part(query, low, high) ^ self._flips[high - low, radius]
            start = np.searchsorted(values, wanted)
            size = np.searchsorted(values, wanted, side="right") - start
            first = np.repeat(start - np.cumsum(size) + size, size)
            out.append(order[first + np.arange(len(first))])
        return np.concatenate(out)

    def nearest(self, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distances) of all codes as close as the k-th closest or closer."""
        code = np.array([query], dtype=np.int64).view(np.uint64)[0]
        seen = np.empty(0, dtype=np.int64)
        for radius in range(BITS + 1):
            seen = np.union1d(seen, self._found(code, radius))
            distance = np.bitwise_count(self.codes[seen] ^ code).astype(np.int64)
            covered = self.segments * (radius + 1) - 1
            if len(seen) == len(self.codes):
                break
            if len(seen) >= k and np.partition(distance, k - 1)[k - 1] <= covered:
                break
        limit = np.partition(distance, k - 1)[k - 1] if len(seen) > k else BITS
        near = distance <= limit
        return self.codes[seen[near]].view(np.int64), distance[near]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, codes_per_block: int = 1_000_000,
                  queries_per_group: int = 256) -> DataFrame:
    """The ``k`` nearest other rows of every query: query_id, neighbour_id, distance, rank.

    ``codes`` and ``queries`` have id and code. Distances count differing bits;
    equally close rows rank by id. Rows with a NULL id or code take no part. A
    query's own id is left out and equal rows count once; a table with fewer other rows gives fewer.
    Only the ``k + 1`` smallest ids of a code can be among a query's results,
    so a code that very many rows share costs no more than others.
    """
    k_own = k + 1
    rows = codes.select("id", "code").dropna().distinct()
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query_code")).dropna().distinct()
    distinct_queries = asked.select("query_code").distinct()
    distinct_codes = rows.select("code").distinct()
    n_codes, n_queries = distinct_codes.count(), distinct_queries.count()
    blocks, groups = -(-max(1, n_codes) // codes_per_block), -(-max(1, n_queries) // queries_per_group)
    dealt_codes = (distinct_codes.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)))
                   .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))))
    dealt_queries = (distinct_queries.withColumn("group", F.pmod(F.xxhash64("query_code"), F.lit(groups)))
                     .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(group):
            return pd.DataFrame({"query_code": [], "code": [], "distance": []}).astype("int64")
        index = SegmentIndex(block["code"].to_numpy())
        found = [(q, *index.nearest(q, k_own)) for q in group["query_code"]]
        return pd.DataFrame({"query_code": np.repeat([q for q, _, _ in found], [len(c) for _, c, _ in found]),
                             "code": np.concatenate([c for _, c, _ in found]),
                             "distance": np.concatenate([d for _, _, d in found])})

    near = (dealt_codes.groupBy("block", "group").cogroup(dealt_queries.groupBy("block", "group"))
            .applyInPandas(search, "query_code long, code long, distance long"))
    first_ids = (rows.withColumn("nth", F.row_number().over(Window.partitionBy("code").orderBy("id")))
                 .filter(F.col("nth") <= k_own).select("code", "id"))
    by_code = Window.partitionBy("query_code").orderBy("distance", "id")
    best = near.join(first_ids, "code").withColumn("nth", F.row_number().over(by_code)).filter(F.col("nth") <= k_own)
    by_query = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (asked.join(best.select("query_code", F.col("id").alias("neighbour_id"), "distance"), "query_code")
            .filter("neighbour_id <> query_id")
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "neighbour_id", F.col("distance").cast("int").alias("distance"), "rank"))
