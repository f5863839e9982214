"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two 64-bit fingerprints that differ in at most ``r`` bits have a value half
way between them. If every fingerprint emits all values within ``r / 2`` bits
of itself, linked fingerprints meet at such a value, and any two that meet are
linked. No pair is ever compared against a whole group.

A fingerprint has 2,081 values within two bits, and almost all documents have
no near copy at all. So a first pass finds the fingerprints that can have a
partner. It cuts the 64 bits into three blocks; in one of the three pairs of
blocks, two fingerprints at distance ``r`` differ in at most two thirds of
``r`` bits. Each fingerprint emits the values within half that radius for each
pair of blocks, and only those that meet another one there emit the full ball.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.operators.components import connected_components
from hawkerlens.session import run_scoped_dir, shared_dir

_LOWER = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))
_SEED = 42
_CHUNK = 1 << 16
_HOT_SHARE = 1000
_BLOCKS = (range(0, 21), range(21, 42), range(42, 64))


def simhash(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash over word shingles, repeats counted.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), "<u8", n)
    ones = sum(np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, n, _CHUNK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle: int = 4) -> Column:
    """Fingerprint column (long); a NULL text counts as one without words."""
    column = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle)).astype("int64"), "long")
    return column(F.coalesce(F.col(text), F.lit("")))


def _signed(bits: range | list[int] | tuple[int, ...]) -> int:
    """The long in which exactly the given bits are set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: range | list[int], radius: int) -> list[int]:
    """All longs with at most ``radius`` of the given bits set."""
    return [_signed(chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]


def _ball(value: Column, flips: list[int]) -> Column:
    return F.explode(F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: value.bitwiseXOR(flip)))


def _with_partner(prints: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints that come close to another one in some pair of blocks."""
    radius = -(-(max_distance * 2 // 3) // 2)
    emitted = None
    for k, left_out in enumerate(_BLOCKS):
        bits = [b for block in _BLOCKS if block is not left_out for b in block]
        # The bits of the block left out are free to carry the pair's number.
        base = F.col("fp").bitwiseAND(F.lit(_signed(bits))).bitwiseOR(F.lit(k << left_out[0]))
        part = prints.select("fp", _ball(base, _flips(bits, radius)).alias("meeting"))
        emitted = part if emitted is None else emitted.unionAll(part)
    met = F.count(F.lit(1)).over(Window.partitionBy("meeting"))
    return emitted.withColumn("met", met).filter("met > 1").select("fp").distinct()


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links a, b that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Fingerprints that meet at a value are all linked to the smallest of them,
    which keeps the links linear in the values emitted and joins the same
    components as all pairs would. ``max_distance`` must be even: half of it
    is the radius.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be an even number of bits")
    values = _with_partner(prints, max_distance).select(
        "fp", _ball(F.col("fp"), _flips(range(64), max_distance // 2)).alias("meeting"))
    smallest = F.min("fp").over(Window.partitionBy("meeting"))
    return (values.select(smallest.alias("a"), F.col("fp").alias("b"))
            .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id reachable over links).

    One row per input row. Documents with equal fingerprints are linked, those
    without words among them. Rows with a NULL id are linked like others but
    never name a component; a component of such rows alone has a NULL id.
    Only ids and fingerprints are shuffled, never texts. Fingerprints that
    more than one in ``_HOT_SHARE`` rows carry, so fewer than that many, are
    broadcast: their rows stay where they are.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_rows"))
    linked = connected_components(fingerprint_links(classes.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    roots = (linked.join(classes, "fp").groupBy("component").agg(F.min("first_id").alias("linked_id"))
             .join(linked, "component").select("fp", "linked_id"))
    named = (classes.join(roots, "fp", "left")
             .select("fp", F.coalesce("linked_id", "first_id").alias("component_id"), "n_rows").checkpoint())
    hot = F.broadcast(named.filter(F.col("n_rows") > prints.count() / _HOT_SHARE))
    return (prints.join(hot, "fp").unionByName(prints.join(hot, "fp", "left_anti").join(named, "fp"))
            .select("doc_id", "fp", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near copies: one row of each component stays.

    It is the one with the smallest id; a row with a NULL id stays only where no
    other has one. Ids can repeat or be missing, so rows are told apart by a key
    of their own, which is written with them and so never changes.
    """
    spark = docs.sparkSession
    path = run_scoped_dir(shared_dir(spark), "keyed-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")
    surplus = (near_duplicates(keyed.select(key.alias("doc_id"), "text"), shingle, max_distance)
               .filter("doc_id.__row <> component_id.__row").select("doc_id.__row"))
    return keyed.join(surplus, "__row", "left_anti").select(*docs.columns)
