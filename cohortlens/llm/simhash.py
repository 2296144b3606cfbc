"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits; texts are linked when
their fingerprints differ in a few bits. Fingerprints are cut into one part more
than the bits that may differ, so linked ones agree in at least one whole part.
Each distinct fingerprint goes to one shard per part, chosen by the part's value:
four copies for three bits, however many fingerprints there are.

Inside a shard a vantage-point tree finds the pairs: each node compares the Hamming
distance to its vantage point with a radius. A fingerprint beyond the radius by no
more than the link distance also goes to the inner side, because by the triangle
inequality a partner of it may lie there; farther ones are pruned. Branches end in
blocks small enough to compare directly, so every pair within the distance is found.

The number of shards grows with the fingerprints, so their size does not. Shards
return links that connect their groups as stars, not all pairs.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.sources.storage import cut_lineage

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle length, link distance and sizes of the search."""

    shingle_words: int = 3
    max_bits: int = 3
    shard_size: int = 16_384  # fingerprints per shard, on average
    block_size: int = 512  # fingerprints compared directly


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are lower-cased in A-Z only and split at ASCII white space, which is
    what ``bytes.lower`` and ``bytes.split`` do on UTF-8.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    n = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = words[at : at + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words)))
        hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, col: str = "simhash") -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.withColumn(col, marks(F.col(text_col).cast("string")))


def _far(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _cut(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that leave both sides clearly smaller, or None for a dense group."""
    for vantage in rng.choice(points, size=min(4, len(points)), replace=False):
        far = _far(points, vantage)
        radius = int(np.median(far))
        inner, outer = np.count_nonzero(far <= radius + max_bits), np.count_nonzero(far > radius)
        if max(inner, outer) < 0.95 * len(points):
            return vantage, radius
    return None


def _stars(points: np.ndarray, max_bits: int, block: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Groups of linked points of one dense or small set, each as a point and those joined to it."""
    has_partner = np.zeros(len(points), dtype=bool)
    for at in range(0, len(points), block):
        near = np.bitwise_count(points[at : at + block, None] ^ points[None, :]) <= max_bits
        has_partner[at : at + block] = np.count_nonzero(near, axis=1) > 1
    rest = points[has_partner]
    while len(rest):
        centre, frontier, rest, group = rest[0], rest[:1], rest[1:], []
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            for at in range(0, len(frontier), block):
                near |= (np.bitwise_count(frontier[at : at + block, None] ^ rest[None, :]) <= max_bits).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            group.append(frontier)
        yield centre, np.concatenate(group) if group else rest[:0]


def links_within(points: np.ndarray, max_bits: int, block: int = 512) -> np.ndarray:
    """Links (two columns) that connect exactly the groups of points within ``max_bits`` of each other."""
    rng, found, todo = np.random.default_rng(SEED), [], [np.unique(points)]
    while todo:
        part = todo.pop()
        cut = _cut(part, max_bits, rng) if len(part) > block else None
        if cut is None:
            found += [np.stack([np.full(len(g), c), g], axis=1) for c, g in _stars(part, max_bits, block)]
            continue
        far = _far(part, cut[0])
        todo += [part[far <= cut[1] + max_bits], part[far > cut[1]]]
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.uint64)


def link_fingerprints(marks: DataFrame, col: str, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Links ``a``, ``b`` that connect the groups of distinct fingerprints within the distance."""
    distinct = cut_lineage(marks.select(F.col(col).alias("mark")).where("mark IS NOT NULL").distinct())
    cuts = [64 * k // (how.max_bits + 1) for k in range(how.max_bits + 2)]
    shards = max(1, -(-distinct.count() * (len(cuts) - 1) // how.shard_size))

    def shard_of(low: int, high: int) -> Column:
        part = F.shiftrightunsigned(F.shiftleft("mark", 64 - high), 64 - high + low)
        return F.pmod(F.xxhash64(F.lit(low), part), F.lit(shards))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        links = links_within(shard["mark"].to_numpy(np.int64).view(np.uint64), how.max_bits, how.block_size)
        return pd.DataFrame({"a": links[:, 0].view(np.int64), "b": links[:, 1].view(np.int64)})

    chosen = F.array_distinct(F.array(*[shard_of(low, high) for low, high in zip(cuts, cuts[1:])]))
    return distinct.select(F.explode(chosen).alias("shard"), "mark").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document row: the id column, ``simhash`` and
    ``component_id``, the smallest id of the group (null if none of its
    documents has an id).
    """
    marked = cut_lineage(
        with_fingerprints(docs.select(F.col(id_col), F.col(text_col)), text_col, how.shingle_words).select(id_col, "simhash")
    )
    roots = connected_components(link_fingerprints(marked, "simhash", how))
    firsts = marked.groupBy("simhash").agg(F.min(id_col).alias("first_id"))
    rooted = firsts.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.select("simhash", "root").join(groups, "root").drop("root"), "simhash").select(
        id_col, "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """Keep of each group the document with the smallest id.

    Rows that share an id count as one document; documents without an id stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, how)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti")
