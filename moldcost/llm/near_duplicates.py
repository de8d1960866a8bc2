"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles are similar enough (Jaccard).
Links are found in four steps:

1. Every text becomes a MinHash signature.  Documents with the same set collapse into one node.
2. Nodes that share a band of their signatures are candidates.  A band's nodes are tied to one of
   them, never paired with each other, and connected nodes form a candidate group.
3. In each group signatures are compared a batch at a time.  After each batch a pair is dropped once
   the posterior chance that it is similar enough falls under the chosen miss probability.
4. Surviving pairs are checked on their full shingle sets, many at a time.  Pairs whose ends are already
   connected are skipped from the start, as their links cannot change the result.

A group too large for one task is cut into blocks, and each pair of blocks is a task of its own.
Words are runs of non-space characters, lower-cased (A-Z).  A text with fewer words than a shingle
is one shingle; one without words is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import staged
from .words import WordBlock, gram_hashes, mix, word_blocks

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in percent.
SIMILAR_PERCENT = 80
#: Chance at most of missing a pair that is just similar enough, in the bands and in each comparison.
MISS_PROBABILITY = 1e-4
HASHES = 256
#: Signature values compared before a pair is judged again.
BATCH = 32
#: Bytes of text that one task compares at most with as much again.
BLOCK_TEXT = 16 << 20
#: Texts that one task compares at most with as many again.
BLOCK_NODES = 4_000
#: Shingles looked up at once when sets are compared.
PLACES = 1 << 20
#: Nodes of small candidate groups that one task takes, about.
NODES_PER_TASK = 2_000

_MULTIPLIERS, _OFFSETS = np.random.default_rng(7).integers(0, 2**32, (2, HASHES), dtype=np.uint32)
_MULTIPLIERS |= np.uint32(1)


def band_rows(similarity: float, miss: float, hashes: int = HASHES) -> int:
    """The most signature values per band that still let at most ``miss`` of such pairs share none."""
    return max(r for r in range(1, hashes + 1) if r == 1 or (1 - similarity**r) ** (hashes // r) <= miss)


def shingle_sets(block: WordBlock, length: int) -> list[np.ndarray]:
    """The distinct shingles of each row, sorted."""
    grams = gram_hashes(block.hashes, length)
    sets = []
    for a, b in zip(block.bounds[:-1], block.bounds[1:]):
        if b - a >= length:
            sets.append(np.unique(grams[a:b - length + 1]))
        else:
            sets.append(gram_hashes(block.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of each non-empty set, one row each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    values = (values >> np.uint64(32)).astype(np.uint32)
    hashed, out = np.empty_like(values), np.empty((HASHES, len(sets)), np.uint32)
    for k in range(HASHES):
        np.multiply(values, _MULTIPLIERS[k], out=hashed)
        np.add(hashed, _OFFSETS[k], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out.T.copy()


def _sketcher(length: int, rows: int):
    bands = HASHES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                sets = shingle_sets(block, length)
                counts = np.array([len(s) for s in sets])
                some = np.flatnonzero(counts)
                node = np.zeros(len(sets), np.uint64)
                keys = np.zeros((len(some), bands), np.uint64)
                if len(some):
                    full = [sets[i] for i in some]
                    starts = np.cumsum([0, *counts[some][:-1]])
                    node[some] = mix(np.add.reduceat(mix(np.concatenate(full)), starts) + counts[some].astype(np.uint64))
                    signed = signatures(full)
                    for band in range(bands):
                        keys[:, band] = gram_rows(signed[:, band * rows:(band + 1) * rows], band)
                at = np.zeros(len(sets) + 1, np.int32)
                at[1:] = np.cumsum(np.where(counts > 0, bands, 0))
                own = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("row_key"), pa.array(counts, pa.int64()),
                     pa.array(node.view(np.int64)), pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "row_key", "n_shingles", "node", "bands"])

    return sketch


def gram_rows(values: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each row of ``values``."""
    out = np.full(len(values), salt + 1, np.uint64)
    for column in values.T:
        out = mix(out + column)
    return out


def fewest_matches(percent: int, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For each batch, the fewest equal signature values with which a pair stays in question.

    With m of n values equal and no prior knowledge the similarity has the posterior Beta(m+1, n-m+1).
    Its mass above the threshold t is the chance of at most m successes in n+1 draws of probability t.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return np.array(out)


class SharedShingles:
    """Counts how many shingles one set shares with each of many others, all at once.

    Shingles that only one set has are left out, as they are never shared.
    """

    def __init__(self, sets: list[np.ndarray]):
        _, ids, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = uses > 1
        held = common[ids]
        self.ids = (np.cumsum(common) - 1)[ids[held]]
        self.marks = np.zeros(common.sum(), bool)
        self.ends = np.concatenate([[0], np.cumsum(held)])[np.cumsum([0, *map(len, sets)])]

    def count(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.ids[self.ends[one]:self.ends[one + 1]]
        self.marks[own] = True
        starts, sizes = self.ends[others], self.ends[others + 1] - self.ends[others]
        after = np.cumsum(sizes)
        places = np.arange(after[-1]) + np.repeat(starts - after + sizes, sizes)
        shared = np.concatenate([[0], np.cumsum(self.marks[self.ids[places]])])
        self.marks[own] = False
        return shared[after] - shared[after - sizes]

    def alike(self, sizes: np.ndarray) -> list[list[int]]:
        """Sets of one size with the same shared shingles: each is as similar to any other set as the rest are."""
        groups: dict[tuple[int, bytes], list[int]] = {}
        for i, size in enumerate(sizes):
            groups.setdefault((int(size), self.ids[self.ends[i]:self.ends[i + 1]].tobytes()), []).append(i)
        return list(groups.values())


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between distinct sets that connect all sets which similar pairs connect.

    Texts made from one template often differ in words that no other text has.  Such sets are alike: one of them
    is compared for all, and a link of it is a link of each.
    """
    if len(sets) < 2:
        return []
    shingles = SharedShingles(sets)
    groups = shingles.alike(np.array([len(s) for s in sets]))
    links = []
    linked = set()
    for a, b in _links_between([sets[g[0]] for g in groups], percent):
        links.append((groups[a][0], groups[b][0]))
        linked |= {a, b}
    for k, (one, *others) in enumerate(groups):
        shared, size = int(shingles.ends[one + 1] - shingles.ends[one]), len(sets[one])
        if k in linked or 100 * shared >= percent * (2 * size - shared):
            links += [(one, other) for other in others]
    return links


def _links_between(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect similar sets, comparing each with all later ones that it isn't connected with yet."""
    if len(sets) < 2:
        return []
    least, shingles = fewest_matches(percent), SharedShingles(sets)
    signed = [np.ascontiguousarray(part) for part in np.split(signatures(sets), HASHES // BATCH, axis=1)]
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        small, large = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
        alive = i + 1 + np.flatnonzero((label[i + 1:] != label[i]) & (small * 100 >= percent * large))
        equal = np.zeros(len(alive), np.int64)
        # Beyond as many signature values as the set has shingles, the full comparison costs less.
        for part, enough in zip(signed[:1 + int(sizes[i]) // BATCH], least):
            equal += np.count_nonzero(part[alive] == part[i], axis=1)
            stay = equal >= enough
            alive, equal = alive[stay], equal[stay]
            if not len(alive):
                break
        for some in np.array_split(alive, 1 + int(sizes[alive].sum()) // PLACES):
            if not len(some):
                continue
            shared = shingles.count(i, some)
            similar = some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]
            joined, first = np.unique(label[similar], return_index=True)
            links += [(i, int(j)) for j, old in zip(similar[first], joined) if old != label[i]]
            label[np.isin(label, joined)] = label[i]
    return links


def _verifier(length: int, percent: int):
    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by([("label", "ascending"), ("node", "ascending")])
        nodes, labels = group.column("node").to_numpy(), group.column("label").to_numpy()
        new = np.ones(len(nodes), bool)
        new[1:] = (nodes[1:] != nodes[:-1]) | (labels[1:] != labels[:-1])
        rows = np.flatnonzero(new)
        texts = group.column("text").take(pa.array(rows)).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        nodes, labels = nodes[rows], labels[rows]
        sets = [s for block in word_blocks(texts) for s in shingle_sets(block, length)]
        cuts = [0, *np.flatnonzero(labels[1:] != labels[:-1]) + 1, len(labels)]
        found = [(nodes[a + i], nodes[a + j]) for a, b in zip(cuts[:-1], cuts[1:]) for i, j in similar_links(sets[a:b], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return verify


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT, miss: float = MISS_PROBABILITY) -> DataFrame:
    """For each row of ``docs``: doc_id, row_key, n_shingles, component_id (smallest id reachable by links).

    ``row_key`` is ``xxhash64`` of id and text and tells apart rows that repeat an id.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row_key"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketched = staged(texts.mapInArrow(
        _sketcher(shingle, band_rows(percent / 100, miss)),
        f"doc_id {kind}, row_key long, n_shingles long, node long, bands array<long>"), "sketches")
    nodes = staged(sketched.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.min("row_key").alias("row_key")), "nodes")

    banded = sketched.select(F.explode("bands").alias("band"), "node")
    hubs = staged(banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other"))
                  .filter("hub <> other").select("band", "hub"), "hubs")
    groups = connected_components(banded.join(hubs, "band").filter("node <> hub").select(
        F.col("hub").alias("a"), F.col("node").alias("b")).distinct())

    members = groups.join(nodes, "node").select("node", "label", "row_key")
    found = staged(texts.join(members, "row_key").select("node", "label", "text"), "candidates")
    sizes = found.groupBy("label").agg(F.sum(F.length("text")).alias("size"), F.count(F.lit(1)).alias("nodes"))
    tasks = max(1, found.count() // NODES_PER_TASK)
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXT, F.col("nodes") / BLOCK_NODES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    large = F.col("blocks") > 1
    placed = (found.join(sizes.select("label", blocks.alias("blocks")), "label").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .filter(~large | (F.col("own") != F.col("other")))
              .withColumn("task", F.when(large, F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")))
                          .otherwise(F.pmod(F.xxhash64("label"), F.lit(tasks)))))
    links = placed.select("task", "node", "label", "text").groupBy("task").applyInArrow(
        _verifier(shingle, percent), "a long, b long")

    labels = connected_components(links)
    labelled = nodes.join(labels, "node", "left").select(
        "node", "smallest", F.coalesce("label", "node").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    component = staged(labelled.join(smallest, "label").select("node", "component_id"), "components")
    return sketched.join(component, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id, with its own columns.

    Documents without words all stay.  Of rows that repeat one document, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("row_key").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64(doc_id, text).alias("row_key"))
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")
