"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are alike when their sets of word shingles have a Jaccard similarity
of at least the threshold. Bands of MinHash values propose pairs; the pairs'
signatures are compared batch by batch, and a pair is dropped as soon as the
posterior probability that it is similar enough falls below the chosen miss
probability. What survives is compared on the full shingle sets.

A group of copies never becomes rows for all of its pairs: exact copies stand
for one class, and the members of a band bucket are first compared with the
bucket's least id alone. Members that are then still in different components
are compared with each other inside tasks, block by block, and only links that
join components come out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.components import connected_components
from erario.llm.tables import text_bytes, text_slices, written
from erario.llm.words import mix, shingle_sets
from erario.operators.joins import semi_join
from erario.sources.tables import Tables

SHINGLE_WORDS = 5
BAND_VALUES = 5
# Chance that no band proposes a pair that is just similar enough; the number of bands follows from it.
UNSEEN_PROBABILITY = 1e-5
# Chance that the comparison of signatures drops a pair that is similar enough.
MISS_PROBABILITY = 1e-6
_BATCH = 20  # signature values compared at a time
# Members, and shingles, of one block; two blocks are compared in a task.
_BLOCK_MEMBERS, _BLOCK_SHINGLES = 1024, 2 << 20


def band_count(similarity: float) -> int:
    """How many bands find pairs of this similarity but for ``UNSEEN_PROBABILITY``."""
    return math.ceil(math.log(UNSEEN_PROBABILITY) / math.log(1 - similarity**BAND_VALUES))


def _signatures(bands: int):
    """A task that gives the size, key and MinHash signature of each text's shingle set."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**31, bands * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, bands * BAND_VALUES, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = shingle_sets(text_bytes(rows, "text"), SHINGLE_WORDS)
                sizes = np.array([len(one) for one in sets], dtype=np.int64)
                full = sizes > 0
                values, keys = np.zeros((len(sets), len(factors)), np.uint32), np.zeros((len(sets), 2), np.uint64)
                if full.any():
                    shingles = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    keys[full, 0] = np.add.reduceat(mix(shingles), starts)
                    keys[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), starts)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for i, (factor, mask) in enumerate(zip(factors, masks)):
                        values[full, i] = np.minimum.reduceat((short ^ mask) * factor, starts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), pa.array([k.tobytes() for k in keys], pa.binary()),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"])
    return sign


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """For each number of compared values, how many must match to keep a pair.

    With a uniform prior, the similarity's posterior after m matches of n is
    Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    def tail(n: int, m: int) -> float:
        return sum(math.comb(n + 1, i) * similarity**i * (1 - similarity)**(n + 1 - i) for i in range(m + 1))
    return {n: next(m for m in range(n + 1) if tail(n, m) >= miss)
            for n in range(_BATCH, band_count(similarity) * BAND_VALUES + 1, _BATCH)}


def _likely(similarity: float, miss: float):
    """A task that keeps the pairs whose signatures may belong to similar sets."""
    least = least_matches(similarity, miss)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32)
                           .reshape(batch.num_rows, -1) for c in ("sig_a", "sig_b"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, wanted in least.items():
                matches[alive] += (left[alive, n - _BATCH:n] == right[alive, n - _BATCH:n]).sum(axis=1)
                alive = alive[matches[alive] >= wanted]
            yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(alive)),
                                              batch.column("b").take(pa.array(alive))], ["a", "b"])
    return prune


def _similar(percent: int):
    """A task that keeps the pairs whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_b"):
                keep, last, left = [], None, None
                others = shingle_sets(text_bytes(rows, "text_b"), SHINGLE_WORDS)
                for i, other in enumerate(others):
                    a = rows.column("a")[i].as_py()
                    if a != last:
                        last = a
                        left = shingle_sets([rows.column("text_a")[i].as_py().encode()], SHINGLE_WORDS)[0]
                    common = len(np.intersect1d(left, other, assume_unique=True))
                    if 100 * common >= percent * (len(left) + len(other) - common):
                        keep.append(i)
                yield rows.select(["a", "b"]).take(pa.array(keep, pa.int64()))
    return confirm


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # no others add to a count
    place = (np.cumsum(shared) - 1)[which]
    common, columns = np.zeros((len(sets), len(sets)), np.float32), 4096
    order = np.argsort(place, kind="stable")
    order = order[shared[which[order]]]
    edges = np.searchsorted(place[order], np.arange(0, shared.sum() + columns, columns))
    for i, (start, stop) in enumerate(zip(edges, edges[1:])):
        has = np.zeros((len(sets), columns), np.float32)
        has[owners[order[start:stop]], place[order[start:stop]] - i * columns] = 1
        common += has @ has.T
    return common.astype(np.int64)


def _joining(percent: int, miss: float):
    """A task that links the components among the members of one or two blocks."""
    least = least_matches(percent / 100, miss)

    def link(rows: pa.Table) -> pa.Table:
        ids, component, block = (rows.column(c).to_numpy() for c in ("class", "component", "block"))
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(len(ids), -1)
        alive = np.triu(component[:, None] != component, 1)
        if len(np.unique(block)) > 1:  # pairs within a block are compared in a task of their own
            alive &= block[:, None] != block
        matches = np.zeros(alive.shape, np.uint16)
        for n, wanted in least.items():
            for one in values[:, n - _BATCH:n].T:
                matches += one[:, None] == one
            alive &= matches >= wanted
            if not alive.any():
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        used = np.flatnonzero(alive.any(axis=0) | alive.any(axis=1))
        sets = shingle_sets([rows.column("text")[i].as_py().encode() for i in used], SHINGLE_WORDS)
        sizes, common = np.array([len(one) for one in sets]), _common_counts(sets)
        similar = alive[np.ix_(used, used)] & (100 * common >= percent * (sizes[:, None] + sizes - common))
        links, root = [], {}
        for x, y in zip(*(used[side] for side in np.nonzero(similar))):
            ends = []
            for one in (component[x], component[y]):
                while one in root:
                    one = root[one]
                ends.append(one)
            if ends[0] != ends[1]:
                root[max(ends)] = min(ends)
                links.append(sorted((int(ids[x]), int(ids[y]))))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return link


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return written(semi_join(docs.select("doc_id", "text"), ids, "doc_id").dropDuplicates(["doc_id"]), "texts")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs of class ids (a < b) that are similar on their full sets."""
    left, right = (classes.select(F.col("class").alias(x), F.col("signature").alias(f"sig_{x}"),
                                  F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    likely = written(
        pairs.join(left, "a").join(right, "b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .select("a", "b", "sig_a", "sig_b").mapInArrow(_likely(percent / 100, miss), "a bigint, b bigint"), "likely")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _texts_of(docs, ids)
    return written(
        likely.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent), "a bigint, b bigint"), "similar")


def near_duplicate_components(docs: DataFrame, percent: int = 85,
                              miss: float = MISS_PROBABILITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Documents are linked when 100 times the shingles they share are at least
    ``percent`` times those that either has. ``component_id`` is the least
    doc_id that links reach, the document's own included. A shingle is a run of
    five white-space separated words, with A-Z lower-cased; a text of fewer
    words is one shingle. Null, empty and blank texts have none and are linked
    with nothing. Repeated rows give a row each, in one component. A row
    without doc_id gets the component of the texts equal to its own, or null.
    doc_id is expected to name one text.
    """
    bands = band_count(percent / 100)
    signed = written(docs.select("doc_id", "text").mapInArrow(
        _signatures(bands), "doc_id bigint, n_shingles bigint, set_key binary, signature binary"), "signatures")
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("class"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "classes")
    width = 4 * BAND_VALUES
    buckets = written(
        classes.select("class", F.posexplode(F.array(*(
            F.expr(f"substring(signature, {i * width + 1}, {width})") for i in range(bands)))).alias("band", "values"))
        .select("class", F.xxhash64("band", "values").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("z")).where("a < z")
    first = buckets.join(shared, "bucket").where("class > a").select("a", F.col("class").alias("b")).distinct()
    links = _confirmed(first, classes, docs, percent, miss)
    components = connected_components(links)

    # Members that the comparison with the least ids of their buckets left apart.
    placed = buckets.join(shared.select("bucket", F.col("a").alias("first")), "bucket").join(
        components, F.col("class") == F.col("id"), "left").where("class > first").select(
        "first", "class", F.coalesce("component", "class").alias("component")).distinct()
    apart = written(placed.join(classes.select("class", "n_shingles", "signature"), "class"), "apart")
    split = apart.groupBy("first").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.greatest(F.ceil(F.count(F.lit(1)) / _BLOCK_MEMBERS),
                   F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES)).cast("int").alias("blocks"),
    ).where("low < high").select("first", "blocks")
    members = apart.join(split, "first").select(
        "first", "class", "component", "signature", F.pmod(F.hash("class"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = _texts_of(docs, members.select(F.col("class").alias("doc_id")).distinct())
    rest = written(members.join(texts, F.col("class") == F.col("doc_id")).groupBy(
        "first", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).applyInArrow(
        _joining(percent, miss), "a bigint, b bigint"), "joining")
    if not rest.isEmpty():
        components = connected_components(links.unionByName(rest))

    named = classes.select("set_key", "class").join(
        components, F.col("class") == components["id"], "left").select(
        "set_key", F.coalesce("component", "class").alias("component"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of each document, and whether the document stays."""
    found = near_duplicate_components(Tables(spark, tables_dir).read("documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate component (the least doc_id), with all its columns.

    Rows without doc_id stay, since nothing names them.
    """
    gone = near_duplicate_components(docs, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
