"""Finds passages of benchmark items in documents (Wu-Manber multi-pattern search).

Each item is cut into windows of consecutive words. A table keyed by blocks of
words says how far the search may jump; where the jump is zero, the block's
bucket names the windows to compare. Many stretches of text are searched in
step, so that each jump is one array operation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from erario.llm.tables import text_bytes, text_slices
from erario.llm.words import ALPHANUMERIC, hash_words, mix
from erario.sources.tables import Tables

WINDOW_WORDS = 10
# Item text searched for in one pass; more items take more passes over the rows at hand.
PASS_BYTES = 16 << 20
_BLOCK_WORDS = 3
_STRETCH = 512


class _WindowSearch:
    """The windows of one length, with their jump table and buckets."""

    def __init__(self, windows: np.ndarray, owners: list[list[int]]):
        self.windows, self.owners, self.size = windows, owners, windows.shape[1]
        self.block = min(_BLOCK_WORDS, self.size)
        self.bits = min(24, 6 + len(windows).bit_length())
        self.jumps = np.full(1 << self.bits, self.size - self.block + 1, dtype=np.uint8)
        for end in range(self.block - 1, self.size):
            slots = self._slots(self._blocks(windows.T, np.array(end)))
            self.jumps[slots] = np.minimum(self.jumps[slots], self.size - 1 - end)
        suffixes = self._blocks(windows.T, np.array(self.size - 1))
        self.order = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.order]

    def _blocks(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = words[ends].copy()
        for back in range(1, self.block):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[ends - back]
        return mix(value)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences within a text, and the windows that occur there."""
        firsts, stops = bounds[:-1] + self.size - 1, bounds[1:]
        counts = np.maximum(0, -(-(stops - firsts) // _STRETCH))
        part = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(firsts, counts) + part * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(stops, counts))
        ends, suffixes = [], []
        while len(at):
            blocks = self._blocks(words, at)
            jump = self.jumps[self._slots(blocks)]
            here = jump == 0
            ends.append(at[here])
            suffixes.append(blocks[here])
            at = at + np.maximum(jump, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        if not ends:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self._confirm(words, np.concatenate(ends), np.concatenate(suffixes))

    def _confirm(self, words: np.ndarray, ends: np.ndarray,
                 suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(self.suffixes, suffixes, "left")
        count = np.searchsorted(self.suffixes, suffixes, "right") - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        firsts = np.repeat(ends - self.size + 1, count)
        rows = self.order[np.repeat(low, count) + nth]
        for i in range(self.size):
            same = words[firsts + i] == self.windows[rows, i]
            firsts, rows = firsts[same], rows[same]
        return firsts, rows


def _searches(items: list[tuple[str | None, str | None]], window: int) -> list[_WindowSearch]:
    """A search for each window length among the items."""
    words, bounds = hash_words([(text or "").encode() for _, text in items], ALPHANUMERIC)
    owners: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for item, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        size = min(window, int(stop - start))
        for at in range(start, stop - size + 1) if size else ():
            owners[size][words[at:at + size].tobytes()].append(item)
    return [_WindowSearch(np.frombuffer(b"".join(found), dtype=np.uint64).reshape(-1, size),
                          list(found.values())) for size, found in owners.items()]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _search_pass(items: list[tuple[str | None, str | None]], window: int, schema: pa.Schema):
    """A task that adds the occurrences of ``items`` to rows of text, spans and item ids."""
    searches, names = _searches(items, window), [item for item, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words, bounds = hash_words(text_bytes(rows, "text"), ALPHANUMERIC)
                spans = [[(s["start"], s["stop"]) for s in old] for old in rows.column("spans").to_pylist()]
                found = [set(old) for old in rows.column("item_ids").to_pylist()]
                for one in searches:
                    firsts, windows = one.find(words, bounds)
                    texts = np.searchsorted(bounds, firsts, "right") - 1
                    starts = firsts - bounds[texts]
                    for text, start, row in zip(texts.tolist(), starts.tolist(), windows.tolist()):
                        spans[text].append((start, start + one.size))
                        found[text].update(names[i] for i in one.owners[row] if names[i] is not None)
                new = {"n_words": np.diff(bounds), "item_ids": [sorted(x) for x in found],
                       "spans": [[{"start": a, "stop": b} for a, b in _merged(one)] for one in spans]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else rows.column(f.name) for f in schema],
                    schema=schema)
    return search


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW_WORDS,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``n_words``, ``spans`` and ``item_ids`` for each document, beside the struct ``kept`` of ``keep``.

    A span is a run of words (from ``start``, up to ``stop``) covered by
    occurrences of item windows; ``item_ids`` are the items with an occurring
    window, as sorted strings. Words are runs of ASCII letters, digits and
    characters beyond ASCII; A-Z are lower-cased. An item with fewer words than
    ``window`` is one window; an item without words never occurs. Null text has
    no words. An item without an id marks words but isn't listed. Repeated rows
    give a row each. About ``pass_bytes`` of item text are searched for at once;
    more items take more passes over the rows at hand, without a shuffle.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    rows = docs.select(
        F.struct(*keep).alias("kept"), "text", F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("item_ids"))
    for one in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == one)
        after = rows if one < passes - 1 else rows.drop("text")
        search = _search_pass([tuple(r) for r in part.collect()], window, to_arrow_schema(after.schema))
        rows = rows.mapInArrow(search, after.schema)
    return rows


def passage_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    return find_passages(docs, items, ["doc_id"]).select(
        "kept.doc_id", "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    tables = Tables(spark, tables_dir)
    return passage_report(tables.read("documents"), tables.read("benchmark"))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_passages(docs, items, docs.columns).where(F.size("spans") == 0).select("kept.*")
