"""Finds each language's collocations: phrases whose words stand together more often than apart.

Texts are cut into overlapping chunks where their content says so, whatever
stands before, so that copied passages give equal chunks. Each distinct chunk
is searched once and counts as often as it occurs. A first count, by short hash,
finds which words and pairs can be frequent, a second one which longer phrases
made of those can; only these are counted by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.tables import text_bytes, text_slices, written
from erario.llm.words import hash_runs, mix
from erario.sources.tables import Tables

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
# A phrase goes if a longer one that holds it occurs at least this share (in %) as often.
HELD_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
_OVERLAP = LONGEST - 1
# Of the runs of words that can end a chunk, one in so many does.
_CHUNK_WORDS = 16
_SLICE = 4 << 20
# Bits of a hash that is counted, and those that choose its place in a filter of frequent phrases. Phrases
# that share a hash or a place only let more through to the exact count.
_HASH_BITS, _FILTER_BITS = 32, 26
_GAP, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[ord(c) for c in " \t"]] = _GAP
_KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Words:
    """The words of texts laid end to end, each text closed by a line feed."""

    def __init__(self, texts: list[bytes]):
        self.data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
        kinds = _KINDS[self.data]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.letters, self.sizes = self.data[kinds == 0], self.ends - self.starts
        breaks = np.flatnonzero(kinds == _BREAK)
        self.pieces = np.searchsorted(breaks, self.starts)
        closes = np.cumsum([len(text) + 1 for text in texts])
        self.texts = np.searchsorted(closes, self.starts, "right")
        self.hashes = hash_runs(self.letters, self.sizes) if len(self.starts) else np.empty(0, np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, size: int) -> np.ndarray:
        """A hash for each ``size`` words in a row, whatever stands between them."""
        found = np.zeros(max(0, len(self) - size + 1), np.uint64)
        for i in range(size):
            found = mix(found + self.hashes[i:i + len(found)])
        return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks that share ``_OVERLAP`` words with the next; ``last`` ones end a text."""
    for batch in batches:
        for rows in text_slices(batch, "text", _SLICE):
            words = _Words(text_bytes(rows, "text"))
            if not len(words):
                continue
            first = np.diff(words.texts, prepend=-1) > 0
            cut = first.copy()
            triggers = np.flatnonzero(words.runs(_OVERLAP) % np.uint64(_CHUNK_WORDS) == 0)
            cut[triggers[words.texts[triggers] == words.texts[triggers + _OVERLAP - 1]]] = True
            begins = np.flatnonzero(cut)
            nexts = np.append(begins[1:], len(words))
            last = np.append(first[begins[1:]], True)
            data = words.data.tobytes()
            stops = words.ends[np.where(last, nexts, nexts + _OVERLAP) - 1]
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang").take(pa.array(words.texts[begins])), pa.array(last), pa.array(nexts - begins),
                 pa.array([data[a:b] for a, b in zip(words.starts[begins].tolist(), stops.tolist())], pa.binary())],
                ["lang", "last", "words", "chunk"])


def _phrases(words: _Words, last: np.ndarray, size: int) -> np.ndarray:
    """Where phrases of ``size`` words start that lie in one piece and aren't the next chunk's."""
    at = np.arange(max(0, len(words) - size + 1))
    at = at[words.pieces[at] == words.pieces[at + size - 1]]
    after = np.searchsorted(words.texts, words.texts[at], "right")
    return at[last[words.texts[at]] | (at < after - _OVERLAP)]


def _keys(words: _Words, languages: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words in a row in their language."""
    runs = words.runs(size)
    return mix(runs + languages[words.texts[:len(runs)]] * np.uint64(size))


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words, np.ndarray, np.ndarray]]:
    """The distinct chunks in slices: rows, words, and each chunk's ``last`` and language hash."""
    for batch in batches:
        for rows in text_slices(batch, "chunk", _SLICE):
            words = _Words(text_bytes(rows, "chunk"))
            yield (rows, words, rows.column("last").to_numpy(zero_copy_only=False),
                   rows.column("language").to_numpy().view(np.uint64))


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and its summed weights."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
    return order[starts], np.add.reduceat(weights[order], starts)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter of frequent phrases holds the keys."""
    place = keys >> np.uint64(64 - _FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _of_pairs(words: _Words, last: np.ndarray, size: int, pairs: np.ndarray) -> np.ndarray:
    """Where phrases of ``size`` words start whose ``pairs`` may all be frequent."""
    at = _phrases(words, last, size)
    for i in range(size - 1):
        at = at[pairs[at + i]]
    return at


def _count_hashes(sizes: tuple[int, ...], frequent: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts the short hashes of phrases; given a filter of pairs, only of phrases made of those."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, last, languages in _dictionary(batches):
            weights = rows.column("times").to_numpy()[words.texts]
            pairs = _passes(frequent.value, _keys(words, languages, 2)) if frequent else None
            for size in sizes:
                at = _phrases(words, last, size) if pairs is None else _of_pairs(words, last, size, pairs)
                if len(at):
                    keys = (_keys(words, languages, size)[at] >> np.uint64(64 - _HASH_BITS)).astype(np.uint32)
                    firsts, sums = _sums(keys, weights[at])
                    yield pa.RecordBatch.from_arrays([pa.array(keys[firsts].view(np.int32)), pa.array(sums)], ["key", "times"])
    return count


def _count_phrases(short: Broadcast, long: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts the phrases that may be frequent: ``short`` filters words and pairs, ``long`` all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, last, languages in _dictionary(batches):
            if not len(words):
                continue
            weights = rows.column("times").to_numpy()[words.texts]
            texts = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(np.concatenate(
                [[0], np.cumsum(words.sizes)]).astype(np.int64)), pa.py_buffer(words.letters))
            pairs = _passes(short.value, _keys(words, languages, 2))
            for size in range(1, LONGEST + 1):
                at, keys = _of_pairs(words, last, size, pairs), _keys(words, languages, size)
                if size != 2:
                    at = at[_passes((short if size == 1 else long).value, keys[at])]
                if not len(at):
                    continue
                firsts, sums = _sums(keys[at], weights[at])
                at = at[firsts]
                phrases = pc.binary_join_element_wise(*(texts.take(pa.array(at + i)) for i in range(size)), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(words.texts[at])), pa.array([size] * len(at), pa.int32()),
                     phrases.cast(pa.string()), pa.array(sums)], ["lang", "size", "phrase", "times"])
    return count


def _frequent_filter(counts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each place that a hash counted ``min_count`` times or more falls on; the size is fixed."""
    place = F.shiftrightunsigned("key", _HASH_BITS - _FILTER_BITS).cast("bigint") + 1
    slots = counts.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).groupBy(
        F.bitmap_bucket_number(place).alias("slot")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << (_FILTER_BITS - 3), dtype=np.uint8)
    for slot, found in slots.collect():  # at most as many rows as the filter has slots
        bits[(slot - 1) * len(found):slot * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Each ``lang`` with its number of ``words``; and its phrases of up to ``LONGEST`` words, with their ``times``.

    Phrases lie within a piece of text between marks or line ends. Those that
    occur fewer than ``min_count`` times are left out.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    chunks = written(texts.mapInArrow(_chunks, "lang string, last boolean, words bigint, chunk binary").groupBy(
        "lang", "last", "chunk").agg(F.count("*").alias("times"), F.sum("words").alias("words")).withColumn(
        "language", F.xxhash64("lang")), "text-chunks")
    dictionary, share = chunks.drop("words"), docs.sparkSession.sparkContext.broadcast
    hashes = "key int, times bigint"
    short = share(_frequent_filter(dictionary.mapInArrow(_count_hashes((1, 2)), hashes), min_count))
    long = share(_frequent_filter(dictionary.mapInArrow(_count_hashes(tuple(range(3, LONGEST + 1)), short), hashes), min_count))
    phrases = dictionary.mapInArrow(
        _count_phrases(short, long), "lang string, size int, phrase string, times bigint").groupBy("lang", "size", "phrase").agg(
        F.sum("times").alias("times")).where(F.col("times") >= min_count)
    return chunks.groupBy("lang").agg(F.sum("words").alias("words")), written(phrases, "frequent-phrases")


def _cut_scores(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut in two; the first of equal ones."""
    parts = phrases.select("lang", F.col("phrase").alias("part"), "times")
    cuts = phrases.where("size > 1").select("lang", "phrase", F.col("times").alias("a"), F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    for part, count in ((F.col("left"), "l"), (F.expr("substring(phrase, length(left) + 2)"), "r")):
        cuts = cuts.withColumn("part", part).join(parts.withColumnRenamed("times", count), ["lang", "part"]).drop("part")
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)")  # past 64 bits
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")).select(
        "lang", "phrase", "a", "at.l", "at.r", "at.score")


def _held(phrases: DataFrame) -> DataFrame:
    """How often the most frequent longer phrase around each phrase occurs."""
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    return phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "times").groupBy("lang", "phrase").agg(
        F.max("times").alias("around"))


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` collocations of two to ``LONGEST`` words, best first.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts
    of its weakest cut do, ``n`` the language's number of words, and ``score``
    2,000,000 * a / (l + r), rounded down. A phrase that mostly occurs inside a
    longer one is left out. A to Z are lower-cased. Documents without language
    count as ``und``; null and empty texts hold nothing; repeated rows count
    each time.
    """
    totals, phrases = phrase_counts(docs, min_count)
    kept = _cut_scores(phrases).join(_held(phrases), ["lang", "phrase"], "left").where(
        F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {HELD_PERCENT}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return find_collocations(Tables(spark, tables_dir).read("documents"))
