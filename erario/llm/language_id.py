"""Language identification by compression.

A text is compressed with one raw-content dictionary per language; the language
whose dictionary saves most is the text's own. Narrow margins are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.tables import text_slices
from erario.sources.tables import Tables

# Fitting reads at most this many documents per language, each of them whole.
SAMPLE_DOCUMENTS = 48
# A text is judged in pieces, so that the dictionary matters as much at its end as at its start.
_PIECE = 4096
_LEVEL = 6
# Keeps short pieces from being stored as they are, which would hide the dictionaries' difference.
_TAIL = bytes(512)
# Least share of the compressed size by which the best language must lead.
LEAST_MARGIN = 0.002
_UNKNOWN = "und"
_NOT_LETTERS = bytes(32 if c < 128 and not chr(c).isalpha() else c for c in range(256))


def _letters(text: str) -> bytes:
    """Lower-case letters with single spaces in place of all else in ASCII."""
    return b" ".join(text.lower().encode().translate(_NOT_LETTERS).split())


def fit_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """One dictionary per language, from ``text`` and the non-null ``lang`` of ``docs``.

    Each language gives ``SAMPLE_DOCUMENTS`` documents at most, picked by a hash
    of their text; two passes keep all other texts on the executors.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    picks = labelled.groupBy("lang", F.pmod("pick", F.lit(SAMPLE_DOCUMENTS)).alias("bin")).agg(
        F.min("pick").alias("pick")).select("lang", "pick")
    rows = labelled.join(F.broadcast(picks), ["lang", "pick"]).select("lang", "text").distinct().collect()
    texts: dict[str, list[bytes]] = {}
    for lang, text in sorted(rows):
        texts.setdefault(lang, []).append(_letters(text))
    return {lang: b" ".join(own) for lang, own in texts.items()}


def _coders(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    coders = {}
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=_LEVEL)
        coders[lang] = zstandard.ZstdCompressor(level=_LEVEL, dict_data=known, write_content_size=False,
                                                write_checksum=False, write_dict_id=False)
    return coders


def _best(text: str | None, coders: dict) -> tuple[str, float, float]:
    """The best language, the share by which it leads, and a score."""
    if not text or not coders or not any(map(str.isalpha, text)):
        return _UNKNOWN, 0.0, 0.0
    letters = _letters(text)
    pieces = [letters[i:i + _PIECE] + _TAIL for i in range(0, len(letters), _PIECE)]
    sizes = sorted((sum(len(coder.compress(piece)) for piece in pieces), lang) for lang, coder in coders.items())
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], margin, margin / (margin + 0.05)


def _judge(dictionaries: dict[str, bytes]):
    """A task that adds the best language, its lead and a score to rows of text."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(dictionaries)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = [_best(text, coders) for text in rows.column("text").to_pylist()]
                best, margin, score = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("kept"), pa.array(best, pa.string()), pa.array(margin, pa.float64()),
                     pa.array(score, pa.float64())], ["kept", "lang_pred", "margin", "score"])
    return judge


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str]) -> DataFrame:
    """``lang_pred``, ``margin`` and ``score`` for each document, beside the struct ``kept`` of ``keep``.

    The whole text counts, with letters in lower case and all else in ASCII as
    spaces. ``margin`` is the share by which the best language's compressed size
    is below the next one's; ``score`` rises with it from 0 to 1. A null text or
    one without letters is ``und``, at 0. Ties go to the first language by name.
    Repeated rows give a row each.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    schema = rows.select("kept", F.lit("").alias("lang_pred"), F.lit(0.0).alias("margin"),
                         F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_judge(dictionaries), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = Tables(spark, tables_dir).read("documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return identify_languages(docs, dictionaries, ["doc_id"]).select(
        "kept.doc_id", F.crc32(F.col("kept.doc_id").cast("string")).alias("crc"), "lang_pred", "score").select(
        "doc_id", F.coalesce(F.col("crc") % 5 == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The documents whose language is told by at least ``least_margin``, with all their columns.

    Without any labelled text there is nothing to judge by, and all documents stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    found = identify_languages(docs, dictionaries, docs.columns)
    return found.where((F.col("lang_pred") != _UNKNOWN) & (F.col("margin") >= least_margin)).select("kept.*")
