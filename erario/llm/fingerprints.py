"""Document fingerprints (SimHash) and the search for near ones.

Every word and pair of neighbouring words votes on the bits of a 64-bit
fingerprint, by the bits of its hash and with its length as weight. Texts that
share most of their wording differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.tables import written
from erario.sources.tables import Tables

BITS = 64
RADIUS = 3
# Documents whose doc_id this number divides are searched for near ones, among all documents.
SEARCHED = 20
_PACKED = 1024
# Bits 0 and 32 of a shifted hash; sums of two votes share one long.
_PAIR = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the ``fingerprint`` (a long) of ``text`` and the number of ``copies``, one row per distinct keys.

    Words are runs of letters and digits in lower case. Null texts and texts
    without words have no votes and the fingerprint 0. Repeated keys vote
    together. If the rows are partitioned by one of the keys, nothing moves.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, 2**31 - 1).alias("next"))
    terms = texts.select(*keys, F.posexplode(pairs).alias("at", "pair")).select(
        *keys, "at", F.col("pair")["word"].alias("word"), F.col("pair")["next"].alias("next"))
    single, double = F.xxhash64("word"), F.xxhash64("word", "next")
    weight = F.length("word").cast("bigint")
    weight_2 = weight + F.coalesce(F.length("next"), F.lit(0))
    terms = terms.select(*keys, "at", single.alias("h1"), double.alias("h2"), weight.alias("w1"), weight_2.alias("w2"))
    sums = [F.sum(F.shiftrightunsigned("h1", i).bitwiseAND(F.lit(_PAIR)) * F.col("w1")
                  + F.shiftrightunsigned("h2", i).bitwiseAND(F.lit(_PAIR)) * F.col("w2")).alias(f"v{i}")
            for i in range(32)]
    votes = terms.groupBy(*keys).agg(F.sum(F.col("w1") + F.col("w2")).alias("all"), F.count_if(F.col("at") == 0).alias("copies"), *sums)
    bits = [F.when(2 * (F.col(f"v{i}") % (1 << 32) if half == 0 else F.shiftrightunsigned(f"v{i}", 32)) > F.col("all"),
                   F.shiftleft(F.lit(1).cast("bigint"), 32 * half + i)).otherwise(F.lit(0).cast("bigint"))
            for half in (0, 1) for i in range(32)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return votes.select(*keys, total.alias("fingerprint"), "copies")


def likeness(left: str, right: str) -> Column:
    """The cosine similarity that two fingerprints tell of, 0 where it is negative."""
    apart = F.bit_count(F.col(left).bitwiseXOR(F.col(right)))
    return F.greatest(F.lit(0.0), F.cos(apart * F.lit(3.141592653589793 / BITS)))


def _masks(radius: int) -> list[int]:
    """The bits that each block table is keyed by, as signed longs."""
    count = radius + 2
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(count), 2)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _keyed(rows: DataFrame, name: str, radius: int) -> DataFrame:
    """Each row once per block table, with the bits by which that table finds it."""
    keys = F.array(*(F.col(name).bitwiseAND(F.lit(mask)) for mask in _masks(radius)))
    return rows.select("*", F.posexplode(keys).alias("table", "key"))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query``, ``fingerprint`` and ``distance`` for all pairs within ``radius`` differing bits.

    Both tables have a long ``fingerprint``; repeated and null ones count once
    and not at all. The bits are cut into ``radius`` + 2 blocks. Two
    fingerprints within the radius agree on at least two whole blocks, so a
    table for each choice of two blocks, keyed by their bits, finds every pair.
    """
    left, right = (_keyed(rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct(), name, radius)
                   for rows, name in ((queries, "query"), (prints, "fingerprint")))
    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return left.join(right, ["table", "key"]).where(apart <= radius).select(
        "query", "fingerprint", apart.alias("distance")).distinct()


def count_near(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each distinct ``query`` fingerprint and how many documents lie within ``radius`` bits of it (``near``).

    ``prints`` has a ``fingerprint`` and its number of ``copies``. The same block
    tables as in ``near_fingerprints`` find them, but no row is made per pair: a
    table's entries with equal keys are packed in arrays of about
    ``_PACKED`` fingerprints, and each query counts within an array. A
    fingerprint counts in the first table in which it meets the query.
    """
    wanted = _keyed(queries.where("fingerprint is not null").select(F.col("fingerprint").alias("query")).distinct(),
                    "query", radius)
    held = _keyed(prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.sum("copies").alias("copies")),
                  "fingerprint", radius).join(wanted.select("table", "key").distinct(), ["table", "key"], "left_semi")
    large = held.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / _PACKED).alias("packs")).where("packs > 1")
    packed = held.join(large, ["table", "key"], "left").groupBy(
        "table", "key", F.pmod(F.xxhash64("fingerprint"), F.coalesce("packs", F.lit(1))).alias("pack")).agg(
        F.collect_list(F.struct("fingerprint", "copies")).alias("members"))
    masks = F.array(*map(F.lit, _masks(radius)))

    def counted(total: Column, member: Column) -> Column:
        apart = member["fingerprint"].bitwiseXOR(F.col("query"))
        met_before = F.exists(F.slice(masks, F.lit(1), F.col("table")), lambda mask: apart.bitwiseAND(mask) == 0)
        return total + F.when((F.bit_count(apart) <= radius) & ~met_before, member["copies"]).otherwise(F.lit(0).cast("bigint"))
    return wanted.join(packed, ["table", "key"]).select(
        "query", F.aggregate("members", F.lit(0).cast("bigint"), counted).alias("near")).groupBy("query").agg(
        F.sum("near").alias("near"))


def next_documents(ids: DataFrame) -> DataFrame:
    """Distinct rows of ``doc_id`` with ``next_id``, the next greater one (after the last: the first).

    Ids are ranged over the cluster; only the first id of each range is compared
    across ranges.
    """
    ranged = written(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranged-ids")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    everything = Window.orderBy("part")  # one row per range
    after = firsts.select("part", F.coalesce(
        F.lead("first_id").over(everything),
        F.min("first_id").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("after"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("next_id", following).join(F.broadcast(after), "part").select(
        *ids.columns, F.coalesce("next_id", "after").alias("next_id"))


def fingerprints_after_edit(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edit replaces the last quarter of the text by as much of the beginning
    of the next document (by ascending doc_id, the first following the last).
    Null text is empty. A row without doc_id has no next document. Rows with
    the same doc_id are taken as one text each and share the next document;
    repeated rows give a row each. ``near_documents`` is the number of other
    documents within ``RADIUS`` bits, for each doc_id that ``SEARCHED`` divides.
    """
    # The same rows feed both sides of the exchange of beginnings, so Spark shuffles them once.
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unnamed = docs.where("doc_id is null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                                  F.lit("").alias("head"))
    order = written(next_documents(
        texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest"))), "next-ids")
    heads = texts.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "longest"),
                       "doc_id").groupBy("before").agg(F.min(F.expr("left(text, longest div 4)")).alias("head"))
    n_chars, cut = F.length("text"), F.expr("length(text) div 4")
    edited = texts.join(heads, texts.doc_id == heads.before, "left").select(
        "doc_id", "text", "head").unionByName(unnamed).select("doc_id", "text", F.concat(F.substring("text", F.lit(1), n_chars - cut),
                                   F.substring(F.coalesce("head", F.lit("")), F.lit(1), cut)).alias("edited"))
    each = edited.select("doc_id", F.xxhash64("text", "edited").alias("row"), F.length("text").cast("bigint").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"),
                         F.explode(F.array(F.struct(F.lit(0).alias("kind"), "text"),
                                           F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))).alias("one"))
    keys = ["doc_id", "row", "n_chars", "edited_sha256"]
    prints = written(fingerprints(each.select(*keys, "one.kind", "one.text"), [*keys, "kind"]).groupBy(*keys).agg(
        F.max("copies").alias("copies"), F.max(F.when(F.col("kind") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("kind") == 1, F.col("fingerprint"))).alias("changed")), "fingerprints")
    following = order.select("doc_id", "next_id").join(
        prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("following")), "next_id")
    searched = prints.where(F.col("doc_id") % SEARCHED == 0).select("doc_id", F.col("own").alias("fingerprint")).distinct()
    near = searched.join(count_near(searched, prints.select(F.col("own").alias("fingerprint"), "copies")),
                         F.col("fingerprint") == F.col("query")).select("doc_id", F.col("query").alias("own"), "near")
    text = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0")
    return prints.join(following.select("doc_id", "following"), "doc_id", "left").join(near, ["doc_id", "own"], "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        F.coalesce(likeness("own", "following"), F.lit(0.0)).alias("near_next"),
        (F.col("near") - 1).alias("near_documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints_after_edit(Tables(spark, tables_dir).read("documents"))
