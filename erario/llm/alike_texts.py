"""Groups alike texts by MinHash, with Spark's own expressions only.

A triple's hash says which of a text's slots it falls into; each slot keeps its
least hash. Texts that agree on a band
of them are compared with the least text of that band on all of them, so a
large group of copies never becomes rows for all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.components import connected_components
from erario.llm.tables import written

BANDS, BAND_VALUES = 10, 3
# Share of equal values from which texts are alike. Texts that share 80 % of their triples miss it once in thousands.
LEAST_EQUAL = 0.55


def alike_texts(docs: DataFrame) -> DataFrame:
    """``id`` and ``component``, its group's least id, for each text in a group that isn't the least itself.

    The id of a text is its ``xxhash64``, so equal texts have one. Null texts have none.
    """
    # Words are hashed before they are put together: exploding rows of strings takes three times as long.
    words = docs.where("text is not null").select(
        F.xxhash64("text").alias("id"), F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word)).alias("words"))

    def joined(before: Column, shift: int) -> Column:
        return F.zip_with(before, F.slice("words", shift + 1, 2**30), lambda a, b: F.xxhash64(a, b))
    hashes = words.select("id", F.explode(joined(joined(F.col("words"), 1), 2)).alias("triple"))
    slots = BANDS * BAND_VALUES
    least = hashes.groupBy("id", F.pmod("triple", F.lit(slots)).alias("slot")).agg(F.min("triple").alias("value"))
    # A slot that no triple falls into takes the next slot's value, so that short texts have whole signatures.
    filled = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda slot: F.coalesce(
        F.get(F.filter("values", lambda v: v.slot >= slot), F.lit(0)), F.get("values", F.lit(0))).value)
    signed = written(least.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("slot", "value"))).alias("values")).select(
        "id", filled.alias("signature")), "text-signatures")
    bands = signed.select("id", F.explode(F.array(*(
        F.xxhash64(F.lit(band), F.slice("signature", band * BAND_VALUES + 1, BAND_VALUES)) for band in range(BANDS)))).alias("band"))
    firsts = bands.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z").select("band", "a")
    pairs = bands.join(firsts, "band").where("id > a").select("a", F.col("id").alias("b")).distinct()
    left, right = (signed.select(F.col("id").alias(x), F.col("signature").alias(f"sig_{x}")) for x in "ab")
    equal = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda a, b: a == b), lambda same: same))
    return connected_components(pairs.join(left, "a").join(right, "b").where(
        equal >= LEAST_EQUAL * BANDS * BAND_VALUES).select("a", "b"))
