"""The manifest against a plain, whole-table calculation. All texts are made up."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from erario.llm import manifest, merkle_tree

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received bigint, tree string, number int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def expected(rows):
    """Each row's leaf, subroot, root, proof hash and whether what was received leads to the root."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r[:5])))
    trees = [(lang, list(rs)) for lang, rs in groupby(rows, key=lambda r: r[2])]
    built = [levels_of([leaf_of(r[:5]) for r in rs]) for _, rs in trees]
    top = levels_of([levels[-1][0] for levels in built])
    out = []
    for t, (_, rs) in enumerate(trees):
        for i, row in enumerate(rs):
            path = []
            for levels, at in ((built[t], i), (top, t)):
                for level in levels[:-1]:
                    path.append((at & 1, level[at ^ 1] if at ^ 1 < len(level) else None))
                    at >>= 1
            node = leaf_of([*row[:3], row[5], row[4]])
            for left, other in path:
                node = digest(node) if other is None else digest(other, node) if left else digest(node, other)
            out.append((row[0], leaf_of(row[:5]), built[t][-1][0], top[-1][0], digest(*(s for _, s in path if s)), node, node == top[-1][0]))
    return out


def order(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("langs", [["en"], [None, "", "en", "de", "ü"], ["en"] * 9 + ["de"]])
def test_proofs_equal_a_plain_calculation(spark, langs):
    rng = random.Random(len(langs))
    rows = []
    for i in range(2500):
        chars = rng.choice([None, rng.randrange(99)])
        received = chars if chars is None or i % 7 else chars + 1
        rows.append((i * 3 % 2500, rng.choice([None, "s", "ñ"]), rng.choice(langs), chars, rng.choice([None, "", "é\n", str(i)]), received, "x", 1))
    rows += [(None, None, None, None, None, None, None, None)] * 2 + rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = manifest.prove_documents(docs, {"n_chars": "received"}).collect()
    assert order(tuple(r) for r in found) == order(expected(rows))
    assert {r.verified for r in found} == {True, False}


def test_single_and_no_documents(spark):
    one = spark.createDataFrame([(5, "s", "en", 1, "a", 1, None, None)], SCHEMA)
    row = manifest.prove_documents(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((5, "s", "en", 1, "a"))
    assert row.proof_sha256 == digest("") and row.verified
    assert manifest.prove_documents(one.where(F.lit(False))).isEmpty()


def test_missing_nodes_are_the_fewest_that_prove_the_leaves():
    rng = random.Random(2)
    for _ in range(200):
        count = rng.randint(1, 40)
        leaves = {(0, i): bytes([i]) * 32 for i in range(count)}
        every = dict(leaves)
        merkle_tree.climb(every, 0, merkle_tree.height(count), count)
        chosen = rng.sample(range(count), rng.randint(1, count))
        lacks = merkle_tree.missing_nodes(chosen, 0, count)
        nodes = {(0, n): leaves[0, n] for n in chosen} | {place: every[place] for place in lacks}
        merkle_tree.climb(nodes, 0, merkle_tree.height(count), count)
        root = every[merkle_tree.height(count), 0]
        for n in chosen:
            assert merkle_tree.fold(leaves[0, n], merkle_tree.siblings(nodes, n, 0, count)) == root
        for left_out in lacks:  # without any one of them, the root doesn't follow
            some = {(0, n): leaves[0, n] for n in chosen} | {place: every[place] for place in lacks if place != left_out}
            merkle_tree.climb(some, 0, merkle_tree.height(count), count)
            assert (merkle_tree.height(count), 0) not in some
