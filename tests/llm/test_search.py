"""Vector search, spelling variants and the conversation trie against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rigledger.llm import dialogs, nearest, spelling

LETTERS = "abcdeé"


def made_up_vectors(seed: int) -> list[tuple]:
    """Random vectors of two lengths with ties, copies and every kind of vector that takes no part."""
    rng = random.Random(seed)
    rows = [[rng.choice([-0.5, -0.25, 0.1, 0.25, rng.gauss(0, 0.3)]) for _ in range(6)] for _ in range(150)]
    rows += [rows[0]] * 20 + [[0.0] * 6, [3e38] * 6, [-3e38, *[0.5] * 5], [1.0, 2.0], [2.0, -1.0], [], []]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5]]
    return [(i, v, "x", 1) for i, v in enumerate(rows + odd)]


@pytest.mark.parametrize("block_values", [1 << 22, 120])
def test_search_gives_the_highest_products_of_all_vectors(spark, block_values):
    rows = spark.createDataFrame(made_up_vectors(1), "vec_id long, embedding array<float>, length string, block int")
    vectors = nearest.scaled_vectors(rows)
    known = {r.vec_id: np.array(r.vector, object) for r in vectors.collect()}
    assert len(known) == 177
    assert known[3].tolist() == [int(np.floor(float(x) * 1024)) for x in rows.collect()[3].embedding]
    expected = set()
    for q in list(known)[::7] + [170, 171, 175]:
        scores = [(-int(known[q] @ v) if len(v) else 0, i) for i, v in known.items() if i != q and len(v) == len(known[q])]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)}
    queries = vectors.where(f"vec_id in ({','.join(str(q) for q in {e[0] for e in expected})})")
    found = nearest.highest_products(nearest.build_index(vectors, block_values), queries, 5, block_values)
    assert {tuple(r) for r in found.collect()} == expected


def test_search_of_an_empty_table(spark):
    vectors = nearest.scaled_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest.highest_products(nearest.build_index(vectors), vectors).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    forms, out = {}, set()
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            forms[w] = best
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(near[w]), counts.get(forms.get(w))))
    return out


def test_variants_lead_to_the_form_that_a_comparison_of_all_pairs_finds(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice(LETTERS) for _ in range(rng.randint(3, 6))): rng.choice([2, 3, 20, 30, 300, 4000]) for _ in range(400)}
    long = "ab" * 24  # on both sides of the length from which words travel under a number
    counts |= {long[:-1]: 2, long: 30, long + "c": 400, long + "cd": 5000, long[:-1] + "x": 3, "é" * 5000: 2, "é" * 4999: 50}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 9, "x"), ("seldom", 1, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, key string"))
    assert {tuple(r) for r in found.collect()} == plain_variants(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Größen größen, GRÖßEN", "étudiant-étudiant", None, "", "shorter\nshort", "x" * 100_000, "shorter"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(docs, 6).collect()}
    # Only A-Z change case, so Ö stays.
    assert found == {"größen": 2, "grÖßen": 1, "étudiant": 2, "shorter": 2, "x" * 100_000: 1}


def test_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def plain_tree(conversations: list[tuple]) -> Counter:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple(turns or ())
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    out = Counter()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        leaves = sum(m not in children for m in below)
        out[(ids[0], len(node), parent, len(ids), len(children[node]), leaves, saved, digest)] += 1
        if not children[node]:
            del children[node]
    return out


def test_tree_equals_one_built_from_all_beginnings(spark):
    """Made-up turns; a third of the conversations are the same, so that their end lies in several ranges."""
    rng = random.Random(3)
    turn = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("user", "größer"), ("us", "erhi")]
    rows = [(i, [rng.choice(turn) for _ in range(rng.randint(0, 5))]) for i in range(60)]
    rows += [(i, [turn[0], turn[1]]) for i in range(100, 140)] + [(200, None), (201, [turn[3]] * 300), (7, [turn[0]])]
    for n in (3, 1000):
        table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turns array<struct<role:string,text:string>>, shard string")
        found = dialogs.conversation_tree(table.repartition(3), n)
        assert Counter(tuple(r) for r in found.collect()) == plain_tree(rows)


def test_turns_are_listed_in_order(spark):
    rows = [(1, 2, "a", "late"), (1, None, None, "first"), (1, 0, "b", None), (1, 0, "b", None), (2, 1, "a", "x")]
    found = dialogs.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "first"), ("b", ""), ("b", ""), ("a", "late")],
        2: [("a", "x")],
    }


def test_tree_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert dialogs.conversation_tree(empty).count() == 0
