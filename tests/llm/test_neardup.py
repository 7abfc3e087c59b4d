import itertools
import random
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillroll.llm import neardup


def by_brute_force(texts):
    """Shingle counts and groups from comparing every text with every other."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def changed(text, edits, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for seed, size in enumerate((5, 6, 7, 8, 9, 10, 12, 15, 16, 20, 27, 28, 40, 90, 200, 600)):
        base = prose(seed, size)
        texts += [base, base.upper(), f"{base} end", " ".join(base.split()[1:]), " ".join(base.split()[:size * 4 // 5])]
        texts += [changed(base, edits, seed + edits) for edits in (1, 2, 3, size // 40 + 1, size // 30 + 1)]
    line = prose(99, 40)
    texts += [f"{line} {prose(k + 1000, 20)}" for k in range(40)]  # one passage in many unrelated texts
    assert result(neardup.near_duplicates(documents(spark, texts))) == by_brute_force(texts)


def test_a_chain_of_copies_is_one_group(spark):
    words = [f"w{k}" for k in range(260)]
    texts = [" ".join(words[k:k + 60]) for k in range(0, 200, 5)]
    found = result(neardup.near_duplicates(documents(spark, texts)))
    assert {group for _, group in found.values()} == {0}


def test_linked_sets_share_a_signature_whatever_is_frequent():
    draw = np.random.default_rng(5)
    for trial in range(1500):
        size = int(draw.integers(3, 200))
        first = draw.integers(0, 2 ** 63, size, dtype=np.uint64)
        gone = int(draw.integers(0, size // 4 + 1))
        new = draw.integers(0, 2 ** 63, int(draw.integers(0, size // 4 + 1)), dtype=np.uint64)
        second = np.unique(np.concatenate([first[gone:], new]))
        first = np.unique(first)
        both = len(np.intersect1d(first, second))
        if len(second) and not np.array_equal(first, second) and 100 * both >= 75 * (len(first) + len(second) - both):
            frequent = np.sort(draw.choice(first, int(draw.integers(0, len(first))), replace=False))
            shared = np.intersect1d(neardup.signatures(first, frequent), neardup.signatures(second, frequent))
            assert len(shared), (trial, len(first), len(second))


def test_short_texts_meet_only_where_they_can_be_linked():
    none = np.zeros(0, np.uint64)
    sets = [neardup.shingle_set(" ".join("abcdefgh"[:size])) for size in (5, 6, 7, 8)]
    found = [set(neardup.signatures(s, none).tolist()) for s in [*sets, neardup.shingle_set("other words")]]
    meet = {(a, b) for a, b in itertools.combinations(range(5), 2) if found[a] & found[b]}
    assert meet == {(2, 3)}  # three of four shingles


def test_one_of_each_group_is_kept_with_its_columns(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), prose(2, 50), None, ""])
    kept = neardup.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    one, two, three = (prose(k, 50) for k in range(3))
    # made-up rows: a repeated row, an id with two texts, and copies without an id
    rows = [(1, one), (1, one), (2, two), (3, f"{two} end"), (3, three), (None, one), (None, f"{three} end"),
            (None, prose(4, 50)), (None, prose(4, 50)), (5, None), (5, None)]
    kept = neardup.keep_representatives(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, one), (2, two), (3, three), (None, prose(4, 50)), (5, None), (5, None)]
    assert sorted(map(tuple, kept), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert neardup.near_duplicates(documents(spark, [])).collect() == []
