import numpy as np
import pytest

from tillroll.llm import embeddings

VECTORS = "vec_id long, embedding array<float>, label int, row string, key string"


def near(rng, base, cosine):
    """A random unit vector that has exactly this cosine to another one."""
    other = rng.normal(size=len(base))
    other -= other @ base * base
    return cosine * base + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def by_brute_force(rows):
    """Links, smallest reachable id and whether it is the row's own, from all pairs."""
    good = {}
    for vec_id, values, label in rows:
        if label is not None and values is not None and len(values) == 24 and None not in values:
            x = np.array(values, np.float32).astype(float)
            if np.isfinite(x).all() and x.any():
                good[vec_id] = (label, x / np.linalg.norm(x))
    ids = sorted(good)
    x, labels = np.array([good[i][1] for i in ids]), np.array([good[i][0] for i in ids])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    lowest = np.arange(len(ids))
    for _ in ids:
        lowest = np.array([lowest[row].min() for row in linked])
    known = {i: (int(row.sum()) - 1, ids[k]) for i, row, k in zip(ids, linked, lowest)}
    return {i: (*known.get(i, (0, i)), known.get(i, (0, i))[1] == i) for i, _, _ in rows}


def made_up(seed=3):
    rng = np.random.default_rng(seed)
    base = [v / np.linalg.norm(v) for v in rng.normal(size=(300, 24))]
    found = [*base, *(near(rng, b, c) for b in base[:60] for c in (0.9, 0.94, 0.97, 0.999)), *base[:20],
             *(near(rng, base[7], 0.995) for _ in range(200))]
    rows = [(k, (v * rng.uniform(0.1, 50)).tolist() if k % 2 else v.tolist(), k % 3 if k < 300 else (k - 300) // 4 % 3)
            for k, v in enumerate(found)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0] * 5]
    rows += [(5000 + k, v, 1) for k, v in enumerate(odd)]
    return rows + [(6000, base[0].tolist(), None), (6001, base[0].tolist(), None)]


@pytest.mark.parametrize("block", [embeddings.BLOCK, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rows = made_up()
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], VECTORS).repartition(3)
    found = {r.vec_id: tuple(r[1:]) for r in embeddings.link_vectors(table).collect()}
    expected = by_brute_force(rows)
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= expected[i][0] for i in found)  # none below the threshold
    links = [sum(table[i][0] for i in table) for table in (found, expected)]
    assert links[0] >= 0.97 * links[1]
    assert np.mean([found[i] == expected[i] for i in found]) > 0.95
    assert all(found[i] == expected[i] for i in found if i >= 5000)


def test_repeated_and_null_ids_count_as_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.1], 1), (2, [0.0, 1.0], 1), (None, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, embeddings.link_vectors(table).collect()), key=repr)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True),
                            (None, 0, None, True)], key=repr)


def test_empty_table(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_estimates_rule_out_strangers_and_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    turn = embeddings.rotation(64)
    partners = np.array([near(rng, b, 0.931) for b in base])
    reach = embeddings.may_reach(embeddings.pack_codes(base @ turn.T), embeddings.pack_queries(partners @ turn.T), 64)
    assert np.diag(reach).mean() > 0.999
    assert (reach.sum() - np.diag(reach).sum()) / reach.size < 1e-4
