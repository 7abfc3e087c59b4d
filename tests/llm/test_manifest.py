import hashlib
from collections import defaultdict

from tillroll.llm.manifest import build_manifest, verify_documents

DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(digests):
    """What remains of a list of digests, and the siblings of each of them on the way."""
    nodes, paths = [(d, [k]) for k, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        upper = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k, (_, below) in enumerate(run):
                for leaf_ in below:
                    paths[leaf_].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            upper.append((sha("".join(d for d, _ in run)), [x for _, below in run for x in below]))
        nodes = upper
    return nodes[0][0], paths


def by_hand(rows, present):
    """The expected outcome for distinct ids."""
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[(row[2] is not None, (row[2] or "").encode())].append(row)
    names = sorted(groups)
    trees = {name: climb([leaf(r) for r in groups[name]]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    found = {}
    for name, upper in zip(names, above):
        for row, path in zip(groups[name], trees[name][1]):
            siblings, folded = path + upper, leaf(present[row[0]])
            for before, after in siblings:
                folded = sha(before + folded + after)
            found[row[0]] = (leaf(row), trees[name][0], root, sha("".join(b + a for b, a in siblings)), folded, folded == root)
    return found


def made_up(n):
    langs = ["en"] * 5 + ["de", None, "", "é", "fr"]
    rows = [(k * k * 37 - 5000, "web", langs[k % 10], k, None if k % 11 == 0 else f"Text {k}") for k in range(n)]
    return [*rows, (2 ** 62, None, "single", None, "alone"), (-2 ** 63, "web", "en", 1, "first"), (63, "web", "en", 1, "")]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "own", "own") for row in rows], DOCS).repartition(4)


def test_every_field_equals_that_of_a_plain_tree(spark):
    for n in (0, 700):
        rows = made_up(n)
        present = {r[0]: (*r[:4], r[4].lower() if r[4] and r[0] % 3 == 0 else r[4]) for r in rows}
        found = verify_documents(build_manifest(frame(spark, rows)), frame(spark, present.values())).collect()
        assert len(found) == len(rows)
        assert {r[0]: tuple(r[1:]) for r in found} == by_hand(rows, present)


def test_repeated_null_and_unknown_ids(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (2, "a", "en", 1, "y"), (2, "a", "en", 1, "z"),
            (None, "a", "en", 1, "n"), (3, "a", "de", 1, "w")]
    manifest = build_manifest(frame(spark, rows))
    found = sorted((r.doc_id or 0, r.verified) for r in verify_documents(manifest, frame(spark, [*rows, (9, "", "", 0, "")])).collect())
    # equal rows share a leaf; of an id with two texts one stands; a null or unknown id is never verified
    assert found == [(0, False), (1, True), (1, True), (2, False), (2, True), (3, True), (9, False)]


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(frame(spark, []))
    assert manifest.root is None
    assert verify_documents(manifest, frame(spark, [])).collect() == []
