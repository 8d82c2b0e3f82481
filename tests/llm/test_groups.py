"""Near-duplicate groups and the quality classifier, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from reelstats.llm import quality, simhash, vectors


def groups(near, ids):
    """The smallest id that each row reaches over a matrix of links."""
    label = np.array(ids)
    while True:
        smaller = np.minimum(label, np.where(near, label, max(ids) + 1).min(axis=1))
        if (smaller == label).all():
            return smaller.tolist()
        label = smaller


def test_fingerprints_link_as_in_all_pairs(spark):
    pick, values = random.Random(1), []
    for _ in range(100):
        base = pick.getrandbits(64)
        values += [base ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(0, 4))}) for _ in range(5)]
    values = np.array(values, np.uint64)
    rows = spark.createDataFrame(list(enumerate(values.view(np.int64).tolist())), "doc_id long, fingerprint long")
    found = {row["fingerprint"]: row["component_id"] for row in simhash.fingerprint_groups(rows, 3).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    assert [found[x] for x in values.view(np.int64).tolist()] == groups(near, range(len(values)))


def test_fingerprint_of_texts(spark):
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in (b"the cat sat", b"cat sat down")]
    expected = sum(1 << bit for bit in range(64) if all(x >> bit & 1 for x in hashes))
    assert simhash.fingerprint(b"The CAT  sat\ndown") % 2**64 == expected
    docs = spark.createDataFrame([(3, None), (2, ""), (5, "one two three four"), (4, "One two three four"), (4, "One two three four")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted(row["doc_id"] for row in kept) == [2, 4, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_link_as_in_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SIDE_ROWS", 16)
    pick = np.random.default_rng(4)
    base = pick.standard_normal((30, 20))
    rows = (np.repeat(base, 6, axis=0) + 0.06 * pick.standard_normal((180, 20)) * pick.integers(0, 3, (180, 1))).astype(np.float32)
    labels = [i // 60 for i in range(180)]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    data = [(i, row.tolist(), label) for i, (row, label) in enumerate(zip(rows, labels))]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, data[0][1], None), (905, [], 0)]
    found = vectors.link_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int")).collect()
    found = {row["vec_id"]: tuple(row)[1:] for row in found}
    expected = groups(near, range(180))
    assert [found[i] for i in range(180)] == [(int(near[i].sum()), c, c == i) for i, c in enumerate(expected)]
    assert all(found[i] == (0, i, True) for i in range(900, 906))


def test_chains_and_stars_of_vectors_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SIDE_ROWS", 16)
    pick = np.random.default_rng(5)
    step, rows = 0.18, []  # neighbours 0.18 apart link, those further apart do not
    for group in range(24):
        axes = np.linalg.qr(pick.standard_normal((20, 20)))[0]
        if group % 2:
            rows += [np.cos(step * i) * axes[0] + np.sin(step * i) * axes[1] for i in range(6)]
        else:
            rows += [axes[0], *(np.cos(step) * axes[0] + np.sin(step) * axis for axis in axes[1:6])]
    unit = pick.permutation(np.array(rows))
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    data = [(i, row.tolist(), 0) for i, row in enumerate(unit)]
    found = vectors.link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(i, int(near[i].sum()), c, c == i) for i, c in enumerate(groups(near, range(len(unit))))]
    assert sorted(map(tuple, found)) == expected


def test_quality_on_held_out_documents(spark):
    # Made-up junk: fragments between bars.
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    texts = [(i, good() if i % 3 else " | ".join(word() for _ in range(60)), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label, 0) for i, _, label in texts], "doc_id long, quality int, toxic int")
    scored = {row["doc_id"]: row for row in quality.score_quality(docs, labels).collect()}
    held = [(scored[i]["predicted"], label) for i, _, label in texts if scored[i]["held_out"]]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) > 0.95
    assert scored[900]["score"] == scored[901]["score"]
    assert {row["score"] for row in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
