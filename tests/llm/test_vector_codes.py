"""Vector codes against a search of all entries and a plain run over all vectors at once."""

from __future__ import annotations

import numpy as np

from studyload.llm.vector_codes import code_vectors, nearest


def by_brute_force(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((vectors[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_nearest_entries_with_many_ties():
    rng = np.random.default_rng(1)
    for dimension in (1, 2, 5):
        for size in (1, 2, 16):
            vectors, entries = rng.integers(-3, 4, (400, dimension)), rng.integers(-3, 4, (size, dimension))
            for found, wanted in zip(nearest(vectors, entries), by_brute_force(vectors, entries)):
                assert found.tolist() == wanted.tolist()


def test_codes_equal_those_of_one_plain_run(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16)) * np.repeat([1, 0.01, 3], 100)[:, None]
    vectors[50:90] = vectors[0]
    rows = [(int(i), v.tolist(), None if i % 7 == 0 else int(i % 3), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] * 16, 1, "x"), (902, [float("nan")] * 16, 1, "x"),
           (903, [float("-inf")] + [0.0] * 15, 1, "x"), (904, [], 1, "x"), (905, [1.0] * 8, 1, "x"), (906, [1.0] * 9, 1, "x")]
    frame = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, label int, components string")
    coded, books = code_vectors(spark, frame.repartition(5))

    whole = np.floor(4096 * vectors).astype(np.int64)
    parts = np.split(whole, 8, axis=1)
    wanted, errors = [], 0
    for part in parts:
        entries = part[:16].copy()
        for _ in range(6):
            codes, _ = by_brute_force(part, entries)
            for e in set(codes.tolist()):
                entries[e] = part[codes == e].sum(axis=0) // (codes == e).sum()
        codes, far = by_brute_force(part, entries)
        wanted.append((codes, entries))
        errors = errors + far
    found = {r.vec_id: r for r in coded.collect()}
    assert sorted(found) == list(range(300)) and found[3].components == "x"
    assert [list(found[i].code) for i in range(300)] == np.stack([w[0] for w in wanted], axis=1).tolist()
    assert [found[i].error for i in range(300)] == errors.tolist()
    assert books.entries.tolist() == [w[1].tolist() for w in wanted]
    assert np.square(books.decode(np.array([list(found[i].code) for i in range(300)])) * 4096 - whole).sum() == errors.sum()


def test_few_vectors_or_none(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = code_vectors(spark, spark.createDataFrame([(None, [0.5] * 8), (4, [0.25] * 8), (4, [0.25] * 8)], schema))
    assert books.entries.shape == (8, 2, 1) and coded.count() == 3
    assert code_vectors(spark, spark.createDataFrame([(1, None)], schema))[0].count() == 0
