import math
import random

import pytest

from starmart.llm.vector_codes import encode_vectors, learn_codebooks, usable_vectors


def brute_force(rows, parts, entries, rounds):
    """Codebooks and (code, error) by id, each part measured against every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        new = []
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            new.append([
                [sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e
                for k, e in enumerate(book)
            ])
        books = new
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("grain", [1000, 4])
def test_codes_equal_measuring_every_entry(spark, grain):
    rnd = random.Random(3)
    # A coarse grain makes many parts equal, and many entries equally near.
    rows = [(i, [round(rnd.gauss(0, 0.3) * grain) / grain for _ in range(12)]) for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    odd = [(5000, None), (5001, [0.1] * 11 + [None]), (5002, [float("nan")] * 12), (5003, [float("-inf")] * 12), (-7, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    rows = [(r.vec_id, r.embedding) for r in vectors.filter("vec_id between 0 and 2000").collect()]
    usable = usable_vectors(vectors)
    books = learn_codebooks(usable, parts=4, entries=20, rounds=2)
    expected_books, expected = brute_force(rows, 4, 20, 2)
    assert [b.tolist() for b in books] == expected_books
    assert {r.id: (r.code, r.error) for r in encode_vectors(usable, books).collect()} == expected


def test_few_far_repeated_and_nameless_vectors(spark):
    rows = [(1, [0.0, 1e30]), (1, [0.0, 1e30]), (None, [0.0, -1e30]), (2, [0.5, 0.5]), (3, [1.0])]
    usable = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    coded = encode_vectors(usable, learn_codebooks(usable, parts=2)).collect()
    assert sorted(str(r.id) for r in coded) == ["1", "1", "2", "None"]
    assert all(r.error >= 0 for r in coded)
    none = usable.limit(0)
    assert learn_codebooks(none) == [] and encode_vectors(none, []).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        learn_codebooks(usable, parts=3)
