import math

import numpy as np
import pytest

from spendcast.llm.vector_codes import CodeSettings, encode_vectors


def by_brute_force(vectors, settings):
    whole = np.array([[math.floor(settings.scale * x) for x in v] for v in vectors]).reshape(len(vectors), settings.parts, -1)
    books = whole[:settings.entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((whole[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(settings.rounds):
        codes, _ = nearest()
        for part in range(settings.parts):
            for entry in set(codes[:, part]):
                books[part, entry] = whole[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    codes, errors = nearest()
    return books, ["".join(f"{c:02x}" for c in row) for row in codes], errors


@pytest.mark.parametrize("members", [1 << 20, 3], ids=["one salt", "many salts"])
def test_codes_match_brute_force(frame, members):
    random_ = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in random_.normal(size=(300, 8)).round(1)]
    vectors[40:60] = [vectors[3]] * 20
    rows = [(i, v, "x", "clash") for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [math.nan] * 8), (-4, [math.inf] + [0.0] * 7)]
    settings = CodeSettings(parts=4, entries=5, rounds=4, scale=16, members=members)
    got, books = encode_vectors(frame(rows[::-1] + [(i, v, None, None) for i, v in odd], "vec_id long, embedding array<double>, label string, code string"),
                                settings=settings)
    expected, codes, errors = by_brute_force(vectors, settings)
    assert (books == expected).all() and got.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == list(zip(range(300), codes, errors))


def test_few_repeated_short_and_missing_vectors(frame):
    schema = "vec_id long, embedding array<float>"
    assert encode_vectors(frame([], schema))[0].collect() == []
    assert encode_vectors(frame([(1, None)], schema))[0].collect() == []
    assert [r.code for r in encode_vectors(frame([(1, []), (1, [])], schema))[0].collect()] == ["00" * 8] * 2
    rows = [(2, [1.0] * 9), (2, [1.0] * 9), (1, [1.0] * 8), (None, [5.0])]
    got, books = encode_vectors(frame(rows, schema))
    assert books.shape == (8, 4, 2) and sum(r.error for r in got.collect()) == 0 and got.count() == 4
