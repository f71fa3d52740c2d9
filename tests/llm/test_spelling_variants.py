import random

import pytest

from spendcast.llm.spelling_variants import count_words, letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_brute_force(counts, times):
    near = {w: [v for v in counts if v != w and one_edit_apart(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= times * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_neighbours_match_brute_force(spark, frame, partitions):
    random.seed(3)
    counts = {"": 3, "a": 40, "aa": 5, "aaa": 50, "aaaa": 5, "é" * 3000: 2, "é" * 2999 + "à": 90, "ab×": 7, "ab÷": 7}
    for _ in range(400):
        counts["".join(random.choices("abÀé", k=random.randint(1, 7)))] = random.choice([1, 2, 10, 20, 100, 1000, 20_000])
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = spelling_variants(frame(list(counts.items()), "word string, n long")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(counts) and {tuple(r) for r in got} == by_brute_force(counts, 10)


def test_empty_table_gives_no_words(frame):
    assert spelling_variants(frame([], "word string, n long")).collect() == []


def test_runs_of_letters_are_whole_and_counted(frame):
    texts = [None, "", "Straße3Straße", "short", "LETTERS letters_Letters", "É" * 8, "x" * 100_000]
    docs = frame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "letters", "clash")], "doc_id long, text string, run string")
    words = count_words(letter_runs(docs, 6), min_length=6, min_count=1).collect()
    assert {tuple(r) for r in words} == {("straße", 2), ("letters", 4), ("É" * 8, 1), ("x" * 100_000, 1)}
