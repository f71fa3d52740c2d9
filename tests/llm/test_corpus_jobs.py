"""The corpus jobs over whole tables: what each returns, against plain Python versions of its rules."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from spendcast.llm.decontamination import benchmark_leaks, benchmark_matches, passage_edits
from spendcast.llm.html_text import page_texts
from spendcast.llm.quality_classifier import document_quality
from spendcast.llm.sharding import document_shards
from spendcast.llm.source_mixing import document_mix
from spendcast.llm.toxicity import document_toxicity
from spendcast.llm.url_filter import page_url_verdicts


def table(folder, name):
    """The rows of a table as dictionaries, nulls as None."""
    rows = pd.read_parquet(f"{folder}/{name}.parquet")
    return rows.astype(object).where(rows.notna(), None).to_dict("records")


def assert_gapless(rows):
    """Slots count from 0 in every shard."""
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_every_document_in_equal_bytes(spark, odd_dir):
    texts = {d["doc_id"]: None if d["text"] is None else d["text"].encode() for d in table(odd_dir, "documents")}
    rows = document_shards(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shard_of, sizes = {}, defaultdict(int)
    for r in rows:
        text = texts[r.doc_id]
        assert r.size == len(text or b"") + 1 and r.text_crc32 == (None if text is None else zlib.crc32(text))
        assert r.law == "bytes" and r.grown_shard is None and 0 <= r.shard < 8
        assert shard_of.setdefault(text, r.shard) == r.shard
        sizes[r.shard] += r.size
    assert_gapless(rows)
    assert max(sizes.values()) <= 1.01 * sum(sizes.values()) / 8


def test_mix_follows_the_weights_of_the_sources(spark, odd_dir):
    docs = table(odd_dir, "documents")
    size = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in docs}
    source = {d["doc_id"]: d["source"] for d in docs}
    totals = defaultdict(int)
    for doc, words in size.items():
        totals[source[doc]] += words
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    target, left, open_sources = {}, 1.5 * sum(totals.values()), set(totals)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * totals[s]}
        for s in full or open_sources:
            target[s] = 2 * totals[s] if full else level * weights[s]
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    rows, taken = document_mix(spark, odd_dir).collect(), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == totals[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in totals)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def test_url_rules_decide_before_templates(spark, odd_dir):
    urls = {p["page_id"]: p["url"] for p in table(odd_dir, "pages")}
    rows = page_url_verdicts(spark, odd_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for r in rows:
        host, path = re.fullmatch(r"(?s)(?:.*?://([^/?#]*)([^?#]*).*|.*)", urls[r.page_id] or "").groups(default="")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and verdict in ("allow", "block")


def test_page_texts_are_trimmed_blocks(spark, odd_dir):
    urls = {p["page_id"]: p["url"] for p in table(odd_dir, "pages")}
    rows = page_texts(spark, odd_dir).collect()
    assert {r.page_id: r.url for r in rows} == urls and len(rows) == len(urls)
    for r in rows:
        assert r.n_chars == len(r.text)
        assert not r.text or all(block and block == " ".join(block.split()) for block in r.text.split("\n"))


@pytest.mark.parametrize("job, accept", [(document_quality, 0.3), (document_toxicity, 0.5)])
def test_classifiers_score_every_document(spark, odd_dir, job, accept):
    rows = job(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in table(odd_dir, "documents"))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= accept)


def test_benchmark_leaks_match_a_search_of_every_item_in_every_document(spark, sf0001):
    numbers = defaultdict(lambda: len(numbers))

    def words(text):
        return np.array([numbers[w] for w in re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())], dtype=np.int64)

    items = {i["item_id"]: words(i["text"]) for i in table(sf0001, "benchmark")}
    expected = {}
    for doc in table(sf0001, "documents"):
        text = words(doc["text"])
        for item, wanted in items.items():
            allowed = int(0.2 * len(wanted))
            if len(wanted) and np.isin(wanted, text).sum() >= len(wanted) - allowed:
                edits, _ = passage_edits(wanted, text)
                if edits <= allowed:
                    expected[doc["doc_id"], item] = edits
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks(spark, sf0001).collect()}
    assert expected and found.items() <= expected.items() and len(found) >= 0.95 * len(expected)


def test_pipeline_keeps_whole_clean_documents(spark, odd_dir):
    docs = {d["doc_id"]: d for d in table(odd_dir, "documents")}
    result = corpus_pipeline.run(spark, odd_dir)
    rows, times, ids_of_text = result.collect(), defaultdict(int), defaultdict(set)
    assert rows and set(result.columns) == {*next(iter(docs.values())), "size", "shard", "slot"}
    for r in rows:
        assert {c: r[c] for c in docs[r.doc_id]} == docs[r.doc_id]
        times[r.doc_id] += 1
        ids_of_text[r.text].add(r.doc_id)
    assert max(times.values()) <= 2 and all(len(ids) == 1 for ids in ids_of_text.values())
    assert_gapless(rows)
    assert benchmark_matches(result, spark.read.parquet(f"{odd_dir}/benchmark.parquet")).isEmpty()
