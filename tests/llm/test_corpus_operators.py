"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows.

All texts, pages and tool calls here are made up for the tests.
"""

import itertools
import json
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendcast.llm import sharding, source_mixing, url_filter
from spendcast.llm.components import connected_components
from spendcast.llm.decontamination import DecontaminationSettings, benchmark_matches, build_trials, find_passages, passage_edits
from spendcast.llm.embedding_dedup import EmbeddingSettings, near_duplicate_vectors
from spendcast.llm.html_text import extract_main_text, main_text
from spendcast.llm.labelled_texts import with_scores
from spendcast.llm.quality_classifier import QualitySettings, train_quality_classifier
from spendcast.llm.scratch import Scratch
from spendcast.llm.sketch_dedup import SketchSettings, merge_sketches, near_duplicate_classes, sketch
from spendcast.llm.tool_calls import argument_errors, canonical_json, checked_arguments, link_tool_calls
from spendcast.llm.toxicity import train_toxicity_classifier
from spendcast.llm.words import mix

DOCS = "doc_id long, text string, source string"
WORDS = ["".join(p) for p in itertools.product("bdfgklmn", "aeiou", "rst")]


def classes_by_brute_force(items, linked):
    """Smallest id reachable from each id over all linked pairs."""
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(items), 2):
        if linked(items[a], items[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i in items}


def test_components_of_paths_stars_and_odd_edges(spark, frame):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3), (160, 100)]
    found = {r.node: r.component for r in connected_components(frame(edges, "a long, b long"), Scratch(spark)).collect()}
    assert {found[i] for i in range(61)} == {0} and {found[i] for i in range(100, 161)} == {100} and 200 not in found
    assert connected_components(frame([], "a long, b long"), Scratch(spark)).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


@pytest.mark.parametrize("block", [1024, 8], ids=["one block", "many blocks"])
def test_near_duplicates_match_brute_force(frame, block):
    random.seed(5)
    base = [random.choices(WORDS, k=60) for _ in range(4)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "é É", " ".join(WORDS * 200)]
    for words in base:
        for edits in range(0, 12):
            copy = list(words)
            for _ in range(edits // 3):
                copy[random.randrange(60)] = random.choice(WORDS)
            texts.append("  ".join(copy).upper() if edits % 2 else " ".join(copy))
    docs = frame([(i, t, "x") for i, t in enumerate(texts)], DOCS + "")
    docs = docs.withColumn("component_id", F.lit("clash")).withColumn("id", F.lit(1))
    sets = {i: shingles(t, 4) for i, t in enumerate(texts)}
    expected = classes_by_brute_force(sets, lambda a, b: bool(a | b) and 100 * len(a & b) >= 80 * len(a | b))
    got = near_duplicate_classes(docs, settings=SketchSettings(width=4, block=block)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_sketches_merge_and_follow_similarity():
    settings = SketchSettings()
    values = mix(np.arange(1, 30_001, dtype=np.uint64))
    left, right = values[:20_000], values[10_000:]
    assert (merge_sketches(sketch(left, settings), sketch(right, settings)) == sketch(values, settings)).all()
    assert abs((sketch(left, settings) == sketch(right, settings)).mean() - 1 / 3) < 0.15


def test_embedding_links_match_brute_force(frame):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(12, 24))
    rows = [c + random_.normal(size=24) * s for c in centres for s in (0, 0, 0.1, 0.3, 0.5, 0.6)]
    vectors = [list(map(float, r)) for r in rows] + [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24,
                                                    [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e-300] * 24]
    usable = {i: np.array(v) / np.abs(v).max() for i, v in enumerate(vectors)
              if v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        return len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    expected = classes_by_brute_force(usable, linked)
    links = {i: sum(linked(v, w) for j, w in usable.items() if i != j) for i, v in usable.items()}
    got = near_duplicate_vectors(frame(list(enumerate(vectors)), "vec_id long, embedding array<double>"),
                                 settings=EmbeddingSettings(tile=16, step=5)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        i: (links.get(i, 0), expected.get(i, i)) for i in range(len(vectors))}


def test_tiles_of_embeddings_are_compared_without_a_shuffle(frame, monkeypatch):
    plans, save = [], Scratch.save

    def noted(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(scratch, df)

    monkeypatch.setattr(Scratch, "save", noted)
    near_duplicate_vectors(frame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>"))
    compared = [plan for plan in plans if "data_b" in plan]
    assert len(compared) == 1 and "Exchange" not in compared[0]  # a shuffle would write every tile once per pair


def test_benchmark_passages_with_edits(frame):
    random.seed(3)
    items = [" ".join(random.choices(WORDS, k=k)) for k in (40, 25, 9, 3, 1)]
    noise = lambda k: " ".join("x" + w for w in random.choices(WORDS, k=k))
    edited = items[0].split()
    edited[5], edited[20] = "changed", "words"
    del edited[30]
    far = items[1].split()
    far[::3] = ["other"] * len(far[::3])
    texts = [f"{noise(50)} {items[0].upper()}! {noise(9)}", f"{noise(30)} {' '.join(edited)}", items[1].replace(" ", ", "),
             f"{noise(20)} {' '.join(far)} {noise(20)}", noise(500), None, "", items[2], items[3], "the " * 3000]
    docs = frame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    benchmark = frame([*enumerate(items), (7, None), (8, " "), (9, items[1])], "item_id int, text string")
    for block in (20_000, 3):
        found = benchmark_matches(docs, benchmark, settings=DecontaminationSettings(block_items=block)).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (2, 1), (2, 9), (7, 2), (8, 3), (8, 4)}  # item 4 is a word of item 3
        assert {(r.doc_id, r.edits) for r in found} >= {(0, 0), (1, 3)}
        assert next(r.first_word for r in found if r.doc_id == 0) == 50
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    accented = frame([(1, "x y NIÑO ÉTÉ ÜBER z")], "doc_id long, text string")
    assert benchmark_matches(accented, frame([(1, "niño été über")], "item_id int, text string")).count() == 1
    assert passage_edits(np.array([1, 2, 3]), np.array([9, 1, 3, 9])) == (1, 3)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 6, 7, 8, 9, 14, 15, 16, 24, 25, 40, 200])
def test_edited_benchmark_items_are_found_at_the_full_allowance(length):
    random_, settings = np.random.default_rng(length), DecontaminationSettings()
    items = [random_.integers(1, 2**63, length).astype(np.uint64) for _ in range(300)]
    texts, firsts = [], [0]
    for item in items:
        copy = list(item)
        for place in random_.choice(max(length - 1, 1), int(0.2 * length), replace=False):
            kind, word = random_.integers(3), np.uint64(random_.integers(1, 2**63))
            copy[place] = [[], [word], [copy[place], word]][kind]
        copy = [w for part in copy for w in (part if isinstance(part, list) else [part])]
        noise = random_.integers(1, 2**63, 40).astype(np.uint64)
        texts += [noise[:20], np.array(copy, dtype=np.uint64), noise[20:]]
        firsts.append(firsts[-1] + 40 + len(copy))
    found = find_passages(np.concatenate(texts), np.array(firsts), items, build_trials(items, settings), settings)
    share = sum(row == item for row, item, _, _ in found) / len(items)
    assert share == 1 if length < 5 else share >= 0.98


def test_differencing_balances_indivisible_groups():
    random.seed(4)
    sizes = [random.randint(1, 9000) for _ in range(2000)]
    targets = sharding.difference([[s, 0, 0, 0] for s in sizes])
    sums = [0] * 4
    for size, target in zip(sizes, targets):
        assert sorted(target) == [0, 1, 2, 3]
        sums[target[0]] += size
    assert max(sums) - min(sums) <= 2
    assert sharding.difference([]) == []


def test_sharding_keeps_equal_texts_together(frame, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_CHUNK", 50)
    texts = ["copy"] * 40 + [None, None, "", ""] + ["é" * (i % 97) + str(i) for i in range(400)]
    docs = frame([(i, t, "s") for i, t in enumerate(texts)], DOCS).withColumn("slot", F.lit("clash"))
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == len(texts) and all(r.size == len((r.text or "").encode()) + 1 for r in rows)
    by_text, sums = {}, [0] * 4
    for r in rows:
        by_text.setdefault(r.text, set()).add(r.shard)
        sums[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values()) and max(sums) - min(sums) <= 3
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [0.1, 1 / 3])
def test_one_heavy_group_is_balanced_by_all_others(frame, monkeypatch, part):
    monkeypatch.setattr(sharding, "GROUPS_PER_CHUNK", 200)
    monkeypatch.setattr(sharding, "BUNDLES", 500)
    texts = [f"{i:05d}" + "x" * (i % 50) for i in range(2600)]
    light = sum(len(t) + 1 for t in texts)
    heavy = int(light * part / (1 - part))
    docs = frame([*enumerate(texts), (9999, "y" * (heavy - 1))], "doc_id long, text string")
    sums = [r[1] for r in sharding.shard_by_bytes(docs, keep_text=False).groupBy("shard").agg(F.sum("size")).collect()]
    even = (light + heavy) / 8 if part < 1 / 8 else light / 7
    bundle = 2 * (light + heavy) / 500
    assert len(sums) == 8 and max(sums) <= max(heavy, even + bundle) and min(sums) >= even - bundle


def test_mix_meets_targets(frame):
    random.seed(6)
    rows = [(i, " ".join(random.choices(WORDS, k=random.randint(0, 40))), random.choice("aaaaaaabcd")) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", None), (1002, "one two\x0bthree", None), (1003, "x\xa0y", "e")]
    docs = frame(rows, DOCS)
    sized, mixed = source_mixing.mix_documents(docs)
    taken = {r.doc_id: r.taken for r in mixed.groupBy("doc_id").agg(F.sum("words").alias("taken")).collect()}
    sizes = {r.doc_id: r for r in sized.collect()}
    assert sizes[1002]["size"] == 3 and sizes[1003]["size"] == 1 and sizes[1000]["size"] == 0
    per_source = {}
    for doc, _, source in rows:
        entry = per_source.setdefault(source, [0, 0, sizes[doc].target])
        entry[0] += sizes[doc]["size"]
        entry[1] += taken.get(doc, 0)
        assert taken.get(doc, 0) <= 2 * sizes[doc]["size"]
    total = sum(e[0] for e in per_source.values())
    assert sum(e[2] for e in per_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(e[1] - e[2]) <= 1 and e[2] <= 2 * e[0] + 1e-6 for e in per_source.values())
    # Below the limit of twice their size, targets are in the ratio of the weights.
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    free = [e[2] / weights[s] for s, e in per_source.items() if e[2] < 2 * e[0] - 1e-6]
    assert free and max(free) == pytest.approx(min(free))
    # Any stretch of the mix is close to the targets.
    early = mixed.where("slot < 16384").join(docs, "doc_id").groupBy("source").agg(F.sum("words").alias("n")).collect()
    everything = sum(r.n for r in early)
    for r in early:
        assert r.n / everything == pytest.approx(per_source[r.source][2] / (1.5 * total), abs=0.02)
    assert source_mixing.mix_documents(docs.limit(0))[1].count() == 0


def _labelled(frame, good, bad, column):
    random.seed(8)
    rows = [(i, (good if i % 2 else bad)(), "s") for i in range(600)]
    labels = [(i, i % 2) for i in range(600)] + [(9999, 1), (5, None)]
    return frame([*rows, (700, None, "s"), (701, "", "s"), (702, "word " * 50_000, "s")], DOCS), frame(labels, f"doc_id long, {column} int")


def _check_held_out(docs, model, accept):
    scored = with_scores(docs.withColumn("score", F.lit("clash")), model).collect()
    held = [r for r in scored if r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= accept) == bool(r.doc_id % 2) for r in held]) > 0.9


def test_quality_classifier_on_unseen_debris(frame):
    made_up = lambda: "".join(random.choices("abcdefgh", k=6))
    docs, labels = _labelled(frame, lambda: " ".join(random.choices(WORDS, k=40)),
                             lambda: " | ".join(made_up() for _ in range(30)), "quality")
    _check_held_out(docs, train_quality_classifier(docs, labels, QualitySettings(passes=2)), 0.3)


def test_toxicity_classifier_on_unseen_endings(frame):
    ending = lambda: "".join(random.choices("abcdefgh", k=3))
    docs, labels = _labelled(frame, lambda: " ".join([*random.choices(WORDS, k=30), "vilewretch" + ending(), *random.choices(WORDS, k=30)]),
                             lambda: " ".join(random.choices(WORDS, k=61)), "toxic")
    _check_held_out(docs, train_toxicity_classifier(docs, labels), 0.5)


def test_main_text_of_a_page(frame):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies,
      many.</div><main><div class=post><h2>Title</h2><p>First &amp; long paragraph, with commas, <i>and</i>
      more text.<p>Second<br>line, again.</div></main><div id="comments"><p>A reader, wrote, this, comment, at, length.</p></div>
      <form><p>Search</p></form><script>if (a < b) "</p>"</script><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "Title\nFirst & long paragraph, with commas, and more text.\nSecond line, again."
    assert [main_text(t) for t in (None, "", "<p>", "<", "plain text")] == ["", "", "", "<", "plain text"]
    assert main_text("<div>" * 3000 + "deep") == "deep"
    rows = extract_main_text(frame([(1, page, "old"), (2, None, "old")], "page_id int, html string, text string")).collect()
    assert rows[0].text.startswith("Title") and rows[1].text == ""


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){f()}</script>", "<STYLE>a<b{}</STYLE >", "<p class=notice>Text", "<ul><li class=menu>A</ul>",
    "<table><tr class=menu><td>A<tr><td>B</table>", "<div><nav><span>A</div>", "<nav><script>'</nav>'<x</script>A</nav>"])
def test_main_text_after_scripts_and_omitted_end_tags(before):
    assert main_text(f"{before}<p>The article, whole and long.<p>Its end, too.").endswith("The article, whole and long.\nIts end, too.")


@pytest.mark.parametrize("attributes", ['style="overflow: hidden"', "title='the hidden truth'", "class=has-sidebar", 'class="no-sidebar wide"',
                                        'class="post with-comments"', 'class="sidebar-right"', "data-class=menu"])
def test_main_text_in_containers_with_layout_words(attributes):
    article = "<p>The article, whole, and long.</p><p>Its end, too, is here.</p>"
    replies = "<p>A reply, longer, than, the, article, it, answers.</p>" * 9
    page = f"<div {attributes}>{article}</div><div class=sidebar><p>Other, news.</div><div id=comments>{replies}</div>"
    assert main_text(page if "right" not in attributes else page.replace(replies, "")) == "The article, whole, and long.\nIts end, too, is here."
    assert main_text(f"<main>{page}</main>".replace(replies, "")).startswith("The article, whole, and long.\nIts end")
    assert main_text(f"<div hidden>{article}</div><p>Seen") == "Seen"
    assert main_text(f"<div class=ad>{article}</div><article><p>Short</article>") == "Short"


@pytest.mark.parametrize("markup", ["<a href=/o'neil>Link</a>", "<a href=x\">Link</a>", "<a \"b=c>Link</a>", "<a title=\"a > b\">Link</a>", "<a href=\"x>Link</a>"])
def test_quotes_inside_tags_leave_no_markup(markup):
    assert main_text(f"<p>The article, whole and long, with a {markup} in it.") == "The article, whole and long, with a Link in it."


@pytest.mark.parametrize("part", ['<p class="notice-board">Head</p>', '<div class="entry-header"><h1>Head</h1></div>', '<h1 class="post-header">Head</h1>'])
def test_parts_of_an_article_named_like_page_parts_stay(part):
    assert main_text(f"<article>{part}<p>The article, whole and long.</p></article>") == "Head\nThe article, whole and long."


@pytest.mark.parametrize("piece", ["<div>", "<b>", "<div>x", "<a>x", "<b>x</i>", "<p><b>", "<li><ul>", "</div>", "<nav><b></i>", "<a b='"])
def test_deep_and_broken_markup_takes_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * 100_000 + "deep")
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("around", ["article", "div", "body"])
def test_main_text_beside_its_longest_part(around):
    long = "<p>A paragraph, with commas, of the longest part.</p>" * 10
    page = (f"<{around}><h1>T</h1><p>A lead.</p><div>{long}</div><section><h2>More</h2><p>Short.</p></section>"
            f"<ul><li><a href=x>Another page</a></ul><p>End</p></{around}>")
    lines = main_text(page).split("\n")
    assert lines[:2] == ["T", "A lead."] and len(lines) == 15 and lines[-3:] == ["More", "Short.", "End"]


def test_url_rules_and_templates(frame):
    urls = ["https://shop.COM/x", "http://a.example.com/en/1", "http://www.example.com/en/1", "http://b.net/es/9?q", "x.com/en",
            None, "http://notcom/", "http://h.org/a/1#f"]
    urls += [f"http://bad.site/spam/{i}" for i in range(40)] + [f"http://bad.site/news/{i}" for i in range(20)]
    pages = frame(list(enumerate(urls)), "page_id int, url string").withColumn("path", F.lit(1))
    rules = [*url_filter.RULES, *[url_filter.UrlRule("block", "bad.site", f"/spam/{i}") for i in (1, 2, 3)]]
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(8)] == [
        ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (got[0].host, got[3].path, got[4].host, got[7].path) == ("shop.com", "/es/9", "", "/a/1")
    assert got[8].verdict == "block" and got[8].rule is None  # /spam/0 is judged by its template
    assert all(got[i].verdict == "allow" for i in range(48, 68))


def test_hidden_labels_are_recovered_from_the_tree(spark, frame):
    random.seed(12)
    urls = []
    for host in [f"{name}.{end}" for name in ("a", "b", "c", "d", "e") for end in ("com", "net")] + ["large.net", "large.com"]:
        for i in range(300 if "large" in host else 12):
            urls.append((host, f"/{random.choice(['es', 'fr', 'news'])}/{random.choice(WORDS)}-{i}"))
    truth = {u: int(u[0].endswith("net") and u[1][:4] in ("/es/", "/fr/")) for u in urls if u[0].endswith("com") or u[1][:4] in ("/es/", "/fr/")}
    hidden = set(random.sample(sorted(truth), len(truth) // 5))
    paths = frame([(*u, 1, int(u in truth and u not in hidden), truth.get(u, 0) if u not in hidden else 0) for u in dict.fromkeys(urls)],
                  "host string, path string, urls long, labelled long, blocked long")
    got = {(r.host, r.path): r.purity >= 0.8 for r in url_filter.path_purity(paths, Scratch(spark)).collect()}
    assert sum(got[u] == bool(truth[u]) for u in hidden) >= 0.9 * len(hidden)
    assert not any(blocked for u, blocked in got.items() if u not in truth)


def test_blocked_branches_do_not_block_unlabelled_ones(frame):
    urls = [f"http://large.net/{part}/{name}-{i}" for part, name in (("es", "uno"), ("fr", "un")) for i in range(300)]
    clean = ["http://large.net/2024/post-7", "http://large.net/it/post-9", "http://large.net/about/us"]
    got = url_filter.judge_urls(frame(list(enumerate(urls + clean)), "page_id int, url string")).collect()
    assert {r.verdict for r in got if r.page_id < 600} == {"block"} and {r.verdict for r in got if r.page_id >= 600} == {"allow"}


def test_repeated_rows_are_kept_once_and_mixed_by_id(spark, frame):
    rows = [(i, " ".join(random.choices(WORDS, k=30)), "a") for i in range(20)]
    docs = frame(rows + rows[:5] * 3 + [(7, "another text of the same id", "a")], DOCS)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(20))
    mixed = corpus_pipeline.mix_sources(spark, frame(rows + rows[:5] * 3, DOCS), "").groupBy("doc_id").count().collect()
    assert all(r["count"] <= 2 * (4 if r.doc_id < 5 else 1) for r in mixed)


def test_repeated_ids_share_what_is_taken(frame):
    rows = [(i, "w " * (i + 1), "a") for i in range(9)] + [(7, "one two three", "a"), (7, "", "b"), (7, None, "b"), (8, "w " * 9, "a")]
    sized, mixed = source_mixing.mix_documents(frame(rows, DOCS))
    got = source_mixing.words_taken(sized, mixed).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert sum(r.taken for r in got) == mixed.agg(F.sum("words")).first()[0]


@pytest.mark.parametrize("text, error", [('{"a": "\\ud800"}', "half characters"), ("[" * 100_000, "nested too deeply"), ('{"a": NaN}', "not JSON"),
                                         ('{"a": ' + "9" * 5000 + "}", "not JSON"), (None, "not an object")])
def test_unreadable_arguments_are_errors(frame, text, error):
    assert error in checked_arguments(text, {})[1][0]
    calls = frame([(1, 1, "add", text, None)], "conversation long, call long, tool string, arguments string, after long")
    row = link_tool_calls(calls, frame([], "conversation long, call long, content string"), {"add": {}}).first()
    assert error in row.errors[0] and json.loads(row.message)["arguments"] == text


def test_tool_calls_are_linked_ordered_and_checked(frame):
    schemas = {"add": {"properties": {"a": {"type": "integer"}, "unit": {"enum": ["m", "s"]}}, "required": ["a"],
                       "additionalProperties": False}}
    calls = [(1, i, "add", json.dumps({"unit": "m", "a": i}), i - 1 if i else None) for i in range(20)]
    calls += [(2, 1, "add", '{"a": true, "b": 1}', 2), (2, 2, "add", "{", 1), (3, 1, "none", None, 77), (None, 1, "add", "{}", None),
              calls[0]]
    results = [(1, i, f"é{i}") for i in range(19)] + [(3, 9, "lost")]
    rows = link_tool_calls(frame(calls, "conversation long, call long, tool string, arguments string, after long"),
                           frame(results, "conversation long, call long, content string"), schemas).collect()
    got = {(r.conversation, r.call): r for r in rows}
    assert len(rows) == 24 and [got[1, i].step for i in range(20)] == list(range(20))
    assert got[1, 3].message == '{"arguments":{"a":3,"unit":"m"},"id":"3","result":"é3","tool":"add"}'
    assert (got[1, 3].status, got[1, 19].status, got[2, 1].status, got[3, 9].status) == ("answered", "pending", "cyclic", "orphan")
    assert got[2, 1].errors == ["a is not integer", "unknown b"] and got[2, 2].errors == ["arguments are not JSON"]
    assert got[3, 1].errors == ["unknown tool"] and got[3, 1].step == 0
    assert argument_errors({"unit": "x"}, schemas["add"]) == ["missing a", "unit is none of its choices"]
    assert canonical_json({"b": 1, "a": [1.5, None]}) == '{"a":[1.5,null],"b":1}'
