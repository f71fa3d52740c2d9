"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers have a form by which they are found. A
name has none, but it betrays itself by its company: a word that hardly occurs except near one person's
address tells as much as the address. The share of an address's information content that a word reveals is
estimated from how often both occur together over the whole corpus (pointwise mutual information over
self-information). Words above a threshold are generalised to their first letter, or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.id_filter import IdFilter
from spendcast.llm.scratch import Scratch
from spendcast.llm.words import LETTER_CLASSES, hash_words, mix, text_slices, word_starts
from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.tables import read_table

#: Kinds of personal data with a form of their own, in the order in which spans of equal start are listed.
FORMS = ("email", "ip", "card", "phone")
#: All kinds of spans: words that are generalised and words that are removed come last.
KINDS = (*FORMS, "initial", "term")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_WORDS = "array<struct<start:int,end:int,term:bigint>>"


@dataclass(frozen=True)
class DisclosureSettings:
    """When a word counts as giving an address away.

    Only words up to ``reach`` words from an address are taken to belong to it. They must stand near it in at least
    ``min_contexts`` different surroundings and in ``min_variety`` of all documents that have both, so that copies of one
    passage prove nothing. A word is generalised from ``generalise_from`` of the revealed information on and removed from ``remove_from`` on.
    """

    reach: int = 8
    min_contexts: int = 3
    min_variety: float = 0.25
    generalise_from: float = 0.8
    remove_from: float = 0.9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses. The part before an @ is looked for backwards, which keeps long texts linear."""
    free = 0
    for found in _AT_DOMAIN.finditer(text):
        before = text[free:found.start()]
        length = len(before) - len(before.rstrip(_LOCAL_PART))
        free = found.start() + 1
        if length and found.end() > free:
            yield found.start() - length, found.end()
            free = found.end()


def _passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def formed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the personal data that has a form, in code points, by start and then kind."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for kind, form, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in form.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def _word_places(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words of some rows in code points, counted from the first row's start."""
    starts = word_starts(raw, offsets, LETTER_CLASSES)
    breaks = np.union1d(np.flatnonzero(LETTER_CLASSES[raw] != 1), offsets)
    ends = breaks[np.searchsorted(breaks, starts, side="right")]
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return points[starts], points[ends]


@dataclass
class _Row:
    """One text with its formed spans and its words outside of them (code points and hashes)."""

    index: int
    text: str
    spans: list[tuple[int, int, int]]
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray


def _rows(column: pa.Array) -> Iterator[_Row]:
    """The texts of a column with their spans and words; null texts are empty."""
    for first, raw, offsets in text_slices(column):
        hashes, firsts = hash_words(raw, offsets, LETTER_CLASSES)
        kinds = LETTER_CLASSES[raw[word_starts(raw, offsets, LETTER_CLASSES)]] == 1 if len(hashes) else np.zeros(0, bool)
        starts, ends = _word_places(raw, offsets)
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
        for i, text in enumerate(column.slice(first, len(offsets) - 1).to_pylist()):
            text = text or ""
            spans = formed_spans(text)
            at = slice(firsts[i], firsts[i + 1])
            free = kinds[at].copy()
            begin, end = starts[at] - before[i], ends[at] - before[i]
            for start, _, stop in spans:
                free[np.searchsorted(end, start, side="right"):np.searchsorted(begin, stop)] = False
            yield _Row(first + i, text, spans, begin[free], end[free], hashes[at][free])


def _surroundings(row: _Row, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per formed span its value's hash, the words around it, and for each word a mark of the other words.

    The mark is the smallest hash of two neighbouring words. Copies of a passage share it, edits included
    for the most part, while independent passages do not.
    """
    for start, kind, end in row.spans:
        left, right = np.searchsorted(row.ends, start, side="right"), np.searchsorted(row.starts, end)
        near = np.concatenate([row.words[max(0, left - reach):left], row.words[right:right + reach]])
        if len(near) < 3:
            continue
        value = row.text[start:end].lower() if kind == 0 else _NO_DIGIT.sub("" if kind > 1 else ".", row.text[start:end])
        entity = hash_words(np.frombuffer(f"{FORMS[kind]}{value}".encode(), np.uint8), np.array([0, len(f"{FORMS[kind]}{value}".encode())]))[0]
        pairs = mix(near[:-1] * np.uint64(3) + near[1:])
        order = np.argsort(pairs)
        # A word is in at most two of its neighbourhood's pairs, so one of the three smallest is free of it.
        marks = np.full(len(near), pairs[order[0]])
        for place in (order[0], order[0] + 1):
            marks[place] = next((pairs[k] for k in order[1:4] if place not in (k, k + 1)), 0)
        yield int(entity.view(np.int64)[0]), near, marks


def _contexts(docs: DataFrame, text_col: str, reach: int) -> DataFrame:
    """``(entity, term, row, mark)`` for every word near personal data that has a form."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entities, terms, rows, marks = [], [], [], []
            for row in _rows(batch.column(1)):
                for entity, near, mark in _surroundings(row, reach):
                    entities.append(np.full(len(near), entity))
                    terms.append(near.view(np.int64))
                    rows.append(np.full(len(near), batch.column(0)[row.index].as_py()))
                    marks.append(mark.view(np.int64))
            if terms:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (entities, terms, rows, marks)],
                                                 names=["entity", "term", "row", "mark"])

    numbered = docs.select(F.monotonically_increasing_id(), F.col(text_col))
    return numbered.mapInArrow(read, "entity long, term long, row long, mark long")


def _document_counts(docs: DataFrame, text_col: str, terms: IdFilter) -> DataFrame:
    """``(term, n_term)``: in how many texts each word occurs, for the words that ``terms`` may hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_slices(batch.column(0)):
                hashes, firsts = hash_words(raw, offsets, LETTER_CLASSES)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                held = terms.may_hold_hashes(hashes)
                order = np.lexsort((row[held], hashes[held]))
                hashes, row = hashes[held][order], row[held][order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
                found, counts = np.unique(hashes[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["term", "n"])

    return docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_words(docs: DataFrame, scratch: Scratch, *, text_col: str = "text",
                     settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """``(term, revealed)``: hashed words that give an address away, with the largest share they reveal.

    For an address in a share p of the documents that a word's documents hold with a share q, the word reveals
    log(q / p) of log(1 / p). Words stand in for themselves by 64-bit hashes.
    """
    seen = scratch.save(_contexts(docs, text_col, settings.reach).groupBy("entity", "term", "row").agg(F.min("mark").alias("mark")))
    addresses = seen.groupBy("entity", "row").count().groupBy("entity").agg(F.count("*").alias("n_entity"))
    together = (seen.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.count_distinct("mark").alias("contexts"))
                .where((F.col("contexts") >= settings.min_contexts) & (F.col("contexts") >= settings.min_variety * F.col("n_both"))))
    together = scratch.save(together.join(addresses, "entity"))
    scratch.drop(seen)
    if together.isEmpty():
        return together.select("term", F.lit(0.0).alias("revealed"))
    counts = _document_counts(docs, text_col, IdFilter.of(together.select("term").distinct(), "term", hashed=True))
    total = F.lit(float(docs.count()))
    revealed = F.log(F.col("n_both") * total / F.col("n_entity") / F.col("n_term")) / F.log(total / F.col("n_entity"))
    return scratch.save(together.where(F.col("n_entity") < total).join(counts, "term").groupBy("term").agg(F.max(revealed).alias("revealed"))
                        .where(F.col("revealed") >= settings.generalise_from))


def _marked(docs: DataFrame, text_col: str, terms: IdFilter) -> DataFrame:
    """``docs`` with its formed spans as ``spans`` and the words that ``terms`` may hold as ``words``."""
    position = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(f"spans {_SPANS}, words {_WORDS}").fields])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words = [], []
            for row in _rows(batch.column(position)):
                held = np.flatnonzero(terms.may_hold_hashes(row.words))
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in row.spans])
                words.append([{"start": s, "end": e, "term": t} for s, e, t in zip(
                    row.starts[held].tolist(), row.ends[held].tolist(), row.words[held].view(np.int64).tolist())])
            made = [pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()}))),
                    pa.array(words, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "term": pa.int64()})))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    return docs.mapInArrow(mark, schema)


def find_personal_data(docs: DataFrame, *, text_col: str = "text", keep_text: bool = True,
                       settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """``docs`` with ``spans``: the personal data in each whole text, as ``(start, kind, end)`` in code points.

    ``kind`` is a position in ``KINDS``. Null and empty texts have no spans; repeated rows each keep theirs. Earlier
    columns named ``spans`` or ``words`` are replaced. Without ``keep_text`` the texts are left out of the result.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.drop("spans", "words")
    terms = disclosing_words(docs, scratch, text_col=text_col, settings=settings)
    marked = _marked(docs, text_col, IdFilter.of(terms, "term", hashed=True))
    marked = scratch.save((marked if keep_text else marked.drop(text_col)).withColumn("_row", F.monotonically_increasing_id()))
    kind = F.when(F.col("revealed") >= settings.remove_from, KINDS.index("term")).otherwise(KINDS.index("initial"))
    given_away = (marked.select("_row", F.explode("words").alias("word")).select("_row", "word.*")
                  .join(broadcast_if_small(terms), "term").groupBy("_row")
                  .agg(F.collect_list(F.struct("start", kind.cast("int").alias("kind"), "end")).alias("_more")))
    spans = F.array_sort(F.concat("spans", F.coalesce("_more", F.array().cast(_SPANS))))
    return marked.join(given_away, "_row", "left").withColumn("spans", spans).drop("_row", "_more", "words")


def sanitise(found: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Texts with their ``spans`` replaced: ``[email]`` and so on, a word by its first letter, or by ``[term]``.

    Where spans overlap, the first one's kind stands for them together. Null texts stay null.
    """
    text, spans = found.columns.index(text_col), found.columns.index("spans")

    def replaced(text: str, spans: list[dict]) -> str:
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                kind = KINDS[span["kind"]]
                parts += [text[at:span["start"]], f"{text[span['start']]}." if kind == "initial" else f"[{kind}]"]
            at = max(at, span["end"])
        return "".join(parts) + text[at:]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else replaced(t, s or []) for t, s in zip(batch.column(text).to_pylist(), batch.column(spans).to_pylist())]
            columns = list(batch.columns)
            columns[text] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return found.mapInArrow(rewrite, found.schema)


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the personal data in every one of ``documents``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, keep_text=False)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in range(len(FORMS))]
    formed = F.filter("spans", lambda s: s["kind"] < len(FORMS))
    return found.select("doc_id", *[n.alias(f"n_{name}") for n, name in zip(counts, FORMS)], F.sha2(_listed(formed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
