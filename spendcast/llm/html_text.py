"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements around them, discounted by the
share of link text. The element with the most points is the article's container; its blocks and
the unlinked prose beside it, up to the enclosing article element, are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.tables import read_table

#: A quote opens a value only right after the equals sign; elsewhere it is a character like any other.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))?+|=)*+)(>|\Z)|([^<]+|<)", re.S)
_ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_SPACES = re.compile(r"\s+")
#: Elements without a closing tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is raw text up to their closing tag.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in _RAW}
#: Elements that never hold main text.
_SKIPPED = frozenset("head script style title noscript iframe template nav header footer aside form button select "
                     "textarea svg canvas object menu dialog".split())
#: Elements that flow inside a block; all others start and end one.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                            "header hr main menu nav ol p pre section table ul".split())
#: Elements that end an open element of the same kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"},
             **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th"})}
#: Elements of prose, whose points go to the element around them.
_PROSE = frozenset("p li pre h1 h2 h3 h4 h5 h6".split())
#: Class, id and role words of page parts around the main text.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|nav\w*|menu|breadcrumbs?|footer|header|masthead|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|social|share|sharing|"
    r"related|recommended|widget|toolbar|pagination|pager|search|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: The same for readers' replies, which can be longer than the main text.
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies)(?:$|[\s_-])", re.I)
#: Words that tell what a container has beside it or inside, not what it is, and names of parts of an article.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:(?:has|no|with|without)[_-][^\s]+|comments?[_-](?:open|closed)|notice[_-]?board|"
                     r"(?:entry|post|article|story|section|chapter|content)[_-](?:header|footer))(?=$|\s)", re.I)
#: Points of a short paragraph; text with fewer is no article.
_LEAST_POINTS = 2.0


class _Element:
    __slots__ = ("name", "parent", "skipped", "part", "weight", "points", "letters", "linked", "prose", "first", "last", "block")

    def __init__(self, name: str, parent: _Element | None, first: int, skipped: bool = False,
                 part: str = "") -> None:
        self.name, self.parent, self.first, self.last, self.skipped, self.part = name, parent, first, first, skipped, part
        self.weight, self.points, self.letters, self.linked, self.prose = 0.0, 0.0, 0, 0, False
        # The nearest element that is a block of its own.
        self.block = parent.block if parent is not None and name in _INLINE else self


def _page_part(attributes: str) -> str:
    """``hidden``, ``replies`` or ``around`` for elements whose attributes say so, else an empty text."""
    found = ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return "hidden"
        if name in ("class", "id", "role"):
            value = _LAYOUT.sub("", value)
            found = "replies" if _REPLIES.search(value) else found or ("around" if _AROUND.search(value) else "")
    return found


def _skip_parts(elements: list[_Element]) -> None:
    """Skip page parts around the main text, but none that holds most of the page's points.

    Such a part is still skipped if an article element stands beside it, outside all parts, and
    replies are if there is more than a few words beside them.
    """
    total = elements[0].weight
    in_part, articles, found = {elements[0]: False}, {elements[0]: 0}, 0
    for element in elements[1:]:
        in_part[element] = in_part[element.parent] or bool(element.part)
        article = element.name in ("article", "main") and not in_part[element] and element.weight > 0
        articles[element] = articles[element.parent] + article
        found += article
    for element in elements[1:]:
        beside = total - element.weight
        element.skipped = element.parent.skipped or bool(element.part) and (
            found > articles[element] or beside >= element.weight or (element.part == "replies" and beside >= _LEAST_POINTS))


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one space. Null, empty
    and text-free pages give an empty text. Unclosed and cut-off markup is tolerated.
    """
    if not page:
        return ""
    root = _Element("body", None, 0)
    elements, blocks = [root], []
    stack, open_text, position = [root], [], 0
    # Open elements by name, so that an end tag without a start is not looked for in the whole stack.
    opened: Counter[str] = Counter()

    def close_block() -> None:
        text = _SPACES.sub(" ", html.unescape("".join(t for t, _ in open_text))).strip() if open_text else ""
        if text:
            holder = stack[-1].block
            linked = sum(len(t) for t, in_link in open_text if in_link)
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, linked / len(text)))
            blocks.append((text, holder, linked, points))
            holder.weight += points
        open_text.clear()

    def leave(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.last = len(blocks)
            opened[element.name] -= 1

    while match := _TOKEN.match(page, position):
        position = match.end()
        closing, name, attributes, _, text = match.groups()
        if text is not None:
            if not stack[-1].skipped:
                open_text.append((text, opened["a"] > 0))
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            if not stack[-1].skipped:
                open_text.append((" ", False))
            continue
        if name in ("html", "body"):
            continue
        if name not in _INLINE:
            close_block()
        if closing:
            for depth in range(len(stack) - 1 if opened[name] else 0, 0, -1):
                if stack[depth].name == name:
                    leave(depth)
                    break
                if stack[depth].skipped and name in _INLINE and stack[depth].name not in _INLINE:
                    break
            continue
        if name in _VOID:
            continue
        if name in _RAW:
            end = _RAW_END[name].search(page, position)
            position = end.end() if end else len(page)
            continue
        ends = {"p"} if name in _ENDS_PARAGRAPH else _SIBLINGS.get(name, ())
        for depth in range(len(stack) - 1 if any(opened[n] for n in ends) else 0, 0, -1):
            if stack[depth].name in ends:
                leave(depth)
            elif stack[depth].name not in _INLINE and stack[depth].name != "p":
                break
        part = _page_part(attributes)
        skipped = stack[-1].skipped or name in _SKIPPED or part == "hidden" or (bool(part) and name in _INLINE)
        element = _Element(name, stack[-1], len(blocks), skipped, part)
        if not element.skipped:
            elements.append(element)
        stack.append(element)
        opened[name] += 1
    close_block()
    leave(0)
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
    _skip_parts(elements)
    for text, holder, linked, points in blocks:
        if holder.skipped:
            continue
        prose = holder.name in _PROSE
        target, share = (holder.parent or holder) if prose else holder, 1.0
        while target is not None and share > 0.2:
            target.points += points * share
            target, share = target.parent, share / 2
        holder.letters += len(text)
        holder.linked += linked
        holder.prose = holder.prose or prose
    for element in reversed(elements[1:]):
        element.parent.letters += element.letters
        element.parent.linked += element.linked
        element.parent.prose = element.parent.prose or element.prose

    def score(element: _Element) -> float:
        return element.points * (1 - element.linked / max(element.letters, 1))

    best = max(elements, key=score)
    least = max(_LEAST_POINTS, score(best) * 0.2)
    above, top = {best}, best
    while top.parent is not None and top.name not in ("article", "main"):
        top = top.parent
        above.add(top)
    whole = top.parent is not None
    kept = bytearray(len(blocks))
    kept[best.first:best.last] = b"\1" * (best.last - best.first)
    for element in elements:
        if element in above or element.skipped:
            continue
        beside = element.parent in above and element.parent is not best
        if (beside and 2 * element.linked <= element.letters and (whole or element.prose or score(element) >= least)
                or element.parent is top.parent and score(element) >= least):
            kept[element.first:element.last] = b"\1" * (element.last - element.first)
    for place, (text, holder, linked, points) in enumerate(blocks):
        if holder in above and 2 * linked <= len(text) and (whole or points >= _LEAST_POINTS):
            kept[place] = 1
    return "\n".join(text for keep, (text, holder, _, _) in zip(kept, blocks) if keep and not holder.skipped)


def extract_main_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of it; an earlier ``text_col`` is replaced."""
    pages = pages.select(*[c for c in pages.columns if c not in (html_col, text_col)], html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], text_col])

    return pages.mapInArrow(extract, T.StructType([*pages.schema.fields[:-1], T.StructField(text_col, T.StringType())]))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
