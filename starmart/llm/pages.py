"""Extract the main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each under a path of tags from the root.
Paths that lead to the article hold much text and punctuation per block; paths
to menus and notices hold little. The ratios are smoothed over neighbouring
blocks and fused into one score. Blocks above the threshold are the article's
content; the headings, lists and short paragraphs among them belong to it too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|</[^>]*(?:>|\Z)""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is never article text.
SKIPPED = frozenset("head script style noscript template button select option textarea iframe object svg canvas title annotation annotation-xml".split())
#: Elements that lie beside the article, unless they are wrapped around it.
ASIDE = frozenset("nav footer aside form dialog menu".split())
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msup msub msubsup mover munder munderover mmultiscripts mprescripts none
mtable mtr mtd mstyle mpadded mphantom mfenced menclose merror maction""".split())
#: Parts of a formula that would read as one number or name if nothing stood between them.
SYMBOLS = frozenset("mi mn mo ms mtext".split())
#: Elements that end where one of their kind, or their parent, begins or ends.
UNCLOSED = {"body": frozenset({"head"}), "p": frozenset({"p"}), "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
            "tr": frozenset({"tr", "td", "th"}), "td": frozenset({"td", "th"}), "th": frozenset({"td", "th"}), "option": frozenset({"option"})}
#: Words in a class, id or role that mark a part beside the article.
BESIDE = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies
consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login sidebar aside nav navbar navigation menu
breadcrumb breadcrumbs pagination pager footer masthead topbar toolbar comment comments disqus respond reply replies discussion
related recommended recommendations share sharing social widget widgets skip search""".split())
#: Words of layout that may stand beside them. Any other word makes a label a name of its own, as in "comment-syntax" or "related-work".
FILLER = frozenset("""area articles bar block bottom box button buttons center column container content count entry feed field float form google group head
header heading holder icon icons inline inner input item items label large left link links list main media meta mobile module outer page panel
popular post posts primary right row section secondary slot small stories sub text thread title top unit user widget wrap wrapper""".split())
#: Elements that give a short text a place in the article.
STRUCTURE = frozenset("h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption pre blockquote summary legend address".split())
SMOOTH = 1  # neighbours on each side
THRESHOLD = 0.1  # of the best block's score
LOWERED = 0.1  # what a label, or a place outside <article> and <main>, leaves of a score


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links
    labels: tuple[str, ...]  # of elements around it that seem to lie beside the article


def _name(element: str) -> str:
    return element.partition("#")[0]


def _label(tag: str, attributes: str, path: list[str]) -> str:
    """What tells that an element lies beside the article, or an empty string."""
    if tag in ASIDE or tag == "header" and not any(_name(p) in ("article", "main") for p in path):
        return tag
    if tag not in ("html", "body", "article", "main"):
        for m in LABEL.finditer(attributes):
            for name in m[1].lower().strip("\"'").split():
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                if words & BESIDE and words <= BESIDE | FILLER:
                    return f"{tag} {m[1]}"
    return ""


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, without those of skipped elements."""
    found: list[Block] = []
    path: list[str] = []
    labels: list[str] = []  # one for each element of the path
    parts: list[str] = []
    hidden = 0  # depth of the outermost element that is skipped, or 0
    link = 0  # depth of the open link, or 0
    count = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(tuple(path), text, min(linked, len(text)), tuple(x for x in labels if x)))
        linked = 0

    at = 0
    while m := MARKUP.search(html, at):
        if not hidden:
            parts.append(html[at:m.start()])
            linked += m.start() - at if link else 0
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = 0 if m[1] or "href" not in m[3].lower() else len(path) + 1
        label = "" if m[1] or tag in VOID else _label(tag, m[3], path)
        if tag in INLINE:
            if (tag == "br" or tag in SYMBOLS and not m[1]) and not hidden:
                parts.append(" ")
            if not label and not (m[1] and path and _name(path[-1]) == tag):
                continue
        if not hidden:
            flush()
        if m[1]:
            names = [_name(p) for p in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in VOID:
            while path and _name(path[-1]) in UNCLOSED.get(tag, ()):
                path.pop()
            if path and _name(path[-1]) == "p" and tag not in INLINE:
                path.pop()  # a block ends an open paragraph
            del labels[len(path):]
            count += 1
            path.append(f"{tag}#{count}")
            labels.append(label)
            if not hidden and tag in SKIPPED:
                hidden = len(path)
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                at = end.start() if end else len(html)
        del labels[len(path):]
        if hidden > len(path):
            hidden = 0
        if link > len(path) + 1:
            link = 0  # never closed
    if not hidden:
        parts.append(html[at:])
        flush()
    return found


def _beside(blocks: list[Block], central: list[bool]) -> set[str]:
    """Labels of what lies beside the article: those around no more than half of the central text."""
    sizes: dict[str, int] = defaultdict(int)
    for block, inside in zip(blocks, central):
        for label in set(block.labels):
            sizes[label] += len(block.text) * inside
    if any(central):
        half = sum(len(b.text) for b, inside in zip(blocks, central) if inside) / 2
        return {label for label, size in sizes.items() if size <= half}
    return set(sizes)


def _scores(blocks: list[Block], weights: list[float]) -> list[float]:
    """Text and punctuation per block of each tag path, smoothed over neighbouring blocks and fused with itself."""
    kinds = [tuple(map(_name, b.path)) for b in blocks]
    totals: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0])
    for kind, block in zip(kinds, blocks):
        total = totals[kind]
        total[0] += len(block.text) - 0.95 * block.linked
        total[1] += sum(block.text.count(c) for c in ".,;:!?。、，")
        total[2] += 1
    ratio = [w * totals[k][0] / totals[k][2] * (1 + totals[k][1] / totals[k][2]) for k, w in zip(kinds, weights)]
    near = [ratio[max(0, i - SMOOTH):i + SMOOTH + 1] for i in range(len(ratio))]
    return [(a * sum(n) / len(n)) ** 0.5 for a, n in zip(ratio, near)]


def main_text(html: str | None) -> str:
    """The page's content blocks and the short ones that belong to them, joined by one space."""
    blocks = blocks_of(html or "")
    hinted = [any(_name(p) in ("article", "main") for p in b.path) for b in blocks]
    # Without <article> and <main>, any text may be the article, but not that of a menu or footer.
    central = hinted if any(hinted) else [ASIDE.isdisjoint({*b.labels} - {"form"}) and "header" not in b.labels for b in blocks]
    beside = _beside(blocks, central)
    kept = [i for i, b in enumerate(blocks) if beside.isdisjoint(b.labels)]
    if not kept:
        return ""
    weights = [LOWERED ** (bool(blocks[i].labels) + (not central[i])) for i in kept]
    blocks = [blocks[i] for i in kept]
    scores = _scores(blocks, weights)
    best = max(range(len(blocks)), key=lambda i: scores[i] * len(blocks[i].text))
    content = [score >= THRESHOLD * scores[best] for score in scores]
    around = {p for b, chosen in zip(blocks, content) if chosen for p in b.path[:-1]}  # elements with content inside
    paths = [b.path for b, chosen in zip(blocks, content) if chosen]
    depth = next((d for d, level in enumerate(zip(*paths)) if len(set(level)) > 1), min(map(len, paths)))
    whole = paths[0][:depth]  # the smallest element that holds all content
    articles = [d for d, p in enumerate(whole, 1) if _name(p) in ("article", "main")]
    while whole and not articles and _name(whole[-1]) in STRUCTURE | {"p"}:
        whole = whole[:-1]
    whole = whole[:articles[-1]] if articles else whole

    def belongs(block: Block) -> bool:
        """Whether a short block is part of the article: no menu, and no notice in an element of its own."""
        if block.path[:len(whole)] != whole or 2 * block.linked > len(block.text):
            return False
        inner = block.path[len(whole):]
        return any(_name(p) in STRUCTURE for p in inner) or not inner or (
            _name(inner[-1]) == "p" and (len(inner) == 1 or inner[-2] in around)) or inner[-1] in around

    return " ".join(b.text for b, chosen in zip(blocks, content) if chosen or belongs(b))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text, and ``n_chars``, its length.

    References are decoded and white space inside a block becomes one space. A
    null, empty or textless page has an empty text; broken or cut markup is read
    as far as it goes. Repeated rows get equal texts. Columns of those names are
    replaced, all others stay. An empty table gives an empty result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, "text"])

    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return pages.select(*others, html).mapInArrow(read, f"{kinds}{', ' if kinds else ''}text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
