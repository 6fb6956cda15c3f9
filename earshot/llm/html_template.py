"""Main text of web pages, by deducing each site's page template.

The tokens of a page are its tags, told apart by the elements around them, and its
pieces of text. Tokens that occur once a page and on the same pages of a host have
equal occurrence vectors and form a class. A class is valid if its tokens keep one
order on all pages and its stretch nests with those of other classes instead of
crossing them. Valid classes make up the host's template, each in a slot of the one
around it; the text is what remains in the slots. Menus and other furniture are left
out by their tags and telling names.

Template text is dropped only where it is the lesser part, as a notice in every
article is. Where a host repeats whole articles they stay.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.link_trust import url_host
from earshot.llm.storage import saved

# A class is template from this many pages and this share of a host's pages on.
LEAST_PAGES = 3
LEAST_SHARE = 0.5
# Pages that a task holds in parsed form.
PART_ROWS = 200

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
# For pages with a quote that never ends.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a block; any other tag starts a new one.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open one of the same kind.
_SIBLINGS = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}
_FURNITURE_TAGS = set("head nav header footer aside button select dialog menu script style textarea title noscript template iframe xmp object svg".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|sidebar|aside|breadcrumbs?|comments?|respond|repl(?:y|ies)|notices?|cookies?|consent|alert|popup|modal|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|widget|pagination|pager|copyright|disclaimer|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
_MAIN = {"article", "main"}


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Element:
    """An open element: where it stands, and whether its text is furniture or main text."""

    __slots__ = ("tag", "path", "furniture", "main", "form", "chars")

    def __init__(self, tag: str, names: str, around: Element | None):
        self.tag = tag
        self.path = _digest(f"{around.path if around else 0} {tag}")
        telling = tag not in ("html", "body") and bool(names) and bool(_FURNITURE_NAMES.search(names))
        inside = around is not None and around.main
        # The names of an article often tell what it has, such as share buttons, and not what it is.
        own = tag in _FURNITURE_TAGS or telling and (inside or tag not in _MAIN)
        self.furniture = own or around is not None and around.furniture
        self.main = (inside or tag in _MAIN) and not self.furniture
        self.form = self if tag == "form" else around and around.form
        self.chars = 0  # of a form


def page_tokens(page: str) -> list[tuple[str, Element, int, str]]:
    """``(kind, element, token, text)`` in page order; kind is ``open``, ``close`` or ``text``.

    Markup that never ends is text. The time is in proportion to the page's length.
    """
    stack = [Element("", "", None)]
    depth: Counter[str] = Counter()
    out: list[tuple[str, Element, int, str]] = []
    at, begin, size, pattern = 0, 0, len(page), _TAG

    def leave():
        depth[stack.pop().tag] -= 1

    def text(end):
        if end > begin:
            piece = page[begin:end]
            out.append(("text", stack[-1], _digest("text " + " ".join(piece.split())), piece))

    while (at := page.find("<", at)) >= 0:
        following = page[at + 1 : at + 2]
        if following in ("!", "?"):
            closing = "-->" if page.startswith("<!--", at) else ">"
            end = page.find(closing, at + 2)
            text(at)
            at = begin = size if end < 0 else end + len(closing)
            continue
        if not (following.isalpha() or following == "/"):
            at += 1
            continue
        tag = pattern.match(page, at)
        if tag is None and page.find(">", at) < 0:
            break
        if tag is None:
            if pattern is _TAG and following != "/":
                pattern = _PLAIN_TAG
            else:
                at += 1
            continue
        text(at)
        at = begin = tag.end()
        name = tag[2].lower()
        if tag[1]:
            while depth[name]:
                leave()
            out.append(("close", stack[-1], 0, name))
            continue
        if name in _SIBLINGS and name in (x.tag for x in stack[-2:]):
            while depth[name] and name in (x.tag for x in stack[-2:]):
                leave()
        if name not in _INLINE:
            # A block element ends inline ones that were left open, and a paragraph.
            while stack[-1].tag in _INLINE or stack[-1].tag == "p":
                leave()
        names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(tag[3])))) if tag[3] else ""
        element = Element(name, names, stack[-1])
        # Names with digits often belong to one page only.
        steady = " ".join(x for x in names.split() if x.isalpha())
        out.append(("open", element, _digest(f"{element.path} {steady}"), name))
        if name in _EMPTY or tag[3].endswith("/"):
            continue
        stack.append(element)
        depth[name] += 1
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = begin = end.start() if end else size
    text(size)
    return out


def _counted(page: str) -> Counter[int]:
    return Counter(token for kind, _, token, text in page_tokens(page) if kind == "open" or kind == "text" and not text.isspace())


def class_order(tokens: list[int], classes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each class on a page: a digest of its tokens' order, and of the slot that it lies in.

    A class that crosses another one has 0 as its order.
    """
    left = Counter(classes[t] for t in tokens)
    order: dict[int, list[int]] = {}
    slot: dict[int, int] = {}
    crossed: set[int] = set()
    around: list[int] = []
    for token in tokens:
        own = classes[token]
        if own not in order:
            order[own] = []
            slot[own] = _digest(f"{around[-1]} {len(order[around[-1]])}") if around else 0
            around.append(own)
        elif own in around:
            while around[-1] != own:
                crossed.add(around.pop())
        order[own].append(token)
        left[own] -= 1
        if not left[own] and around and around[-1] == own:
            around.pop()
    return {c: (0 if c in crossed else _digest(str(seen)), slot[c]) for c, seen in order.items()}


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(host, template)``: the tokens of each host's valid classes, from ``pages(host, page_id, html)``.

    A token's occurrence vector is kept as two sums of hashes of its pages, so it has
    the same size for a host of any number of pages.
    """

    def count(batches):
        for part in _parts(batches):
            rows = [(host, token, page, n) for host, page, text in zip(*(c.to_pylist() for c in part.columns)) for token, n in _counted(text or "").items()]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["host", "token", "page", "n"])

    def arrange(batches):
        for part in _parts(batches):
            rows = []
            for host, text, tokens, classes in zip(*(c.to_pylist() for c in part.columns)):
                known = dict(zip(tokens, classes))
                found = [token for _, _, token, _ in page_tokens(text or "") if token in known]
                rows += [(host, c, *x) for c, x in class_order(found, known).items()]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["host", "class", "order", "slot"])

    tokens = pages.select("host", F.xxhash64("page_id"), "html").mapInArrow(count, "host string, token long, page long, n long")
    half = lambda seed: F.sum(F.hash("page", F.lit(seed)).cast("long"))
    vectors = tokens.groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum("n").alias("total"), half(1).alias("v1"), half(2).alias("v2"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    once = vectors.where((F.col("pages") >= least_pages) & (F.col("pages") == F.col("total"))).join(sizes, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    classes = saved(once.select("host", "token", F.xxhash64("v1", "v2").alias("class")), "page-classes")
    known = classes.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("found")).select("host", "found.token", "found.class")
    placed = pages.join(known, "host").select("host", "html", "token", "class").mapInArrow(arrange, "host string, class long, order long, slot long")
    valid = placed.groupBy("host", "class").agg(F.min("order").alias("low"), F.max("order").alias("high")).where("low = high and low <> 0")
    return classes.join(valid, ["host", "class"], "left_semi").groupBy("host").agg(F.collect_list("token").alias("template"))


def _parts(batches):
    return (batch.slice(at, PART_ROWS) for batch in batches for at in range(0, len(batch), PART_ROWS))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's main text, one line per block.

    Text inside articles or main elements counts alone where there is any. A form is
    furniture unless most of the page's text lies in it.
    """
    tokens = page_tokens(page or "")
    total = 0
    for kind, element, _, text in tokens:
        if kind == "text" and not element.furniture and not text.isspace():
            total += len(text)
            if element.form:
                element.form.chars += len(text)

    def kept(element):
        return not element.furniture and (element.form is None or 2 * element.form.chars > total)

    shown = [(element.main, token in template, len(text)) for kind, element, token, text in tokens if kind == "text" and not text.isspace() and kept(element)]
    only_main = any(main for main, _, _ in shown)
    sizes = Counter()
    for main, repeated, length in shown:
        if main or not only_main:
            sizes[repeated] += length
    drop_template = sizes[True] < sizes[False]
    blocks: list[str] = []
    held: list[str] = []

    def close():
        if text := " ".join(entities.unescape("".join(held)).split()):
            blocks.append(text)
        held.clear()

    for kind, element, token, text in tokens:
        if kind != "text":
            if text == "br":
                held.append(" ")
            elif text not in _INLINE:
                close()
        elif kept(element) and (element.main or not only_main) and not (drop_template and token in template and not text.isspace()):
            held.append(text)
    close()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per page.

    A null or empty page has an empty text. Pages without a host share one
    template, and hosts of one or two pages have none: there the tags alone decide.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(url).alias("host"), F.col(html).alias("html"))
    templates = saved(site_templates(rows), "page-templates")

    def extract(batches):
        last, template = None, frozenset()
        for part in _parts(batches):
            texts = []
            for page, tokens in zip(part.column(2), part.column(3)):
                if tokens != last:
                    last, template = tokens, frozenset(tokens.as_py() or ())
                texts.append(main_text(page.as_py(), template))
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    joined = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
