"""Main text of web pages, with a style tree of each site.

The pages of one host are merged into one tree: a node is a path of block
elements with their classes. Its importance has two parts, both measured by
entropy over the site's pages: how much its texts differ, and how much its
presentation does, that is the row of elements among which it stands. A varied
presentation makes up for some of the texts that are alike, such as captions in an
article. Menus and notices are alike on many pages in both; their branches are
removed from every page.

Reader comments, adverts and links to other articles differ from page to page as
articles do, so no such measure tells them apart. Branches whose element says
that they are of this kind are left out before the tree is built.

An element marked as an article is further evidence: nodes inside one need half
the importance, and where a site has too few pages to measure a node outside,
it stays unless articles hold most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.tables import NO_ID, public_id, read_table, stored

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:^|[\s/\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that don't interrupt a line of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening element of the same name ends.
_SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_ARTICLE = {"article", "main"}
#: Elements, roles and class names of what surrounds an article; names may join several of the words.
_FRAME = {"head", "nav", "header", "footer", "form", "button", "select", "dialog", "menu"}
_FRAME_ROLES = {"navigation", "banner", "contentinfo", "search", "form", "dialog", "alert", "alertdialog", "menu"}
_ASIDE_ROLES = {"complementary"}
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)

#: How much of what alike texts take from a node's importance a varied presentation gives back.
PRESENTATION = 0.3

Block = tuple[int, bool, int, str]  # node, whether in an article, elements among which it stands, text


def _named_aside(names: str) -> bool:
    """Whether one of the class names consists of such words alone: ``social-share``, but not ``has-sidebar``."""
    return any((words := set(re.findall("[a-z]+", name))) and words <= _ASIDE_WORDS for name in names.split())


def blocks(page: str) -> list[Block]:
    """The texts of a page in order, without those that their element rules out.

    A class name alone does not rule out the article: one that has such a name,
    or lies in an element with one, stays if it is longer than all others that
    have none.
    """
    found: list[tuple[Block, int]] = []  # with the number of the article that a class name speaks against, or 0
    stack: list[tuple[str, int, bool, bool, bool, bool, int, int]] = []  # element, node, left out, for good, by class name, in an article, its number, that of the parent
    line: list[str] = []
    inner: list[list[str]] = [[]]  # names of the elements in each element; the first is the page
    numbers: list[int] = [0]  # of the open elements
    opened: Counter[str] = Counter()
    doubtful = 0

    def close(depth: int) -> None:
        opened.subtract(element[0] for element in stack[depth:])
        del stack[depth:], numbers[depth + 1 :]

    def flush() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text and not (stack and stack[-1][2]):
            found.append(((stack[-1][1], stack[-1][5], stack[-1][7], text), stack[-1][6]) if stack else ((0, False, 0, text), 0))

    at = 0
    while tag := _TAG.search(page, at):
        line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not tag[1]:
            end = re.compile(f"</{name}\\b[^>]*(?:>|\\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        attributes = {} if not tag[3] or tag[1] else {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(tag[3])}
        aside = bool(attributes) and _named_aside(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if name in _INLINE and not aside:
            if not (tag[1] and any(s[0] == name for s in stack[-3:])):
                continue
        flush()
        if tag[1]:
            if opened[name]:
                close(next(depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] == name))
            continue
        if name in _VOID or tag[3].endswith("/"):
            continue
        if stack and stack[-1][0] == "p" and name not in _INLINE or stack and name in _SELF_ENDING and stack[-1][0] == name:
            close(len(stack) - 1)
        _, node, out, for_good, named, inside, article, _ = stack[-1] if stack else ("", 0, False, False, False, False, 0, 0)
        role = attributes.get("role", "")
        for_good |= name == "aside" or role in _ASIDE_ROLES
        named |= aside and name not in ("html", "body")
        if name in _ARTICLE and not for_good:
            out, inside = False, True  # also within a form or a menu that was never closed
            if named:
                doubtful += 1
                named, article = False, doubtful
        else:
            out |= for_good or named or (name in _FRAME and not (name == "header" and inside)) or role in _FRAME_ROLES
        inner[numbers[-1]].append(name)
        stack.append((name, _key(str(node), f"{name}.{attributes.get('class', '')}"), out, for_good, named, inside, article, numbers[-1]))
        numbers.append(len(inner))
        inner.append([])
        opened[name] += 1
    line.append(page[at:])
    flush()
    sizes: Counter[int] = Counter()
    for (_, inside, _, text), article in found:
        sizes[article] += len(text) * inside
    among = {number: _key("", " ".join(inner[number])) for number in {block[2] for block, _ in found}}
    return [(node, inside, among[number], text) for (node, inside, number, text), article in found if not article or sizes[article] > sizes[0]]


def _key(where: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{where}\n{text}") - (1 << 63)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages each node is, with each of its texts and among each row of elements."""
    for batch in batches:
        pages: Counter[tuple[str, int, bool, str, int]] = Counter()
        for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            seen = set()
            for node, inside, among, text in blocks(page.as_py()):
                seen |= {(host, node, inside, "node", 0), (host, node, inside, "text", _key("", text)), (host, node, inside, "among", among)}
            pages.update(seen)
        if pages:
            columns = [pa.array(x) for x in zip(*pages, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pages.values(), pa.int64())], ["host", "node", "inside", "kind", "value", "pages"])


def judged_nodes(pages: DataFrame, least: float, least_pages: int) -> DataFrame:
    """``host``, ``low`` and ``high``: what the tree of a site says of its nodes.

    A text on k of a node's m pages has an entropy of log k to the base m; the
    importance of the node's content is one less the mean entropy of its texts.
    That of its presentation is the same for the elements among which it
    stands, and reduces the texts' entropy by up to ``PRESENTATION``. ``low`` has the nodes that are less important than ``least``, or half
    of it inside an article; ``high`` has the other nodes outside articles.
    """
    node = ["host", "node", "inside"]
    values = pages.mapInArrow(_features, "host string, node long, inside boolean, kind string, value long, pages long").groupBy(*node, "kind", "value").agg(F.sum("pages").alias("k"))
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    entropy = lambda kind: of(kind, F.col("k") * F.log("k")) / of(kind, F.col("k")) / F.log(F.greatest(of("node", F.col("k")), F.lit(2)))
    nodes = values.groupBy(*node).agg(of("node", F.col("k")).alias("m"), entropy("text").alias("text"), entropy("among").alias("among"))
    importance = 1 - F.col("text") * (1 - PRESENTATION * (1 - F.col("among")))
    nodes = nodes.filter(F.col("m") >= least_pages).withColumn("is_low", importance < F.when(F.col("inside"), least / 2).otherwise(least))
    listed = lambda which: F.collect_list(F.when(F.expr(which), F.col("node")))
    return nodes.groupBy("host").agg(listed("is_low").alias("low"), listed("not is_low and not inside").alias("high"))


def _main_text(page: str, low: set[int], high: set[int]) -> str:
    own = [(node, inside, text) for node, inside, _, text in blocks(page)]
    marked = sum(len(text) for _, inside, text in own if inside)
    mostly = 2 * marked > sum(len(text) for _, _, text in own)
    kept = [text for node, inside, text in own if node not in low and (inside or node in high or not mostly)]
    return " ".join(kept or [text for _, inside, text in own if inside or not mostly])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["html"], batch["low"], batch["high"], strict=True)
        texts = [_main_text(page.as_py(), set(low.as_py() or ()), set(high.as_py() or ())) for page, low, high in rows]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, least: float = 0.5, least_pages: int = 10) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Character references are decoded, white space within a block is one blank,
    and so is the space between blocks. A null or empty page has an empty text;
    pages without an address form one site. Sites with fewer than
    ``least_pages`` pages of a kind are judged by their elements alone. A page
    of which nothing would be left keeps what its elements do not rule out.
    """
    address = F.coalesce(pages["url"], F.lit(""))
    rows = pages.select(
        F.coalesce(pages["page_id"].cast("long"), F.lit(NO_ID)).alias("page_id"), pages["url"].alias("url"),
        F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"), F.coalesce(pages["html"], F.lit("")).alias("html"),
    )
    judged = stored(judged_nodes(rows, least, least_pages), "site-nodes")
    return rows.join(judged, "host", "left").mapInArrow(_extract, "page_id long, url string, text string").withColumn("page_id", public_id("page_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every collected page with its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
