"""Brute-force post extraction with the standard library's HTML parser.

An independent restatement of the extraction rules, used only to check the
Spark regex extraction: builds an element tree, then walks it.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "raw_attrs")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = {}
        for k, v in attrs:
            self.attrs.setdefault(k, v)
        self.children = []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.text())
        return "".join(out)

    def descendants(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.descendants()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [])
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag in ("script", "style"):
            return
        self.stack[-1].children.append(data)


def parse_posts(html: str) -> list[dict]:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    posts = [n for n in b.root.descendants() if n.tag == "li" and "result-row" in n.classes()]
    out = []
    for p in posts:
        desc = list(p.descendants())
        time = next((n for n in desc if n.tag == "time" and "result-date" in n.classes()), None)
        hood = next((n for n in desc if n.tag == "span" and "result-hood" in n.classes()), None)
        title = next((n for n in desc if n.tag == "a" and n.attrs.get("class") == "result-title hdrlnk"), None)
        first_a = next((n for n in desc if n.tag == "a"), None)
        out.append(
            {
                "has_time": time is not None,
                "has_title": title is not None,
                "datetime_text": None if time is None else time.attrs.get("datetime"),
                "hood_text": None if hood is None else hood.text(),
                "title_text": None if title is None else title.text(),
                "post_link": None if title is None else title.attrs.get("href"),
                "price_text": None if first_a is None else first_a.text(),
            }
        )
    return out


def _parse_dt(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
    except ValueError:
        return None


def _price(text):
    if text is None:
        return None
    t = text.strip().replace("$", "")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    return int(t)


def classify(page: dict, min_price: int = 800) -> list[dict]:
    """Raw fields, listing columns and reject reason of every post of one page."""
    posts = parse_posts(page["html"])
    n = len(posts)
    rows = []
    for pos, f in enumerate(posts):
        when = _parse_dt(f["datetime_text"])
        price = _price(f["price_text"])
        if pos == n - 1:
            reason = "last_row"
        elif f["hood_text"] is None:
            reason = "no_neighborhood"
        elif not f["has_time"]:
            reason = "no_time"
        elif not f["has_title"] or f["post_link"] is None:
            reason = "no_title"
        elif when is None:
            reason = "bad_time"
        elif price is None:
            reason = "bad_price"
        elif price < min_price:
            reason = "below_floor"
        else:
            reason = None
        hood = None if f["hood_text"] is None else f["hood_text"].translate({40: None, 41: None}).lstrip()
        rows.append(
            {
                "page_id": page["page_id"],
                "pos": pos,
                "category": page["category"],
                "region": page["region"],
                "scrape_date": page["scrape_date"],
                "datetime_text": f["datetime_text"],
                "hood_text": f["hood_text"],
                "title_text": f["title_text"],
                "price_text": f["price_text"],
                "post_link": f["post_link"],
                "reason": reason,
                "post_datetime": when,
                "neighborhood": hood,
                "post_title_text": f["title_text"],
                "post_price": price,
                "id": None
                if f["post_link"] is None
                else f"{f['post_link']}_{page['scrape_date'].strftime('%Y_%m_%d')}",
            }
        )
    return rows


def classify_pages(pages) -> list[dict]:
    """All posts of all distinct pages (a repeated page_id counts once)."""
    seen = set()
    out = []
    for page in pages:
        if page["page_id"] in seen:
            continue
        seen.add(page["page_id"])
        out.extend(classify(page))
    return out
