"""The main text of web pages, found by scoring the page's tree.

Elements that never hold an article (menus, footers, forms, scripts, and what is named as an advert,
notice, sidebar or reader comment) go first. Every remaining block of text then gives points for
its length and commas to the containers around it, fewer the further away they are; a container's
points are discounted by the share of its text that is links. The container with most points holds the
article. If it stands in an ``<article>`` or ``<main>`` element, all of that element is taken. Siblings stay
if they are plain paragraphs or headings, or score a fifth of the best.

A page whose html is null or holds no such text gives an empty text. Pages are independent of
each other, so a page is the largest thing that a task holds besides one Arrow batch.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
# Blocks that are text themselves and so no containers.
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 li dd dt td th blockquote figcaption summary".split())
UNWANTED = frozenset("""aside button canvas datalist dialog footer form head iframe input menu nav noscript object
script select style svg template textarea title""".split())
UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class names and ids that tell what an element is for.
UNWANTED_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination
paywall popup promo promoted promotion recommended related replies respond share sharing sidebar social sponsor
sponsored subscribe subscription toolbar widget""".split())
# An element that opens ends an open one of these, if no container in between holds it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "body": {"head"}}
HOLDERS = frozenset("ul ol menu dl table body article section div".split())
WORDS = re.compile(r"[a-z]+")
COMMAS = re.compile("[,،、，]")
# Containers up to so many levels above a block get points from it.
LEVELS = 5
SIBLING_SHARE = 0.2


class PageTree(HTMLParser):
    """The blocks of a page and the elements that hold them, each element after its parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.unwanted = [""], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, letters within links
        self.path, self.open, self.words, self.linked, self.in_link = [0], {}, [], 0, False
        cut = html.rfind("<")
        if cut > html.rfind(">") and html[cut + 1:cut + 2].strip(" \t\n=<0123456789"):
            html = html[:cut]  # the page ends within a tag
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((self.path[-1], text, min(self.linked, len(text))))
        self.words, self.linked = [], 0

    def leave(self, place: int) -> None:
        """Close all elements of the path from ``place`` on."""
        for element in self.path[place:]:
            self.open[self.tags[element]] -= 1
        del self.path[place:]

    def close_open(self, tags: set[str], stop: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stop`` lies within it."""
        if any(self.open.get(t) for t in tags):
            for place in range(len(self.path) - 1, 0, -1):
                tag = self.tags[self.path[place]]
                if tag in tags:
                    return self.leave(place)
                if tag in stop:
                    return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if not self.unwanted[self.path[-1]]:
                self.end_block()
            self.close_open({"p"}, HOLDERS)
            if tag in ENDS:
                self.close_open(ENDS[tag], HOLDERS)
        if tag == "br":
            self.words.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in VOID:
            return
        within = self.unwanted[self.path[-1]]
        unwanted = within or self.is_unwanted(tag, attrs)
        if tag in BLOCKS or unwanted:
            self.open[tag] = self.open.get(tag, 0) + 1
            self.parents.append(self.path[-1])
            self.path.append(len(self.tags))
            self.tags.append(tag)
            self.unwanted.append(unwanted)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self.unwanted[self.path[-1]]:
            self.end_block()
        if tag == "a":
            self.in_link = False
        self.close_open({tag})

    def handle_data(self, data: str) -> None:
        if not self.unwanted[self.path[-1]]:
            self.words.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def is_unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = self.open.get("article") or self.open.get("main")
        if tag in UNWANTED or tag == "header" and not in_article:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        given = {name: (value or "").lower() for name, value in attrs}
        if ("hidden" in given and given["hidden"] != "until-found") or given.get("role") in UNWANTED_ROLES:
            return True
        names = f"{given.get('class', '')} {given.get('id', '')}".split()
        if tag == "article":  # such as one comment of many; other words say what an article has
            return not UNWANTED_NAMES.isdisjoint(names)
        found = {word for name in names if not name.startswith(("has-", "no-", "with-")) for word in WORDS.findall(name)}
        return not (found & UNWANTED_NAMES) <= ({"header"} if in_article else set())


def main_text(html: str | None) -> str:
    """The blocks of the main text in page order, one a line, with single spaces inside."""
    page = PageTree(html or "")
    tags, parents, size = page.tags, page.parents, len(page.tags)
    points, letters, linked, last = [0.0] * size, [0] * size, [0] * size, list(range(size))
    for element, text, in_links in page.blocks:
        letters[element] += len(text)
        linked[element] += in_links
        worth = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        holder = parents[element] if tags[element] in PARAGRAPHS else element
        for level in range(1, LEVELS + 1):
            points[holder] += worth / level
            if not holder:
                break
            holder = parents[holder]
    for element in range(size - 1, 0, -1):
        above = parents[element]
        letters[above] += letters[element]
        linked[above] += linked[element]
        last[above] = max(last[above], last[element])
    links = [part / max(whole, 1) for part, whole in zip(linked, letters)]
    scores = [p * (1 - share) for p, share in zip(points, links)]
    best = max(range(size), key=scores.__getitem__)
    around = [best]
    while parents[around[-1]]:
        around.append(parents[around[-1]])
    marked = next((e for tag in ("article", "main") for e in around if tags[e] == tag), None)
    top = best if marked is None else marked

    def stays(element: int) -> bool:
        if tags[element] in PARAGRAPHS:
            return links[element] < 0.25
        return (marked is None or tags[element] == tags[top]) and scores[element] >= SIBLING_SHARE * scores[best]

    kept = [(top, last[top])] + [(e, last[e]) for e in range(1, size)
                                 if top and e != top and parents[e] == parents[top] and letters[e] and stays(e)]
    inside = bytearray(size)
    for first, end in kept:
        inside[first:end + 1] = b"\1" * (end + 1 - first)
    if marked is None:  # lists and boxes of links in a page that doesn't mark its article
        for element in range(top + 1, size):
            if tags[element] not in PARAGRAPHS and links[element] > 0.5:
                inside[element:last[element] + 1] = bytes(last[element] + 1 - element)
    return "\n".join(text for element, text, _ in page.blocks if inside[element])


@F.pandas_udf(StringType())
def main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extracted(pages: DataFrame, html: str | Column = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``; other columns are left out."""
    return pages.select("page_id", "url", main_texts(html).alias("text"))
