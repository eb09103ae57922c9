"""The main text of HTML pages by the distribution of text over lines.

Markup is stripped to lines, one for each block element, in one pass.  Text
lengths are summed over sliding windows of lines; text lies between the
points where these sums surge and where they dive again.  The element around
the richest such region holds the article.  It is widened to its parent as
long as much more of the surging text lies there, so that an article in
several sections stays whole, and then gives all its lines, short ones too.

What is no article counts as empty lines: elements for menus, footers, forms
and so on, parts whose class says so, and runs of lines that are links only.
Tags and names are hints: a part that holds most of the page's text is kept
whatever it is called, and inside an article an id is taken for a topic.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.text import text_or_empty

WINDOW = 3
SURGE = 80  # characters in a window of lines
MENU_LINES = 3  # so many lines in a row that are links only make a menu
WIDEN = 0.25  # a parent holds the article if it has so much surging text outside, as a share of that inside

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
                   re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements whose content is not text.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "canvas", "object"}
SIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "header", "head"} | RAW
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr", "math", "mfrac", "mi", "mn", "mo", "mover", "mrow", "mspace", "msqrt", "mstyle",
          "msub", "msubsup", "msup", "mtext", "munder", "munderover", "semantics"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open paragraph, and those that end an open element of a list or table, up to the next list or table.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
                  "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"} | HEADINGS
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
NESTING = {"ul", "ol", "menu", "dl", "table"}
NO_ARTICLE = {"nav", "header", "head", "menu", "form", "select", "button"}  # an article in one shows a missing end tag
_COMMENTS = r"comments?|respond|replies|disqus"
_SIDE_WORD = (rf"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|sidebar|side|"
              rf"{_COMMENTS}|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|share|sharing|social|related|"
              r"recommend\w*|newsletter|subscribe|signup|login|search|pagination|pager|widgets?|copyright|complementary|"
              r"contentinfo|dialog|alert)")
_PLAIN_WORD = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|list|area|box|bar|links?|buttons?|icons?|"
               r"items?|wrap|wrapper|container|section|block|panel|form|body|posts?|articles?|stories|media|\d+)")
# A whole name of a side part, such as "cookie-notice" or "related-posts", but not "related-work".
SIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLAIN_WORD}[_-]+)*{_SIDE_WORD}(?:[_-]+(?:{_SIDE_WORD}|{_PLAIN_WORD}))*(?!\S)",
                        re.IGNORECASE)
COMMENT_NAMES = re.compile(rf"(?<![^\s_-])(?:{_COMMENTS})(?![^\s_-])", re.IGNORECASE)
SPACE = re.compile(r"\s+")


@dataclass
class Page:
    """The elements of a page, each after its parent, and its lines of text in order."""
    tag: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [0])
    aside: list[bool] = field(default_factory=lambda: [False])   # no article, by its tag or because it holds comments
    named: list[bool] = field(default_factory=lambda: [False])   # no article, if its name is right
    text: list[str] = field(default_factory=list)
    linked: list[bool] = field(default_factory=list)             # the line is links only
    holder: list[int] = field(default_factory=list)              # the innermost element around the line

    def inherited(self, marks: list[bool]) -> list[bool]:
        """Which elements are marked, or lie in a marked one."""
        out = marks[:1]
        for mark, parent in zip(marks[1:], self.parent[1:], strict=True):
            out.append(mark or out[parent])
        return out

    def held(self, sizes: list[int]) -> list[int]:
        """How much of the lines' sizes lies in each element."""
        out = [0] * len(self.tag)
        for holder, size in zip(self.holder, sizes, strict=True):
            out[holder] += size
        for i in range(len(out) - 1, 0, -1):
            out[self.parent[i]] += out[i]
        return out


def parse(markup: str) -> Page:
    """Read a page in one pass; end tags that were left out are made up for as browsers do."""
    page, stack, opened = Page(), [0], Counter()
    articles, parts, links, in_link, at = 0, [], 0, 0, 0   # articles: open article and main elements

    def end_line() -> None:
        nonlocal links
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            page.text.append(text)
            page.linked.append(links > 0 and links >= sum(len(part.strip()) for part in parts))
            page.holder.append(stack[-1])
        parts.clear()
        links = 0

    def pop() -> str:
        nonlocal articles
        tag = page.tag[stack.pop()]
        opened[tag] -= 1
        articles -= tag in ("article", "main")
        return tag

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text.strip()) if in_link else 0

    while token := TOKEN.search(markup, at):
        add(markup[at:token.start()])
        at, name, closing = token.end(), (token[2] or "").lower(), bool(token[1])
        if name == "a":
            in_link = 0 if closing else 1
        if not name or name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_line()
        in_link = in_link if closing else 0
        if closing:
            while opened[name] and pop() != name:
                pass
            continue
        if name in ENDS_PARAGRAPH and page.tag[stack[-1]] == "p":
            pop()
        ends = ENDS_ITEM.get(name, ())
        if any(opened[tag] for tag in ends):
            depth = len(stack) - 1
            while page.tag[stack[depth]] not in ends and page.tag[stack[depth]] not in NESTING and depth:
                depth -= 1
            if page.tag[stack[depth]] in ends:
                while len(stack) > depth:
                    pop()
        if name in RAW:  # markup in scripts is not markup
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(markup, at)
            at = end.end() if end else len(markup)
            continue
        if name in VOID or token[3].endswith("/"):
            continue
        if name == "main" or name == "article":
            # an article in a menu or header shows that its end tag is missing
            while any(opened[tag] for tag in (SIDE if name == "main" else NO_ARTICLE)):
                pop()
        names = [(key.lower(), value.strip("\"'")) for key, value in ATTRIBUTE.findall(token[3])] if token[3] else []
        told = " ".join(value for key, value in names if key != "id" or not articles)
        plain = name in {"article", "main", "body", "html"} | HEADINGS
        page.tag.append(name)
        page.parent.append(stack[-1])
        page.aside.append(name in SIDE and not (name == "header" and articles > 0)
                          or not plain and bool(COMMENT_NAMES.search(" ".join(value for _, value in names))))
        page.named.append(not plain and bool(SIDE_NAMES.search(told)))
        stack.append(len(page.tag) - 1)
        opened[name] += 1
        articles += name in ("article", "main")
    add(markup[at:])
    end_line()
    return page


def article_lines(page: Page) -> list[str]:
    """The lines of the article, chosen by where text surges and dives."""
    aside = page.inherited(page.aside)
    sizes = [0 if aside[holder] else len(text) for text, holder in zip(page.text, page.holder, strict=True)]
    # a name does not count on a part with most of the text, unless the article is marked up and lies elsewhere
    marked = page.inherited([tag in ("article", "main") for tag in page.tag])
    held, total = page.held(sizes), sum(sizes)
    articles = page.held([size if marked[holder] else 0 for size, holder in zip(sizes, page.holder, strict=True)])
    named = page.inherited([mark and (2 * size <= total or articles[0] > 0 == inside)
                            for mark, size, inside in zip(page.named, held, articles, strict=True)])
    sizes = [0 if named[holder] else size for size, holder in zip(sizes, page.holder, strict=True)]
    start = 0
    for i in range(len(sizes) + 1):
        if i == len(sizes) or not page.linked[i]:
            if i - start >= MENU_LINES:
                sizes[start:i] = [0] * (i - start)
            start = i + 1
    if not any(sizes):
        return []
    sums = [sum(sizes[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(sizes))]
    peak = max(range(len(sums)), key=lambda i: (sums[i], sizes[i]))
    least = min(SURGE, sums[peak])
    surging = page.held([size if around >= least else 0 for size, around in zip(sizes, sums, strict=True)])
    # the article or main element around the peak, or the element of the peak itself, then any parent with much more
    best = around = page.holder[peak]
    while around:
        if page.tag[around] == "article" or page.tag[around] == "main" and page.tag[best] != "article":
            best = around
        around = page.parent[around]
    around = best
    while around:
        around = page.parent[around]
        if surging[around] >= (1 + WIDEN) * surging[best]:
            best = around
    inside = page.inherited([i == best for i in range(len(page.tag))])
    return [text for text, size, holder in zip(page.text, sizes, page.holder, strict=True) if size and inside[holder]]


def main_text(markup: str) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty if there is no text."""
    return "\n\n".join(article_lines(parse(markup)))


def extract(page: Column | str) -> Column:
    """The main text of each page; empty for a missing page."""
    return F.pandas_udf(lambda pages: pages.map(main_text).astype(object), "string")(text_or_empty(page))


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its number of characters."""
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
