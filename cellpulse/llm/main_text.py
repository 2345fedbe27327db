"""The article text of web pages.

The page is read once as a stream of parser events.  Elements that never hold
article text (menus, forms, scripts, notices, adverts, reader comments, ...) are
skipped by tag, role and class.  A class can also sit on a wrapper around the
article, so it only counts on elements without the article and with little of the
page's text.  What remains becomes one line per text block,
each with the ratio of its characters to its tags.  A Gaussian smooths the ratios
over neighbouring lines, and a threshold splits them into text and clutter.
Lines of one article element, or elsewhere of one page section, form a region.
Regions whose text reaches the threshold on average are kept whole, so that short
paragraphs and headings of an article stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text
from cellpulse.plans.tables import read_table

SKIPPED_TAGS = frozenset(
    "head script style noscript template nav header footer aside form menu dialog button select "
    "textarea iframe object svg canvas audio video".split()
)
SKIPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert menu".split()
)
# Words in an element's class or id that name something other than the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 "
    "h4 h5 h6 hr html li main ol p pre section summary table tr ul".split()
)
# Elements whose end tag may be missing: the tags that end them by starting, and the
# elements between the two that prevent it.
IMPLIED_ENDS = {
    "p": (
        frozenset(
            "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption "
            "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section "
            "summary table ul".split()
        ),
        frozenset("button caption object table td template th".split()),
    ),
    "li": (frozenset(("li",)), frozenset("menu ol ul".split())),
    "dt": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "dd": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "td": (frozenset("tbody td tfoot th tr".split()), frozenset(("table",))),
    "th": (frozenset("tbody td tfoot th tr".split()), frozenset(("table",))),
    "tr": (frozenset("tbody tfoot tr".split()), frozenset(("table",))),
}
SECTIONS = frozenset("article main section div body td html".split())
ARTICLES = frozenset(("article", "main"))
NEVER_SKIPPED = ARTICLES | {"body", "html"}  # whatever their role or class
SPREAD = 1.0  # standard deviation of the smoothing, in lines
# Share of a page's text up to which a name is clutter: if all its words are listed
# (``ad`` beside a short article), and if it has others too (``has-sidebar``).
LISTED_SHARE, MIXED_SHARE = 0.8, 0.5
# Names of reader comments, which are often longer than the article and may consist
# of article elements themselves: always clutter.
COMMENTS = frozenset(("comment", "comments", "disqus"))


class _Lines(HTMLParser):
    """Collects text blocks as (text, tags, region, named element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[str] = []
        self.regions = [0]  # of the open sections
        self.section_depths: list[int] = []
        self.sections = 0
        self.skipped_from: int | None = None  # depth of the outermost skipped element
        # Elements with a listed name: their names and the named element around them; 0 is the page.
        self.named: list[tuple[list[str], int]] = [([], 0)]
        self.named_open = [(0, 0)]  # depth and number
        self.articles: list[list] = []  # outermost ones: tag, named element around it, length
        self.articles_open: dict[str, tuple[int, int]] = {}  # depth and number by tag
        self.words: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            for _, number in self.articles_open.values():
                self.articles[number][2] += len(text)
            self.lines.append((text, self.tags, self._region(), self.named_open[-1][1]))
        self.words, self.tags = [], 0

    def _region(self) -> int:
        """The outermost article element's number, below 0, or that of the innermost section."""
        _, number = self.articles_open.get("article") or self.articles_open.get("main") or (0, None)
        return self.regions[-1] if number is None else -1 - number

    def _end_implied(self, tag: str) -> None:
        """End open elements without an end tag that can't hold ``tag``."""
        for name, (enders, barriers) in IMPLIED_ENDS.items():
            if tag in enders and name in self.open:
                for outer in reversed(self.open):
                    if outer == name:
                        self.handle_endtag(name)
                    if outer == name or outer in barriers:
                        break

    def handle_starttag(self, tag, attrs):
        self._end_implied(tag)
        if self.skipped_from is None:
            if tag in BLOCK_TAGS:
                self._end_line()
            elif tag in ("br", "td", "th"):
                self.words.append(" ")
            self.tags += 1
        if tag in VOID_TAGS:
            return
        self.open.append(tag)
        if self.skipped_from is None:
            if _is_skipped(tag, dict(attrs)):
                self._end_line()
                self.skipped_from = len(self.open)
                return
            if names := _listed_names(tag, dict(attrs)):
                self._end_line()
                self.named.append((names, self.named_open[-1][1]))
                self.named_open.append((len(self.open), len(self.named) - 1))
            if tag in ARTICLES and tag not in self.articles_open:
                self.articles_open[tag] = (len(self.open), len(self.articles))
                self.articles.append([tag, self.named_open[-1][1], 0])
            if tag in SECTIONS:
                self.sections += 1
                self.regions.append(self.sections)
                self.section_depths.append(len(self.open))

    def handle_endtag(self, tag):
        if tag not in self.open:
            return
        if self.skipped_from is None and (tag in BLOCK_TAGS or tag in SECTIONS):
            self._end_line()
        depth = len(self.open) - self.open[::-1].index(tag)
        if self.named_open[-1][0] >= depth:
            self._end_line()
        del self.open[depth - 1 :]
        while self.named_open[-1][0] >= depth:
            self.named_open.pop()
        self.articles_open = {t: a for t, a in self.articles_open.items() if a[0] < depth}
        if self.skipped_from is not None and len(self.open) < self.skipped_from:
            self.skipped_from = None
        while self.section_depths and self.section_depths[-1] > len(self.open):
            self.section_depths.pop()
            self.regions.pop()

    def handle_data(self, data):
        if self.skipped_from is None:
            self.words.append(data)


def _is_skipped(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in SKIPPED_TAGS or "hidden" in attributes:
        return True
    return tag not in NEVER_SKIPPED and (attributes.get("role") or "").lower() in SKIPPED_ROLES


def _words(name: str) -> set[str]:
    return set(re.findall(r"[a-z0-9]+", name))


def _listed_names(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """The classes and the id with a word of ``SKIPPED_NAMES``."""
    if tag in NEVER_SKIPPED:
        return []
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
    return [n for n in dict.fromkeys(names.split()) if not SKIPPED_NAMES.isdisjoint(_words(n))]


def _skipped_by_name(page: _Lines) -> list[bool]:
    """Whether each named element is left out, by itself or with one around it.

    All elements of one name are judged together, so that an article dealt over
    many small wrappers stays.
    """
    lengths = [0] * len(page.named)
    for text, *_, element in page.lines:
        lengths[element] += len(text)
    for k in range(len(lengths) - 1, 0, -1):
        lengths[page.named[k][1]] += lengths[k]

    # An element inside another of the same name is already counted there.
    under: dict[str, int] = {}
    around: dict[str, int] = {}  # name: end of its last outermost element
    ends = list(range(1, len(lengths) + 1))
    for k in range(len(lengths) - 1, 0, -1):
        ends[page.named[k][1]] = max(ends[page.named[k][1]], ends[k])
    for k, (names, _) in enumerate(page.named):
        for name in names:
            if k >= around.get(name, 0):
                under[name] = under.get(name, 0) + lengths[k]
                around[name] = ends[k]
    little = {
        name: length <= lengths[0] * (LISTED_SHARE if _words(name) <= SKIPPED_NAMES else MIXED_SHARE)
        for name, length in under.items()
    }

    holds_article = {0}
    for tag in ARTICLES:
        longest = max((a for a in page.articles if a[0] == tag), key=lambda a: a[2], default=(tag, 0, 0))
        element = longest[1]
        while element:
            holds_article.add(element)
            element = page.named[element][1]
    skipped = [False]
    for k, (names, parent) in enumerate(page.named[1:], 1):
        skipped.append(
            skipped[parent]
            or not COMMENTS.isdisjoint(names)
            or (k not in holds_article and any(little[n] for n in names))
        )
    return skipped


def main_text(html: str) -> str:
    """The page's article blocks in order, joined by line feeds; empty if there are none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser._end_line()
    skipped = _skipped_by_name(parser)
    lines = [x for x in parser.lines if not skipped[x[3]]]
    if not lines:
        return ""
    lengths = np.array([len(text) for text, *_ in lines])
    ratios = lengths / np.array([max(1, tags) for _, tags, *_ in lines])
    reach = np.arange(-3, 4)
    bell = np.exp(-(reach**2) / (2 * SPREAD**2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), bell / bell.sum(), mode="valid")
    _, region = np.unique([region for _, _, region, _ in lines], return_inverse=True)
    means = np.bincount(region, smooth * lengths) / np.bincount(region, lengths)
    chosen = means >= min(smooth.std(), means.max())
    return "\n".join(line[0] for line, r in zip(lines, region) if chosen[r])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", html: str = "html"
) -> DataFrame:
    """``id_column``, ``text`` and ``n_chars`` (code points) of every row; null html gives an empty text."""

    def start():
        def derive(texts):
            found = [main_text((t or b"").decode()) for t in texts]
            return [found, [len(t) for t in found]]

        return derive

    rows = pages.select(id_column, F.col(html).alias("_html"))
    return add_from_text(rows, "_html", "text string, n_chars bigint", start)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its address."""
    pages = read_table(spark, data_dir, "pages").select(
        F.struct("page_id", "url").alias("page"), "html"
    )
    return extract_main_text(pages, "page").select("page.page_id", "page.url", "text", "n_chars")
