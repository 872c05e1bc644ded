"""The main text of web pages: the best-scoring contiguous run of words and tags.

Every word scores 1, a word in a link at most as much, and every tag a negative
number.  These weights are learned from whole pages, menus included, that mark
their article with one ``article`` or ``main`` element: they change only as far
as it takes for the marked article to be the best run of its page.  The scan
itself does not look at these elements.  Parts of the run found that call
themselves a menu, an advert and the like are then left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import ensure_checkpoint_dir

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <svg(?=[\s/])(?:[^>"'/]|/(?!>)|"[^"]*"|'[^']*')*+/>
    | <(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)(?=[\s/>]|\Z)(?:[^>"']|"[^"]*"|'[^']*')*+(?:>.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)|\Z)
    | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)
    | </?[a-z][^>]*(?:>|\Z) | (?P<text>[^<]+|<)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements without article text, and names in class, id or role that say the same of any element but a heading.
BOILERPLATE = frozenset("head nav footer aside form button select dialog menu object".split())
BOILERPLATE_LABELS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer form masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promotion related respond search share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
# Words that such names can have besides: a "comment-list" is one, but "has-sidebar" and "related-work" are not.
NAME_PARTS = frozenset("bar block bottom box button buttons icons item items links list section site top".split())
ARTICLE = ("article", "main")

# End tags can be left out.  For each start tag, the open elements that it ends, and those beyond which it ends none.
_HEAD_CONTENT = frozenset("base link meta".split())
_SCOPES = frozenset("caption foreignobject object table td th".split())
_BLOCKS = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split())
_CELLS, _ROWS = frozenset("td th".split()), frozenset("caption colgroup tr td th".split())
_GROUPS = _ROWS | frozenset("tbody tfoot thead".split())
_ENDS = ({"li": (frozenset(["li"]), _SCOPES | _BLOCKS - {"address", "div", "p", "li"})}
         | dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _SCOPES | _BLOCKS - {"address", "div", "p", "dd", "dt"}))
         | dict.fromkeys(_CELLS, (_CELLS, frozenset(["table", "tr"]))) | {"tr": (_ROWS, frozenset(["table"]))}
         | dict.fromkeys(("tbody", "tfoot", "thead"), (_GROUPS, frozenset(["table"]))))
_ALONE = INLINE | {"form"}  # their end tags end no block within them
_PARAGRAPH = (frozenset("p"), _SCOPES | {"button"})
LINKED = "linked words"
LEAST_COST = 0.1  # of a tag, unless marked pages ask for more
LEAD = 0.5  # share of its words by which an article has to win while weights are learned
# Scripts that part no words by spaces; two of their characters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")


@dataclass
class Page:
    """A page as tags and texts in order.  Parts that are not shown are blank."""

    tags: list[str] = field(default_factory=list)  # "" for a text, LINKED for one in a link; end tags begin with "/"
    texts: list[str] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    asides: list[tuple[int, int]] = field(default_factory=list)  # where elements begin and end that say they are no content


def _is_boilerplate(name: str) -> bool:
    parts = set(re.split("[_-]+", name)) - {""}
    return not BOILERPLATE_LABELS.isdisjoint(parts) and parts <= BOILERPLATE_LABELS | NAME_PARTS


def _judge(attributes: str) -> tuple[bool, bool]:
    """Whether attributes hide their element, and whether they name it as no content."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    hidden = "hidden" in values or bool(_NOT_SHOWN.search(values.get("style", "")))
    return hidden, any(_is_boilerplate(name) for key in ("class", "id", "role") for name in values.get(key, "").lower().split())


def _outermost(tags: list[str], wanted: frozenset[str], limits: frozenset[str]) -> int:
    """The place of the outermost of the ``wanted`` elements that are open within the innermost of ``limits``."""
    found = len(tags)
    for i in range(len(tags) - 1, -1, -1):
        if tags[i] in wanted:
            found = i
        elif tags[i] in limits:
            break
    return found


def _innermost(tags: list[str], tag: str) -> int | None:
    """The place of the open element that the end tag of ``tag`` ends, if there is one."""
    limits = () if tag in ("form", "table") else ("table",) if tag in _GROUPS else _SCOPES
    for i in range(len(tags) - 1, -1, -1):
        if tags[i] == tag:
            return i
        if tags[i] in limits:
            break
    return None


def read_page(html: str) -> Page:
    """Take a page apart.  Whatever its name, an element around the page's longest article is no aside."""
    page, block = Page(), 0
    open_tags: list[str] = []
    begins: list[tuple[int, int, str]] = []  # for each open element its place in the page, the characters before it, and why it is left out
    counts: Counter[str] = Counter()  # of open elements
    length = 0
    cuts: list[tuple[int, int, str]] = []
    longest, core = -1, -1  # article: its length and place

    def add(tag: str, text: str) -> None:
        page.tags.append(tag)
        page.texts.append(text)
        page.blocks.append(block)

    def end(first: int, last: int | None = None) -> None:
        nonlocal longest, core
        for tag, (begin, before, reason) in zip(open_tags[first:last], begins[first:last]):
            if reason:
                cuts.append((begin, len(page.tags), reason))
            elif tag in ARTICLE and length - before > longest:
                longest, core = length - before, begin
        counts.subtract(open_tags[first:last])
        del open_tags[first:last], begins[first:last]

    for token in _TOKEN.finditer(html):
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["text"]:
                if open_tags and open_tags[-1] == "head" and token["text"].strip():
                    end(len(open_tags) - 1)
                add(LINKED if counts["a"] else "", unescape(token["text"]))
                length += len(token["text"])
            continue
        if tag not in INLINE:
            block += 1
        if token["close"]:
            place = _innermost(open_tags, tag) if counts[tag] else None
            if place is not None and (tag not in _ALONE or INLINE.issuperset(open_tags[place + 1 :])):
                end(place + 1)
            add("/" + tag, "")
            if place is not None:
                end(place, place + 1)
            continue
        if open_tags and open_tags[-1] == "head" and tag not in _HEAD_CONTENT:
            end(len(open_tags) - 1)
        if tag in _ENDS:
            end(_outermost(open_tags, *_ENDS[tag]))
        if tag in _BLOCKS and counts["p"]:
            end(_outermost(open_tags, *_PARAGRAPH))
        if tag not in VOID and tag not in ("html", "body"):
            hidden, named = _judge(token["attributes"]) if token["attributes"] else (False, False)
            inside = any(counts[mark] for mark in ARTICLE)
            no_content = tag in BOILERPLATE or (tag == "header" and not inside) or (named and tag not in HEADINGS and tag not in ARTICLE)
            reason = "hidden" if hidden or tag == "head" else "no content" if no_content else ""
            open_tags.append(tag)
            begins.append((len(page.tags), length, reason))
            counts[tag] += 1
        add(tag, " " if tag == "br" else "")
    end(0)
    at = 0
    for first, last, reason in sorted(cuts):
        if reason == "hidden":
            for i in range(max(at, first), last):
                page.tags[i] = page.texts[i] = ""
            at = max(at, last)
        elif not first < core < last:
            page.asides.append((first, last))
    return page


def blocks_of(page: Page, kept: Iterable[int] | None = None) -> str:
    """The text of the ``kept`` tokens, or of all: a line per block, an empty line between them."""
    parts: dict[int, list[str]] = {}
    for i in range(len(page.texts)) if kept is None else kept:
        if page.texts[i]:
            parts.setdefault(page.blocks[i], []).append(page.texts[i])
    lines = (" ".join("".join(p).split()) for p in parts.values())
    return "\n\n".join(line for line in lines if line)


def amounts_of(page: Page) -> np.ndarray:
    """How often each token counts its weight: a text by its words, a tag once."""
    return np.array([len(t.split()) + (0 if t.isascii() else len(_UNSPACED.findall(t)) // 2) if tag in ("", LINKED) else 1
                     for tag, t in zip(page.tags, page.texts)], float)


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """Begin and end of the run with the highest sum, the first of equal ones; empty if no score is positive."""
    sums = np.append(0.0, np.cumsum(scores))
    lowest = np.minimum.accumulate(sums)
    last = int(np.argmax(sums - lowest))
    return int(np.argmax(sums == lowest[last])), last


def main_text(html: str, costs: dict[str, float]) -> str:
    """The text of the best run of a page, without the asides in it.

    A run that consists mostly of asides, such as a long list of comments, gives
    way to the best one of the page without them.
    """
    page = read_page(html)
    amounts, is_text = amounts_of(page), np.array([tag in ("", LINKED) for tag in page.tags], bool)
    weights = {"": 1.0, LINKED: 1 - costs.get(LINKED, 0.0)}
    scores = amounts * [weights[tag] if tag in weights else -costs.get(tag, LEAST_COST) for tag in page.tags]
    aside = np.zeros(len(scores), bool)
    for first, last in page.asides:
        aside[first:last] = True
    first, last = best_run(scores)
    words = (amounts * is_text)[first:last]
    if words[aside[first:last]].sum() * 2 > words.sum():
        first, last = best_run(np.where(aside, 0.0, scores))
    return blocks_of(page, (first + np.flatnonzero(~aside[first:last])).tolist())


def learn_costs(pages: Iterable[str], rounds: int = 20) -> dict[str, float]:
    """The cost of every tag, and what a word counts less in a link, from pages that mark their article.

    Pages are scanned with a handicap for their article: words outside it count
    more, those inside less.  Where another run still wins, the weights that tell the two runs apart
    change just enough for the article to draw level, each by the share of its
    tag that is outside articles: a tag seen only within them stays cheap.
    """
    known = [LINKED, *sorted(KNOWN), *("/" + tag for tag in sorted(KNOWN))]
    place = {name: i for i, name in enumerate(known)}
    examples, within, seen = [], np.zeros(len(known)), np.zeros(len(known))
    for html in sorted(set(pages)):
        page = read_page(html)
        marks = [i for i, tag in enumerate(page.tags) if tag in ARTICLE]
        if len(marks) != 1:
            continue
        ends = [i for i, tag in enumerate(page.tags) if tag == "/" + page.tags[marks[0]]]
        amounts, is_text = amounts_of(page), np.array([tag in ("", LINKED) for tag in page.tags], bool)
        inside = np.zeros(len(amounts), bool)
        inside[marks[0] : ends[-1] if ends else None] = True
        spoken = np.flatnonzero(inside & is_text & (amounts > 0))
        if len(spoken):
            words = amounts * is_text * np.where(inside, 1 - LEAD, 1 + LEAD)
            names, amounts = np.array([place.get(tag, 0) for tag in page.tags]), amounts * [tag in place for tag in page.tags]
            within += np.bincount(names, amounts * inside, len(known))
            seen += np.bincount(names, amounts, len(known))
            examples.append((names, amounts, words, (int(spoken[0]), int(spoken[-1]) + 1)))
    least = np.append(0.0, np.full(len(known) - 1, LEAST_COST))
    most = np.append(1.0, np.full(len(known) - 1, np.inf))
    costs, outside = least.copy(), 1 - within / np.maximum(seen, 1)
    for _ in range(rounds):
        settled = True
        for names, amounts, words, article in examples:
            scores = words - costs[names] * amounts
            run = best_run(scores)
            behind = scores[slice(*run)].sum() - scores[slice(*article)].sum()
            if behind <= 1e-6:
                continue
            differ = sum(sign * np.bincount(names[slice(*r)], amounts[slice(*r)], len(known)) for sign, r in ((1, run), (-1, article)))
            change = differ * outside
            if change.any():
                costs = np.clip(costs + behind / (differ @ change) * change, least, most)
                settled = False
        if settled:
            break
    return dict(zip(known, costs.tolist()))


def tag_costs(pages: DataFrame, sample: int = 1000, longest: int = 50_000) -> dict[str, float]:
    """:func:`learn_costs` from ``sample`` different pages of up to ``longest`` characters that mark one article.

    The pages with the lowest hashes are taken, so that reruns agree.  Without
    any marked page there are no costs.
    """
    marked = [F.size(F.split(F.lower("html"), f"<{tag}[\\s>]")) == 2 for tag in ARTICLE]
    rows = pages.select("html", F.xxhash64("html").alias("hash")).where((F.length("html") <= longest) & (marked[0] | marked[1]))
    # Only hashes are sorted; the pages themselves are read again, and no more than are wanted move.
    last = rows.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    chosen = rows.where(F.col("hash") <= F.lit(last).cast("long")).select("html").distinct()

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = learn_costs(html for batch in batches for html in batch["html"])
        yield pd.DataFrame(costs.items(), columns=["tag", "cost"])

    return dict(map(tuple, chosen.coalesce(1).mapInPandas(learn, "tag string, cost double").collect()))  # a row for each tag of HTML


KNOWN = VOID | INLINE | BOILERPLATE | frozenset("""address blockquote caption center dd details div dl dt fieldset figcaption figure h1
    h2 h3 h4 h5 h6 header hgroup legend li ol p pre section summary table tbody td tfoot th thead tr ul""".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row per row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and an empty line parts the blocks.  Missing and empty pages and pages
    without words have an empty text.  Rows that repeat a page_id count each.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    costs = tag_costs(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, costs) for html in batch["html"].fillna("")]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
