"""Main text of web pages: the region where words outweigh tags most.

Words score positive and tags negative. How negative a tag is comes from
labelled pages: the larger the share of its occurrences that lie outside the
main text, the more it costs. One pass finds the contiguous region with the
largest sum. The main text is all of the element around that region, so that
lists and tables of short entries stay. Elements that are never main text
(menus, adverts, scripts, comments and the like) are left out before.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Beginning of a comment, a tag or another declaration.
MARKUP = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*)|[!?/])", re.I)
#: Elements whose content is no markup, and no text of the page either.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "title", "textarea", "noscript", "template", "svg", "iframe")}
#: Elements inside a line of text. All others, but for line breaks, begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("aside button dialog footer form header menu nav select".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words that a class, id or role of an element beside the main text consists of, and words that can stand with them.
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
                        "cookies footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
                        "sponsored subscribe".split())
BESIDE = frozenset("area bar block bottom box buttons container item items left links list main page panel section site slot top right widget wrapper".split())
KEPT = frozenset(("html", "body", "main", "article"))
#: Elements that can hold a whole main text, and those that are preferred.
HOLDERS, MAIN = frozenset(("article", "body", "div", "main", "section")), frozenset(("article", "main"))
#: Texts and tags that don't begin a block.
IN_BLOCK = INLINE | {"", "br"}
TAG_COST, UNKNOWN_TAG = 10.0, 0.1


def tag_ends(page: str) -> Callable[[int], int]:
    """A function that gives the end of the tag whose attributes start at a position, or 0 if it never ends.

    A ``>`` inside quotes ends no tag. Quotes that a failed search has stepped on
    lead nowhere from other tags either, so all searches together take linear time.
    """
    marks, dead = [m.start() for m in re.finditer("[>\"']", page)], set()

    def end(at: int) -> int:
        i, steps = bisect_left(marks, at), []
        while i < len(marks) and marks[i] not in dead:
            mark = marks[i]
            if page[mark] == ">":
                return mark + 1
            steps.append(mark)
            closing = page.find(page[mark], mark + 1)
            if closing < 0:
                break
            i = bisect_left(marks, closing + 1, i)
        dead.update(steps)
        return 0

    return end


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ("", text, "") and tags as (name, "/" if closing, attributes), in one pass over the page."""
    end_of, last = tag_ends(page), page.rfind(">")
    done = at = 0  # all before ``done`` has been given out
    while tag := MARKUP.search(page, at):
        at, name = tag.end(), (tag[3] or "").lower()
        if tag[1]:
            end = page.find("-->", at) + 3
            end = end if end > 2 else len(page)
        elif at > last:
            continue
        else:
            end = end_of(at) if name else page.find(">", at) + 1
        if not end:
            continue
        if tag.start() > done:
            yield "", page[done:tag.start()], ""
        if name in RAW and not tag[2]:
            closing = RAW[name].search(page, end)
            end = closing.end() if closing else len(page)
        elif name:
            yield name, tag[2], page[at:end - 1]
        done = at = end
    if done < len(page):
        yield "", page[done:], ""


def is_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element is no main text: all its words must, not only the first."""
    for values in NAMES.findall(attributes):
        for value in "".join(values).lower().split():
            words = set(re.split("[-_]+", value)) - {""}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | BESIDE:
                return True
    return False


def element_ends(items: list[tuple[str, str, str]]) -> dict[int, int]:
    """Where each element ends, by the number of its opening tag. Elements that nothing closes are missing.

    A paragraph also ends where the next one starts.
    """
    opened, ends = defaultdict(list), {}
    for i, (name, closing, _) in enumerate(items):
        if name and (closing or name == "p") and opened[name]:
            ends[opened[name].pop()] = i + bool(closing)
        if name and not closing:
            opened[name].append(i)
    return ends


def without_asides(page: str) -> Iterator[tuple[str, str]]:
    """Texts and tags outside the elements that are never main text. Such an element counts only if it ends."""
    items = list(tokens(page))
    ends, at = element_ends(items), 0
    for i, (name, value, attributes) in enumerate(items):
        if i < at:
            continue
        if (name and not value and i in ends and name not in VOID and name not in KEPT
                and (name in ASIDE or is_aside(attributes))):
            at = ends[i]
        else:
            yield name, value


def around(items: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """Bounds of the innermost article or main element around a region, else of the smallest other holder around it.

    A holder without blocks in it is a mere paragraph and doesn't count. If there
    is no holder, the bounds are those of the page. A holder that nothing closes
    ends with the one around it.
    """
    opened, count, found = [], Counter(), []
    for i, (name, closing) in enumerate([*items, ("", "")]):
        if name in HOLDERS and not closing:
            opened.append((name, i))
            count[name] += 1
        while opened and (i == len(items) or closing and count[name]):
            holder, first = opened.pop()
            count[holder] -= 1
            if first < start and end <= i:
                found.append((holder, first, i))
            if holder == name:
                break
    for holder, first, last in found:
        if holder in MAIN:
            return first, last
    for _, first, last in found:
        if any(items[i][0] not in IN_BLOCK for i in range(first + 1, last)):
            return first, last
    return 0, len(items)


def main_text(page: str, costs: dict[str, float]) -> str:
    """Blocks of the element around the best region, joined by an empty line."""
    items = list(without_asides(page))
    total = best = 0.0
    start, region = 0, (0, 0)
    for i, (name, value) in enumerate(items):
        total += -costs.get(name, TAG_COST * UNKNOWN_TAG) if name else len(value.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks = [""]
    for name, value in items[slice(*around(items, *region))] if best else []:
        if not name:
            blocks[-1] += value
        elif name == "br":
            blocks[-1] += " "
        elif name not in INLINE:
            blocks.append("")
    return "\n\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def learn_costs(pages: DataFrame, html: str = "html", labelled_pages: int = 5000) -> dict[str, float]:
    """Cost of each tag outside asides, from pages whose markup labels their main text with one ``article`` element.

    A bounded sample of about ``labelled_pages`` of them, chosen by a hash, is used.
    """
    labelled = (pages.select(F.col(html).cast("string").alias("html"))
                .where((F.regexp_count("html", F.lit("(?i)<article[\\s>]")) == 1) & F.lower("html").contains("</article>")))
    n = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < 1_000_000 * min(1.0, labelled_pages / max(n, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                counter = outside
                for name, closing in without_asides(page):
                    if name == "article":
                        counter = outside if closing else inside
                    elif name:
                        counter[name] += 1
        names = sorted({*inside, *outside})
        yield pa.RecordBatch.from_pydict({"tag": pa.array(names, pa.string()), "inside": pa.array([inside[x] for x in names], pa.int64()),
                                          "outside": pa.array([outside[x] for x in names], pa.int64())})

    rows = (sample.mapInArrow(count, "tag string, inside long, outside long")
            .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    return {"article": 0.0} | {r["tag"]: TAG_COST * (r["outside"] + 0.01) / (r["inside"] + r["outside"] + 0.02) for r in rows}


def extract(page: Column, costs: dict[str, float]) -> Column:
    """Main text of an HTML column; empty if there is none, or if the page is null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p, costs) if p else "" for p in pages.to_pylist()], pa.string())

    return text(page)
