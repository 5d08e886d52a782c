"""Main text of a web page by composite text density.

Every element of the page gets a density: its characters per tag, lowered the more of them are link
text. The element whose children have the largest sum of densities holds the article. The lowest density
on the way from it up to the body is the threshold: elements beside that way which reach it belong to the
article too, others are left out. Short blocks such as headlines have a low density, so inside an `article`
or `main` element everything is taken as well that has no block of mostly link text, as lists of teasers do.

Parts that name themselves as something else are removed first, so they neither count nor stay: menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments. Names in class, id
or role may also speak of a part inside, as in `has-sidebar`. So they do not remove what surrounds the page's
longest `article` (or `main`, or body, if there is none), nor what holds most of the text in it.

Null and empty pages, and pages without text, give an empty text. Unclosed tags end where their parent
does; markup of any depth is read without recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cinesift.llm.words import in_pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
REMOVED = frozenset(
    "aside audio button canvas datalist dialog embed footer head header iframe input menu nav noscript object option"
    " script select style svg template textarea title video".split()
)
# Words in class, id or role that mark a part as not the article.
_LABELS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo"
    " cookie cookies consent disqus footer header menu nav navbar navigation newsletter notice notices popup promo related respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe widget widgets".split()
)
# Elements that a new one of the same group ends, and where the search for them stops.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_FENCES = frozenset("ul ol dl table".split())
_TEXT_WHOLE = frozenset(("article", "main"))


class _Tree(HTMLParser):
    """The page as parallel lists: parents come before their children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.removed, self.labelled, self.parts = ["body"], [0], [False], [False], []
        self.open = [0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._end(("p",), frozenset())
        if tag in _ENDS:
            self._end(_ENDS[tag], _FENCES)
        top = self.open[-1]
        gone = self.removed[top] or tag in REMOVED
        labelled = not gone and tag == "form"  # some sites put the whole page in one
        if not gone and not labelled and attrs and tag not in _TEXT_WHOLE:
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            labelled = bool(named) and not _LABELS.isdisjoint(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        self.tags.append(tag)
        self.parents.append(top)
        self.removed.append(gone)
        self.labelled.append(labelled)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.parts.append((top, " "))

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end((tag,), frozenset() if tag in _FENCES or tag not in INLINE else _TEXT_WHOLE)

    def _end(self, tags: tuple[str, ...], fences: frozenset[str]) -> None:
        """Close the innermost open element of these tags, and all inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                del self.open[i:]
                return
            if tag in fences or tags == ("p",) and tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.removed[self.open[-1]]:
            self.parts.append((self.open[-1], data))

    def in_links(self) -> list[bool]:
        out = [False] * len(self.tags)
        for i in range(1, len(out)):
            out[i] = self.tags[i] == "a" or out[self.parents[i]]
        return out

    def blocks(self) -> list[int]:
        """For every element, the block that its text is part of."""
        out = [0] * len(self.tags)
        for i in range(1, len(out)):
            out[i] = out[self.parents[i]] if self.tags[i] in INLINE else i
        return out

    def remove_labelled(self) -> None:
        """Remove the elements whose labels say that they are not the article, and all inside them."""
        if True not in self.labelled:
            return
        n = len(self.tags)
        own, in_link = [0] * n, self.in_links()
        for i, text in self.parts:
            own[i] += 0 if in_link[i] else len(text.strip())
        size = own[:]
        for i in range(n - 1, 0, -1):
            size[self.parents[i]] += size[i]
        core = 0
        for tag in ("main", "article"):
            core = max((i for i in range(n) if self.tags[i] == tag and size[i]), key=size.__getitem__, default=core)
        around = {core}
        at = core
        while at:
            at = self.parents[at]
            around.add(at)
        within = [i == core for i in range(n)]
        for i in range(1, n):
            within[i] = within[i] or within[self.parents[i]]
        # Text in parts that are removed themselves does not speak for what surrounds them.
        for i in range(n - 1, 0, -1):
            if self.labelled[i] and i not in around and not (within[i] and 2 * own[i] > size[core]):
                self.removed[i] = True
            else:
                own[self.parents[i]] += own[i]
        for i in range(1, n):
            self.removed[i] = self.removed[i] or self.removed[self.parents[i]]
        self.parts = [(i, text) for i, text in self.parts if not self.removed[i]]


def _densities(tree: _Tree) -> list[float]:
    n = len(tree.tags)
    chars, links, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = tree.in_links()
    for i, text in tree.parts:
        size = len(text.strip())
        chars[i] += size
        links[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        if not tree.removed[i]:
            up = tree.parents[i]
            chars[up] += chars[i]
            links[up] += links[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (tree.tags[i] == "a")
    out = [0.0] * n
    share = links[0] / max(chars[0], 1)
    for i in range(n):
        if c := chars[i]:
            t, lc = max(tags[i], 1), links[i]
            base = log(c * lc / max(c - lc, 1) + share * c + e)
            out[i] = c / t * max(log(c / max(lc, 1) * t / max(link_tags[i], 1)), 0) / max(base, 1)
    return out


def _link_blocks(tree: _Tree, block: list[int]) -> tuple[list[bool], list[bool]]:
    """Whether an element is a block of mostly link text, and whether it is or holds one."""
    balance = [0] * len(block)
    in_link = tree.in_links()
    for i, text in tree.parts:
        balance[block[i]] += len(text.strip()) * (1 if in_link[i] else -1)
    own = [b > 0 for b in balance]
    held = own[:]
    for i in range(len(held) - 1, 0, -1):
        held[tree.parents[i]] = held[tree.parents[i]] or held[i]
    return own, held


def _chosen(tree: _Tree, block: list[int]) -> tuple[list[int], set[int]]:
    """Roots of the subtrees that make up the article, and elements of which only the text beside them does."""
    density = _densities(tree)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[tree.parents[i]] += density[i]
    best = max(range(len(sums)), key=sums.__getitem__)
    if not sums[best]:
        return [0], set()
    path = [best]
    while path[-1]:
        path.append(tree.parents[path[-1]])
    threshold = min(density[i] for i in path)
    above = set(path[1:])
    way = {best} | above
    beside = [i for i in range(1, len(density)) if i not in way and tree.parents[i] in above]
    marked = set(path[1 : max((k for k, i in enumerate(path) if tree.tags[i] in _TEXT_WHOLE), default=0) + 1])
    own, held = _link_blocks(tree, block) if marked else ([], [])
    loose = {i for i in marked if not own[block[i]]}

    def belongs(i: int) -> bool:
        up = tree.parents[i]
        return density[i] >= threshold or (up in loose if tree.tags[i] in INLINE else up in marked and not held[i])

    return [best, *filter(belongs, beside)], loose


def main_text(html: str | None) -> str:
    """Blocks of the article in page order, one per line."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.remove_labelled()
    inside = [False] * len(tree.tags)
    block = tree.blocks()
    roots, loose = _chosen(tree, block)
    for i in roots:
        inside[i] = True
    for i in range(1, len(tree.tags)):
        inside[i] = inside[i] or inside[tree.parents[i]]
    lines: list[list[str]] = []
    last = None
    for i, text in tree.parts:
        if inside[i] or i in loose:
            if block[i] != last:
                lines.append([])
                last = block[i]
            lines[-1].append(text)
    return "\n".join(t for t in (" ".join("".join(line).split()) for line in lines) if t)


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """All rows of `pages`, with the main text in a column `name` in place of the markup."""
    columns = [c for c in pages.columns if c not in (name, html_col)]
    rows = pages.select(*columns, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = pa.array([main_text(h.as_py()) for h in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*columns, name])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField(name, StringType())]))
