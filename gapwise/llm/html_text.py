"""Main text of web pages, by a graphical model over the tree of their elements.

Each element is content or not. Its tag, class words and links speak for either, and a pair of weights ties an element to its
parent. Messages go from the leaves up and from the root down, and give each element's marginal probability of being
content. The weights are counted on labelled pages, on top of what common class words say.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")

#: Elements that only mark up a part of a line, and elements without an end tag.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end when one of the same group begins beside them.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: What tags and class words say before any page is seen: over 0 for content, under 0 against it.
PRIOR = {
    "article": 8.0, "main": 6.0, "body": -3.0,
    "p": 1.0, "h1": 1.0, "h2": 1.0, "h3": 1.0, "h4": 1.0, "h5": 1.0, "h6": 1.0, "li": 1.5, "dt": 1.0, "dd": 1.0, "td": 1.0, "th": 1.0, "pre": 1.0,
    "blockquote": 1.0, "figcaption": 1.0, "caption": 1.0,
    "nav": -6.0, "header": -2.0, "footer": -6.0, "aside": -6.0, "form": -6.0, "head": -8.0, "title": -8.0, "button": -6.0, "select": -6.0, "dialog": -6.0, "menu": -6.0,
    ".article": 5.0, ".content": 5.0, ".post": 3.0, ".story": 5.0, ".entry": 3.0,
    ".ad": -6.0, ".ads": -6.0, ".advert": -6.0, ".advertisement": -6.0, ".sponsored": -6.0, ".promo": -6.0, ".banner": -6.0,
    ".nav": -6.0, ".navigation": -6.0, ".menu": -6.0, ".breadcrumb": -6.0, ".breadcrumbs": -6.0, ".sidebar": -6.0, ".footer": -6.0, ".header": -4.0,
    ".comment": -6.0, ".comments": -6.0, ".cookie": -6.0, ".cookies": -6.0, ".consent": -6.0, ".notice": -6.0, ".popup": -6.0, ".modal": -6.0,
    ".newsletter": -6.0, ".subscribe": -6.0, ".share": -6.0, ".social": -6.0, ".related": -6.0, ".login": -6.0, ".search": -6.0,
    "links": -2.0,
}


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    features: list[str]
    n_chars: int = 0
    n_linked: int = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page in order, parents first, and its pieces of text with the element each lies in.

    Inline elements belong to the one around them. An empty piece marks where a block begins or ends. Missing end tags end
    where a browser would end them, or with the page.
    """
    elements, pieces, stack, linked, at = [Element("html", -1, ["html"])], [], [0], False, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            _add(elements, pieces, stack[-1], page[at : token.start()], linked)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            linked = not token[2]
        if not tag or tag in INLINE or tag == "html":
            continue
        pieces.append((stack[-1], ""))
        if token[2]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag), 0)
            if depth:
                del stack[depth:]
                linked = False
        elif tag not in VOID:
            if elements[stack[-1]].tag == "p":
                stack.pop()
            while elements[stack[-1]].tag in SIBLINGS.get(tag, ()):
                stack.pop()
            names = " ".join("".join(n) for n in _NAMES.findall(token[4])).lower() if token[4] else ""
            elements.append(Element(tag, stack[-1], [tag, *("." + n for n in set(_PART.findall(names)))]))
            stack.append(len(elements) - 1)
    if at < len(page):
        _add(elements, pieces, stack[-1], page[at:], linked)
    for element in elements:
        if element.n_linked * 2 > element.n_chars:
            element.features.append("links")
    return elements, pieces


def _add(elements: list[Element], pieces: list[tuple[int, str]], at: int, text: str, linked: bool) -> None:
    pieces.append((at, text))
    elements[at].n_chars += len(text)
    elements[at].n_linked += len(text) * linked


def article_labels(elements: list[Element]) -> list[bool] | None:
    """Labels of a page that marks its article: what lies in it is content, save what a tag or class word speaks against."""
    if sum(e.tag == "article" for e in elements) != 1:
        return None
    labels: list[bool] = []
    for e in elements:
        against = min(PRIOR.get(f, 0.0) for f in e.features if f != "links") < -1
        labels.append((e.tag == "article" or (e.parent >= 0 and labels[e.parent])) and not against)
    return labels


@dataclass
class ContentModel:
    """Log odds of features, and the odds that a child is content under a parent that isn't, and that is."""

    features: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    under: tuple[float, float] = (0.05, 2.0)

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content, by sum-product over the tree."""
        (other, content), weights = self.under, self.features
        own = [math.exp(max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in e.features)))) for e in elements]
        # Chances of a child's label given its parent's.
        no, yes = (1 / (1 + other), other / (1 + other)), (1 / (1 + content), content / (1 + content))
        up = [1.0] * len(elements)
        for n in range(len(elements) - 1, 0, -1):
            own_odds = own[n] = min(1e30, max(1e-30, own[n]))
            up[n] = (yes[0] + yes[1] * own_odds) / (no[0] + no[1] * own_odds)
            parent = elements[n].parent
            own[parent] = min(1e30, max(1e-30, own[parent] * up[n]))
        odds = own[:]
        for n in range(1, len(elements)):
            around = odds[elements[n].parent] / up[n]
            down = (no[1] + yes[1] * around) / (no[0] + yes[0] * around)
            odds[n] = min(1e30, max(1e-30, own[n] * down))
        return [o / (1 + o) for o in odds]

    def text(self, page: str | None) -> str:
        """The text of the elements that are more likely content than not."""
        if not page:
            return ""
        elements, pieces = parse(page)
        chances = self.marginals(elements)
        kept = "".join(text or "\n" for at, text in pieces if not text or chances[at] > 0.5)
        return " ".join(html.unescape(kept).split())


Labeller = Callable[[list[Element]], list[bool] | None]


def fit_content_model(
    pages: DataFrame, labels: Labeller = article_labels, sample_size: int = 2000, most: float = 0.5
) -> ContentModel:
    """Count the model's weights on at most ``sample_size`` pages (column ``html``), chosen by a hash.

    ``labels`` gives each element's label, or None for a page without labels. The labelled pages move a weight by ``most`` at
    most from what it was before, and the tie to the parent by half of that, so that pages of one layout don't make the
    model blind to others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for page in batch.column(0):
                elements, _ = parse(page.as_py())
                told = labels(elements)
                for e, content in zip(elements, told or ()):
                    case = f"{int(e.parent >= 0 and told[e.parent])}{int(content)}"
                    counts.update(f"{f} {case}" for f in e.features)
                    counts[f"any {case}"] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["name", "n"])

    sample = pages.where("html is not null").select("html").orderBy(F.xxhash64("html")).limit(sample_size)
    found = Counter(dict(sample.mapInArrow(count, "name string, n bigint").groupBy("name").agg(F.sum("n")).collect()))
    if not found:
        return ContentModel()

    # Odds of content under a parent that isn't content, and one that is; then what a feature adds to those.
    seen_under = tuple((found[f"any {parent}1"] + 1) / (found[f"any {parent}0"] + 1) for parent in (0, 1))

    def moved(before: float, now: float, bound: float = most) -> float:
        return before + max(-bound, min(bound, now - before))

    def weight(name: str) -> float:
        seen, expected = [1.0, 1.0], [1.0, 1.0]
        for parent, odds in enumerate(seen_under):
            both = [found[f"{name} {parent}{label}"] for label in (0, 1)]
            for label, chance in enumerate((1 / (1 + odds), odds / (1 + odds))):
                seen[label] += both[label]
                expected[label] += sum(both) * chance
        prior = PRIOR.get(name, 0.0)
        if sum(seen) < 22:
            return prior
        return moved(prior, math.log(seen[1] / seen[0]) - math.log(expected[1] / expected[0]))

    names = {name.rpartition(" ")[0] for name in found} - {"any"}
    under = tuple(math.exp(moved(math.log(b), math.log(o), most / 2)) for b, o in zip(ContentModel().under, seen_under))
    return ContentModel({name: weight(name) for name in names | set(PRIOR)}, under)


def extract_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """One row (page_id, url, text) per page: its main text, with single spaces, or an empty text.

    Null and empty pages have an empty text. Rows that repeat an id each get their row. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return chosen.mapInArrow(extract, "page_id bigint, url string, text string")
