"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: stretches of text that no block
element divides.  Features of a block are the tags, classes and ids around it,
its length, its share of link text and its last character.  The field scores
labels of blocks and of neighbouring pairs, is trained on labelled pages, and
the Viterbi algorithm finds the best labelling of a whole page.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.page_layouts import example_pages
from labelflow.operators.logistic import minimise

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                    "label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_UNSEEN = frozenset("head iframe noscript object script style svg template title".split())
#: Elements that end when another of their kind, or of the listed ones, begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("dl ol select table ul".split())
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


@dataclass
class _Open:
    tag: str
    features: frozenset[str]
    unseen: bool


class _Blocks(HTMLParser):
    """Collects leaf blocks as text and features."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str], float]] = []
        self.stack = [_Open("", frozenset(), False)]
        self.text: list[str] = []
        self.linked = self.links = 0

    def cut(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((text, self.stack[-1].features, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def _leave(self, tags: set[str] | frozenset[str], until: frozenset[str]) -> None:
        """Closes the innermost open element of ``tags`` unless one of ``until`` is nearer."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.links -= sum(o.tag == "a" for o in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.cut()
            if tag == "body":
                self._leave(frozenset({"head"}), frozenset())
            self._leave({"p"}, _LISTS | {"div", "article", "section", "main", "td", "li"})
            if tag in _SIBLINGS:
                self._leave(_SIBLINGS[tag], _LISTS)
        if tag in _VOID:
            return
        above = self.stack[-1]
        names = {f"in {tag}"} if tag not in _INLINE else set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value and tag not in _INLINE:
                names.update(f"named {name}" for name in _NAME.findall(value.lower()))
        features = above.features if names <= above.features else above.features | names
        self.links += tag == "a"
        self.stack.append(_Open(tag, features, above.unseen or tag in _UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self._leave({tag}, frozenset({"p", "div", "li", "td", "article", "section"}))
        elif tag not in _VOID:
            self.cut()
            self._leave({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.text.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[tuple[str, frozenset[str], float]]:
    """Text, surrounding features and share of link text of each leaf block."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser.blocks


def _own_features(text: str, linked: float) -> list[str]:
    words = text.count(" ") + 1
    return [f"words {min(words.bit_length(), 6)}", f"linked {round(2 * linked)}",
            f"ends {text[-1] in '.!?:;\"'}", "any"]


@dataclass(frozen=True)
class BlockField:
    """Weights for "main text" against "other", and of equal or different neighbours."""

    weights: dict[str, float]
    steps: np.ndarray

    def label(self, blocks: list[tuple[str, frozenset[str], float]]) -> list[bool]:
        """The best labelling of a page's blocks, by the Viterbi algorithm."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for text, around, linked in blocks:
            score = _around_score(self, around) + sum(
                self.weights.get(f, 0.0) for f in _own_features(text, linked))
            came.append((main + mo > other + oo, main + mm >= other + om))
            other, main = (max(other + oo, main + mo), max(other + om, main + mm) + score)
        labels, now = [], main >= other
        for from_main in reversed(came):
            labels.append(now)
            now = from_main[now]
        return labels[::-1]

    def __hash__(self) -> int:
        return id(self)

    def extract(self, html: str) -> str:
        blocks = page_blocks(html)
        return "\n".join(b[0] for b, main in zip(blocks, self.label(blocks)) if main)


@lru_cache(maxsize=1 << 14)
def _around_score(field: BlockField, around: frozenset[str]) -> float:
    return sum(field.weights.get(f, 0.0) for f in around)


def fit_field(pages: list[tuple[str, list[bool]]], penalty: float = 0.004,
              tolerance: float = 1e-4) -> BlockField:
    """The field that makes the labels of these pages likeliest.

    The fit ends when the gradient is no longer than ``tolerance``.
    """
    parsed = [page_blocks(html) for html, _ in pages]
    names: dict[str, int] = {}
    size = max(map(len, parsed))
    shape = (len(pages), size)
    rows, columns = [], []
    for p, blocks in enumerate(parsed):
        for b, (text, around, linked) in enumerate(blocks):
            for feature in [*around, *_own_features(text, linked)]:
                rows.append(p * size + b)
                columns.append(names.setdefault(feature, len(names)))
    rows, columns = np.array(rows), np.array(columns)
    real = np.arange(size) < np.array([len(b) for b in parsed])[:, None]
    truth = np.zeros(shape, int)
    for p, (_, labels) in enumerate(pages):
        truth[p, :len(labels)] = labels
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        """Minus the log probability of the labels, with the penalty, and its gradient."""
        steps = theta[-4:].reshape(2, 2)
        unary = np.zeros((*shape, 2))
        unary[..., 1] = np.bincount(rows, theta[columns], len(pages) * size).reshape(shape)
        ahead, behind = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        ahead[:, 0] = unary[:, 0]
        for b in range(1, size):
            ahead[:, b] = unary[:, b] + np.logaddexp.reduce(ahead[:, b - 1, :, None] + steps, 1)
        for b in range(size - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (unary + behind)[:, b + 1, None, :], 2)
            behind[:, b] = np.where(real[:, b + 1, None], onward, 0)
        both = ahead + behind
        whole = np.logaddexp.reduce(both, 2)
        main = np.where(real, np.exp(both[..., 1] - whole), 0)
        joint = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :]
                       - whole[:, 1:, None, None])
        found = truth.ravel()[rows] @ theta[columns] + (seen * steps).sum()
        gradient = np.append(np.bincount(columns, (main - truth).ravel()[rows], len(names)),
                             (joint[pairs].sum(0) - seen).ravel()) + penalty * len(pages) * theta
        return whole[:, 0].sum() - found + penalty * len(pages) * theta @ theta / 2, gradient

    theta = minimise(loss, np.zeros(len(names) + 4), tolerance)
    return BlockField({n: float(theta[i]) for n, i in names.items()}, theta[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, field: BlockField | None = None,
                      column: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``column``.

    White space inside a block becomes one space, and blocks are joined by line
    breaks in page order.  Null or empty pages, and pages without main text, give
    an empty string.  Without a ``field``, one is trained on the example pages.
    """
    field = field or fit_field(example_pages())

    def extract(html: pa.Array) -> pa.Array:
        return pa.array([field.extract(page.as_py() or "") for page in html], pa.string())

    return pages.withColumn(column, F.arrow_udf(extract, "string")("html"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
