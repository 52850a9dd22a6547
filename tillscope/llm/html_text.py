"""Main text of web pages, by a recurrent network that labels their blocks.

A page is cut into blocks of text. Each block is a vector of its tag path (the
names, classes and ids of the elements around it) and one of its hashed words.
A bidirectional LSTM in numpy reads a page's blocks in order and labels each
with the whole page as context. It learns from pages whose mark-up names the
article, dressed anew in the many names that other sites use. Some names are left
out at random, so that containers with unlisted names are judged by their surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the input weights for names in tag paths and for words: so many names that hardly two share a row.
PATH, WORDS = 1 << 14, 32
HIDDEN = 16
#: Names and words whose weights are added up at once.
ADDED = 1 << 12

#: Elements whose content is no text of the page: code, pictures, form fields and what stands in for media.
RAW = set(
    "script style noscript template textarea select title iframe svg object audio video canvas annotation annotation-xml".split()
)
#: Elements that start and end a block. All others, formulas and icons included, are part of the text around them.
BLOCK = set(
    "html head body address article aside blockquote caption center colgroup dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements inside a block whose names say nothing about where it stands.
INLINE = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i ins kbd label mark "
    "q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or item of their own kind.
REPEATED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Names of elements, classes and ids that hold an article.
CONTENT = "article main content post entry story body text section page hentry single blog news container".split()
#: Names of those that hold anything else.
AROUND = (
    "nav menu navbar navigation breadcrumb header masthead banner footer copyright aside sidebar widget related "
    "recommended ad ads advert advertisement sponsor sponsored promo cookie consent notice alert popup modal newsletter "
    "subscribe share social form login search comment comments reply respond disqus tags pagination legal head"
).split()

#: A comment, a declaration or a tag. Quotes hold a value only directly after its equals sign.
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def blocks(html: str | None) -> Iterator[tuple[list[str], str]]:
    """The tag path and the text of every block of a page, references decoded and white space made single."""
    html = html or ""
    path: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    endless: set[str] = set()
    at = 0

    def block() -> Iterator[tuple[list[str], str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield [name for _, names in path for name in names], text

    while tag := _TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in BLOCK:
            yield from block()
        if not name or name in INLINE or name in VOID:
            continue
        if tag[1]:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == name:
                    del path[k:]
                    break
        elif name in RAW:
            if name in endless or name == "svg" and tag[3].endswith("/"):
                continue
            if end := re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at):
                at = end.end()
            elif name in ("script", "style"):
                at = len(html)
            else:
                endless.add(name)
        elif not tag[3].endswith("/") or name in BLOCK:
            if name in BLOCK and path and (path[-1][0] == "p" or name in REPEATED and path[-1][0] == name):
                path.pop()
            named = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(tag[3]))
            path.append((name, [name, *re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower())]))
    parts.append(html[at:])
    yield from block()


def name_row(name: str) -> int:
    """The row of the input weights for a name in a tag path; the empty name stands for any block."""
    return xxhash.xxh32_intdigest(name) % PATH


def _features(found: list[tuple[list[str], str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the input weights that the blocks use, how much of each, and the block that uses it."""
    rows, sizes, amounts = [], [], []
    for path, text in found:
        names, words = {"", *path}, text.lower().split(" ")
        rows += map(name_row, names)
        rows += [PATH + xxhash.xxh32_intdigest(word) % WORDS for word in words]
        rows += [PATH + WORDS, PATH + WORDS + 1]
        sizes += [len(names), len(words), 1, 1]
        amounts += [1, 1 / len(words), min(len(text), 1000) / 1000, text.count(" ") / len(text)]
    owners = np.repeat(np.arange(len(found)), np.array(sizes, np.int64).reshape(-1, 4).sum(1))
    return np.array(rows, np.int64), np.repeat(np.array(amounts, np.float32), sizes), owners


def _sums(table: np.ndarray, rows: np.ndarray, amounts: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` owners, given in order, the sum of its ``rows`` of ``table`` times their amounts."""
    sums = np.zeros((count, table.shape[1]), np.float32)
    for a in range(0, len(rows), ADDED):
        part = slice(a, a + ADDED)
        first = np.nonzero(np.diff(owners[part], prepend=-1))[0]
        sums[owners[part][first]] += np.add.reduceat(table[rows[part]] * amounts[part, None], first)
    return sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(0.5 * x) * 0.5 + 0.5


def _steps(sizes: np.ndarray, back: bool) -> Iterator[np.ndarray]:
    """The blocks to read at each step, one of every page that has any left, longest page first.

    Pages of so many blocks follow each other; ``back`` reads each from its end.
    """
    longest = np.argsort(-sizes, kind="stable")
    at = (np.cumsum(sizes) - (1 if back else sizes))[longest]
    falling = -sizes[longest]
    for k in range(int(sizes.max(initial=0))):
        at = at[: np.searchsorted(falling, -k)]
        yield at - k if back else at + k


def _read(given: np.ndarray, steps: Iterable[np.ndarray], recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """LSTM states at all blocks from their inputs; ``trace`` collects what backpropagation needs."""
    states = np.zeros((len(given), HIDDEN), np.float32)
    h = c = None
    for own in steps:
        if h is None:
            h = c = np.zeros((len(own), HIDDEN), np.float32)
        before = h, c = h[: len(own)], c[: len(own)]
        z = given[own] + h @ recurrent
        i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN :])
        c = f * c + i * g
        states[own] = h = o * np.tanh(c)
        if trace is not None:
            trace.append((own, *before, i, f, o, g, c))
    return states


def _unread(recurrent: np.ndarray, trace: list[tuple], errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, by backpropagation through time."""
    d_given, d_recurrent = np.zeros((len(errors), 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    later_h, later_c = np.zeros((2, len(trace[0][0]), HIDDEN), np.float32)
    for own, h, c0, i, f, o, g, c in reversed(trace):
        n, t = len(own), np.tanh(c)
        dh = later_h[:n] + errors[own]
        dc = later_c[:n] + dh * o * (1 - t * t)
        dz = np.hstack([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)])
        d_given[own] = dz
        d_recurrent += h.T @ dz
        later_h[:n], later_c[:n] = dz @ recurrent.T, dc * f
    return d_given, d_recurrent


@dataclass
class BlockLabeller:
    """Weights of the inputs (a row for each name and word, both directions side by side), of both recurrences and of the output."""

    weights: list[np.ndarray]

    def scores(self, found: list[tuple[list[str], str]], sizes: np.ndarray) -> np.ndarray:
        """Chance of each block to be of the main text, for pages of ``sizes`` blocks that follow each other."""
        table, forth, back, out = self.weights
        given = _sums(table, *_features(found), len(found))
        states = [
            _read(given[:, : 4 * HIDDEN], _steps(sizes, False), forth),
            _read(given[:, 4 * HIDDEN :], _steps(sizes, True), back),
        ]
        return _sigmoid(np.hstack(states) @ out[:-1] + out[-1])

    @classmethod
    def train(cls, texts: tuple[list[str], list[str]], rounds: int = 600, pages: int = 32, seed: int = 1) -> BlockLabeller:
        """Learn from pages that are put together from ``texts`` (see ``labelled_texts``) and the names of containers.

        Names and words that no such page has keep weights of zero and tell nothing.
        """
        rng = np.random.default_rng(seed)
        shapes = [(HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
        weights = [np.zeros((PATH + WORDS + 2, 8 * HIDDEN), np.float32)]
        weights += [(rng.standard_normal(s) * 0.2).astype(np.float32) for s in shapes]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        table, *recurrent, out = weights
        for k in range(1, rounds + 1):
            made = [_made_page(rng, texts) for _ in range(pages)]
            sizes = np.array([len(m) for m in made])
            answers = np.array([good for m in made for *_, good in m], np.float32)
            rows, amounts, owners = _features([(path, text) for m in made for path, text, _ in m])
            given = np.hsplit(_sums(table, rows, amounts, owners, len(answers)), 2)
            traces: tuple[list, list] = [], []
            states = np.hstack([_read(given[d], _steps(sizes, d == 1), recurrent[d], traces[d]) for d in (0, 1)])
            wrong = (_sigmoid(states @ out[:-1] + out[-1]) - answers) / answers.size
            errors = np.hsplit(wrong[:, None] * out[:-1], 2)
            d_given, d_recurrent = zip(*(_unread(recurrent[d], traces[d], errors[d]) for d in (0, 1)), strict=True)
            order = np.argsort(rows, kind="stable")
            used, place = np.unique(rows[order], return_inverse=True)
            slopes = [
                _sums(np.hstack(d_given), owners[order], amounts[order], place, len(used)),
                *d_recurrent,
                np.append(wrong @ states, wrong.sum()),
            ]
            for w, m, v, g, own in zip(weights, mean, square, slopes, [used, ..., ..., ...], strict=True):
                m[own] += 0.1 * (g - m[own])
                v[own] += 0.01 * (g * g - v[own])
                w[own] -= 0.03 * (1 - k / (rounds + 1)) * (m[own] / (1 - 0.9**k)) / (np.sqrt(v[own] / (1 - 0.99**k)) + 1e-8)
        return cls(weights)

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page; blocks are joined by an empty line."""
        found = [list(blocks(page)) for page in pages]
        sizes = np.array([len(own) for own in found], np.int64)
        good = iter((self.scores([b for own in found for b in own], sizes) > 0.5).tolist())
        return ["\n\n".join([text for (_, text), kept in zip(own, good) if kept]) for own in found]


def _made_page(rng: np.random.Generator, texts: tuple[list[str], list[str]]) -> list[tuple[list[str], str, bool]]:
    """Blocks (path, text, whether main text) of a page with an article among other things.

    ``texts`` holds blocks of what is around articles, then blocks of articles; half of the blocks
    take words from either, so that no word decides alone. Half of the pages
    leave the names of some containers out, as if they had names that nobody listed: the article
    is then told from the rest by the names that are left, by its words and by its length.
    """
    pick = lambda names: names[rng.integers(len(names))]
    plain = ["div", "section", "div", "ul", "li", "a", "wrapper", "inner", "row", "col"]
    hidden = [(0, 0), (0, 0), (0.7, 0), (0, 1)][rng.integers(4)]

    def group(good: bool) -> list[tuple[list[str], str, bool]]:
        path = ["html", "body", *(pick(plain) for _ in range(rng.integers(3)))]
        named = rng.random() >= hidden[good]
        if named and (good or rng.random() < 0.3):
            path += [pick(CONTENT) if rng.random() < 0.6 else "article" for _ in range(rng.integers(1, 3))]
        if named and not good:
            path += [pick(AROUND), *(pick(plain) for _ in range(rng.integers(3)))]
        made = []
        for k in range(rng.integers(1, 12 if good else 7)):
            words = pick(texts[good if rng.random() < 0.5 else rng.integers(2)]).split()
            size = int(rng.integers(1, 80 if rng.random() < (0.8 if good else 0.2) else 8))
            first = int(rng.integers(max(1, len(words) - size)))
            leaf = "h1" if good and not k else pick(["p", "p", "p", "li", "div", "h2", "blockquote", "td"])
            made.append(([*path, leaf], " ".join(words[first : first + size]) or "x", good))
        return made

    page = [b for _ in range(rng.integers(1, 4)) for b in group(False)] + group(True)
    while len(page) < 24:
        page += group(False)
    return page


def labelled_texts(found: Iterable[tuple[list[str], str]]) -> tuple[list[str], list[str]]:
    """Texts of blocks around articles and of articles, by the names of their own containers.

    A kind that no block has takes the texts of all.
    """
    found = list(found)
    around = [text for path, text in found if not set(AROUND).isdisjoint(path)]
    article = [text for path, text in found if set(AROUND).isdisjoint(path) and not set(CONTENT).isdisjoint(path)]
    every = [text for _, text in found] or ["text"]
    return around or every, article or every


def learn_blocks(pages: DataFrame, sample: int = 200, characters: int = 20_000) -> BlockLabeller:
    """Train on words from about ``sample`` pages, whose share is drawn by a hash of their HTML.

    At most four times as many pages are read, and of each the first ``characters``.
    """
    count = pages.count()
    drawn = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < 1_000_000 * sample / max(count, 1)
    rows = pages.where(drawn).select(F.substring("html", 1, characters).alias("html")).limit(4 * sample).collect()
    return BlockLabeller.train(labelled_texts(block for row in rows for block in blocks(row["html"])))


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The rows of ``pages`` with the main ``text`` of column ``html``; a column ``text`` is replaced.

    Null, empty and broken pages have as much text as can be found in them, or
    an empty one. Whole pages are read.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([t for k in range(0, len(html), 256) for t in labeller.extract(html.iloc[k : k + 256].tolist())])

    found: Column = extract(F.col("html"))
    return pages.select(*[pages[f"`{c}`"] for c in pages.columns if c.lower() != "text"], found.alias("text"))
