"""Main text of web pages, found by a recurrent labeller of page blocks.

A page is read as the sequence of its text blocks (what lies between block-level
tags).  Each block becomes a vector of known tag-path words (element names,
classes and ids of the elements around it), hashed words of its whole text and a
few measures.  A bidirectional LSTM reads the whole sequence, so each block is
judged in the context of the page, and a block labelled as content is kept.

Pages come without labels.  The network is trained on layouts put together at
random from the usual containers of articles and of everything around them.
Each is filled with words that a bounded sample of the pages has in containers of
the same kind.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages whose words fill the training layouts, and words of each kind taken from each.
SAMPLE_PAGES = 200
SAMPLE_WORDS = 200
LESSONS = 1_500
HIDDEN = 16

# Usual containers: of an article's text, and of what surrounds or interrupts it.
ARTICLE_BOXES = (
    "<article", "<main", "<div article", "<div content", "<div post", "<div entry", "<div story", "<section article body",
    "<div main content", "<div post body", "<div page content", "<section", "<div")
OTHER_BOXES = (
    "<nav", "<header", "<footer", "<aside", "<form", "<div ad", "<div ads", "<div advert", "<div advertisement", "<div banner",
    "<div sponsored", "<div promo", "<div sidebar", "<div menu", "<ul menu", "<div nav", "<div navigation", "<div breadcrumbs",
    "<div header", "<div footer", "<div cookie notice", "<div cookies", "<div notice", "<div consent", "<div alert", "<div popup",
    "<div modal", "<div newsletter", "<div subscribe", "<div login", "<div search", "<div share", "<div social", "<div related",
    "<div recommended", "<div tags", "<div widget", "<div copyright", "<div legal", "<div disclaimer")
COMMENT_BOXES = ("<section comments", "<div comments", "<div comment", "<ol comment list", "<div discussion", "<div replies", "<div responses")
# Every name the layouts use has an input of its own; other names would say nothing, so they have none.
PATH_WORDS = {w: k for k, w in enumerate(sorted(
    {w for box in ARTICLE_BOXES + OTHER_BOXES + COMMENT_BOXES for w in box.split()}
    | set("<html <body <h1 <h2 <h3 <p <ul <ol <li <pre <blockquote wrapper page".split())))}
WORD_BINS, MEASURES = 128, 4
INPUTS = len(PATH_WORDS) + WORD_BINS + MEASURES

# Quotes delimit values only after an equals sign.  No part gives back what it took, and markup that never ends runs
# to the end of the page, so broken pages take no longer than others.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<svg(?=[\s/>]){_ATTRIBUTES}(?:>(?:(?<=/>)|.*?(?:</svg\s*>|\Z))|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Opening one of these ends an open one of the same name.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
# Elements nested deeper than this count as parts of the one around them.
DEEPEST = 512


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int


@dataclass(eq=False)
class Element:
    tag: str
    names: tuple[str, ...]
    size: int = 0  # characters of text inside
    titled: bool = False  # whether a main heading is inside


def _path(around: list[Element], size: int, titled: bool) -> tuple[str, ...]:
    """Element names, classes and ids around a block.

    An element around most of the page's text, its main heading included, says
    nothing about a single block: its classes describe the whole page ("has a
    sidebar", "comments are open"), and so does a form that wraps a page.
    """
    words: list[str] = []
    for e in around:
        broad = e.tag in ("html", "body") or (e.titled and 2 * e.size > size if titled else 10 * e.size > 9 * size)
        if not broad:
            words += (f"<{e.tag}", *e.names)
        elif e.tag != "form":
            words += (f"<{e.tag}", *(n for n in e.names if n in _ARTICLE_NAMES))
    return tuple(words)


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page's body in order; markup in any state of repair is accepted."""
    found: list[tuple[list[Element], str, int]] = []
    around: list[Element] = []
    parts: list[str] = []
    state = {"link": 0, "linked": 0}

    def end_block():
        text = " ".join("".join(parts).split())
        if text and not any(e.tag in ("head", "title") for e in around):
            found.append((around.copy(), text, state["linked"]))
            title = around and around[-1].tag == "h1"
            for e in around:
                e.size += len(text)
                e.titled |= title
        parts.clear()
        state["linked"] = 0

    def take(raw: str):
        if raw:
            parts.append(html.unescape(raw))
            state["linked"] += len(raw) if state["link"] else 0

    at, page = 0, page or ""
    for m in _TOKEN.finditer(page):
        take(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                state["link"] = 0 if m[2] else 1
            continue
        end_block()
        if tag in EMPTY:
            continue
        if m[2]:
            last = next((k for k in range(len(around) - 1, -1, -1) if around[k].tag == tag), None)
            if last is not None:
                del around[last:]
            continue
        if tag == "body" and any(e.tag == "head" for e in around):
            around.clear()
        elif tag in SELF_ENDING and around and around[-1].tag == tag:
            around.pop()
        if len(around) < DEEPEST:
            around.append(Element(tag, tuple(w.lower() for g in _NAMES.findall(m[4]) for w in _NAME_WORD.findall("".join(g)))))
    take(page[at:])
    end_block()
    size, titled = sum(len(text) for _, text, _ in found), any(e.titled for elements, _, _ in found for e in elements[:1])
    return [Block(_path(elements, size, titled), text, linked) for elements, text, linked in found]


@lru_cache(maxsize=65_536)
def _bin(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_BINS


def vectors(page_blocks: list[Block]) -> np.ndarray:
    x = np.zeros((len(page_blocks), INPUTS), np.float32)
    for row, b in zip(x, page_blocks):
        for w in b.path:
            if w in PATH_WORDS:
                row[PATH_WORDS[w]] = 1
        words = b.text.lower().split()
        # A few words, however often repeated, say little about a block's kind.
        different = set(words)
        row[len(PATH_WORDS):-MEASURES] = np.bincount([_bin(w) for w in different], minlength=WORD_BINS) / (len(different) + 10)
        n = len(b.text)
        row[-MEASURES:] = (np.log1p(n) / 6, b.linked / n if b.linked < n else 1, sum(map(b.text.count, ".,;")) / (len(words) + 10), b.path[-1:] == ("<li",))
    return x


class Labeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"x{d}": start(INPUTS, 4 * HIDDEN), f"h{d}": start(HIDDEN, 4 * HIDDEN), f"c{d}": np.zeros(4 * HIDDEN, np.float32)}
            self.p[f"c{d}"][HIDDEN:2 * HIDDEN] = 1  # remember by default

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str):
        """Hidden states over (time, page, input); padded steps keep the state."""
        steps, pages, _ = x.shape
        drive = x @ self.p[f"x{d}"] + self.p[f"c{d}"]
        h, c = np.zeros((2, pages, HIDDEN), np.float32)
        states, memory = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = drive[t] + h @ self.p[f"h{d}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -20, 20)))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            new_c = f * c + i * g
            m = mask[t][:, None]
            memory.append((t, h, c, i, f, o, g, new_c, m))
            c, h = np.where(m, new_c, c), np.where(m, o * np.tanh(new_c), h)
            states[t] = h
        return states, memory

    def chance(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        h = np.concatenate([self._read(x, mask, d)[0] for d in "fb"], axis=2)
        return 1 / (1 + np.exp(-np.clip(h @ self.p["out"] + self.p["bias"], -20, 20)))

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the blocks, by back-propagation through time."""
        reads = {d: self._read(x, mask, d) for d in "fb"}
        h = np.concatenate([reads[d][0] for d in "fb"], axis=2)
        p = 1 / (1 + np.exp(-np.clip(h @ self.p["out"] + self.p["bias"], -20, 20)))
        error = ((p - y) * mask / mask.sum()).astype(np.float32)
        grad = {"out": np.einsum("tph,tp->h", h, error), "bias": error.sum(keepdims=True).ravel()}
        for k, d in enumerate("fb"):
            into = error[:, :, None] * self.p["out"][k * HIDDEN:(k + 1) * HIDDEN]
            dz_all = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            to_h = np.zeros_like(self.p[f"h{d}"])
            dh, dc = np.zeros((2, x.shape[1], HIDDEN), np.float32)
            for t, h0, c0, i, f, o, g, c1, m in reversed(reads[d][1]):
                dh = dh + into[t]
                tanh_c = np.tanh(c1)
                step_h, step_c = np.where(m, dh, 0), np.where(m, dc, 0)
                dcell = step_c + step_h * o * (1 - tanh_c**2)
                dz = np.concatenate([dcell * g * i * (1 - i), dcell * c0 * f * (1 - f), step_h * tanh_c * o * (1 - o), dcell * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                to_h += h0.T @ dz
                dh = dz @ self.p[f"h{d}"].T + np.where(m, 0, dh)
                dc = dcell * f + np.where(m, 0, dc)
            flat = dz_all.reshape(-1, 4 * HIDDEN)
            grad |= {f"x{d}": x.reshape(-1, INPUTS).T @ flat, f"h{d}": to_h, f"c{d}": flat.sum(axis=0)}
        return grad

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 5, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over random batches of (block vectors, labels)."""
        rng, step = np.random.default_rng(2), 0
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(w) for k, w in self.p.items()}
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                some = [pages[k] for k in order[at:at + batch]]
                x, mask = padded([s[0] for s in some])
                y = np.zeros(mask.shape, np.float32)
                for k, (_, labels) in enumerate(some):
                    y[:len(labels), k] = labels
                step += 1
                for k, g in self.gradients(x, mask, y).items():
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.99 * v[k] + 0.01 * g * g
                    self.p[k] = self.p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, p in enumerate(pages):
        x[:len(p), k], mask[:len(p), k] = p, True
    return x, mask


KINDS = ("article", "other", "comments")


def kind_of(path: tuple[str, ...]) -> str | None:
    """What a block's innermost telling container holds, or None where no container tells."""
    for w in reversed(path):
        for kind, boxes in zip(KINDS, _TELLING):
            if w in boxes:
                return kind
    return None


def _telling() -> list[set[str]]:
    """Per kind, the names that only its containers have."""
    names = [{w for box in boxes for w in box.split()} for boxes in (ARTICLE_BOXES, OTHER_BOXES, COMMENT_BOXES)]
    return [own - set().union(*(o for o in names if o is not own)) - {"<section"} for own in names]


_TELLING = _telling()
_ARTICLE_NAMES = _TELLING[0] | {"wrapper", "page"}


def lesson(rng: np.random.Generator, words: dict[str, list[str]]) -> tuple[list[Block], list[int]]:
    """A random page layout, filled with the words of each kind, and which of its blocks belong to the article."""
    found: list[Block] = []
    labels: list[int] = []

    def say(low: int, high: int, kind: str = "article") -> str:
        picked = [words[kind][k] for k in rng.integers(0, len(words[kind]), rng.integers(low, high))]
        return " ".join(w + "." * (rng.random() < 0.08) + "," * (rng.random() < 0.08) for w in picked)

    def put(path: tuple[str, ...], text: str, label: int, linked: bool = False):
        found.append(Block(path, text, len(text) if linked else 0))
        labels.append(label)

    def other(around: tuple[str, ...]):
        # Some containers have names that tell nothing.
        box = (*around, *(("<div",) if rng.random() < 0.1 else OTHER_BOXES[rng.integers(len(OTHER_BOXES))].split()))
        if rng.random() < 0.4:
            for _ in range(rng.integers(1, 9)):
                put((*box, "<ul", "<li"), say(1, 4, "other"), 0, linked=rng.random() < 0.9)
        else:
            for _ in range(rng.integers(1, 3)):
                inner = (("<p",), ("<div",), (), ("<h3",))[rng.integers(4)]
                put((*box, *inner), say(1, 40, "other"), 0, linked=rng.random() < 0.15)

    root = ("<html", "<body", *((), (), ("<div", "wrapper"), ("<div", "page"))[rng.integers(4)])
    for _ in range(rng.integers(0, 4)):
        other(root)
    box = (*root, *((), (), ("<main",))[rng.integers(3)], *ARTICLE_BOXES[rng.integers(len(ARTICLE_BOXES))].split())
    if rng.random() < 0.8:
        put((*box, "<h1"), say(2, 14), 1)
    for _ in range(rng.integers(0, 14)):
        kind = rng.random()
        if kind < 0.07:
            other(box)
        elif kind < 0.12:
            put((*box, "<h2"), say(1, 8), 1)
        elif kind < 0.17:
            for _ in range(rng.integers(1, 5)):
                put((*box, "<ul", "<li"), say(2, 20), 1)
        else:
            put((*box, *(("<p",), ("<p",), ("<p",), ("<blockquote", "<p"), ("<pre",), ())[rng.integers(6)]), say(1, 110), 1)
    if rng.random() < 0.35:
        place = (box, root)[rng.integers(2)]
        comments = (*place, *COMMENT_BOXES[rng.integers(len(COMMENT_BOXES))].split())
        for _ in range(rng.integers(1, 7)):
            put((*comments, *(("<p",), ("<div",), ("<li", "<p"), ("<article", "<p"))[rng.integers(4)]), say(1, 60, "comments"), 0)
    for _ in range(rng.integers(0, 4)):
        other(root)
    return found, labels


def train_labeller(pages: DataFrame, rows: int = SAMPLE_PAGES) -> Labeller:
    """Train on random layouts filled with words of at most ``rows`` pages, each kind of block with its own."""
    sample = pages.select("html").where("html <> ''").orderBy(F.xxhash64("html"), "html").limit(rows)

    def texts(batches):
        for b in batches:
            for page in b.column(0).to_pylist():
                words: dict[str, list[str]] = {kind: [] for kind in KINDS}
                for x in blocks(page):
                    if kind := kind_of(x.path):
                        words[kind] += x.text.split()
                yield pa.RecordBatch.from_pydict({k: pa.array([w[:SAMPLE_WORDS]], pa.list_(pa.string())) for k, w in words.items()})
    found = sample.mapInArrow(texts, ", ".join(f"{kind} array<string>" for kind in KINDS)).collect()
    words = {kind: sorted(w for r in found for w in r[kind]) for kind in KINDS}
    # A kind that the sample lacks borrows the words of all.
    every = sorted(w for some in words.values() for w in some) or ["text"]
    words = {kind: some or every for kind, some in words.items()}
    rng = np.random.default_rng(3)
    lessons = [(vectors(b), np.array(y, np.float32)) for b, y in (lesson(rng, words) for _ in range(LESSONS)) if b]
    model = Labeller()
    model.train(lessons)
    return model


def main_texts(pages: list[str | None], model: Labeller, cells: int = 20_000) -> list[str]:
    """The article text of each page: its content blocks, an empty line between them."""
    found = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((k for k, b in enumerate(found) if b), key=lambda k: len(found[k]))
    while order:
        # Pages of similar length are read together; the longest decides how many fit.
        longest = len(found[order[-1]])
        some = order[-max(1, cells // longest):]
        del order[-len(some):]
        chance = model.chance(*padded([vectors(found[k]) for k in some]))
        for column, k in enumerate(some):
            out[k] = "\n\n".join(b.text for b, p in zip(found[k], chance[:, column]) if p >= 0.5)
    return out


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``; a null or empty page has an empty text."""
    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{kinds}, text string, n_chars long")
