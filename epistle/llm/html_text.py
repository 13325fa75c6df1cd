"""The main text of web pages, found by a recurrent labeller of text blocks.

A page is read as a sequence of blocks: runs of text that no block-level tag
interrupts. A bidirectional LSTM reads each block's tag path and words, as
hashed vectors, and with the whole page as context decides whether the block
belongs to the article. The network is trained on pages that a generator lays
out, in which the place of every block is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import arrow_udf, filled, table
from epistle.llm.logistic import sigmoid

SILENT = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea"}
# What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
OUTERMOST = INLINE | {"html", "body"}  # say nothing about a block
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
PATH_SIZE, WORD_SIZE, HIDDEN = 384, 48, 20
N_INPUT = PATH_SIZE + WORD_SIZE + 4
BLOCKS_AT_ONCE = 8192  # pages are read together until they have this many blocks, whose vectors take 14 MB


class BlockReader(HTMLParser):
    """Collects a page's blocks: their text, the names on their tag path, and how much of them is links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: the tag, the names on the path down to it, and the innermost block element.
        self.open: list[tuple[str, tuple[str, ...], str]] = []
        self.n_open: Counter[str] = Counter()
        self.blocks: list[tuple[str, tuple[str, ...], float]] = []
        self.texts: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.blocks.append((text, self.path, min(1.0, self.linked / len(text))))
        self.texts, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_to("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.texts.append(" ")
        if tag not in INLINE:
            self.end_block()
            if tag in CLOSED_BY_NEXT and self.open and self.open[-1][2] == tag:
                self.close_to(tag)
        if tag not in VOID:
            path, block = self.open[-1][1:] if self.open else ((), "")
            if tag not in OUTERMOST:
                path += tuple(name for name in dict.fromkeys(names_of(tag, attrs)) if name not in path)
            self.open.append((tag, path, block if tag in INLINE else tag))
            self.n_open[tag] += 1
            self.silent += tag in SILENT

    def close_to(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.n_open[last] -= 1
            self.silent -= last in SILENT
            if last == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.n_open[tag]:
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.silent:
            return
        if not self.texts:
            self.path = self.open[-1][1] if self.open else ()
        self.texts.append(data)
        if any(tag == "a" for tag, _, _ in self.open[-3:]):
            self.linked += len(data.strip())


@lru_cache(maxsize=4096)
def _words_of(value: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))


def names_of(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """The tag and the words in its class, id and role."""
    return (tag, *(f".{w}" for key, value in attrs if key in ("class", "id", "role") and value for w in _words_of(value)))


def read_blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """The visible blocks of a page in order; broken or cut-off mark-up is read as far as it goes."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(maxsize=100_000)
def _bucket(name: str, size: int) -> int:
    return crc32(name.encode()) % size


def vectors(blocks: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """One row for each block: hashed tag path, hashed words, length, links and place."""
    rows = np.zeros((len(blocks), N_INPUT), np.float32)
    for i, (text, path, linked) in enumerate(blocks):
        for name in path:
            rows[i, _bucket(name, PATH_SIZE)] = 1
        words = text.lower().split()
        at = [PATH_SIZE + _bucket(w, WORD_SIZE) for w in words]
        rows[i, PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(at, minlength=N_INPUT)[PATH_SIZE:-4] / len(words) ** 0.5 / 4
        rows[i, -4:] = np.log1p(len(words)) / 5, linked, i / len(blocks), text[-1] in ".!?"
    return rows


class Labeller:
    """A bidirectional LSTM with one logistic output for each step."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {}
        for way in "fb":
            # Input weights start at zero, so names that training never shows have no say.
            self.weights |= {f"x{way}": np.zeros((N_INPUT, 4 * HIDDEN), np.float32), f"h{way}": scale(HIDDEN, 4 * HIDDEN),
                             f"c{way}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN), f"o{way}": scale(HIDDEN)}
        self.weights["o"] = np.zeros(1, np.float32)

    def _read(self, way: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over (step, page), and what the backward pass needs. Steps past a page's end leave its state."""
        w, steps = self.weights, range(len(x))
        gates_in = x @ w["x" + way] + w["c" + way]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in steps if way == "f" else reversed(steps):
            i, f, o, g = np.split(gates_in[t] + h @ w["h" + way], 4, axis=1)
            i, f, o, g, m = sigmoid(i), sigmoid(f), sigmoid(o), np.tanh(g), there[t][:, None]
            new = f * c + i * g
            kept.append((t, i, f, o, g, h, c, np.tanh(new), m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def chances(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, dict]:
        states = {way: self._read(way, x, there) for way in "fb"}
        return sigmoid(sum(states[way][0] @ self.weights["o" + way] for way in "fb") + self.weights["o"]), states

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, back through time."""
        chance, states = self.chances(x, there)
        error = (chance - labels) * there / there.sum()
        grads = {"o": error.sum(keepdims=True)[0]}
        for way in "fb":
            out, kept = states[way]
            grads["o" + way] = np.einsum("tb,tbh->h", error, out)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            d_gates, grads["h" + way] = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), 0
            for t, i, f, o, g, h, c, squashed, m in reversed(kept):
                dh = dh + error[t][:, None] * self.weights["o" + way]
                d_new = m * (dc + dh * o * (1 - squashed ** 2))
                d = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * dh * squashed * o * (1 - o),
                               d_new * i * (1 - g ** 2)])
                grads["h" + way] = grads["h" + way] + h.T @ d
                d_gates[t] = d
                dh, dc = d @ self.weights["h" + way].T + (1 - m) * dh, d_new * f + (1 - m) * dc
            grads["x" + way] = np.tensordot(x, d_gates, ((0, 1), (0, 1)))
            grads["c" + way] = d_gates.sum((0, 1))
        return grads

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page belong to the article; pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            group = order[-max(1, min(128, 8192 // len(pages[order[-1]]))):]
            del order[-len(group):]
            chance, _ = self.chances(*stacked([pages[i] for i in group]))
            for column, i in enumerate(group):
                found[i] = chance[:len(pages[i]), column] >= 0.5
        return found


def stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one (step, page, input) array, and which steps are there."""
    x = np.zeros((max(map(len, pages)), len(pages), N_INPUT), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], there[:len(page), i] = page, 1
    return x, there


# What pages are laid out from: element, then names that its class or id may have.
ARTICLES = ["article", "main", "div content article post story entry", "section article story content post",
            "div body text main entry", "td content text", "div page wrapper container"]
AROUND = ["nav", "header", "footer", "aside", "form", "div nav menu navbar navigation breadcrumb breadcrumbs links topbar",
          "div ad ads advert advertisement banner sponsored promo adsense advertising", "div sidebar side rail widget aside",
          "div cookie consent notice gdpr privacy alert popup modal overlay message", "section related recommended more popular trending",
          "div share social follow buttons", "div newsletter subscribe signup login search register", "ul menu nav tabs links pagination pager",
          "div footer copyright legal bottom foot", "div header masthead top banner head logo"]
COMMENTS = ["div comments comment discussion replies reply responses disqus respond thread", "section comments comment discussion feedback",
            "ol comments commentlist replies", "aside comments reactions"]
HINTS = ("cookies accept subscribe newsletter share comment reply login register menu home contact about copyright © rights reserved privacy "
         "terms advertisement sponsored related search follow").split()


def lay_out(rng: random.Random) -> tuple[str, list[bool]]:
    """One made-up page and, for each of its blocks, whether it is part of the article."""
    html, labels = [], []
    word = lambda: "".join(rng.choice("aeiouy" if i % 2 else "bcdfghlmnprst") for i in range(rng.randint(2, 9)))

    def say(least: int, most: int, hints: float = 0.0) -> str:
        if rng.random() < 0.08:  # lists and junk occur inside articles as well as around them
            return rng.choice([" | ", " ", "!! ", " · ", " &amp; ", "*** "]).join([word() for _ in range(rng.randint(1, 3))] * rng.randint(1, most))
        return " ".join(rng.choice(HINTS) if rng.random() < hints else word() for _ in range(rng.randint(least, most))) + rng.choice(["", ".", "."])

    def block(tag: str, text: str, inside: bool) -> None:
        html.append(f"<{tag}>{text}</{tag}>")
        labels.append(inside)

    def opened(kind: str) -> str:
        tag, *names = kind.split()
        chosen = rng.sample(names, min(len(names), rng.randint(1, 2))) if names else []
        if not names and rng.random() < 0.3:
            chosen = [word()]
        html.append(f"<{tag} {rng.choice(['class', 'class', 'id'])}='{rng.choice('- _').join(chosen)}'>" if chosen else f"<{tag}>")
        return f"</{tag}>"

    def around(kind: str) -> None:
        end = opened(kind)
        style = rng.random()
        if style < 0.4:
            html.append("<ul>")
            for _ in range(rng.randint(2, 8)):
                block("li", f"<a href='/'>{say(1, 3, 0.2)}</a>", False)
            html.append("</ul>")
        elif style < 0.65:
            html.append(say(2, 25, 0.15))
            labels.append(False)
        else:
            for _ in range(rng.randint(1, 4)):
                block(rng.choice(["p", "p", "div", "h3", "span><p", "h4"]).split(">")[0].replace("span", "p"), say(2, 40, 0.1), False)
        html.append(end)

    def comments() -> None:
        end = opened(rng.choice(COMMENTS))
        for _ in range(rng.randint(1, 6)):
            block(rng.choice(["p", "div", "li", "h3"]), say(1, 50, 0.03), False)
        html.append(end)

    outer = opened("div page wrapper container site layout") if rng.random() < 0.4 else ""
    for _ in range(rng.randint(0, 4)):
        around(rng.choice(AROUND))
    end = opened(rng.choice(ARTICLES[:3] if rng.random() < 0.6 else ARTICLES))
    if rng.random() < 0.8:
        head = rng.random() < 0.15
        html.append("<header>" if head else "")
        block(rng.choice(["h1", "h1", "h2"]), say(1, 12), True)
        html.append("</header>" if head else "")
    for _ in range(rng.choice([1, 2, 4, 8, 16, 24])):
        block(rng.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"]), say(1, rng.choice([4, 30, 120])), True)
        if rng.random() < 0.04:
            around(rng.choice(AROUND))
    if rng.random() < 0.25:
        comments()
    html.append(end)
    if rng.random() < 0.35:
        comments()
    for _ in range(rng.randint(0, 3)):
        around(rng.choice(AROUND))
    html.append(outer and "</div>")
    return "".join(html), labels


@lru_cache(maxsize=1)
def trained(n_pages: int = 1600, rounds: int = 8, seed: int = 11) -> Labeller:
    """The labeller, trained with Adam on ``n_pages`` laid-out pages; the same for the same arguments."""
    rng = random.Random(seed)
    pages = []
    while len(pages) < n_pages:
        html, labels = lay_out(rng)
        rows = vectors(read_blocks(html))
        assert len(rows) == len(labels), html
        pages.append((rows, labels))
    model = Labeller()
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second, step = {k: np.zeros_like(w) for k, w in model.weights.items()}, 0
    pages.sort(key=lambda page: len(page[1]))
    groups = [pages[i:i + 32] for i in range(0, n_pages, 32)]
    for turn in range(rounds):
        rng.shuffle(groups)
        for group in groups:
            x, there = stacked([rows for rows, _ in group])
            y = np.zeros_like(there)
            for i, (_, labels) in enumerate(group):
                y[:len(labels), i] = labels
            step += 1
            for k, g in model.gradients(x, there, y).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.02 * (1 - turn / rounds)
                model.weights[k] = (model.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def main_text(html: Column, model: Labeller | None = None) -> Column:
    """The article of a page: its blocks joined by line feeds, white space inside a block as one space.

    Null, empty and article-less pages give an empty string.
    """
    model = model or trained()

    @arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        found, waiting = [], []
        for i, page in enumerate(pages):
            waiting.append(read_blocks(page.as_py()))
            if sum(map(len, waiting)) >= BLOCKS_AT_ONCE or len(waiting) == 256 or i + 1 == len(pages):
                for own, kept in zip(waiting, model.label(list(map(vectors, waiting)))):
                    found.append("\n".join(text for (text, _, _), keep in zip(own, kept) if keep))
                waiting = []
        return pa.array(found, pa.string())

    return texts(filled(html))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in characters for every page."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extracted(table(spark, data_dir, "pages"))
