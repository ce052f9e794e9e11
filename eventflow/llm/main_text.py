"""Main text of web pages: every block is labelled by a recurrent network that reads the whole page.

A page becomes a sequence of leaf blocks, each with a vector of its hashed tag path (names, classes
and ids of the open elements) and of its hashed words. A bidirectional LSTM in numpy reads the
sequence both ways, so a paragraph is judged by what stands around it, and the blocks it labels as
main text are joined. The network is trained on pages of known layout made from sampled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, table

#: Elements that end a block of text where they start or end.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page; no tag counts within the raw ones but their own end.
RAW = frozenset("iframe script style textarea title".split())
HIDDEN = RAW | frozenset("noscript object select svg template".split())
#: A comment, a tag or a declaration. A tag that is never closed ends before the next one, so that each
#: character of a broken page is read a bounded number of times.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/><]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
#: Elements below this depth count as lying beside each other, as in browsers.
DEEPEST = 512
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

PATH_SIZE, WORD_SIZE, EXTRA, HIDDEN_SIZE = 96, 32, 4, 24
SIZE = PATH_SIZE + WORD_SIZE + EXTRA


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float  # share of the characters that lie in links
    main: bool  # inside an element marked data-main, as in training pages


class HiddenElements:
    """Where the hidden elements of a page end; the tags of each kind are paired once."""

    def __init__(self, html: str):
        self.html = html
        self.ends: dict[str, dict[int, int]] = {}

    def _pairs(self, tag: str) -> dict[int, int]:
        """The end of each element of a kind by the place where it starts."""
        found, opened = {}, []
        for m in re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).finditer(self.html):
            if not m[1]:
                if not (tag == "svg" and m[0].endswith("/>")):
                    opened.append(m.start())
            elif opened:
                found[opened.pop()] = m.end()
        return found

    def after(self, tag: str, start: int, at: int) -> int:
        """Where the page goes on after an element whose start tag reaches from ``start`` to ``at``.

        Without an end tag, raw content reaches to the end of the page, any other up to the next block.
        """
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(self.html, at)
            return close.end() if close else len(self.html)
        if tag not in self.ends:
            self.ends[tag] = self._pairs(tag)
        if start in self.ends[tag]:
            return self.ends[tag][start]
        inner = {"option", "hr"} if tag == "select" else ()
        following = (m.start() for m in TOKEN.finditer(self.html, at) if (m[2] or "").lower() in BLOCK and m[2].lower() not in inner)
        return next(following, len(self.html))


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order: text with references decoded and white space made single."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool | None]] = []
    parts: list[str] = []
    hidden = HiddenElements(html)
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                marks = [m for _, _, m in stack if m is not None]
                path = tuple(x for _, names, _ in stack for x in names)
                out.append(Block(text, path, min(1.0, linked / len(text)), bool(marks and marks[-1])))
            parts.clear()
        linked = 0

    while True:
        token = TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece:
            parts.append(piece)
            if any(tag == "a" for tag, _, _ in stack[-4:]):
                linked += len(piece)
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag == "head":  # both its tags are optional; what it may hold is hidden or empty by itself
            continue
        if tag in BLOCK:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag in HIDDEN:
            if tag != "svg" or not token[3].endswith("/"):
                at = hidden.after(tag, token.start(), at)
        elif tag not in VOID and not token[3].endswith("/"):
            if tag in BLOCK:  # a paragraph or list item ends where the next block starts
                while stack and (stack[-1][0] not in BLOCK or stack[-1][0] == "p" or (tag == "li" and stack[-1][0] == "li")):
                    stack.pop()
            named = " ".join(filter(None, (x for m in NAMED.findall(token[3]) for x in m))) if "=" in token[3] else ""
            names = (tag, *(f".{x}" for x in re.findall(r"[a-z]+", named.lower())))
            if len(stack) < DEEPEST:
                stack.append((tag, names, '"1"' in token[3] if "data-main" in token[3] else None))
    flush()
    return out


class Hashes(dict):
    """Bucket and sign of each token, computed once."""

    def __missing__(self, token: str) -> int:
        self[token] = found = zlib.crc32(token.encode("utf-8", "replace"))
        return found


def features(page: list[Block], hashes: Hashes) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length, link share and place in the page."""
    out = np.zeros((len(page), SIZE), dtype=np.float32)
    for i, block in enumerate(page):
        for depth, name in enumerate(reversed(block.path)):
            out[i, hashes[name] % PATH_SIZE] += 1.0 / (1 + 0.1 * depth)
        words = block.text.lower().split()
        buckets = np.fromiter(map(hashes.__getitem__, words), dtype=np.int64, count=len(words)) % WORD_SIZE
        out[i, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(buckets, minlength=WORD_SIZE) / np.sqrt(len(words))
        out[i, -EXTRA:] = np.log1p(len(words)) / 4, block.linked, i / len(page), 1.0
    if len(hashes) > 200_000:
        hashes.clear()
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Reader:
    """A bidirectional LSTM with one output per step. Sequences are (time, page, feature), padded at the end."""

    def __init__(self, seed: int = 1):
        rng, h = np.random.default_rng(seed), HIDDEN_SIZE
        scale = 1 / np.sqrt(SIZE + h)
        self.weights = {f"{d}{n}": rng.normal(0, scale, s).astype(np.float32) for d in "fb" for n, s in (("x", (SIZE, 4 * h)), ("h", (h, 4 * h)))}
        self.weights |= {"out": rng.normal(0, 0.1, 2 * h).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, way: str, x: np.ndarray, held: np.ndarray) -> list[tuple]:
        h = HIDDEN_SIZE
        state = cell = np.zeros((x.shape[1], h), np.float32)
        given, steps = x @ self.weights[way + "x"], []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = given[t] + state @ self.weights[way + "h"]
            keep, add, show = (sigmoid(z[:, i * h : (i + 1) * h] + (i == 0)) for i in range(3))
            new, on = np.tanh(z[:, 3 * h :]), held[t][:, None]
            before, cell = (state, cell), on * (keep * cell + add * new)
            state = on * show * np.tanh(cell)
            steps.append((t, *before, keep, add, show, new, cell, state))
        return steps

    def score(self, x: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, dict]:
        """The log odds that each block is main text."""
        runs = {way: self._run(way, x, held) for way in "fb"}
        both = np.zeros((*x.shape[:2], 2 * HIDDEN_SIZE), np.float32)
        for i, way in enumerate("fb"):
            for step in runs[way]:
                both[step[0], :, i * HIDDEN_SIZE : (i + 1) * HIDDEN_SIZE] = step[-1]
        return both @ self.weights["out"] + self.weights["bias"], {"both": both, **runs}

    def gradients(self, x: np.ndarray, held: np.ndarray, main: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, back through time in both directions."""
        odds, seen = self.score(x, held)
        error = (sigmoid(odds) - main) * held / held.sum()
        out = {"out": np.einsum("tp,tph->h", error, seen["both"]), "bias": error.sum(keepdims=True)[0]}
        h = HIDDEN_SIZE
        for i, way in enumerate("fb"):
            to_state = to_cell = np.zeros((x.shape[1], h), np.float32)
            wx, wh = np.zeros_like(self.weights[way + "x"]), np.zeros_like(self.weights[way + "h"])
            for t, state, cell, keep, add, show, new, cell_after, _ in reversed(seen[way]):
                on = held[t][:, None]
                d_state = on * (to_state + error[t][:, None] * self.weights["out"][i * h : (i + 1) * h])
                bent = np.tanh(cell_after)
                d_cell = on * (to_cell + d_state * show * (1 - bent**2))
                z = np.hstack(
                    [d_cell * cell * keep * (1 - keep), d_cell * new * add * (1 - add), d_state * bent * show * (1 - show), d_cell * add * (1 - new**2)]
                )
                wx, wh = wx + x[t].T @ z, wh + state.T @ z
                to_state, to_cell = z @ self.weights[way + "h"].T, d_cell * keep
            out |= {way + "x": wx, way + "h": wh}
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, at_once: int = 32, seed: int = 1) -> None:
        """Adam over batches of pages of like length, in random order."""
        lengths = np.array([len(p) for p in pages])
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(rounds):
            order = np.argsort(lengths + rng.uniform(0, 8, len(pages)))
            for start in rng.permutation(range(0, len(order), at_once)):
                some, step = order[start : start + at_once], step + 1
                x, held = padded([pages[i] for i in some])
                main, _ = padded([labels[i][:, None] for i in some])
                for k, g in self.gradients(x, held, main[:, :, 0]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)

    def label(self, pages: list[np.ndarray], cells: int = 8192) -> list[np.ndarray]:
        """Whether each block is main text; pages of like length are read together, ``cells`` blocks at a time."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        while order:
            count = max(1, cells // len(pages[order[0]]))
            some, order = order[:count], order[count:]
            odds, _ = self.score(*padded([pages[i] for i in some]))
            for column, i in enumerate(some):
                out[i] = odds[: len(pages[i]), column] > 0
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    held = np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], held[: len(page), i] = page, 1
    return x, held


#: Layouts of what surrounds an article; {} is text, the class names are common on the web.
AROUND = {
    "before": (
        '<nav class="menu"><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></nav>',
        '<header class="site-header"><a href="/">{}</a><p>{}</p></header>',
        '<div id="cookie-notice" class="notice consent"><p>{}</p><button>{}</button></div>',
        '<div class="breadcrumb"><a href="/">{}</a> <a href="/">{}</a></div>',
        '<div class="ad">{}</div>',
    ),
    "inside": (
        '<div class="ad advert"><p>{}</p></div>',
        '<aside class="related"><h3>{}</h3><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></aside>',
        '<div class="share social"><a href="/">{}</a></div>',
        '<form class="newsletter subscribe"><label>{}</label><p>{}</p><button>{}</button></form>',
    ),
    "after": (
        '<section id="comments" class="comments"><h3>{}</h3><div class="comment"><p>{}</p></div><div class="comment reply"><p>{}</p><p>{}</p></div></section>',
        '<ol class="comment-list"><li class="comment"><p>{}</p></li><li class="comment"><p>{}</p></li></ol>',
        '<aside class="sidebar widget"><h3>{}</h3><p>{}</p><ul><li><a href="/">{}</a></li></ul></aside>',
        '<div class="sidebar"><div class="promo banner">{}</div><p>{}</p></div>',
        '<form action="/"><p>{}</p><button>{}</button></form>',
        "<footer>&copy; {}</footer>",
        '<footer class="site-footer"><p>{}</p><a href="/">{}</a></footer>',
    ),
}
#: What menus, notices, link lists and footers commonly say.
PHRASES = (
    "Home", "About us", "Contact", "Sign in", "Search", "Menu", "Skip to content", "Privacy policy", "Terms of use", "All rights reserved",
    "Copyright 2024", "Popular stories", "Related articles", "Read more", "Most read", "Latest news", "Advertisement", "Sponsored",
    "Share this", "Follow us", "Subscribe to our newsletter", "Your email address", "We use cookies", "Accept all", "Leave a comment",
    "Powered by", "Categories", "Tags", "Archive", "Next", "Previous", "Back to top",
)
#: The share of training pages whose elements have no telling names.
PLAIN = 0.2
ARTICLE = ("article", "article", "main", 'div class="content"', 'div class="post entry"', 'div id="article-body"', 'section class="story"')
PARTS = ("<p>{}</p>",) * 8 + ("<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<p><b>{}<br><p>{}</p>")


def training_page(texts: list[str], rng: np.random.Generator) -> str:
    """A page of random layout with sampled texts; its article is marked data-main."""

    plain = rng.random() < PLAIN
    paragraph = "div" if plain and rng.random() < 0.5 else "p"

    def fill(layout: str, texts: Sequence[str] = texts) -> str:
        if plain:
            layout = re.sub(r' (?:class|id)="[^"]*"', "", layout)
            layout = re.sub(r"(</?)(?:nav|header|footer|aside|section)\b", r"\1div", layout)
            layout = re.sub(r"(</?)p\b", rf"\1{paragraph}", layout)
        return re.sub(r"\{\}", lambda _: texts[rng.integers(len(texts))], layout)

    def some(kind: str, most: int) -> list[str]:
        layouts = AROUND[kind]
        return [fill(layouts[i], PHRASES if plain else texts) for i in rng.permutation(len(layouts))[: rng.integers(most + 1)]]

    body = [fill(PARTS[rng.integers(len(PARTS))]) for _ in range(int(np.exp(rng.uniform(0, 4.2))))]
    for extra in some("inside", 1):
        body.insert(rng.integers(len(body) + 1), re.sub(r"^<(\w+)", r'<\1 data-main="0"', extra))
    wrap = "div" if plain else ARTICLE[rng.integers(len(ARTICLE))]
    main = f'<{wrap} data-main="1">{fill("<h1>{}</h1>") if rng.random() < 0.8 else ""}{"".join(body)}</{wrap.split()[0]}>'
    return f"<html><body>{''.join(some('before', 3))}{main}{''.join(some('after', 4))}</body></html>"


def train_reader(pages: DataFrame, html_col: str = "html", sample: int = 200, made: int = 2000, seed: int = 1) -> Reader:
    """Train on ``made`` pages of random layout, with texts from at most ``sample`` pages of the table."""
    rows = pages.where(F.length(html_col) > 0).select(html_col).limit(sample).collect()
    texts = [b.text[:600] for r in rows for b in blocks(r[0])] or ["text"]
    rng, hashes = np.random.default_rng(seed), Hashes()
    parsed = [blocks(training_page(texts, rng)) for _ in range(made)]
    reader = Reader(seed)
    reader.train([features(p, hashes) for p in parsed], [np.array([b.main for b in p], np.float32) for p in parsed])
    return reader


def extract(pages: DataFrame, reader: Reader, html_col: str = "html") -> DataFrame:
    """Add ``text`` (main text of the whole page, blocks joined by line ends) and ``blocks`` (how many those are).

    ``html_col`` is dropped, all other columns are kept (``text`` and ``blocks`` are replaced). A
    null or empty page, or one without main text, has an empty text.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_col, "text", "blocks")]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "text string, blocks int"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in by_bytes(batches, "_html"):
            parsed = [blocks(html or "") for html in batch.column("_html").to_pylist()]
            labels = reader.label([features(p, hashes) for p in parsed])
            texts = [[b.text for b, main in zip(p, held, strict=True) if main] for p, held in zip(parsed, labels, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(["\n".join(t) for t in texts], pa.string()), pa.array([len(t) for t in texts], pa.int32())],
                names=[*batch.schema.names[:-1], "text", "blocks"],
            )

    return pages.select(*[f"`{f.name}`" for f in kept], F.col(html_col).alias("_html")).mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages, train_reader(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
