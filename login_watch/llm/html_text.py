"""Main text of web pages, by a recurrent network that labels text blocks.

A page is cut into blocks of text at its block-level tags. Each block is described by hashed words
of its tag path (names, classes, ids, roles), hashed words of its text and a few measures. A
bidirectional LSTM reads all blocks of a page and decides for each whether it belongs to the article,
with the whole page as context.

The network is trained on a bounded sample of the pages themselves. Its labels come from the marks
that pages carry for their parts; the containers' names are varied in training, so that pages
with other marks are read as well.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table

SAMPLE_PAGES = 200
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 512, 64, 16
N_INPUTS = PATH_BUCKETS + WORD_BUCKETS + 4
STEPS, BATCH, TRAIN_BLOCKS = 240, 16, 48
BLOCKS_AT_ONCE = 4096

# elements that begin and end a block of text
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# elements whose content is never shown as text
HIDDEN_TAGS = set("head title script style template noscript textarea iframe svg object".split())
# elements that can stand in a head; any other one, and any text, ends it
HEAD_TAGS = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# containers of text that is not the article, as a tag path names them
OTHER_PARTS = (
    "nav", "header", "footer", "aside", "form", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div promo",
    "div sponsored", "div menu", "ul menu", "div nav", "div navigation", "div navbar", "div breadcrumb", "div sidebar", "div footer",
    "div header", "div cookie", "div cookie banner", "div consent", "div notice", "div popup", "div modal", "div newsletter", "div subscribe", "div comments",
    "section comments", "div comment", "ol comments", "section comment", "div related", "div share", "div social", "div widget", "div disclaimer", "button", "select", "dialog",
)
ARTICLE_PARTS = (
    "article", "main", "main article", "div article", "div content", "div post", "div entry content", "section", "div main", "div", "div story", "div body", "div text", "td",
)
OTHER_WORDS = {w for part in OTHER_PARTS for w in part.split()} - {"div", "section", "ul", "ol"}


@lru_cache(1 << 16)
def path_bits(words: str) -> int:
    """A tag path as a set of hashed words, one bit each."""
    bits = 0
    for word in words.split():
        bits |= 1 << zlib.crc32(word.encode()) % PATH_BUCKETS
    return bits


class Element:
    """An open element. ``path`` has the bits of its own words and of all elements around it."""

    __slots__ = ("tag", "last_word", "path", "other", "block")

    def __init__(self, tag: str, words: list[str], parent: Element | None, place: int):
        self.tag, self.last_word = tag, words[-1]
        self.path = path_bits(" ".join(words)) | (parent.path if parent else 0)
        self.other = not OTHER_WORDS.isdisjoint(words) or bool(parent and parent.other)  # its text is not the article
        self.block = place if tag in BLOCK_TAGS else parent.block if parent else -1  # place of the innermost block


class _Blocks(HTMLParser):
    """Collects (innermost element, text) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.blocks: list[tuple[Element | None, str]] = []
        self.parts: list[str] = []
        self.hidden = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...``, which has no meaning in HTML, as browsers do."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.open[-1] if self.open else None, text))

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop().tag
            self.places[tag].pop()
            self.hidden -= tag in HIDDEN_TAGS

    def end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag == "body" and self.places["head"]:
                self.close_to(self.places["head"][0])
            for closed in ("p", tag if tag in ("li", "td", "th", "tr", "dt", "dd", "option") else "p"):
                # such an element ends where the next begins, unless a container lies between
                inner = self.open[-1].block if self.open else -1
                if inner >= 0 and self.open[inner].tag == closed:
                    self.close_to(inner)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()) if named else []
            self.places[tag].append(len(self.open))
            self.open.append(Element(tag, [tag, *words], self.open[-1] if self.open else None, len(self.open)))
            self.hidden += tag in HIDDEN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.places[tag]:
            self.close_to(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)


def blocks(html: str | None) -> list[tuple[Element | None, str]]:
    """(innermost element, text) of the blocks of a whole page, in page order; none for null."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def describe(page: list[tuple[int, str]]) -> np.ndarray:
    """One row of inputs per block (bits of its tag path, text)."""
    x = np.zeros((len(page), N_INPUTS), np.float32)
    paths = np.frombuffer(b"".join(path.to_bytes(PATH_BUCKETS // 8, "little") for path, _ in page), np.uint8)
    x[:, :PATH_BUCKETS] = np.unpackbits(paths.reshape(len(page), -1), axis=1, bitorder="little")
    for row, (_, text) in zip(x, page):
        words = text.lower().split()
        hashed = [zlib.crc32(word.encode()) % WORD_BUCKETS for word in words]
        row[PATH_BUCKETS:-4] = np.bincount(hashed, minlength=WORD_BUCKETS) / len(words)
        row[-4:] = min(len(words), 100) / 100, text[-1] in ".!?", text[:1] == "©", 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(z: np.ndarray, u: np.ndarray, training: bool = True) -> tuple[np.ndarray, list]:
    """Hidden states for gate inputs z (steps, pages, 4 * HIDDEN), and what the way back needs in training."""
    h = c = np.zeros((z.shape[1], HIDDEN), np.float32)
    states, kept = np.empty((*z.shape[:2], HIDDEN), np.float32), []
    for t in range(len(z)):
        gates = z[t] + h @ u
        ifo, g = _sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
        i, f, o = np.split(ifo, 3, axis=1)
        before, c = (h, c), f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        if training:
            kept.append((i, f, o, g, c, *before))
    return states, kept


def _backward(grad: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights."""
    dz, du = np.empty((*grad.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(grad) - 1, -1, -1):
        i, f, o, g, c, h_before, c_before = kept[t]
        dh, tc = dh + grad[t], np.tanh(c)
        dc = dc + dh * o * (1 - tc**2)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)], 1)
        du += h_before.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return dz, du


def varied(page: list[tuple[Element | None, str]], rng: np.random.Generator) -> list[tuple[int, str, int]]:
    """A page for training: its blocks with labels, and other names for the containers."""
    main = str(rng.choice(ARTICLE_PARTS))
    names: dict[int, str] = {}
    out = []
    for element, text in page:
        path = element.path if element else 0
        if element and element.other:
            part = names.setdefault(path, str(rng.choice(OTHER_PARTS)))
            inner = str(rng.choice(["", "p", "div", "ul li a", "a", "span", "p p", "label", "h3"]))
            out.append((path if rng.random() < 0.4 else path_bits(f"html body {part} {inner}"), text, 0))
        else:
            own = element.last_word if element else ""
            tail = own if rng.random() < 0.6 else str(rng.choice(["p", "h1", "h2", "h3", "li", "td", "pre", "blockquote p", "b", "figcaption"]))
            out.append((path if rng.random() < 0.4 else path_bits(f"html body {main} {tail}"), text, 1))
    # a part with article-like sentences, such as a reader's comment, anywhere on the page
    texts = [text for *_, text in page]
    for _ in range(int(rng.integers(0, 4))):
        part = path_bits(f"html body {main if rng.random() < 0.4 else ''} {rng.choice(OTHER_PARTS)} p")
        out.insert(int(rng.integers(0, len(out) + 1)), (part, texts[int(rng.integers(len(texts)))], 0))
    return out


def train(pages: list[str], seed: int = 5) -> dict[str, np.ndarray]:
    """Weights of the network fitted to ``pages`` (html) by Adam; untrained without pages."""
    rng = np.random.default_rng(seed)
    shapes = {"w0": (N_INPUTS, 4 * HIDDEN), "w1": (N_INPUTS, 4 * HIDDEN), "u0": (HIDDEN, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN), "v": (2 * HIDDEN + 1, 1)}
    p = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
    m, s = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    split = [page for page in map(blocks, pages) if page]
    for step in range(1, STEPS + 1 if split else 1):
        batch = []
        for at in rng.integers(0, len(split), BATCH):
            page = varied(split[at], rng)
            first = int(rng.integers(0, max(1, len(page) - TRAIN_BLOCKS + 1)))
            batch.append(page[first : first + TRAIN_BLOCKS])
        longest = max(map(len, batch))
        x, y, real = np.zeros((longest, BATCH, N_INPUTS), np.float32), np.zeros((longest, BATCH), np.float32), np.zeros((longest, BATCH), np.float32)
        for i, page in enumerate(batch):
            x[: len(page), i] = describe([b[:2] for b in page])
            y[: len(page), i], real[: len(page), i] = [b[2] for b in page], 1
        h0, kept0 = _forward(x @ p["w0"], p["u0"])
        h1, kept1 = _forward((x @ p["w1"])[::-1], p["u1"])
        h = np.concatenate([h0, h1[::-1], np.ones((longest, BATCH, 1), np.float32)], 2)
        error = ((_sigmoid((h @ p["v"])[..., 0]) - y) * real / real.sum())[..., None]
        back = error @ p["v"].T
        dz0, du0 = _backward(back[..., :HIDDEN], kept0, p["u0"])
        dz1, du1 = _backward(back[::-1, :, HIDDEN : 2 * HIDDEN], kept1, p["u1"])
        flat = x.reshape(-1, N_INPUTS).T
        grads = {
            "w0": flat @ dz0.reshape(-1, 4 * HIDDEN),
            "w1": flat @ dz1[::-1].reshape(-1, 4 * HIDDEN),
            "u0": du0,
            "u1": du1,
            "v": h.reshape(-1, h.shape[2]).T @ error.reshape(-1, 1),
        }
        for k, g in grads.items():
            m[k] += 0.1 * (g - m[k])
            s[k] += 0.01 * (g * g - s[k])
            p[k] -= 0.02 * (1 - step / (STEPS + 1)) * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-7)
    return p


def extract(html: str | None, p: dict[str, np.ndarray]) -> str:
    """The article of a whole page: its blocks, joined by an empty line."""
    page = blocks(html)
    if not page:
        return ""
    # The inputs of a very long page are made in parts; only the gates of all its blocks are kept.
    gates = []
    for at in range(0, len(page), BLOCKS_AT_ONCE):
        x = describe([(element.path if element else 0, text) for element, text in page[at : at + BLOCKS_AT_ONCE]])[:, None]
        gates.append((x @ p["w0"], x @ p["w1"]))
    z0, z1 = (np.concatenate(z) for z in zip(*gates))
    h0, h1 = _forward(z0, p["u0"], False)[0], _forward(z1[::-1], p["u1"], False)[0][::-1]
    chosen = (np.concatenate([h0, h1], 2) @ p["v"][:-1] + p["v"][-1])[:, 0, 0] > 0
    return "\n\n".join(text for (_, text), keep in zip(page, chosen) if keep)


def extract_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    The network learns from at most ``sample_pages`` pages, chosen by a hash of page_id. Null and
    empty pages have an empty text; repeated rows are returned each; other columns are ignored.
    """
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = pages.join(chosen.distinct(), "page_id").select("page_id", "html").limit(2 * sample_pages).collect()
    model = train([html for _, html in sorted((r["page_id"], r["html"] or "") for r in sample)])
    text = F.udf(lambda html: extract(html, model), "string", useArrow=True)
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(table(spark, root, "pages"))
