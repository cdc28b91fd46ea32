"""Main text of web pages: a bidirectional LSTM labels every block from its place and words.

A page becomes the sequence of its text blocks: the runs of text between
block-level tags, in page order. A block is described by hashed entries of its
tag path (tag names and the words of class, id and role), the hashes of all its
words, scaled by the root of their number, and its length, links and punctuation. Two LSTMs read the sequence forwards and
backwards, so each block is judged with the whole page in view, and the blocks
labelled as content make the text.

The network is trained on the pages themselves. ``MAX_TRAINING_PAGES`` pages, chosen by
the hash of their id, give texts whose tags tell clearly whether they belong to the
story or to menus, adverts, comments and the like; where no story is marked, all texts
count as one. They are set in many layouts with known labels: semantic and plain containers, menus, side bars,
notices, adverts, forms, comments and footers in varying order. Notices, adverts
and comments of several built-in sentences also stand in plain tags, where only
their words tell them from the story. Without pages it trains on its built-in
phrases alone.

Null and empty pages give an empty text. Scripts, styles, comments and other
unseen parts are never blocks. A tag that never closes ends with the page, and one
with an open quote at its first ``>``. Pages are read once from left to right, and the
features of a long page are made slice by slice, so time and memory grow with its length.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table, texts, word_hashes

PATH_BUCKETS = 192
WORD_BUCKETS = 256
N_MEASURES = 6
INPUTS = PATH_BUCKETS + WORD_BUCKETS + N_MEASURES
HIDDEN = 16
MAX_TRAINING_PAGES = 300
LAYOUTS = 2400
STEPS = 500
BATCH = 24
SEED = 29

UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Opening one of these ends an open element of the same group.
ENDS_OPEN = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

#: Elements nested deeper than this add nothing to the tag paths within them.
MAX_DEPTH = 100
#: Blocks whose features exist at the same time, and padded blocks that are labelled together.
SLICE_BLOCKS = 4096
PAGES_TOGETHER = 16

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)", re.S)
_MARK = re.compile("[>\"']")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")
_UNSEEN_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in UNSEEN}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


def _entry(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)).lower()
    return (tag, *(f".{w}" for w in _NAME_WORDS.findall(names)))


class _TagEnds:
    """Finds where the tags of a page end; asked from left to right, it looks at every character a few times at most."""

    def __init__(self, page: str) -> None:
        self.page = page
        self.next = {'"': -1, "'": -1}

    def _closing(self, quote: str, at: int) -> int:
        """The next ``quote`` from ``at`` on, or the end of the page."""
        if self.next[quote] < at:
            found = self.page.find(quote, at)
            self.next[quote] = found if found >= 0 else len(self.page)
        return self.next[quote]

    def end(self, at: int) -> int:
        """Position of the ``>`` that ends the tag whose name ends at ``at``.

        A quote opens a value only after ``=``, and closes it only before white space, ``/`` or ``>``. Where the next
        quote stands elsewhere, it belongs to a later tag, and this one ends at its first ``>``.
        """
        page = self.page
        while mark := _MARK.search(page, at):
            at = mark.end()
            if mark[0] == ">":
                return mark.start()
            if page[max(0, at - 20):at - 1].rstrip().endswith("="):
                closing = self._closing(mark[0], at)
                if closing < len(page) and (page[closing + 1:closing + 2] or ">") in "> \t\n\r\f/":
                    at = closing + 1
        return len(page)


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page with their tag paths, character references decoded and white space joined."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with the path down to it
    opened: Counter[str] = Counter()
    known: dict[tuple[str, ...], tuple[str, ...]] = {}  # equal paths are one object
    ends = _TagEnds(page)
    parts: list[str] = []
    linked, at, links = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else (), linked))
        parts.clear()
        linked = 0

    while True:
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, end = tag[2].lower(), ends.end(at)
        attributes, at = page[at:end], end + 1
        if name in UNSEEN and not tag[1]:
            end = _UNSEEN_ENDS[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
            if name == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if tag[1]:
            while opened[name]:  # ends the elements left open within it as well
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name not in EMPTY:
            if stack and stack[-1][0] in ENDS_OPEN.get(name, ()):
                opened[stack.pop()[0]] -= 1
            path = stack[-1][1] if stack else ()
            if len(stack) < MAX_DEPTH:
                path += _entry(name, attributes)
            stack.append((name, known.setdefault(path, path)))
            opened[name] += 1
    close()
    return found


_path_codes: dict[str, int] = {}


def _path_code(entry: str) -> int:
    if entry not in _path_codes:
        if len(_path_codes) > 100_000:
            _path_codes.clear()
        _path_codes[entry] = zlib.crc32(entry.encode()) % PATH_BUCKETS
    return _path_codes[entry]


def inputs(page: list[Block]) -> np.ndarray:
    """One row of features for each block."""
    out = np.zeros((len(page), INPUTS), np.float32)
    split = [block.text.split() for block in page]
    n_words = np.array([len(words) for words in split], int)
    codes = word_hashes(" ".join(word for words in split for word in words).lower().encode()) % np.uint64(WORD_BUCKETS)
    at = np.repeat(np.arange(len(page)) * WORD_BUCKETS, n_words) + codes.astype(int)
    counts = np.bincount(at, minlength=len(page) * WORD_BUCKETS).reshape(len(page), WORD_BUCKETS)
    out[:, PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] = counts / np.sqrt(n_words)[:, None]
    for row, block, words in zip(out, page, split):
        for entry in block.path:
            row[_path_code(entry)] = 1
        size = len(block.text)
        row[-N_MEASURES:] = (np.log1p(len(words)) / 4, min(1.0, block.linked / size), size / len(words) / 10,
                             sum(map(block.text.count, ".,;:!?")) / len(words), block.text[-1] in ".!?:\"'", len(words) < 4)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one (step, page, feature) array and the mask of their real steps."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    return x, np.arange(len(x))[:, None] < np.array([len(p) for p in pages])


class Labeller:
    """Two LSTMs and a linear output; weights are in ``p``: for each direction inputs, state and bias, then the output."""

    def __init__(self, seed: int = SEED) -> None:
        rng = np.random.default_rng(seed)
        self.p = {}
        for way in "fb":
            self.p[f"x{way}"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.p[f"h{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.p[f"c{way}"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)  # remember at first
        self.p["o"] = rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32)
        self.p["q"] = np.zeros(1, np.float32)

    def drive(self, x: np.ndarray) -> np.ndarray:
        """What the features of each block add to the gates, forwards and then backwards."""
        return np.concatenate([x @ self.p[f"x{way}"] + self.p[f"c{way}"] for way in "fb"], axis=-1)

    def _run(self, drives: np.ndarray, mask: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; a masked step leaves the state as it is."""
        drive = drives[:, :, :4 * HIDDEN] if way == "f" else drives[:, :, 4 * HIDDEN:]
        h = c = np.zeros((drive.shape[1], HIDDEN), np.float32)
        out = np.zeros((*drive.shape[:2], HIDDEN), np.float32)
        for t in range(len(drive)) if way == "f" else range(len(drive) - 1, -1, -1):
            z = drive[t] + h @ self.p[f"h{way}"]
            gates = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            on = mask[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, tanh, on))
            c = np.where(on, new, c)
            h = np.where(on, o * tanh, h)
            out[t] = h
        return out

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of content for each block of each page, from the features of the blocks."""
        return self._scores([self.drive(page) for page in pages])

    def content(self, pages: list[list[Block]]) -> list[str]:
        """The blocks of each page that are content, joined by blank lines. Pages of similar length are labelled together."""
        out = [""] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]), reverse=True)
        while order:
            size = min(PAGES_TOGETHER, max(1, SLICE_BLOCKS // len(pages[order[0]])))
            part, order = order[:size], order[size:]
            drives = [np.concatenate([self.drive(inputs(pages[k][a:a + SLICE_BLOCKS])) for a in range(0, len(pages[k]), SLICE_BLOCKS)])
                      for k in part]
            for k, scores in zip(part, self._scores(drives)):
                out[k] = "\n\n".join(b.text for b, score in zip(pages[k], scores) if score >= 0.5)
        return out

    def _scores(self, drives: list[np.ndarray]) -> list[np.ndarray]:
        x, mask = _padded(drives)
        states = np.concatenate([self._run(x, mask, "f"), self._run(x, mask, "b")], axis=2)
        scores = _sigmoid(states @ self.p["o"] + self.p["q"])
        return [scores[:len(page), k] for k, page in enumerate(drives)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss, by backpropagation through the steps."""
        x, mask = _padded(pages)
        y = _padded([v[:, None] for v in labels])[0][:, :, 0]
        kept: dict[str, list] = {"f": [], "b": []}
        drives = self.drive(x)
        states = np.concatenate([self._run(drives, mask, way, kept[way]) for way in "fb"], axis=2)
        error = np.where(mask, _sigmoid(states @ self.p["o"] + self.p["q"]) - y, 0) / mask.sum()
        slopes = {"o": np.tensordot(error, states, 2), "q": error.sum(keepdims=True)[0]}
        for k, way in enumerate("fb"):
            outer = error[:, :, None] * self.p["o"][k * HIDDEN:(k + 1) * HIDDEN]
            d_drive = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_state = np.zeros_like(self.p[f"h{way}"])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, tanh, on in reversed(kept[way]):
                dh = dh + outer[t]
                d_new = np.where(on, dc + dh * o * (1 - tanh ** 2), 0)
                dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), np.where(on, dh * tanh, 0) * o * (1 - o),
                                     d_new * i * (1 - g ** 2)], axis=1)
                d_drive[t] = dz
                d_state += h.T @ dz
                dh = np.where(on, dz @ self.p[f"h{way}"].T, dh)
                dc = np.where(on, d_new * f, dc)
            flat = d_drive.reshape(-1, 4 * HIDDEN)
            slopes |= {f"x{way}": x.reshape(-1, x.shape[2]).T @ flat, f"h{way}": d_state, f"c{way}": flat.sum(axis=0)}
        return slopes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS) -> Labeller:
        """Adam on random batches; equal pages in equal order give equal weights."""
        rng = np.random.default_rng(SEED)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            batch = rng.integers(0, len(pages), BATCH)
            for k, slope in self.gradients([pages[i] for i in batch], [labels[i] for i in batch]).items():
                slope = np.clip(slope, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                rate = 0.02 * (1 - 0.9 * step / steps)
                self.p[k] = (self.p[k] - rate * first[k] / (1 - 0.9 ** step)
                             / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


#: Containers of content and of everything else, as (tag, attributes) of the elements around the blocks.
CONTENT = ["article", "main", "main|article", 'div class="post-content"', 'div id="content"|div class="entry"', "section",
           'div class="article-body"', 'div class="story text"', "div|div", 'div role="main"', "", 'td class="body"', "article|section"]
OTHER = {
    "menu": ["nav|ul|li", 'div class="menu"|ul|li', 'ul class="navigation"|li', "header|nav|ul|li", 'div id="topnav"|div',
             'div class="breadcrumbs"', 'div role="navigation"|ul|li'],
    "head": ["header", 'div class="header"', 'div id="masthead"|div class="tagline"', "header|div", "header|h1"],
    "side": ["aside", 'div class="sidebar"|div', 'aside|ul|li', 'div id="sidebar"|ul|li', 'div class="related links"|ul|li',
             'section class="recommended"|h3', 'div class="widget"|p', "aside|p", "aside|h2"],
    "notice": ['div class="cookie notice"', 'div id="cookie-banner"|p', 'div class="alert"', 'div role="alert"', 'div class="newsletter"|p',
               'div class="consent popup"|p', 'div class="notice"', 'p class="notice"'],
    "advert": ['div class="ad"', 'div class="advert"|p', 'div id="ads"', 'div class="sponsored"|p', 'aside class="promo"|p',
               'div class="banner ad"|div', 'section class="advertisement"|p', 'p class="ad"'],
    "form": ["form", "form|p", "form|div", 'form class="search"|button', "form|fieldset|legend", 'div class="login"|form|p', "select|option"],
    "comments": ['section class="comments"|p', 'div id="comments"|div class="comment"|p', 'ol class="commentlist"|li|p',
                 'section id="comments"|article class="comment"|p', 'div class="replies"|div', 'div class="reader-comments"|p',
                 'section class="comments"|h2', 'div class="comments"|blockquote|p', 'div class="disqus thread"|p'],
    "foot": ["footer", "footer|p", 'div class="footer"', 'div id="footer"|ul|li', 'div class="copyright"', "footer|nav|ul|li",
             'div role="contentinfo"|p'],
}
INNER = ["p"] * 14 + ["h2", "h3", "ul|li", "ol|li", "blockquote", "blockquote|p", "pre", "div", "figure|figcaption",
                      "table|tr|td", "dl|dd", "p"]
PHRASES = ["Home", "About us", "Read more", "Contact", "Privacy policy", "Sign up for our newsletter today.", "Search",
           "We use cookies to improve this site.", "All rights reserved.", "Posted by a reader", "Reply", "Related stories",
           "The council met on Monday to discuss the new bridge, which will open in spring.",
           "Researchers measured the temperature of the lake every hour for two years.",
           "In the end, nobody could say who had left the gate open."]

#: Sentences that mark a text as no part of the story, whatever its tags.
TELLING = [
    ["We use cookies and similar technologies to improve this site.", "You can change your cookie settings at any time.",
     "By continuing to browse you accept our privacy policy.", "Some cookies are necessary for the website to work.",
     "Our partners store and access information on your device to show personalised ads.", "Please accept or reject all cookies."],
    ["Subscribe to our newsletter and never miss a story.", "Enter your email address to sign up for free updates.",
     "You can unsubscribe at any time.", "Already a subscriber? Log in to your account.", "Support our journalism with a subscription."],
    ["Buy now and save up to 50 percent.", "Free shipping on all orders this week only.", "Click here to get your discount today.",
     "Order online and get the best price.", "This offer is sponsored by our partner.", "Limited offer, shop the sale before it ends."],
    ["Thanks for this article, I really enjoyed reading it.", "I totally agree with the comment above.", "Great post, thanks for sharing!",
     "I disagree with the author, sorry.", "Does anyone else here have the same problem?", "Reply to this comment or report it."],
    ["All rights reserved.", "No part of this website may be reproduced without written permission.",
     "Use of this site means that you accept our terms of service.", "Copyright by the publisher and its licensors."],
]
#: Sentences of stories, in which the common words of the ones above occur as well.
STORY = ["The first part of the story is about a man who sold his house and went to sea.", "It was not the best year for the farm, but they had enough.",
         "She said that the site of the old church had been empty for a long time.", "You can see the mountains from here when the weather is good.",
         "Some of them were there for an hour, and then they went home.", "Their second child was born in the same year as the war ended.",
         "We do not know how this could happen, the minister said on Tuesday.", "The article was published after his death and is now all but forgotten.",
         "Which of the two was right is still an open question.", "The price of bread went up by a third, and many people had to leave.",
         "In the next few words he told us what he had seen and how it goes on.", "While the others were asleep, I read the letter again.",
         "Nobody has used the road since, and grass has grown over it.", "The company may build more of these machines if the tests go well.",
         "For this the water is heated first and then left to cool for a while.", "Our way led through a wood, over a bridge and past your mill."]
PLAIN = ["p", "p", "div", "div|p", "div|div", "section|p"]


def _path(spec: str) -> tuple[str, ...]:
    return tuple(x for element in spec.split("|") if element
                 for x in _entry(element.partition(" ")[0], element.partition(" ")[2]))


def _marks(specs: list[str]) -> set[str]:
    return {x for spec in specs for x in _path(spec)}


_NEUTRAL = _marks(INNER + PLAIN + ["h1", "section", "article|header"]) - {"article"}
_STORY_MARKS = _marks(CONTENT) - _NEUTRAL
_OTHER_MARKS = _marks([spec for specs in OTHER.values() for spec in specs]) - _NEUTRAL - _STORY_MARKS


def is_story(block: Block) -> bool | None:
    """Whether the tags around a block mark it as part of the story or as something else; None if they do neither."""
    if not _OTHER_MARKS.isdisjoint(block.path):
        return False
    return None if _STORY_MARKS.isdisjoint(block.path) else True


def layouts(found: list[str], number: int = LAYOUTS, seed: int = SEED,
            others: list[str] | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Invented page layouts over texts of stories and ``others``: features and labels of their blocks."""
    rng = np.random.default_rng(seed)
    found = [*found, *PHRASES]
    short = [t for t in found if len(t.split()) <= 12]
    pages, labels = [], []

    def pick(rows: list[str]) -> str:
        return rows[rng.integers(len(rows))]

    for _ in range(number):
        rows: list[tuple[Block, int]] = []

        def add(spec: str, text: str, label: int, linked: bool = False) -> None:
            around = ("html", "body", *wrapper)
            rows.append((Block(text, (*around, *_path(spec)), len(text) if linked else 0), label))

        def other(kinds: list[str]) -> None:
            for kind in kinds:
                if rng.random() < 0.5:
                    spec, linked = pick(OTHER[kind]), kind in ("menu", "side") or rng.random() < 0.15
                    for _ in range(rng.integers(1, 9 if kind in ("menu", "comments", "side") else 3)):
                        text = pick(found if kind in ("comments", "advert", "foot") or rng.random() < 0.2 else short)
                        add(spec, pick(others) if others and rng.random() < 0.3 else text, 0, linked)

        def telling(around: str) -> None:
            if rng.random() < 0.25:
                kind, spec = TELLING[rng.integers(len(TELLING))], pick(PLAIN)
                for _ in range(rng.integers(1, 3)):
                    add(f"{around}|{spec}", " ".join(pick(kind) for _ in range(rng.integers(1, 8))), 0)

        wrapper = _path(pick(["", "", "", "div", 'div class="page wrapper"', 'div id="container"|div']))
        other([k for k in rng.permutation(["menu", "head", "notice", "advert", "side", "form"])])
        telling("")
        spec = pick(CONTENT)
        if rng.random() < 0.8:
            add(f"{spec}|{pick(['h1', 'h1', 'header|h1', 'h2'])}", pick(short if rng.random() < 0.7 else found), 1)
        for _ in range(rng.integers(1, 1 + pick([3, 10, 30]))):
            text = pick(found) if rng.random() < 0.8 else " ".join(pick(STORY) for _ in range(rng.integers(1, 8)))
            add(f"{spec}|{pick(INNER)}", text, 1, rng.random() < 0.03)
            if rng.random() < 0.03:
                add(f"{spec}|{pick(OTHER['advert'] + OTHER['notice'] + OTHER['side'])}", pick(found), 0, rng.random() < 0.3)
            if rng.random() < 0.05:  # text that stands in the container itself
                add(spec or "div", pick(found), 1)
            if rng.random() < 0.1:
                telling(spec)
        if rng.random() < 0.3:
            inside = pick(OTHER["comments"])
            for _ in range(rng.integers(1, 8)):
                add(f"{spec}|{inside}", pick(found), 0)
        telling("")
        other([k for k in rng.permutation(["comments", "side", "form", "notice", "advert"])] + ["foot"])
        pages.append(inputs([b for b, _ in rows]))
        labels.append(np.array([y for _, y in rows], np.float32))
    return pages, labels


def train(pages: DataFrame, page_id: str = "page_id", page: str = "html", max_pages: int = MAX_TRAINING_PAGES) -> Labeller:
    """Train on layouts over the texts of up to ``max_pages`` pages."""
    chosen = (pages.select(F.col(page_id).alias("page_id")).dropna().distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages))

    @F.arrow_udf("array<struct<text: string, story: boolean>>")
    def some(values: pa.Array) -> pa.Array:
        return pa.array([[{"text": b.text, "story": is_story(b)} for b in blocks(t)] for t in texts(values)],
                        pa.list_(pa.struct([("text", pa.string()), ("story", pa.bool_())])))

    rows = (pages.select(F.col(page_id).alias("page_id"), F.col(page).alias("html"))
            .join(F.broadcast(chosen), "page_id").select("page_id", some("html").alias("found")).collect())  # max_pages rows
    found = [b for r in sorted(rows, key=lambda r: (r.page_id, [b.text for b in r.found])) for b in r.found]
    stories = [b.text for b in found if b.story] or [b.text for b in found]
    return Labeller().fit(*layouts(stories, others=[b.text for b in found if b.story is False]))


def main_text(page: Column, model: Labeller) -> Column:
    """The content blocks of a page column, joined by blank lines."""

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        out: list[str] = []
        waiting: list[list[Block]] = []
        for page in texts(values):
            waiting.append(blocks(page))
            if len(waiting) == 64 or sum(map(len, waiting)) >= 4 * SLICE_BLOCKS:
                out += model.content(waiting)
                waiting = []
        out += model.content(waiting)
        return pa.array(out, pa.string())

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), train(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
