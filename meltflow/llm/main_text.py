"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node in one of three states: frame around the
text, main text, or clutter.  A node's tag, class and id words, the length of its own
text, the share of links in it and the state of its parent make the states likelier or
less likely.  Messages passed from the leaves to
the root and back give each node's marginals, and the text of nodes that are most
likely main text is kept.  The potentials are counted on labelled pages.

Defined cases: a null or empty page, or one without main text, has an empty text;
unclosed and stray tags are put right as browsers do for blocks; white space is that
of HTML, so a no-break space stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME, MAIN, CLUTTER = range(3)
#: A comment, tag or declaration; one that never ends reaches to the end of the page.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
PLAIN_SPACE = re.compile(r"[ \t\n\r\f\v]+")
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "noscript", "template", "iframe"}
#: Elements that only mark words within a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Blocks nested deeper belong to the last block at this depth, as in browsers.
MAX_DEPTH = 512
#: Own text of a block from which it counts as long.
LONG_TEXT = 80
_LONG, _SHORT = "words of a text " * 10, "a few words"
#: Pages made up for training; texts of one letter say nothing about length.  In ``state=`` stands each block's state: f, m or c; blocks without it take their parent's.
LABELLED_PAGES = [
    "<html state=f><head state=c><title>a</title><style>a</style></head><body><nav state=c><ul><li>a</li><li>a</li><li>a</li></ul></nav>"
    "<div class=ad state=c>a</div><article state=m><h1>a</h1><p>a</p><p>a</p><p>a</p><ul><li>a</li></ul></article><footer state=c>a</footer></body></html>",
    "<html state=f><head state=c><title>a</title></head><body><header state=c><div class=logo>a</div><div class=menu><ul><li>a</li><li>a</li></ul></div></header>"
    "<main><article state=m><h1>a</h1><p>a</p><blockquote>a</blockquote><div class='ad banner' state=c>a</div><p>a</p><h2>a</h2><p>a</p></article>"
    "<aside class=sidebar state=c><h3>a</h3><p>a</p><ul><li>a</li></ul></aside></main><section class=comments state=c><h3>a</h3><div class=comment><p>a</p></div><div class=comment><p>a</p></div></section>"
    "<footer state=c><p>a</p><ul><li>a</li></ul></footer></body></html>",
    "<html state=f><head state=c><title>a</title></head><body><div id=cookie class='cookie notice banner' state=c><p>a</p><button>a</button></div><div id=page class=wrapper>"
    "<div id=header class=header state=c>a</div><div id=nav class='nav navigation menu' state=c><ul><li>a</li><li>a</li></ul></div><div id=content class='content post entry' state=m><h1>a</h1><p>a</p><p>a</p><pre>a</pre>"
    "<table><tr><td>a</td><td>a</td></tr></table><figure>a<figcaption>a</figcaption></figure><form state=c>a<input></form></div><div id=sidebar class='sidebar widget related' state=c><h4>a</h4><p>a</p></div>"
    "<div id=comments class='comments discussion' state=c><ol><li>a<p>a</p></li><li>a<p>a</p></li></ol></div><div id=footer class='footer copyright' state=c><p>a</p></div></div></body></html>",
    "<html state=f><head state=c><title>a</title></head><body><header state=c><h1>a</h1><nav><ul><li>a</li></ul></nav></header><section class='alert notice' state=c><p>a</p></section>"
    "<main class=main state=m><h1>a</h1><section><h2>a</h2><p>a</p><p>a</p></section><section><h2>a</h2><p>a</p><ol><li>a</li><li>a</li></ol></section><aside state=c><p>a</p></aside><div class='share social' state=c>a</div></main>"
    "<form class='newsletter subscribe' state=c><p>a</p><input></form><footer state=c><div>a</div><nav><ul><li>a</li></ul></nav></footer></body></html>",
    "<html state=f><head state=c><title>a</title></head><body><div class='advert promo sponsored' state=c><p>a</p></div><article class='article story' state=m><header><h1>a</h1></header><div class='body text'><p>a</p><p>a</p><p>a</p>"
    "<dl><dt>a</dt><dd>a</dd></dl></div><footer state=c>a</footer><div class=comments state=c><p>a</p></div></article></body></html>",
    f"<html state=f><head state=c><title>a</title></head><body><h1 state=m>{_SHORT}</h1>" + f"<p state=m>{_LONG}</p>" * 4 + f"<p state=c><a>{_SHORT}</a></p></body></html>",
    f"<html state=f><head state=c><title>a</title></head><body><div state=c><a>{_SHORT}</a> <a>{_SHORT}</a></div><div><h2 state=m>{_SHORT}</h2>"
    + f"<div state=m>{_LONG}</div>" * 4 + f"</div><div state=c><ul><li><a>{_SHORT}</a></li><li><a>{_SHORT}</a></li></ul></div><div state=c>{_SHORT}</div></body></html>",
    f"<html state=f><head state=c><title>a</title></head><body><ul state=c><li><a>{_SHORT}</a></li><li><a>{_SHORT}</a></li></ul><div state=m><h1>{_SHORT}</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p></div>"
    f"<div class=comments state=c><p>{_LONG}</p><p>{_SHORT}</p></div><div class='cookie notice' state=c><p>{_LONG}</p></div><footer state=c><p>{_LONG}</p></footer></body></html>",
]


class Page(NamedTuple):
    """Nodes in page order with their parents; text pieces with their nodes."""

    parents: list[int]
    features: list[tuple[str, ...]]
    nodes: list[int]
    texts: list[str]


def read_page(page: str) -> Page:
    """Blocks and texts of a page; a space stands where a block or line ends."""
    parents, features, nodes, texts = [-1], [("tag:",)], [], []
    stack, names, at, n = [0], [""], 0, len(page)
    sizes, linked, link_depth = Counter(), Counter(), 0
    opened = Counter(names)

    def leave() -> str:
        """Close the innermost block."""
        stack.pop()
        name = names.pop()
        opened[name] -= 1
        return name

    def say(text: str) -> None:
        if text:
            size = len(text.strip())
            sizes[stack[-1]] += size
            if link_depth and len(stack) >= link_depth:
                linked[stack[-1]] += size
            nodes.append(stack[-1])
            texts.append(text)

    while at < n:
        token = TOKEN.search(page, at)
        if token is None:
            say(html.unescape(page[at:]))
            break
        say(html.unescape(page[at : token.start()]))
        at = token.end()
        name = token[2].lower() if token[2] else ""
        if name == "a":
            link_depth = 0 if token[1] else len(stack)
        if not name or name in INLINE:
            continue
        say(" ")
        if token[1]:
            while opened[name] and leave() != name:
                pass
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else n
            continue
        if name in VOID:
            continue
        if names[-1] == "p" or names[-1] in CLOSES.get(name, ()):
            leave()
        names.append(name)
        opened[name] += 1
        if len(stack) > MAX_DEPTH:
            stack.append(stack[-1])
            continue
        marks = " ".join(NAMED.findall(token[3])).lower() if token[3] else ""
        parents.append(stack[-1])
        features.append((f"tag:{name}", *dict.fromkeys(re.findall(r"[a-z]+", marks))))
        stack.append(len(parents) - 1)
    for node, size in sizes.items():
        if size > 1:
            kind = "links" if 2 * linked[node] > size else "long" if size >= LONG_TEXT else "short"
            features[node] += (f"text:{kind}",)
    return Page(parents, features, nodes, texts)


class Potentials(NamedTuple):
    """Log potentials: of each feature by state, of other features, and of parent and child states."""

    features: dict[str, np.ndarray]
    unseen: np.ndarray
    pairs: np.ndarray


def learn_potentials(pages: Iterable[str] = LABELLED_PAGES) -> Potentials:
    """Count features and parent-child states on pages labelled by ``state`` attributes."""
    seen: Counter = Counter()
    pairs = np.full((3, 3), 0.1)
    for page in pages:
        marked = re.sub(r"<(\w+)([^>]*?) ?\bstate=([fmc])", r"<\1\2 id=state\3", page)
        read = read_page(marked)
        states = [FRAME]
        for parent, features in zip(read.parents[1:], read.features[1:]):
            own = [f for f in features if f in ("statef", "statem", "statec")]
            states.append("fmc".index(own[0][-1]) if own else states[parent])
            pairs[states[parent], states[-1]] += 1
            seen.update((f, states[-1]) for f in features if f not in own)
    names = {f for f, _ in seen}
    counts = {f: np.array([seen[f, s] for s in range(3)]) + 0.05 for f in names}
    total = sum(counts.values())
    return Potentials({f: np.log(c / total) - np.log(c.sum() / total.sum()) for f, c in counts.items()}, np.zeros(3), np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def marginals(parents: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log marginals of every node's states, up to a constant per node.

    ``parents`` come before their children, and roots have -1.  All nodes of one
    depth pass their messages together.
    """
    depth = np.zeros(len(parents), np.int64)
    level = np.flatnonzero(parents < 0)
    levels = [level]
    order = np.argsort(parents, kind="stable")
    held = parents[order]
    while True:
        a, b = np.searchsorted(held, level), np.searchsorted(held, level, "right")
        sizes = b - a
        if not sizes.sum():
            break
        level = order[np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        levels.append(level)
    up = own.copy()
    sent = np.zeros_like(own)
    for level in reversed(levels[1:]):
        sent[level] = np.logaddexp.reduce(up[level][:, None, :] + pairs[None], axis=2)
        np.add.at(up, parents[level], sent[level])
    both = up.copy()
    for level in levels[1:]:
        rest = both[parents[level]] - sent[level]
        rest -= rest.max(axis=1, keepdims=True)
        both[level] = up[level] + np.logaddexp.reduce(rest[:, :, None] + pairs[None], axis=1)
    return both


def extract(pages: list[str], model: Potentials) -> list[str]:
    """Main text of each page."""
    read = [read_page(page) for page in pages]
    starts = np.cumsum([0, *(len(r.parents) for r in read)])
    parents = np.concatenate([np.where(np.array(r.parents) < 0, -1, np.array(r.parents) + s) for r, s in zip(read, starts)])
    known: dict[tuple[str, ...], np.ndarray] = {}
    for r in read:
        for f in r.features:
            if f not in known:
                known[f] = sum((model.features.get(x, model.unseen) for x in f), np.zeros(3))
    own = np.array([known[f] for r in read for f in r.features])
    own[starts[:-1]] = [0.0, -20.0, -20.0]
    main = marginals(parents, own, model.pairs).argmax(axis=1) == MAIN
    out = []
    for r, s in zip(read, starts):
        text = "".join(t if main[s + k] else " " for k, t in zip(r.nodes, r.texts))
        out.append(PLAIN_SPACE.sub(" ", text).strip(" "))
    return out


def main_texts(pages: DataFrame, model: Potentials, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every page."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                texts = extract([h or "" for h in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "url": part.column("url"), "text": texts,
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                })

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
