"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A page is read into its leaf blocks: stretches of text not cut by a block-level
tag, each with the elements around it.  The field labels the sequence of blocks
as article text or not, from the names, classes and ids of the surrounding
elements and from the text itself, and a label also depends on the one before.

It learns from labelled pages.  ``compose_pages`` makes them: it sets texts of
the collection into layouts whose parts (menu, advert, comments, article and so
on) are known, under the element names and classes in common use for each part.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept

SAMPLE_PAGES = 300
SAMPLE_CHARS = 200_000
EPOCHS = 12

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript title textarea select svg math iframe object".split())
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")

#: Markup in common use for the parts of a page; {} takes the part's blocks.
PARTS = {
    "menu": ["<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="navigation">{}</div>',
             '<div class="breadcrumbs">{}</div>', '<ul class="navbar nav">{}</ul>', '<div class="toolbar">{}</div>'],
    "header": ["<header>{}</header>", '<div id="header">{}</div>', '<div class="masthead top">{}</div>', '<div role="banner">{}</div>'],
    "sidebar": ["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="related widget">{}</div>',
                '<div role="complementary">{}</div>', '<div class="share social">{}</div>'],
    "notice": ['<div class="cookie notice">{}</div>', '<div role="alert">{}</div>', '<div class="consent banner">{}</div>',
               '<div class="cookies popup">{}</div>', '<div class="modal dialog">{}</div>', '<div class="warning disclaimer">{}</div>'],
    "advert": ['<div class="ad">{}</div>', '<div class="advert sponsored">{}</div>', '<div class="ads promo">{}</div>',
               '<div class="advertisement">{}</div>', '<div class="sponsor promotion">{}</div>'],
    "form": ["<form>{}</form>", '<form class="newsletter subscribe">{}</form>', '<div class="search login">{}</div>',
             "<form><label>{}</label><button>Go</button></form>"],
    "comments": ['<section id="comments">{}</section>', '<div class="comment">{}</div>', '<ol class="comments replies">{}</ol>',
                 '<div class="discussion responses">{}</div>', '<div class="reader reply">{}</div>'],
    "footer": ["<footer>{}</footer>", '<div id="footer">{}</div>', '<div class="copyright legal">{}</div>', '<div role="contentinfo">{}</div>'],
    "article": ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="main">{}</div>',
                '<div class="post body entry">{}</div>', '<main><article class="story text">{}</article></main>', '<div role="main">{}</div>'],
}
#: What articles hold besides paragraphs: the element around, and each part in it.
PASSAGES = [
    ("<ul>{}</ul>", "<li>{}</li>"), ("<ol>{}</ol>", "<li>{}</li>"), ("<ul>{}</ul>", "<li><p>{}</p></li>"),
    ("<ul>{}</ul>", '<li><a href="#">{}</a></li>'), ("<ol>{}</ol>", '<li>{} <a href="#">link</a></li>'),
    ("<table>{}</table>", "<tr><th>Row</th><td>{}</td></tr>"), ("<dl>{}</dl>", "<dt>Term</dt><dd>{}</dd>"),
    ("<blockquote>{}</blockquote>", "{}"), ("<blockquote>{}</blockquote>", "<p>{}</p>"), ("<pre>{}</pre>", "{}"),
    ("<h2>{}</h2>", "{}"), ("<h3>{}</h3>", "{}"), ("<figure>{}</figure>", "<figcaption>{}</figcaption>"),
]
_OUTSIDE = [part for part in PARTS if part != "article"]


def leaf_blocks(html: str) -> list[tuple[str, list[tuple[str, frozenset[str]]], int]]:
    """Blocks of a page in order: the text, the open elements (name, class and id words), characters in links.

    Character references are decoded, white space becomes single spaces.
    Unclosed and misnested tags are read as browsers do: a block-level tag ends
    an open paragraph, a list item ends the one before.
    """
    blocks = []
    path: list[tuple[str, frozenset[str]]] = []
    pieces: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((text, [e for e in path if e[0] not in INLINE], linked))
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(path) - 1, -1, -1):
            if path[depth][0] in names:
                del path[depth:]
                return
            if path[depth][0] in within:
                return

    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            if any(e[0] == "a" for e in path):
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        ends, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in VOID:
            if name == "hr":
                flush()
            elif name in ("br", "wbr"):
                pieces.append(" " if name == "br" else "")
            continue
        if name in HIDDEN and not ends:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in INLINE:
            flush()
        if ends:
            close((name,))
            continue
        if name == "li":
            close(("li",), ("ul", "ol"))
        elif name in ("td", "th", "tr"):
            close(("td", "th") if name != "tr" else ("tr",), ("table",))
        elif name not in INLINE:
            close(("p",), ("div", "article", "section", "td", "li"))
        words = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        path.append((name, frozenset(_NAME_WORD.findall(words))))
    flush()
    return blocks


def block_features(block: tuple[str, list[tuple[str, frozenset[str]]], int]) -> list[str]:
    """What the field sees of a block: elements around it, nearest ones again, and its text."""
    text, path, linked = block
    names = {f"in {tag}" for tag, _ in path} | {f"as {word}" for _, words in path for word in words}
    near = {f"near {tag}" for tag, _ in path[-2:]} | {f"near as {word}" for _, words in path[-2:] for word in words}
    return [
        "any",
        *names,
        *near,
        f"length {min(8, int(math.log2(len(text) + 1)))}",
        f"links {min(4, 4 * linked // max(1, len(text)))}",
        "sentence" if text[-1] in ".!?…:\"”»" else "no sentence",
    ]


class BlockField:
    """Weights of the features for article text, and scores for a label following another."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.follows = np.zeros((2, 2))

    def _scores(self, features: list[list[str]]) -> np.ndarray:
        get = self.weights.get
        return np.array([sum(get(name, 0.0) for name in names) for names in features])

    def train(self, pages: list[tuple[list[list[str]], list[int]]], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Raise the likelihood of the labels, page by page, with adaptive steps."""
        order, squares = random.Random(seed), defaultdict(lambda: 1e-2)
        follow_squares = np.full((2, 2), 1e-2)
        for _ in range(epochs):
            order.shuffle(pages)
            for features, labels in pages:
                marginal, pairs = self._marginals(self._scores(features))
                for names, label, p in zip(features, labels, marginal, strict=True):
                    gap = label - p
                    if abs(gap) > 1e-3:
                        for name in names:
                            squares[name] += gap * gap
                            self.weights[name] += 0.3 * gap / math.sqrt(squares[name]) - 1e-4 * self.weights[name]
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                gap = seen - pairs
                follow_squares += gap * gap
                self.follows += 0.3 * gap / np.sqrt(follow_squares)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: chance of article text per block, expected label pairs."""
        n = len(scores)
        own = np.exp(np.stack([np.minimum(0, -scores), np.minimum(0, scores)], axis=1))
        step = np.exp(self.follows - self.follows.max())
        ahead, behind = np.empty((n, 2)), np.ones((n, 2))
        ahead[0] = own[0] / own[0].sum()
        for i in range(1, n):
            ahead[i] = (ahead[i - 1] @ step) * own[i]
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            behind[i] = step @ (own[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        pairs = ahead[:-1, :, None] * step * (own[1:] * behind[1:])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)

    def decode(self, features: list[list[str]]) -> list[int]:
        """Most likely labels (Viterbi)."""
        if not features:
            return []
        (a, b), (c, d) = self.follows.tolist()
        scores = self._scores(features).tolist()
        no, yes, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((int(yes + c > no + a), int(yes + d > no + b)))
            no, yes = max(no + a, yes + c), max(no + b, yes + d) + score
        labels = [int(yes > no)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def compose_pages(texts: list[str], count: int, seed: int = 0) -> list[tuple[list[list[str]], list[int]]]:
    """Labelled pages: features and labels of their blocks, 1 for article text.

    Parts outside the article hold short or long texts, links or none; some
    stand inside the article's element, as adverts and comments often do.
    """
    choose = random.Random(seed)
    texts = texts or ["Text"]

    def passage(text: str) -> str:
        """Part of an article: mostly a paragraph, else one of ``PASSAGES`` with whole or short texts."""
        if choose.random() < 0.6:
            return f"<p>{escape(text)}</p>"
        outer, inner = choose.choice(PASSAGES)
        parts = [text, *choose.choices(texts, k=choose.randint(0, 5))] if inner != "{}" else [text]
        return outer.format("".join(inner.format(escape(t if choose.random() < 0.3 else t[: choose.randint(4, 60)])) for t in parts))

    def blocks(kind: str) -> str:
        many = choose.randint(1, 6)
        some = [choose.choice(texts) for _ in range(many)]
        if kind == "article":
            return f"<h1>{escape(some[0][:60])}</h1>" * choose.randint(0, 1) + "".join(map(passage, some))
        short = [escape(t if choose.random() < 0.3 else t[: choose.randint(4, 40)]) for t in some]
        if kind in ("menu", "sidebar", "header") and choose.random() < 0.7:
            return "<ul>" + "".join(f'<li><a href="#">{t}</a></li>' for t in short) + "</ul>"
        return "".join(f"<p>{t}</p>" for t in short) if choose.random() < 0.5 else " ".join(short)

    def dressed(kind: str) -> str:
        return choose.choice(PARTS[kind]).format(blocks(kind).replace("{", "").replace("}", ""))

    pages = []
    for _ in range(count):
        before, after = choose.sample(_OUTSIDE, choose.randint(0, 4)), choose.sample(_OUTSIDE, choose.randint(0, 4))
        inner = "".join(f"<i-part>{dressed(choose.choice(_OUTSIDE))}</i-part>" for _ in range(choose.choice((0, 0, 1, 2))))
        article = choose.choice(PARTS["article"]).replace("{}", blocks("article") + inner + "".join(f"<p>{escape(choose.choice(texts))}</p>" for _ in range(choose.randint(0, 2))))
        html = "".join(f"<i-part>{dressed(k)}</i-part>" for k in before) + article + "".join(f"<i-part>{dressed(k)}</i-part>" for k in after)
        found = leaf_blocks(f"<body>{html}</body>")
        labels = [int(all(tag != "i-part" for tag, _ in path)) for _, path, _ in found]
        plain = [(text, [e for e in path if e[0] != "i-part"], linked) for text, path, linked in found]
        pages.append(([block_features(b) for b in plain], labels))
    return pages


def train_field(pages: DataFrame, sample: int = SAMPLE_PAGES, seed: int = 0) -> BlockField:
    """Field trained on ``sample`` composed pages with texts of at most as many pages of the collection.

    Pages of over ``SAMPLE_CHARS`` characters are not learned from.
    """
    pages = pages.where((F.length("html") <= SAMPLE_CHARS) & F.col("page_id").isNotNull())
    ids = pages.select("page_id").distinct()
    chosen = kept(ids.orderBy(F.xxhash64(F.lit(seed), "page_id"), "page_id").limit(sample))
    found = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").limit(sample)
    texts = [text for row in found.collect() for text, _, _ in leaf_blocks(row["html"] or "")]
    field = BlockField()
    field.train(compose_pages(sorted(set(texts)), sample, seed))
    field.weights = dict(field.weights)
    return field


def main_text(html: str | None, field: BlockField) -> str:
    """Article text of one page, a block per line; empty for a null or empty page or one without an article."""
    found = leaf_blocks(html or "")
    labels = field.decode([block_features(block) for block in found])
    return "\n".join(text for (text, _, _), label in zip(found, labels, strict=True) if label)


def extract_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, repeated rows included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), field) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages, train_field(pages)).withColumn("n_chars", F.length("text").cast("long"))
