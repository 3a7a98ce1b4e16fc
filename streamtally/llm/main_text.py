"""The main text of web pages: the run of words and tags with the highest sum of scores.

Words score for content and tags against it.  How much depends on where a word
stands and which tag it is, and is learned from pages that mark their article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.words import slices

#: Comments, elements whose content is never text, other tags with their attributes, and text.
TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|title|iframe|textarea)\b.*?(?:</\1\s*>|$)"
                    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|$)"""
                    r"|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "optgroup", "option", "picture", "q", "s", "samp", "select", "small", "source", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end where the next of their kind begins.
SELF_CLOSING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}
#: Parts of a page that are left out even where they stand inside the main text: elements, and names given to any element.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "select", "svg"}
ASIDE_NAMES = re.compile(r"ads?|advert\w*|banner|comments?|cookies?|footer|menu|nav\w*|notice|promo|share|sidebar|sponsor\w*")

#: Scores of words and tags in places that no labelled page has.
WORD, TAG = 1.0, -1.0
#: The least that any tag counts against content.
LEAST_TAG = -0.1


def tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """Kind of each text and tag, its text, its element and whether it stands in a part left out.

    The kind of a text is the innermost block around it, with its class, and
    whether it is a link; the kind of a tag is its name.  A closing tag also
    closes what was left open inside its element.
    """
    path: list[tuple[str, str, bool]] = []
    for match in TOKENS.finditer(page):
        _, closing, name, rest, text = match.groups()
        if text:
            block = next((full for tag, full, _ in reversed(path) if tag not in INLINE), "")
            link = any(tag == "a" for tag, _, _ in path[-3:])
            yield f"{block} a" if link else block, text, "", bool(path) and path[-1][2]
        elif name:
            name = name.lower()
            if closing:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), len(path))
                del path[at:]
            elif name not in VOID and not rest.endswith("/"):
                if name in SELF_CLOSING and any(tag == name for tag, _, _ in path[-2:]):
                    del path[max(i for i, (tag, _, _) in enumerate(path) if tag == name):]
                named = " ".join(filter(None, (part for found in NAMES.findall(rest) for part in found))).lower().split()
                aside = name in ASIDE_ELEMENTS or any(map(ASIDE_NAMES.fullmatch, named)) or bool(path) and path[-1][2]
                path.append((name, f"{name}.{named[0]}" if named else name, aside))
            yield f"<{closing}{name}>", "", name, False


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags inside and outside the article, for pages that have one article."""
    for batch in batches:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for page in batch["body"].to_pylist():
            inside = False
            for kind, text, name, _ in tokens(page):
                if name == "article":
                    inside = kind == "<article>"
                else:
                    counts[inside][kind] += len(text.split()) if text else 1
        kinds = sorted(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()),
                                          "inside": pa.array([counts[True][k] for k in kinds], pa.int64()),
                                          "outside": pa.array([counts[False][k] for k in kinds], pa.int64())})


def learn_scores(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = 2_000) -> dict[str, float]:
    """Scores of words and tags, from at most ``sample_pages`` pages that mark one article.

    A score is the log odds of standing inside the article, between -3 and 3.
    """
    marked = F.lower(F.col(html_col))
    chosen = (pages.filter((F.regexp_count(marked, F.lit("<article\\b")) == 1) & marked.contains("</article"))
              .select(F.col(id_col).alias("page_id")).orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages))
    sample = (pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("body"))
              .join(F.broadcast(chosen.distinct()), "page_id"))  # at most sample_pages ids
    kinds = (sample.select("body").mapInArrow(_count_kinds, "kind string, inside long, outside long")
             .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))
    scores = {}
    for kind, inside, outside in kinds.collect():
        odds = max(-3.0, min(3.0, math.log((inside + 0.5) / (outside + 0.5))))
        scores[kind] = min(odds, LEAST_TAG) if kind.startswith("<") else odds
    return scores


def main_text(page: str, scores: dict[str, float]) -> str:
    """The best contiguous region of a page as text: one line for each block."""
    found = list(tokens(page))
    best = total = 0.0
    start = first = end = 0
    for at, (kind, text, _, _) in enumerate(found):
        total += len(text.split()) * scores.get(kind, WORD) if text else scores.get(kind, TAG)
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, first, end = total, start, at + 1
    blocks = [[]]
    for _, text, name, aside in found[first:end]:
        if text and not aside:
            blocks[-1].append(text)
        elif name == "br":
            blocks[-1].append(" ")
        elif name and name not in INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _extract(scores: dict[str, float]):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                texts = [main_text(page or "", scores) for page in part["body"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"],
                                                  "text": pa.array(texts, pa.string()),
                                                  "n_chars": pa.array(map(len, texts), pa.int64())})
    return extract


def main_texts(pages: DataFrame, scores: dict[str, float], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends.  Of equally good regions the
    first counts.  Null and empty pages, and pages without content, have an
    empty text.  Repeated rows are read each; other columns are ignored.
    """
    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).alias("body"))
            .mapInArrow(_extract(scores), "page_id long, url string, text string, n_chars long"))
