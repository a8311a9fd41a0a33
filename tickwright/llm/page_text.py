"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  A linear classifier scores each block as
content or boilerplate, and its score is the capacity of the block's edge to the
content or the boilerplate terminal.  Blocks next to each other on the page, or
close in the document tree, are joined by edges that make it dear to label them
apart.  The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.frames import spread_small_input
from tickwright.llm.frames import text_slices

# Elements whose text is never shown as such.
UNSEEN = (
    "script|style|noscript|template|head|title|svg|annotation-xml|annotation|iframe|object|canvas|select|button|textarea"
)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>.*?(?:</\1\s*>|(?=<body\b)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|</?[a-z!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody"
    " tfoot thead tr ul".split()
)
SPACED = frozenset(["br", "td", "th"])
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_BLOCK = frozenset(["p"])
# Elements whose end tag may be left out: what they end when they begin, and the elements that they look no further than.
ENDS = {
    "li": (["li"], ["ul", "ol", "menu"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]), "tr": (["tr"], ["table"]),
    "thead": (["thead", "tbody", "tfoot", "caption"], ["table"]), "tbody": (["thead", "tbody", "tfoot", "caption"], ["table"]),
    "tfoot": (["thead", "tbody", "tfoot", "caption"], ["table"]),
}

# What element names and words in class, id or role say about everything inside.
ELEMENT_SCORES = {
    "article": 3.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "dialog": -8.0,
}
HEADER_SCORE = -8.0  # outside of an article
NAME_SCORES = {
    -8.0: "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo promoted promotion recommended related reply replies search share sharing"
    " sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget",
    2.0: "article body content entry main post story text",
}
WORD_SCORES = {word: score for score, words in NAME_SCORES.items() for word in words.split()}
# Names such as has-sidebar, no-comments or content-sidebar-wrap tell of what an element lacks or holds, not what it is.
OTHER_NAMES = re.compile(r"\b(?:no|has|with|without|hide|show)[-_][\w-]+|[\w-]*(?:wrap|wrapper|container|layout)\b")
LEAST_CONTEXT, MOST_CONTEXT = -3.5, 3.0  # long sentences without links outweigh either
ELSEWHERE = 0.1  # share of an element's text that marked content outside of it must reach to count

LINK_SCORE = -6.0  # for a block that is all links
LENGTH_SCORE = 0.8  # for each doubling of the words beyond eight
SENTENCE_SCORE = 0.5
PROSE_WORDS = 10  # of a block that makes what surrounds it a story
PROSE_SCORE = 2.5  # for a block that only prose surrounds
PROSE_FADES = (1.0, 1.0, 0.75, 0.5)  # with prose directly in the block's own element, in that around it, and so on
NOTICE = re.compile(r"©|\(c\) ?\d{4}|\bcopyright\b|\ball rights reserved\b", re.I)
NOTICE_SCORE = -4.0  # for a block too short to be prose that states rights
NEXT_EDGE = 1.2
TREE_EDGE = 0.6
SCALE = 1000

SCHEMA = "page_id long, url string, text string, n_chars long, n_blocks int, n_kept int"


@dataclass(slots=True)
class Block:
    """A text, its element, how many characters are links, and the scores of what it lies in and of the prose around it."""

    text: str
    element: int
    linked: int
    context: float = 0.0
    prose: float = 0.0

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1


@dataclass(slots=True)
class Tree:
    """The block elements of a page in order: the one around each, its depth, its own score, and if it lies in content."""

    around: list[int]
    depths: list[int]
    scores: list[float]
    content: list[bool]

    def add(self, around: int, score: float) -> int:
        self.around.append(around)
        self.depths.append(self.depths[around] + 1)
        self.scores.append(score)
        self.content.append(self.content[around] or score > 0)
        return len(self.around) - 1

    def distance(self, a: int, b: int) -> int:
        """Steps between two elements.  Over all blocks in order these add up to a walk around the tree."""
        steps = 0
        while a != b:
            if self.depths[a] < self.depths[b]:
                a, b = b, a
            a = self.around[a]
            steps += 1
        return steps

    def totals(self, amounts: list[int]) -> list[int]:
        """The amounts of each element and all elements inside it."""
        sums = amounts[:]
        for e in range(len(sums) - 1, 0, -1):
            sums[self.around[e]] += sums[e]
        return sums


def element_score(tag: str, attributes: str, in_content: bool) -> float:
    """What an element's own name, class, id and role say about its text."""
    own = ELEMENT_SCORES.get(tag, 0.0)
    if tag == "header" and not in_content:
        own = HEADER_SCORE
    if attributes and tag not in ("html", "body"):
        names = OTHER_NAMES.sub(" ", " ".join(NAMES.findall(attributes)).lower())
        told = [WORD_SCORES[w] for w in re.findall(r"[a-z]+", names) if w in WORD_SCORES]
        if told:
            own = min(own, *told) if min(told) < 0 else max(own, *told) if own >= 0 else own
    return own


def set_surroundings(blocks: list[Block], tree: Tree) -> None:
    """Give each block the bounded sum of the scores of its elements, from the outermost in, and that of the prose around it.

    A negative score does not count for an element that holds most of the page's
    text, unless other text is marked as content: such an element wraps the page.
    Prose counts by its share of the text in the elements next around the block that
    hold it directly.  So headings, lists and short paragraphs go with the story they
    stand in, but not with a story in the box beside theirs.
    """
    size = len(tree.around)
    held, marked, prose = [0] * size, [0] * size, [0] * size
    for block in blocks:
        length = len(block.text)
        held[block.element] += length
        marked[block.element] += length * tree.content[block.element]
        prose[tree.around[block.element]] += (length - block.linked) * (block.words >= PROSE_WORDS)
    held, marked = tree.totals(held), tree.totals(marked)
    contexts = [0.0] * size
    for e in range(1, size):
        own = tree.scores[e]
        wraps = own < 0 and 2 * held[e] > held[0] and marked[0] - marked[e] <= ELSEWHERE * held[e]
        contexts[e] = max(LEAST_CONTEXT, min(MOST_CONTEXT, contexts[tree.around[e]] + (0.0 if wraps else own)))
    for block in blocks:
        block.context = contexts[block.element]
        e = block.element
        for fade in PROSE_FADES if block.context >= 0 else ():
            block.prose = max(block.prose, PROSE_SCORE * fade * prose[e] / held[e])
            e = tree.around[e]


def text_blocks(page: str) -> tuple[list[Block], Tree]:
    """The blocks of a page in order, with white space joined and character references decoded, and its elements."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = at = 0
    stack: list[tuple[str, int]] = [("", 0)]
    opened: Counter[str] = Counter()
    tree = Tree([0], [0], [0.0], [False])

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, stack[-1][1], min(linked, len(text))))
            parts.clear()
        linked = 0

    def end(tags: Collection[str], within: Collection[str] = ()) -> None:
        """End the innermost open element of these tags, and all inside it, unless one of ``within`` comes first."""
        if any(opened[tag] for tag in tags):
            depth = len(stack) - 1
            while stack[depth][0] not in tags and stack[depth][0] not in within:
                depth -= 1
            if stack[depth][0] in tags:
                opened.subtract(tag for tag, _ in stack[depth:])
                del stack[depth:]

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        elif tag in SPACED:
            parts.append(" ")
        if tag == "a":
            links = 0 if found[2] else 1
        elif found[2]:
            end([tag])
        elif tag in BLOCKS and tag not in EMPTY:
            if stack[-1][0] in CLOSED_BY_BLOCK:
                end([stack[-1][0]])
            if tag in ENDS:
                end(*ENDS[tag])
            around = stack[-1][1]
            stack.append((tag, tree.add(around, element_score(tag, found[4], tree.content[around]))))
            opened[tag] += 1
    parts.append(page[at:])
    close()
    set_surroundings(blocks, tree)
    return blocks, tree


def block_score(block: Block) -> float:
    """The classifier: positive for content."""
    sentence = SENTENCE_SCORE * (block.text[-1] in ".!?:…\"'”»)")
    length = LENGTH_SCORE * min(4.0, math.log2(block.words / 8))
    notice = NOTICE_SCORE * (block.words < 2 * PROSE_WORDS and NOTICE.search(block.text) is not None)
    return block.context + block.prose + length + sentence + notice + LINK_SCORE * block.linked / len(block.text)


def smoothness(blocks: list[Block], tree: Tree) -> list[dict[int, int]]:
    """Edges of each block: to its neighbours on the page, and to the last block under the same parent."""
    edges: list[dict[int, int]] = [{} for _ in blocks]
    last: dict[int, int] = {}

    def join(a: int, b: int, weight: float) -> None:
        edges[a][b] = edges[b][a] = edges[a].get(b, 0) + round(SCALE * weight)

    for i, block in enumerate(blocks):
        parent = tree.around[block.element]
        if i:
            join(i - 1, i, NEXT_EDGE / (1 + tree.distance(tree.around[blocks[i - 1].element], parent)))
        if (near := last.get(parent)) is not None:
            join(near, i, TREE_EDGE)
        last[parent] = i
    return edges


def content_side(scores: list[int], edges: list[dict[int, int]]) -> list[bool]:
    """The content side of the minimum cut, by augmenting paths.

    Flow from a block's surplus goes to the nearest block with room.  When no such
    block can be reached, all that was reached is content for good: no later path
    can lead through it.
    """
    left = scores[:]
    content = [False] * len(scores)
    for start, score in enumerate(scores):
        while score > 0 and left[start] > 0 and not content[start]:
            came = {start: start}
            queue, end = deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, room in edges[a].items():
                    if room > 0 and b not in came and not content[b]:
                        came[b] = a
                        if left[b] < 0:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(edges[a][b] for b, a in zip(path, path[1:], strict=False)))
            for b, a in zip(path, path[1:], strict=False):
                edges[a][b] -= flow
                edges[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_blocks(page: str) -> tuple[list[str], int]:
    """The texts of a page's content blocks, and the number of all its blocks."""
    blocks, tree = text_blocks(page)
    scores = [round(SCALE * block_score(b)) for b in blocks]
    kept = content_side(scores, smoothness(blocks, tree))
    return [b.text for b, keep in zip(blocks, kept, strict=True) if keep], len(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars, n_blocks, n_kept): the content blocks of each page, one to a line.

    A null, empty or wholly boilerplate page has an empty text.  Markup that is cut
    off or never closed is read as far as it goes.  Rows are judged one by one, so
    repeated rows get equal results; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [main_blocks(page or "") for page in batch.column("html").to_pylist()]
            texts = ["\n".join(kept) for kept, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([n for _, n in found], pa.int32()),
                    pa.array([len(kept) for kept, _ in found], pa.int32()),
                ],
                ["page_id", "url", "text", "n_chars", "n_blocks", "n_kept"],
            )

    return spread_small_input(pages.select("page_id", "url", "html")).mapInArrow(extract, SCHEMA)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
