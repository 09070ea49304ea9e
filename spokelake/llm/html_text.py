"""Extract the main text of web pages with two-pass block classification.

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves ambiguous blocks from their nearest good or bad neighbours. Both passes use
semantic markup, such as ``<nav>`` or ``<article>``, as a signal.
"""

import enum
import html
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spokelake.llm import arrays, runtime
from spokelake.llm.tables import with_struct_fields

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his i if in is it not of on or she that
    the their they this to was we were which will with you
    als am auch auf aus das dem den der des die ein eine einen er es für im ist mit nicht sich sie
    sind und von wir zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    """.split())

# HTML tags, grouped by how the extractor handles them.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset("article div main section td".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th".split())

# Keywords in a class, id or role that identify boilerplate and article content, respectively.
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget
    """.split())
_ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)

# Every alternative can also terminate at end of input, so malformed markup never backtracks.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_LAYOUT_MODIFIER = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_RESULT_SCHEMA = "text string, n_chars long, n_blocks long, n_blocks_kept long"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``, overwriting same-named columns.

    Retained blocks appear in page order, separated by a blank line. Character references are
    decoded, and whitespace within a block is collapsed to one space. ``n_chars`` counts the text's
    code points; ``n_blocks`` and ``n_blocks_kept`` count the total and retained blocks. Null or
    empty html produces empty text. Unclosed elements end with their parent or with the page.
    """

    def extract_blocks(documents: pa.Array) -> pa.Array:
        texts, block_counts, kept_counts = [], [], []
        for document in documents.to_pylist():
            blocks = list(_Segmenter().blocks(document))
            main_blocks = _select_main_blocks(blocks, rules)
            texts.append("\n\n".join(main_blocks))
            block_counts.append(len(blocks))
            kept_counts.append(len(main_blocks))
        lengths = [len(text) for text in texts]
        return arrays.struct(
            text=texts,
            n_chars=lengths,
            n_blocks=block_counts,
            n_blocks_kept=kept_counts,
        )

    return with_struct_fields(
        pages,
        runtime.make_text_udf(pages.sparkSession, extract_blocks, _RESULT_SCHEMA)(
            "html"
        ),
    )


class _Context(NamedTuple):
    """State inherited from the enclosing elements.

    ``container`` identifies the nearest container by its offset; ``furniture`` flags boilerplate.
    """

    container: int = 0
    unseen: bool = False
    furniture: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False


class _Block(NamedTuple):
    text: str
    link_density: float
    context: _Context


def _enter_element(
    parent: _Context, tag: str, raw_attrs: str, position: int
) -> _Context:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = (name for name in names if not _LAYOUT_MODIFIER.search(name))
    boilerplate_markers = {
        word for name in semantic_names for word in re.split("[-_]", name)
    } & _BOILERPLATE_NAMES
    boilerplate_markers |= {tag} & _BOILERPLATE_TAGS
    if parent.article:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    is_main = tag == "main" or attrs.get("role") == "main"
    is_page_wrapper = is_main or tag in ("html", "body")
    is_hidden = (
        "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return _Context(
        container=(
            position
            if boilerplate_markers or tag in _CONTAINER_TAGS
            else parent.container
        ),
        unseen=parent.unseen
        or tag in _INVISIBLE_TAGS
        or (is_hidden and not is_page_wrapper),
        furniture=not is_page_wrapper
        and (parent.furniture or bool(boilerplate_markers)),
        article=parent.article
        or is_main
        or not _ARTICLE_NAMES.isdisjoint([tag, *names]),
        heading=parent.heading or tag in _HEADING_TAGS,
        link=parent.link or (tag == "a" and "href" in attrs),
    )


class _Segmenter:
    """Splits a page into blocks in a single pass, without building a DOM tree."""

    def __init__(self) -> None:
        self._open = [("", _Context())]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Context]] = []
        self._after_break = False

    def blocks(self, page: str) -> Iterator[_Block]:
        position = int(page.startswith("\ufeff"))
        while markup := _MARKUP.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                yield from self._end_block()
            if tag == "br":
                self._add_text(" ")
                self._after_break = True
            elif markup["closing"]:
                self._close(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(page, position).end()
            elif tag and tag not in _VOID_TAGS:
                self._begin(tag, markup["attributes"], position)
        self._add_text(page[position:])
        yield from self._end_block()

    def _begin(self, tag: str, raw_attrs: str, position: int) -> None:
        if tag in _BLOCK_TAGS and not self._open_counts["button"]:
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and tag == self._open[-1][0]:
            self._close(tag)
        if tag not in _INVISIBLE_TAGS or not raw_attrs.endswith("/"):
            self._open.append(
                (tag, _enter_element(self._open[-1][1], tag, raw_attrs, position))
            )
            self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _add_text(self, raw_text: str) -> None:
        context = self._open[-1][1]
        if raw_text and not context.unseen:
            self._pieces.append(
                (html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text)), context)
            )
            self._after_break &= raw_text.isspace()

    def _end_block(self) -> Iterator[_Block]:
        fragments, self._pieces = self._pieces, []
        # Remove boilerplate embedded in a paragraph, such as an inline ad.
        if any(text.strip() and not context.furniture for text, context in fragments):
            fragments = [
                (text, context) for text, context in fragments if not context.furniture
            ]
        if words := "".join(text for text, _ in fragments).split():
            link_words = "".join(
                text for text, context in fragments if context.link
            ).split()
            first_context = next(context for text, context in fragments if text.strip())
            yield _Block(
                " ".join(words),
                sum(map(len, link_words)) / sum(map(len, words)),
                first_context,
            )


class _Label(enum.Enum):
    GOOD = enum.auto()
    BAD = enum.auto()
    NEAR_GOOD = enum.auto()
    SHORT = enum.auto()


def _classify_block(block: _Block, rules: BlockRules) -> _Label:
    if block.context.furniture:
        return _Label.BAD
    is_headline = block.context.article and block.context.heading
    if block.link_density > rules.max_link_density and not is_headline:
        return _Label.BAD
    if len(block.text) < rules.short_length:
        return _Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return _Label.GOOD
    # Articles can also contain lists, code and languages that the stop words do not cover.
    is_near_good = stop_density >= rules.low_stop_density or block.context.article
    return _Label.NEAR_GOOD if is_near_good else _Label.BAD


class _Neighbour(NamedTuple):
    good: bool
    container: int | None = None


def _find_preceding_neighbours(
    labelled: Iterable[tuple[_Block, _Label]], boundary: _Neighbour
) -> list[_Neighbour]:
    """Return each block's nearest preceding good or bad neighbour, defaulting to ``boundary``."""
    neighbours, nearest = [], boundary
    for block, label in labelled:
        neighbours.append(nearest)
        if label in (_Label.GOOD, _Label.BAD):
            nearest = _Neighbour(label is _Label.GOOD, block.context.container)
    return neighbours


def _inherits_good(block: _Block, before: _Neighbour, after: _Neighbour) -> bool:
    """Return whether a short block inherits the good label from its neighbours.

    Neighbours in the same container take precedence. A heading followed by good text is good.
    """
    same_container = [
        neighbour
        for neighbour in (before, after)
        if neighbour.container == block.context.container
    ]
    all_good = all(neighbour.good for neighbour in same_container or (before, after))
    return all_good or (block.context.heading and after.good)


def _select_main_blocks(blocks: list[_Block], rules: BlockRules) -> list[str]:
    article_blocks = [
        block
        for block in blocks
        if block.context.article and not block.context.furniture
    ]
    # If an article is marked up, use only its blocks and treat its boundaries as good neighbours.
    labelled = [
        (block, _classify_block(block, rules)) for block in article_blocks or blocks
    ]
    boundary = _Neighbour(good=bool(article_blocks))
    no_good_blocks = all(label is not _Label.GOOD for _, label in labelled)
    for ambiguous_label in (_Label.NEAR_GOOD, _Label.SHORT):
        neighbours = zip(
            _find_preceding_neighbours(labelled, boundary),
            _find_preceding_neighbours(reversed(labelled), boundary)[::-1],
        )
        for i, ((block, label), (before, after)) in enumerate(
            zip(labelled, neighbours)
        ):
            if label is not ambiguous_label:
                continue
            if ambiguous_label is _Label.NEAR_GOOD:
                is_good = before.good or after.good or no_good_blocks
            elif article_blocks:
                is_good = before.good or after.good
            else:
                is_good = _inherits_good(block, before, after)
            labelled[i] = block, _Label.GOOD if is_good else _Label.BAD
    return [block.text for block, label in labelled if label is _Label.GOOD]
