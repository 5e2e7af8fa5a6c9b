"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block independently by its length, stop word density and link
density. In the second, blocks that were too short to classify inherit the label of their nearest
classified neighbors (based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web
Corpora", 2011).
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from duebook.llm.columns import text_or_empty
from duebook.llm.html_blocks import HEADINGS, Block, parse_blocks
from duebook.llm.html_outline import find_article_region
from duebook.llm.stop_words import PUNCTUATION, STOP_WORDS
from duebook.llm.tasks import with_arrow_columns

_SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»)」]*\Z")


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass."""

    # Blocks with a higher link density are bad; good blocks have at most half this density.
    max_link_density: float = 0.5
    # Minimum number of characters needed to classify a block by stop word density.
    long_chars: int = 150
    # Stop word densities: a long block is good at or above the first, and bad below the second.
    prose_stop_density: float = 0.15
    least_stop_density: float = 0.04
    stop_words: Collection[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Classify a block independently of its neighbors."""
        if block.link_density > self.max_link_density:
            return Label.BAD
        if block.link_density > self.max_link_density / 2:
            return Label.AMBIGUOUS
        if len(block.text) < self.long_chars:
            return Label.GOOD if block.place.block_tag == "h1" else Label.AMBIGUOUS
        words = block.text.lower().split()
        density = sum(
            word.strip(PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.prose_stop_density:
            return Label.GOOD
        return Label.AMBIGUOUS if density >= self.least_stop_density else Label.BAD


def _relabel_article_blocks(
    labeled_blocks: list[tuple[Block, Label]], rules: BlockRules
) -> list[tuple[Block, Label]]:
    """Relabel a marked article's bad blocks as ambiguous if they may legitimately lack stop words.

    This covers lists, tables, code, and sentences with the same layout as the article's prose. If
    the article has no prose, its language may be unsupported, so no block is rejected for low stop
    word density.
    """
    good_elements = (
        block.place for block, label in labeled_blocks if label is Label.GOOD
    )
    prose_families = {
        element.family for element in good_elements if element.block_tag != "h1"
    }
    first_listing, last_listing = (labeled_blocks[i][0].place.listing for i in (0, -1))
    layout_cell = first_listing if first_listing == last_listing else 0

    def is_exempt(block: Block) -> bool:
        if block.link_density > rules.max_link_density:
            return False
        if not prose_families or block.place.listing not in (0, layout_cell):
            return True
        # An article may be truncated in the middle of its last sentence.
        is_truncated = block is labeled_blocks[-1][0] and block.text[0].isupper()
        is_sentence = is_truncated or bool(_SENTENCE_END.search(block.text))
        return is_sentence and block.place.family in prose_families

    return [
        (block, Label.AMBIGUOUS if label is Label.BAD and is_exempt(block) else label)
        for block, label in labeled_blocks
    ]


def _find_previous_classified(
    labeled_blocks: Iterable[tuple[Block, Label]], boundary_label: Label
) -> list[tuple[Block | None, Label]]:
    """Return each block's nearest unambiguous predecessor, or ``(None, boundary_label)``."""
    forward_filled = accumulate(
        labeled_blocks,
        lambda prev, curr: prev if curr[1] is Label.AMBIGUOUS else curr,
        initial=(None, boundary_label),
    )
    return list(forward_filled)[:-1]


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks, one per line.

    An ambiguous block between a good and a bad block is kept if it belongs with the good block or
    is a heading above it. The boundaries of a marked article count as good, all others as bad.
    """
    region = find_article_region(parse_blocks(html))
    boundary_label = Label.GOOD if region.is_marked else Label.BAD
    labeled_blocks = [(block, rules.label(block)) for block in region.blocks]
    if region.is_marked:
        labeled_blocks = _relabel_article_blocks(labeled_blocks, rules)

    def is_related_content(neighbor: tuple[Block | None, Label], block: Block) -> bool:
        other, label = neighbor
        return label is Label.GOOD and (
            other is None or region.belong_together(block, other)
        )

    lines = []
    neighbors = _find_previous_classified(labeled_blocks, boundary_label), reversed(
        _find_previous_classified(reversed(labeled_blocks), boundary_label)
    )
    for (block, label), above, below in zip(labeled_blocks, *neighbors):
        can_inherit_from_next = (
            above[1] is Label.GOOD or block.place.block_tag in HEADINGS
        )
        inherits_good = (
            can_inherit_from_next
            and below[1] is Label.GOOD
            or is_related_content(above, block)
            or is_related_content(below, block)
        )
        if label is Label.GOOD or label is Label.AMBIGUOUS and inherits_good:
            lines.append(block.text)
    return "\n".join(lines)


def _extract_text_batch(rules: BlockRules, pages: pa.Array) -> dict[str, list[str]]:
    return {"text": [extract_page_text(html, rules) for html in pages.to_pylist()]}


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's article, without menus, ads, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null, empty or has no article yields an empty string. Pages are
    processed independently, without a shuffle: duplicate rows get identical text, and empty input
    produces an empty result. Other columns pass through, including nulls, unless named ``text``.
    """
    content = make_valid_utf8(text_or_empty(html))
    return with_arrow_columns(
        pages, partial(_extract_text_batch, rules), "text STRING", content
    )
