"""Main text extraction from web pages by two-pass, rule-based block classification.

The first pass classifies each block independently by length, link density and stop word density.
Long prose is labelled good, while link lists, keyword lists and boilerplate are bad. Short or
doubtful blocks stay unresolved until the second pass labels them from the nearest resolved blocks.

The rules are more lenient inside an article identified by the markup: low stop word density
leaves a block unresolved, since it may be code, a table or another language, and the article's
boundaries count as good neighbours.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from revspine.llm.corpus import sanitize_utf8
from revspine.llm.html_blocks import Block, Zone, parse_blocks

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he i in is it not of on or she that the their they this to "
    "was we were which will with you "
    "aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht sich "
    "sie sind und von war wie wird zu "
    "au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui sa se son sont "
    "sur un une "
    "al como con del el este ha las lo los más no o para pero por su sus una y".split()
)


class Label(Enum):
    """The classification of a block."""

    GOOD = auto()
    BAD = auto()
    DOUBTFUL = auto()
    SHORT = auto()


_FINAL_LABELS = Label.GOOD, Label.BAD


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters, and densities are fractions of a block."""

    short_length: int = 70
    prose_length: int = 150
    max_link_density: float = 0.45
    low_stop_density: float = 0.1
    prose_stop_density: float = 0.18
    least_article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def extract(self, html: str) -> str:
        """Return the text of a page's good blocks in document order, one per line."""
        blocks = [
            block
            for block in parse_blocks(html)
            if block.zone in (Zone.PAGE, Zone.ARTICLE)
        ]
        good_blocks = [
            block
            for zone, zone_blocks in groupby(blocks, key=lambda block: block.zone)
            for block in self._good(
                list(zone_blocks),
                edge=Label.GOOD if zone is Zone.ARTICLE else Label.BAD,
            )
        ]
        full_text = "\n".join(block.text for block in good_blocks)
        article_text = "\n".join(
            block.text for block in good_blocks if block.zone is Zone.ARTICLE
        )
        # Drop text outside the article, unless the article is such a small share that the markup is probably wrong.
        return (
            article_text
            if len(article_text) >= self.least_article_share * len(full_text)
            else full_text
        )

    def judge(self, block: Block) -> Label:
        """Classify a block independently of its neighbours (first pass)."""
        if block.link_density > self.max_link_density and not (
            block.is_heading and block.zone is Zone.ARTICLE
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.prose_stop_density
            and len(block.text) >= self.prose_length
        ):
            return Label.GOOD
        return (
            Label.DOUBTFUL
            if stop_density >= self.low_stop_density or block.zone is Zone.ARTICLE
            else Label.BAD
        )

    def _good(self, blocks: Sequence[Block], edge: Label) -> Iterator[Block]:
        """Yield the good blocks among consecutive blocks of one zone (second pass).

        ``edge`` is the label assumed beyond both ends. A doubtful block needs one good neighbour, and
        a heading needs good text after it. Once those are resolved, any other short block needs two
        good neighbours, or just one if it is inside an article.
        """
        labels = list(map(self.judge, blocks))
        for index, (block, prev_is_good, next_is_good) in enumerate(
            zip(blocks, *_flag_good_neighbours(labels, edge))
        ):
            if labels[index] is Label.DOUBTFUL:
                labels[index] = (
                    Label.GOOD if prev_is_good or next_is_good else Label.BAD
                )
            elif labels[index] is Label.SHORT and block.is_heading and next_is_good:
                labels[index] = Label.GOOD
        for block, label, prev_is_good, next_is_good in zip(
            blocks, labels, *_flag_good_neighbours(labels, edge)
        ):
            has_good_context = (
                (prev_is_good or next_is_good)
                if block.zone is Zone.ARTICLE
                else (prev_is_good and next_is_good)
            )
            if label is Label.GOOD or (label is Label.SHORT and has_good_context):
                yield block


def extract_main_text(
    html_column: str = "html", rules: BlockRules = BlockRules()
) -> Column:
    """Extract the main text of each full page, removing menus, notices, ads, forms, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A null page, or one with no good blocks, produces an empty string. Rows are
    processed independently, with no shuffle and no dependency on other columns.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (rules.extract(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract(sanitize_utf8(html_column))


def _flag_good_neighbours(
    labels: Sequence[Label], edge: Label
) -> tuple[list[bool], list[bool]]:
    """Return two lists flagging whether each block's previous and next resolved blocks are good."""

    def flag_good_predecessors(ordered_labels: Sequence[Label]) -> list[bool]:
        forward_filled = accumulate(
            ordered_labels,
            lambda last, label: label if label in _FINAL_LABELS else last,
            initial=edge,
        )
        return [label is Label.GOOD for label in forward_filled][:-1]

    return flag_good_predecessors(labels), flag_good_predecessors(labels[::-1])[::-1]
