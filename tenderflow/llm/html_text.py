"""Extract the main text from HTML pages using two-pass block classification.

The first pass classifies each block independently by link density, length and stop-word density.
The second pass resolves ambiguous blocks from their nearest ``GOOD`` or ``BAD`` neighbours. Where
semantic markup is available, boilerplate such as menus and comments is removed first, along with
everything outside the marked-up article.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.documents import make_text_udf
from tenderflow.llm.html_blocks import ARTICLE, HEADING_TAGS, MAIN, Block, parse_blocks
from tenderflow.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# Full headings of comment or related-article sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|replies|(leser)?kommentare?|commentaires?|comentarios?"
    r"|leave a (comment|reply)|related (articles|posts|stories))( \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions.

    Blocks marked up as content use ``max_content_link_density`` as their limit and can be kept
    without any stop words.
    """

    max_link_density: float = 0.33
    max_content_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text`` (one line per block) and its length, ``n_chars``.

    Existing columns with these names are overwritten and all others are preserved. Pages of any
    length or nesting depth are parsed in full, and malformed HTML is parsed on a best-effort basis.
    Null, empty and boilerplate-only pages produce an empty string. Returns one row per input row
    and does not shuffle.
    """
    extract_text_udf = make_text_udf(
        lambda htmls: [extract_page_text(html, rules) for html in htmls], "string"
    )
    extracted = pages.withColumn("text", extract_text_udf("html")).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the blocks in one page that are kept by both classification passes."""
    blocks = {
        idx: block
        for idx, block in enumerate(parse_blocks(html))
        if not _is_boilerplate(block)
    }
    blocks = _drop_secondary_articles(_drop_appendices(blocks), rules)
    labels = {idx: classify(block, rules) for idx, block in blocks.items()}
    article_indices = _find_article_blocks(blocks, labels)
    if article_indices:
        labels = {idx: labels[idx] for idx in article_indices}
    elif GOOD not in labels.values():
        # With no GOOD block (e.g. only short ones), promote the best candidate for the second pass.
        candidates = [idx for idx, label in labels.items() if label != BAD]
        if candidates:
            best_idx = max(
                candidates,
                key=lambda idx: (blocks[idx].element.declared, len(blocks[idx].text)),
            )
            labels[best_idx] = GOOD

    before, after = (
        _find_nearest_classified(labels, indices)
        for indices in (labels, reversed(labels))
    )
    is_content = (
        _is_content_by_article_context
        if article_indices
        else _is_content_by_page_context
    )
    return "\n".join(
        blocks[idx].text
        for idx, label in labels.items()
        if label == GOOD
        or (label != BAD and is_content(idx, before[idx], after[idx], blocks, labels))
    )


def classify(block: Block, rules: BlockRules = BlockRules()) -> str:
    """Return the first-pass label: ``GOOD``/``BAD`` are final, ``LIKELY``/``SHORT`` ambiguous."""
    is_content = bool(block.element.declared)
    max_link_density = (
        rules.max_content_link_density if is_content else rules.max_link_density
    )
    if block.link_density > max_link_density:
        return SHORT if is_content and block.element.tag == "h1" else BAD
    is_long = len(block.text) >= rules.long_length
    if "©" in block.text and not (is_content or is_long):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and is_long:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return LIKELY
    return BAD if is_long and not is_content else SHORT


def _is_boilerplate(block: Block) -> bool:
    """Check whether a block is boilerplate. A title in its article's own header is content."""
    element = block.element
    header = block.element.parent
    is_title = element.tag == "h1" and element.declared == ARTICLE and header.is_header
    return header.parent.is_furniture if is_title else element.is_furniture


def _drop_appendices(blocks: dict[int, Block]) -> dict[int, Block]:
    """Drop sections that start with a heading such as "3 comments".

    A section ends with the heading's parent or at the next heading of the same or a higher level.
    """
    filtered_blocks, appendix_heading = {}, None
    for idx, block in blocks.items():
        element = block.element
        is_heading = element.tag in HEADING_TAGS
        if appendix_heading and (
            idx >= appendix_heading.parent.end
            or (is_heading and element.tag <= appendix_heading.tag)
        ):
            appendix_heading = None
        if (
            is_heading
            and element.tag != "h1"
            and filtered_blocks
            and _APPENDIX_HEADING.fullmatch(block.text)
        ):
            appendix_heading = appendix_heading or element
        if not appendix_heading:
            filtered_blocks[idx] = block
    return filtered_blocks


def _drop_secondary_articles(
    blocks: dict[int, Block], rules: BlockRules
) -> dict[int, Block]:
    """Drop untitled articles (teasers or comments) if a titled article has ``GOOD`` body text."""
    secondary_indices, has_primary = set(), False
    for idx, block in blocks.items():
        article = block.element.article
        if article and not article.holds_title:
            secondary_indices.add(idx)
        elif article and block.element.tag not in HEADING_TAGS:
            has_primary = has_primary or classify(block, rules) == GOOD
    return {
        idx: block
        for idx, block in blocks.items()
        if not (has_primary and idx in secondary_indices)
    }


def _find_article_blocks(blocks: dict[int, Block], labels: dict[int, str]) -> list[int]:
    """Return the indices of the blocks in <article>, falling back to <main>.

    Either is skipped if it has no usable blocks, or has no title and all ``GOOD`` blocks are outside.
    """
    for min_level in (ARTICLE, MAIN):
        indices = [
            idx for idx, block in blocks.items() if block.element.declared >= min_level
        ]
        candidates = [idx for idx in indices if labels[idx] != BAD]
        has_content = any(
            labels[idx] == GOOD or blocks[idx].element.tag == "h1" for idx in candidates
        )
        if has_content or (candidates and GOOD not in labels.values()):
            return indices
    return []


def _find_nearest_classified(labels: dict[int, str], indices) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for idx in indices:
        nearest[idx] = last_classified
        if labels[idx] in (GOOD, BAD):
            last_classified = idx
    return nearest


def _is_content_by_article_context(
    no: int, before: int | None, after: int | None, blocks, labels
) -> bool:
    """Check whether to keep the ambiguous block at index ``no`` in a marked-up article.

    Article boundaries count as ``GOOD`` neighbours. A subheading is classified with what follows it.
    """
    is_subheading = blocks[no].element.tag in HEADING_TAGS - {"h1"}
    if labels.get(after) != BAD:
        return True
    if is_subheading and after == no + 1:
        return False
    return labels.get(before) != BAD or labels[no] == LIKELY


def _is_content_by_page_context(
    no: int, before: int | None, after: int | None, blocks, labels
) -> bool:
    """Check whether to keep the ambiguous block at index ``no`` when no article was found.

    Page boundaries count as ``BAD`` neighbours. If the neighbours disagree, the DOM structure
    breaks the tie.
    """
    good_neighbours = [idx for idx in (before, after) if labels.get(idx) == GOOD]
    if len(good_neighbours) != 1:
        return bool(good_neighbours)
    element = blocks[no].element
    neighbour = blocks[good_neighbours[0]].element
    if element.tag in HEADING_TAGS and good_neighbours[0] == after:
        return True
    container = (
        neighbour.parent
        if neighbour.parent and neighbour.parent.tag != "body"
        else None
    )
    if container:
        return container.first <= no < container.end
    is_sibling = element is neighbour or (
        element.parent is neighbour.parent and element.tag == "p"
    )
    return is_sibling or (labels[no] == LIKELY and element.tag == neighbour.tag)
