"""Main-text extraction from HTML pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop word density, which is enough for
long prose and link lists. In the second pass, the remaining blocks take the label of their nearest GOOD or BAD
neighbors. Markup is used where available: article boundaries count as GOOD neighbors, and a class or id such as
`sidebar` or `comments` marks its blocks as boilerplate, unless the first pass finds the page's main content there.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from html.parser import HTMLParser
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from playmart.llm.words import STOP_WORDS, slice_text_batches

SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.08, 0.15
MAX_LINK_DENSITY = 0.4
MAX_LINK_DENSITY_IN_ARTICLE = 0.8

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
CODE_TAGS = frozenset("code pre".split())
# Elements that are implicitly closed by the next start tag of the same type.
SIBLING_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
# Class, id or role tokens that indicate user comments, ads and notices, other boilerplate, and the article itself.
# Only the first two sets are unambiguous. Tokens in the third also appear in layout and section names.
COMMENT_HINTS = frozenset(
    "comment comments commentlist disqus replies reply respond".split()
)
NOTICE_HINTS = frozenset(
    """ad ads adsense advert advertisement advertising adverts consent cookie cookies gdpr modal newsletter popup promo
    sponsor sponsored subscribe teaser""".split()
)
BOILERPLATE_HINTS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary contentinfo copyright discussion foot footer masthead menu nav
    navbar navigation notice pagination related share sharing side sidebar social toolbar topbar widget""".split()
)
ARTICLE_HINTS = frozenset("article articlebody entry post story".split())
MAIN_HINTS = frozenset("content main".split())
# Tokens that mark an element as one part of an article whose other parts are its siblings, e.g. post-intro.
ARTICLE_PART_HINTS = frozenset(
    "body content header heading headline intro lead lede subtitle summary text title".split()
)
# Tokens that mark a class as a layout, topic or state modifier, e.g. has-sidebar, tag-cookies or comments-open.
MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PADDED_CHAR_REF_PATTERN = re.compile(r"&#0+(?=[0-9])")
OUT_OF_RANGE_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{8,}")
# Comment section headings in English, German, French and Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"""([0-9]+|one) (comments?|responses?|repl(y|ies)|kommentare?|antworten|commentaires?|comentarios?|respuestas?)"""
    r"""( \w+ ["“„«].*)?:?|leave a (reply|comment)""",
    re.IGNORECASE,
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Label(Enum):
    GOOD = "good"
    LIKELY = "likely"
    SHORT = "short"
    BAD = "bad"


@dataclass(frozen=True)
class ElementContext:
    """Context that text inherits from its enclosing elements. Element IDs are assigned in document order.

    `excluded` text is always dropped, whereas `zone` is the ID of the innermost element that is only suspected
    boilerplate. The parts of one article share a negative ID derived from their parent's ID. `heading` is the heading
    level.
    """

    tag: str = ""
    block: int = 0
    parent: int = 0
    article: int = 0
    main: int = 0
    heading: int = 0
    zone: int = 0
    link: bool = False
    code: bool = False
    excluded: bool = False


@dataclass(frozen=True)
class BoilerplateZone:
    """An element whose `names` suggest boilerplate, nested in the `outer` zone.

    `chapter` marks an article section whose id may just reflect its topic.
    """

    outer: int = 0
    names: frozenset[str] = frozenset()
    unmistakable: bool = False
    chapter: bool = False


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    context: ElementContext

    @property
    def prose_chars(self) -> float:
        return len(self.text) * (1 - self.link_density)


class BlockParser(HTMLParser):
    """Split a page into blocks at block-level elements and double line breaks, skipping definite boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.zones = {0: BoilerplateZone()}
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._context: ElementContext | None = None
        self._elements = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self.handle_endtag("p")
        elif tag in SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        self._elements += 1
        self._open.append(
            _build_child_context(
                self._open[-1], tag, dict(attrs), self._elements, self.zones
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.excluded:
            return
        self._pieces.append(data)
        if data and not data.isspace():
            # Keep the outermost zone, so a block is suspected boilerplate only if all of its text is.
            if not self._context or context.zone < self._context.zone:
                self._context = context
            self._after_break = False
            self._link_chars += len(data.strip()) if context.link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._context:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, min(1.0, self._link_chars / len(text)), self._context)
            )
        self._pieces, self._context, self._link_chars, self._after_break = (
            [],
            None,
            0,
            False,
        )


def _tokenize_attributes(attributes: dict[str, str | None]) -> dict[str, set[str]]:
    """Map each class, id, role and itemprop value to its lowercase tokens, skipping modifier names."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ).split()
    tokens_by_name = {
        name: {token.lower() for token in NAME_TOKEN_PATTERN.findall(name)}
        for name in names
    }
    return {
        name: tokens
        for name, tokens in tokens_by_name.items()
        if MODIFIER_WORDS.isdisjoint(tokens)
    }


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
    zones: dict[int, BoilerplateZone],
) -> ElementContext:
    """Return the context inside an element, adding the element to `zones` if it is suspected boilerplate."""
    if parent.excluded:
        return ElementContext(tag, excluded=True)
    tokens_by_name = (
        _tokenize_attributes(attributes)
        if attributes and tag not in ("html", "body") and not parent.code
        else {}
    )
    hints = set().union(*tokens_by_name.values())
    is_inline = tag not in BLOCK_TAGS
    is_hidden = "hidden" in attributes or bool(
        attributes and HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    if (
        is_hidden
        or tag in NON_TEXT_TAGS
        or tag in BOILERPLATE_TAGS
        or (is_inline and hints & NOTICE_HINTS)
    ):
        return ElementContext(tag, excluded=True)

    definite_names = {
        name
        for name, tokens in tokens_by_name.items()
        if tokens & COMMENT_HINTS or tokens & NOTICE_HINTS
    }
    suspect_names = definite_names | {
        name for name, tokens in tokens_by_name.items() if tokens & BOILERPLATE_HINTS
    }
    is_page_header = (tag == "header" or "header" in hints) and not (
        parent.article or parent.main or hints & ARTICLE_HINTS
    )
    if tag == "form" or (is_page_header and not is_inline):
        suspect_names.add(f"<{tag} {element_id}>")
    if suspect_names:
        is_section = bool(parent.article) and suspect_names == {attributes.get("id")}
        zones[element_id] = BoilerplateZone(
            parent.zone,
            frozenset(suspect_names),
            bool(definite_names) or zones[parent.zone].unmistakable,
            is_section,
        )
    zone_id = element_id if suspect_names else parent.zone
    in_code = parent.code or tag in CODE_TAGS
    if is_inline:
        return replace(
            parent,
            tag=tag,
            zone=zone_id,
            link=parent.link or (tag == "a" and "href" in attributes),
            code=in_code,
        )

    is_article = tag == "article" or (
        bool(hints & ARTICLE_HINTS) and tag in ("div", "section")
    )
    is_main = tag == "main" or (
        bool(hints & MAIN_HINTS) and tag in ("div", "section", "td")
    )
    container_id = (
        -1 - parent.block
        if hints & ARTICLE_PART_HINTS and tag not in ("article", "main")
        else element_id
    )
    return ElementContext(
        tag=tag,
        block=element_id,
        parent=parent.block,
        article=parent.article or container_id * is_article,
        main=parent.main or container_id * is_main,
        heading=int(tag[1]) if tag in HEADING_TAGS else 0,
        zone=zone_id,
        link=parent.link,
        code=in_code,
    )


def classify_block(block: Block, in_article: bool) -> Label:
    """Label a block by its length, link density and stop word density (first pass).

    Inside an article, text without stop words is assumed to be a table, a list or another language.
    """
    if block.link_density > (
        MAX_LINK_DENSITY_IN_ARTICLE if in_article else MAX_LINK_DENSITY
    ):
        return Label.SHORT if in_article and block.context.heading else Label.BAD
    if len(block.text) < SHORT_CHARS:
        return Label.SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_word_density = sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)
    if stop_word_density >= MANY_STOP_WORDS and len(block.text) >= LONG_CHARS:
        return Label.GOOD
    return (
        Label.LIKELY
        if stop_word_density >= FEW_STOP_WORDS or in_article
        else Label.SHORT
    )


def select_content_blocks(
    blocks: list[Block], in_article: bool, label_overrides: Mapping[int, Label]
) -> Iterator[Block]:
    """Yield the content blocks of a page or a single article, based on neighboring labels (second pass).

    `label_overrides` holds the labels that are already final, keyed by `id(block)`.
    """
    labels = [
        label_overrides.get(id(block)) or classify_block(block, in_article)
        for block in blocks
    ]
    if not in_article and not label_overrides and Label.GOOD not in labels:
        candidates = [
            index for index, label in enumerate(labels) if label is not Label.BAD
        ]
        if candidates:
            labels[max(candidates, key=lambda index: blocks[index].prose_chars)] = (
                Label.GOOD
            )
    final_indexes = [
        index if label in (Label.GOOD, Label.BAD) else None
        for index, label in enumerate(labels)
    ]

    def forward_fill(indexes: list[int | None]) -> list[int | None]:
        return list(
            accumulate(indexes, lambda last, index: last if index is None else index)
        )

    for block, label, *neighbors in zip(
        blocks,
        labels,
        forward_fill(final_indexes),
        forward_fill(final_indexes[::-1])[::-1],
        strict=True,
    ):
        prev_good, next_good = (
            in_article if index is None else labels[index] is Label.GOOD
            for index in neighbors
        )
        if in_article:
            keep = prev_good or next_good or label is Label.LIKELY
        else:
            # At a content boundary, keep a block that shares a parent with a GOOD neighbor or is a heading before one.
            good_parents = {
                blocks[index].context.parent
                for index in neighbors
                if index is not None and labels[index] is Label.GOOD
            }
            keep = (
                (prev_good and next_good)
                or block.context.parent in good_parents
                or (next_good and block.context.heading)
            )
        if keep:
            yield block


def _count_prose_chars(blocks: list[Block]) -> float:
    return sum(block.prose_chars for block in blocks)


def _has_good_prose(blocks: Iterable[Block]) -> bool:
    return any(classify_block(block, False) is Label.GOOD for block in blocks)


def _has_sentences(blocks: Iterable[Block]) -> bool:
    return any(
        len(block.text) >= SHORT_CHARS and block.link_density <= MAX_LINK_DENSITY
        for block in blocks
    )


def _remove_boilerplate(
    blocks: list[Block], zones: dict[int, BoilerplateZone]
) -> list[Block]:
    """Drop the blocks in boilerplate zones, unless a zone's content shows it to be a false positive.

    A name on an element that wraps the main content evidently does not mean boilerplate on this page, so it is
    allowed wherever it appears.
    """
    blocks_by_zone = defaultdict(list)
    for block in blocks:
        blocks_by_zone[block.context.zone].append(block)
    allowed_names = set()
    for zone_id in (
        _find_main_zones(blocks_by_zone, zones) if blocks_by_zone.keys() - {0} else ()
    ):
        while zone_id:
            allowed_names |= zones[zone_id].names
            zone_id = zones[zone_id].outer
    allowed_zone_ids = {0}
    for zone_id, zone in zones.items():
        is_section = (
            zone.chapter
            and not zone.unmistakable
            and _has_sentences(blocks_by_zone[zone_id])
        )
        if zone.outer in allowed_zone_ids and (
            zone.names <= allowed_names or is_section
        ):
            allowed_zone_ids.add(zone_id)
    return [block for block in blocks if block.context.zone in allowed_zone_ids]


def _find_main_zones(
    blocks_by_zone: dict[int, list[Block]], zones: dict[int, BoilerplateZone]
) -> list[int]:
    """Return the zone most likely to hold the main content, and the zone with the most prose from the same articles."""

    def score_zone(zone_id: int) -> tuple:
        blocks = blocks_by_zone[zone_id]
        titles = [block.context for block in blocks if block.context.heading == 1]
        has_content_markup = any(
            block.context.article or block.context.main for block in blocks
        )
        has_prose = _has_good_prose(blocks)
        is_eligible = not zones[zone_id].unmistakable
        is_likely_main = (
            (has_content_markup or has_prose)
            if zone_id == 0
            else is_eligible and has_content_markup and _has_sentences(blocks)
        )
        # Ordered from strongest to weakest.
        signals = [
            any(title.article or title.main for title in titles),
            bool(titles) and has_prose,
            is_likely_main,
            is_eligible and has_prose,
            has_content_markup and has_prose and blocks[0].context.heading > 0,
        ]
        return (
            (-signals.index(True), _count_prose_chars(blocks), zone_id)
            if any(signals)
            else (-len(signals), 0, 0)
        )

    best_zone_id = max(map(score_zone, blocks_by_zone))[-1]
    article_ids = {
        block.context.article for block in blocks_by_zone.get(best_zone_id, ())
    } - {0}
    chars_by_names = Counter()
    zone_by_names = {}
    for zone_id, blocks in blocks_by_zone.items():
        article_blocks = [
            block for block in blocks if block.context.article in article_ids
        ]
        if not zones[zone_id].unmistakable and _has_sentences(article_blocks):
            chars_by_names[zones[zone_id].names] += _count_prose_chars(article_blocks)
            zone_by_names[zones[zone_id].names] = zone_id
    return [
        best_zone_id,
        *(zone_by_names[names] for names, _ in chars_by_names.most_common(1)),
    ]


def _remove_comments(blocks: list[Block]) -> Iterator[Block]:
    """Drop comment sections, which run from a heading such as '3 responses' to the next higher-ranking heading."""
    comments_level = 0
    for block in blocks:
        if 0 < block.context.heading < comments_level:
            comments_level = 0
        if (
            not comments_level
            and block.context.heading > 1
            and COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comments_level = block.context.heading
        if not comments_level:
            yield block


def _is_standalone_text(part: list[Block]) -> bool:
    """Return whether an article or main part is self-contained, however short.

    Teasers (snippets that link to the full text) do not qualify.
    """
    headings = [block for block in part if block.context.heading]
    has_teaser_link = any(
        block.link_density > MAX_LINK_DENSITY for block in [*headings[:1], part[-1]]
    )
    is_snippet = (
        sum(
            len(block.text) >= SHORT_CHARS and not block.context.heading
            for block in part
        )
        <= 1
    )
    return not (has_teaser_link and is_snippet) and (
        bool(headings) or _has_good_prose(part)
    )


def _find_articles(blocks: list[Block]) -> list[list[Block]]:
    """Return the blocks of each article container that holds the page's content, falling back to main containers."""
    for field in ("article", "main"):
        parts = [
            list(run)
            for container_id, run in groupby(
                blocks, lambda block: getattr(block.context, field)
            )
            if container_id
        ]
        if standalone_parts := list(filter(_is_standalone_text, parts)):
            return standalone_parts
        if parts and not _has_good_prose(
            block for block in blocks if not getattr(block.context, field)
        ):
            return [max(parts, key=_count_prose_chars)]
    return []


def _find_unrelated_blocks(
    blocks: list[Block], article_blocks: list[Block]
) -> list[Block]:
    """Return the blocks to label BAD by default, even if they are good prose. The caller relabels `article_blocks`.

    The title and lead are exempt: they run from a heading that outranks the articles' own up to the first article.
    Articles with no title or sentences may just be widgets, in which case the page is treated as having no articles.
    """
    top_level = min(
        (block.context.heading for block in article_blocks if block.context.heading),
        default=len(HEADING_TAGS) + 1,
    )
    if top_level > 1 and not _has_sentences(article_blocks):
        return []
    article_start = next(
        index for index, block in enumerate(blocks) if block is article_blocks[0]
    )
    titles = [
        (-level, index)
        for index, block in enumerate(blocks[:article_start])
        if 0 < (level := block.context.heading) < top_level
    ]
    return blocks[: max(titles, default=(0, article_start))[1]] + blocks[article_start:]


def main_text(html: str) -> str:
    """Return a page's content blocks, one per line. Articles are classified first, then the surrounding blocks."""
    parser = BlockParser()
    # HTMLParser fails on unknown marked sections and overlong numeric character references, which browsers treat as
    # comments and U+FFFD respectively.
    sanitized_html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-[")
    parser.feed(
        OUT_OF_RANGE_CHAR_REF_PATTERN.sub(
            "&#0", PADDED_CHAR_REF_PATTERN.sub("&#", sanitized_html)
        )
    )
    parser.close()
    blocks = list(_remove_comments(_remove_boilerplate(parser.blocks, parser.zones)))
    articles = _find_articles(blocks)
    label_overrides = dict.fromkeys(
        map(
            id,
            _find_unrelated_blocks(
                blocks, [block for part in articles for block in part]
            ),
        ),
        Label.BAD,
    )
    for article in articles:
        content_ids = set(map(id, select_content_blocks(article, True, {})))
        label_overrides |= {
            id(block): Label.GOOD if id(block) in content_ids else Label.BAD
            for block in article
        }
    return "\n".join(
        block.text for block in select_content_blocks(blocks, False, label_overrides)
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id` and `url` with the main `text` extracted from its full `html`.

    Character references are decoded and whitespace within a block is collapsed to a single space. Null or empty HTML
    and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis. Each input
    row produces one output row regardless of its ID and URL, and an empty input produces no rows.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.drop_columns("text").append_column("text", texts)

    html_df = pages.select(
        "page_id", "url", coalesce(col("html").cast("string"), lit("")).alias("text")
    )
    return html_df.mapInArrow(extract_batches, html_df.schema)
