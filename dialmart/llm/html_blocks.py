"""Extract numeric features for each HTML text block from its content, its neighbours and its position in the page."""

from collections import Counter
from itertools import accumulate, takewhile

from dialmart.llm.html_reader import INLINE_TAGS, TextBlock, Element, parse_page

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
CELL_TAGS = frozenset(("caption", "td", "th"))

# Tags that structure text without defining a separate section of the page.
_TEXT_FLOW_TAGS = (
    INLINE_TAGS
    | (PROSE_TAGS - {"li"})
    | frozenset("figure table tbody tfoot thead tr".split())
)
_LANDMARK_TAGS = frozenset(("aside", "footer", "header", "nav"))

# Word count threshold, set above the length of a byline and date that may share the title's element.
_TITLE_EXTRAS = 14

# An element with less than this fraction of the text after its title is treated as just the story's introduction.
_STORY_SHARE = 0.4

FEATURE_NAMES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "is_cell",
    "in_furniture",
    "in_content",
    "in_story",
    "story_is_marked",
    "is_title",
    "before_title",
    "body_distance",
    "body_kinship",
    "container_share",
    "lead_words",
    "lead_link_density",
    "lead_is_heading",
)


def text_blocks(html: str) -> tuple[list[str], list[list[float]]]:
    """Return the visible text blocks in document order, and a feature vector for each in `FEATURE_NAMES` order."""
    blocks, elements = parse_page(html)
    if not blocks:
        return [], []
    _propagate_markers(blocks, elements)
    outline = _PageOutline(blocks, elements)
    block_stats = [
        (0, 0.0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0.0),
    ]
    features = [
        [
            *block_stats[i + 1],
            *block_stats[i],
            *block_stats[i + 2],
            *_markup_features(block.element),
            *outline.place(i),
        ]
        for i, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], features


class _PageOutline:
    """The inferred location of a page's main content, with or without semantic markup.

    A block's *container* is the nearest element that groups it with other blocks into a section.
    The *title* is the `h1` followed by the most text. The *story* is the smallest element containing
    the title and substantial text, falling back to the article or container with the most words.
    The *body* is the container with the most words in the story.
    """

    def __init__(self, blocks: list[TextBlock], elements: list[Element]):
        root, self._blocks = elements[0], blocks
        word_counts = [
            0 if block.element.is_furniture else _count_unlinked_words(block)
            for block in blocks
        ]
        self._before = [0, *accumulate(word_counts)]
        nearest_container = {root: root}
        for element in elements[1:]:
            is_container = (
                element.stop - element.start > 1 and element.name not in _TEXT_FLOW_TAGS
            )
            nearest_container[element] = (
                element if is_container else nearest_container[element.parent]
            )
        self._containers = [nearest_container[block.element] for block in blocks]
        self._words = Counter()
        for container, word_count in zip(self._containers, word_counts):
            self._words[container] += word_count

        self._title = self._find_title()
        self._story = story = self._find_story(elements)
        self._body = max(
            self._containers[story.start : story.stop], key=self._words.get
        )
        body_indices = [
            i
            for i in range(story.start, story.stop)
            if self._containers[i] is self._body
        ]
        self._first = body_indices[0]
        self._last = body_indices[-1]

    def place(self, block_idx: int) -> tuple[float, ...]:
        """Return a block's positional features (`in_story` onwards). The *lead* is the first block in its container."""
        story = self._story
        container = self._containers[block_idx]
        lead = self._blocks[container.start]
        return (
            story.start <= block_idx < story.stop,
            story.article is story,
            block_idx == self._title,
            block_idx < (self._title or 0),
            min(block_idx - self._first, 0) + max(block_idx - self._last, 0),
            self._kinship(container),
            self._words[container] / (self._words[self._body] or 1),
            lead.words,
            lead.link_density,
            lead.element.block_name in HEADING_TAGS,
        )

    def _words_in(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]

    def _find_title(self) -> int | None:
        """Return the index of the title block, or None if there is no candidate.

        Each `h1` is scored by the word count up to the next `h1` or menu, preferring those in an article.
        Outside an article, an `h1` followed by little text is assumed to be the site name and skipped.
        """
        scores = {}
        end = len(self._blocks)
        next_is_link_heavy = False
        for block_idx, block in reversed(list(enumerate(self._blocks))):
            if block.element.block_name == "h1" and not block.element.is_furniture:
                section_words = self._before[end] - self._before[block_idx + 1]
                end = block_idx
                if block.element.article or section_words > _TITLE_EXTRAS:
                    scores[block_idx] = block.element.article is not None, section_words
            elif _is_link_heavy(block) and next_is_link_heavy:
                end = block_idx
            next_is_link_heavy = _is_link_heavy(block)
        return max(scores, key=scores.get, default=None)

    def _find_story(self, elements: list[Element]) -> Element:
        if self._title is None:
            largest_container = max(self._words, key=self._words.get)
            articles = [element for element in elements if element.name == "article"]
            article = max(articles, key=self._words_in, default=largest_container)
            return (
                article
                if 2 * self._words_in(article) > self._words[largest_container]
                else largest_container
            )
        title = self._blocks[self._title]
        contiguous_blocks = takewhile(
            lambda block: not _is_link_heavy(block), self._blocks[self._title :]
        )
        following_words = sum(
            block.words for block in contiguous_blocks if not block.element.is_furniture
        )
        word_threshold = max(
            title.words + _TITLE_EXTRAS, following_words * _STORY_SHARE
        )
        title_article = title.element.article
        story = (
            title_article
            if title_article and title_article.name != "main"
            else title.element
        )
        while (
            story.parent
            and story.name not in ("article", "main")
            and self._words_in(story) <= word_threshold
        ):
            story = story.parent
        return story

    def _kinship(self, container: Element) -> int:
        """Return 3 for the body, 2 for its parent, 1 for a child or a sibling with the same tag and class, else 0."""
        body = self._body
        if container is body or container is body.parent:
            return 2 + (container is body)
        return int(
            container.parent is body
            or (container.parent is body.parent and container.kind == body.kind)
        )


def _count_unlinked_words(block: TextBlock) -> int:
    return round(block.words * (1 - block.link_density))


def _is_link_heavy(block: TextBlock) -> bool:
    return block.link_density > 0.5


def _markup_features(element: Element) -> tuple[bool, ...]:
    tag = element.block_name
    return (
        tag in HEADING_TAGS,
        tag in PROSE_TAGS,
        tag in CELL_TAGS,
        element.is_furniture,
        element.is_content,
    )


def _propagate_markers(blocks: list[TextBlock], elements: list[Element]) -> None:
    """Propagate the content and boilerplate (`is_furniture`) flags from parents to children.

    Wrappers are not boilerplate, regardless of their class, id or role. A wrapper encloses the page's
    `main`, the article containing the title, or an `h1` plus most of the page's words. The article's
    title is not boilerplate either, even inside a header.
    """
    title = next(
        (element for element in elements if element.name == "h1" and element.article),
        None,
    )
    wrapper = (
        title.article
        if title
        else next((element for element in elements if element.name == "main"), None)
    )
    while wrapper:
        wrapper.is_furniture = False
        wrapper = wrapper.parent
    cumulative_words = [0, *accumulate(map(_count_unlinked_words, blocks))]
    cumulative_h1s = [
        0,
        *accumulate(block.element.block_name == "h1" for block in blocks),
    ]
    for element in elements[1:]:
        if (
            element.is_furniture
            and element.name not in _LANDMARK_TAGS
            and cumulative_h1s[element.stop] > cumulative_h1s[element.start]
        ):
            element.is_furniture = (
                2 * (cumulative_words[element.stop] - cumulative_words[element.start])
                <= cumulative_words[-1]
            )
        element.is_furniture |= element.parent.is_furniture and element is not title
        element.is_content |= element.parent.is_content
