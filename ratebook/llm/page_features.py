"""Binary features of web page nodes, derived from their markup, text and position in the tree."""

import re
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np

from ratebook.llm.page_tree import TEXT_TAG, parse_page
from ratebook.llm.tasks import counts_to_offsets
from ratebook.llm.tree_field import Forest

# Tags grouped by role. The groups before "header" are boilerplate.
_TAG_GROUPS = [
    *(
        "nav menu",
        "aside",
        "footer",
        "form fieldset dialog",
        "button label option legend",
        "header",
    ),
    *(
        "article",
        "main",
        "h1",
        "h2 h3 h4 h5 h6",
        "p",
        "ul ol dl",
        "li dt dd",
        "blockquote pre",
        "figure figcaption",
    ),
    *("table thead tbody tr td th caption", "#root html body"),
]
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

# Keywords that identify page sections in class, id and role attributes. The last pattern matches main content.
_HINT_PATTERNS = [
    re.compile(rf"\b(?:{keywords})\b")
    for keywords in (
        r"\w*nav|nav\w*|\w*menu\w*|\w*crumbs?|pagination|pager|toolbar|skip|toc|search\w*",
        r"side|\w*sidebar\w*|aside|rail|widgets?|complementary|related\w*|recommend\w*|popular|trending|teasers?|more",
        r"\w*footer|foot|ftr|bottom|contentinfo|copyright|legal|colophon|imprint|disclaimer",
        r"ads?|adv|advert\w*|ad(?:s\w+|box|slot|unit)|sponsor\w*|promo\w*|banner|cta",
        r"cookie\w*|consent|gdpr|notices?|alert|dialog|modal|popup|overlay|newsletter|subscri\w+|signup|login|paywall",
        r"comments?|comment(?:list|form)|cmts?|disqus|discussion|repl(?:y|ies)|respon(?:d|ses)|feedback|reactions",
        r"shar(?:e|ing)\w*|social\w*|tags|byline|meta|author|dateline",
        r"masthead|\w*header|head|hdr|top|topbar|logo|brand\w*",
        r"\w*article\w*|\w*content|main|post|entry|story|body|text|prose",
    )
]
_NAMING_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` and `tag-cookies` are modifiers and do not indicate the element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]+"
)
_HIDDEN = re.compile(
    r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|visibility\s*:\s*hidden",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple('.!?…。"”')
_HEADER_HINT, _CONTENT_HINT, _HIDDEN_HINT = range(
    len(_HINT_PATTERNS) - 2, len(_HINT_PATTERNS) + 1
)


class PageBatch:
    """A batch of parsed pages stored as one forest. Elements that contain no text are pruned."""

    def __init__(self, htmls: Iterable[str | None]):
        trees = [parse_page(html) for html in htmls]
        nodes = [node for tree in trees for node in tree]
        sizes = [len(tree) for tree in trees]
        page_ids = np.repeat(np.arange(len(trees)), sizes)
        parents = np.array([node.parent for node in nodes])
        full_forest = Forest(
            np.where(parents < 0, -1, parents + counts_to_offsets(sizes)[page_ids])
        )
        keep_mask = (
            full_forest.gather(np.array([node.tag == TEXT_TAG for node in nodes])) > 0
        ) | (parents < 0)

        self.owners = page_ids[keep_mask]
        self.nodes = [nodes[index] for index in np.flatnonzero(keep_mask)]
        self.forest = Forest(
            np.where(parents < 0, -1, np.cumsum(keep_mask)[full_forest.parents] - 1)[
                keep_mask
            ]
        )
        self.is_text = np.array([node.tag == TEXT_TAG for node in self.nodes])
        self._controls = full_forest.gather(
            np.array([node.controls for node in nodes])
        )[keep_mask]
        self._groups = np.array(
            [_TAG_TO_GROUP.get(node.tag, len(_TAG_GROUPS)) for node in self.nodes]
        )
        hint_masks = np.array(
            list(map(cache(_hint_mask), (node.attributes for node in self.nodes)))
        )
        self._hints = (
            hint_masks >> np.arange(len(_HINT_PATTERNS) + 1)[:, None] & 1 > 0
        ) & ~self._is("body")
        self._chars = self.forest.gather(
            np.array([len(node.text) for node in self.nodes])
        )
        self._link_chars = self.forest.gather(
            np.array([node.link_chars for node in self.nodes])
        )

    def features(self) -> np.ndarray:
        """Return one feature row per node. Text blocks and elements have the same features in separate columns."""
        ancestor_sum = self.forest.inherit
        subtree_sum = self.forest.gather
        char_counts = np.maximum(self._chars, 1)
        block_counts = np.maximum(subtree_sum(self.is_text), 1)
        sentence_block_counts = subtree_sum(
            np.array([node.text.endswith(_SENTENCE_ENDS) for node in self.nodes])
        )
        groups = np.where(self.is_text, self._groups[self.forest.parents], self._groups)
        has_title = subtree_sum(self._is("h1")) > 0
        in_core = ancestor_sum(self._core) > 0
        has_core = subtree_sum(self._core) > 0
        is_core_parent = np.zeros(len(char_counts), bool)
        is_core_parent[self.forest.parents[self._core & (self.forest.parents >= 0)]] = (
            True
        )
        in_article = ancestor_sum(self._is("article") & has_core) > 0
        columns = [
            np.ones(len(char_counts), bool),
            *(groups == group for group in range(len(_TAG_GROUPS) + 1)),
            *self._hints,
            *(char_counts > length for length in (15, 40, 100, 400)),
            *(self._link_chars > ratio * char_counts for ratio in (0.3, 0.6, 0.9)),
            *(self._share > ratio for ratio in (0.2, 0.5, 0.8)),
            *(char_counts > length * block_counts for length in (30, 100)),
            sentence_block_counts > block_counts / 2,
            self._controls * 150 > char_counts,
            np.array(["©" in node.text[:40] for node in self.nodes]),
            self._in_furniture,
            ancestor_sum(self._is_header) > 0,
            ancestor_sum(self._hints[_HIDDEN_HINT]) > 0,
            in_article,
            self._on_page(in_article) & ~in_article,
            self._on_page(self._core & has_title) & ~in_core & ~has_core,
            ancestor_sum(self._is("main") | self._hints[_CONTENT_HINT]) > 0,
            ancestor_sum(is_core_parent & ~self._is("body")) > 0,
            in_core & ~self._in_furniture,
            has_core,
            has_title,
            has_title & (self._link_chars == 0),
            self._follows(self._is("h1")),
            self._follows(self._core) & ~in_core,
        ]
        columns = np.array(columns)
        return np.concatenate([columns & self.is_text, columns & ~self.is_text]).T

    def marked_content(self) -> np.ndarray:
        """Return a mask of the blocks marked up as content: non-boilerplate text in a page's only article."""
        is_article = self._is("article") & ~self._in_furniture
        in_only_article = (self.forest.inherit(is_article) > 0) & (
            np.bincount(self.owners, is_article)[self.owners] == 1
        )
        is_heading = self._is("h1")[self.forest.parents]
        is_prose = (2 * self._link_chars < self._chars) & (
            is_heading | (self.forest.inherit(self._is_header) == 0)
        )
        return self.is_text & in_only_article & ~self._in_furniture & is_prose

    def joined(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by `mask`, joined with newlines."""
        blocks_by_page = [[] for _ in self.forest.roots]
        for index in np.flatnonzero(mask & self.is_text):
            blocks_by_page[self.owners[index]].append(self.nodes[index].text)
        return ["\n".join(blocks) for blocks in blocks_by_page]

    def _is(self, tag: str) -> np.ndarray:
        return self._groups == _TAG_TO_GROUP[tag]

    def _on_page(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, mask)[self.owners] > 0

    def _follows(self, mask: np.ndarray) -> np.ndarray:
        running_count = np.cumsum(mask)
        return running_count > (running_count - mask)[self.forest.roots][self.owners]

    @cached_property
    def _share(self) -> np.ndarray:
        """Each node's fraction of the non-link text on its page."""
        non_link_chars = self._chars - self._link_chars
        return non_link_chars / np.maximum(
            non_link_chars[self.forest.roots][self.owners], 1
        )

    @cached_property
    def _is_header(self) -> np.ndarray:
        return (self._is("header") | self._hints[_HEADER_HINT]) & (self._share < 0.9)

    @cached_property
    def _in_furniture(self) -> np.ndarray:
        """Mask of nodes in boilerplate elements (by tag or name), ignoring wrappers of the title or the whole page."""
        is_boilerplate = (self._groups < _TAG_TO_GROUP["header"]) | self._hints[
            :_HEADER_HINT
        ].any(axis=0)
        wraps_content = (self.forest.gather(self._is("main") | self._is("h1")) > 0) & (
            self._chars > 150
        )
        return (
            self.forest.inherit(
                is_boilerplate & ~wraps_content & (self._share < 1)
                | self._hints[_HIDDEN_HINT]
            )
            > 0
        )

    @cached_property
    def _core(self) -> np.ndarray:
        """Mask of the element on each page with the most body text, either directly or in its child paragraphs."""
        parents = self.forest.parents
        blocks = np.flatnonzero(self.is_text)
        in_paragraph = (self._chars[parents[blocks]] == self._chars[blocks]) & (
            parents[parents[blocks]] >= 0
        )
        containers = np.where(in_paragraph, parents[parents[blocks]], parents[blocks])
        is_non_content = self._in_furniture | (self.forest.inherit(self._is_header) > 0)
        weights = (
            self._chars - self._link_chars + 200 * self._is("h1")[parents]
        ) * np.where(is_non_content, 1e-4, 1)
        scores = np.bincount(containers, weights[blocks], len(parents))
        scores *= 1 + 2 * (
            self.forest.inherit(self._is("article") | self._is("main")) > 0
        )
        return (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.forest.roots)[self.owners]
        )


def _hint_mask(attributes: str) -> int:
    """Return a bitmask of the hint patterns matching an element's names, with the highest bit set if it is hidden."""
    mask = bool(_HIDDEN.search(attributes)) << _HIDDEN_HINT
    if names := _NAMING_ATTRIBUTE.findall(attributes):
        words = " ".join(
            _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", " ".join(names)))
        ).lower()
        mask |= sum(
            1 << bit
            for bit, pattern in enumerate(_HINT_PATTERNS)
            if pattern.search(words)
        )
    return mask
