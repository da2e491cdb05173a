"""Synthetic labelled training pages: placeholder articles rendered in common site layouts.

Pages labelled from their own markup do not help a model generalise to pages without it. The generated pages
cover that gap: a third use semantic tags, a third use descriptive class names, and a third have only structure
and text.
"""

import random

# Maps each page section to its semantic tag and common class names.
_PARTS = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer bottom copyright"),
    "sidebar": ("aside", "sidebar widget related-posts trending rail"),
    "advert": ("", "ad advertisement sponsored-content promo banner"),
    "notice": ("", "cookie-notice consent alert newsletter modal"),
    "comments": ("", "comments discussion replies comment-list"),
    "comment": ("", "comment comment-body comment-content reply"),
    "byline": ("", "byline post-meta share-buttons tags"),
    "title": ("header", "article-header entry-header title"),
    "article": ("article", "article post entry story content"),
    "prose": ("", "article-body entry-content text prose"),
    "main": ("main", "main content primary"),
    "wrapper": ("", "wrapper container row page layout column"),
}
_STYLES = _SEMANTIC, _NAMED, _BARE = "semantic", "named", "bare"


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text. The output is deterministic for a given seed."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.main_blocks = []
        self._random = random.Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]
        self._paragraph_tag = (
            "div" if self._style in (_NAMED, _BARE) and self._chance(0.3) else "p"
        )

    def page(self) -> str:
        content = self._article()
        if self._chance(0.25):
            # Many sites use descriptive markup for the article only.
            self._style = _BARE
        if self._chance(0.1):
            cells = (
                self._menu(),
                content,
                self._some(0.6, self._sidebar, self._filler),
            )
            content = f"<table><tr>{''.join(self._tagged('td', cell) for cell in cells)}</tr></table>"
        elif self._chance(0.6):
            content = self._part(
                "main",
                self._some(0.3, self._menu)
                + content
                + self._some(0.4, *self._aftermath()),
            )
        else:
            content += self._some(0.4, *self._aftermath())
        content = (
            self._some(0.2, self._sidebar, self._advert)
            + content
            + self._some(0.5, self._sidebar)
        )
        content = (
            self._some(0.2, self._filler) + content + self._some(0.2, self._filler)
        )
        if self._chance(0.5):
            content = self._part("wrapper", content)
        preamble = self._some(
            0.55, self._notice, self._header, self._menu, self._advert
        )
        body = (
            preamble
            + content
            + self._some(0.2, self._form, self._notice)
            + self._some(0.9, self._footer)
        )
        if self._chance(0.3):
            body = (
                f"<form>{body}</form>"
                if self._chance(0.2)
                else self._part("wrapper", body)
            )
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{body}</body></html>"

    def _aftermath(self) -> tuple:
        return self._advert, self._sidebar, self._comments, self._form

    def _article(self) -> str:
        title = self._some(
            0.85,
            lambda: self._main("h1" if self._chance(0.85) else "h2", self._line(1, 10)),
        )
        if self._style != _BARE:
            title += self._some(0.3, lambda: self._part("byline", self._line(2, 8)))
        if self._chance(0.25):
            title = self._part("title", title)
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 4]))
        ]
        body = (
            "".join(self._part("prose", section) for section in sections)
            if self._chance(0.4)
            else "".join(sections)
        )
        if self._style != _BARE:
            body += self._some(0.15, self._comments, self._footer, self._hidden)
        if self._chance(0.15):
            return title + (self._part("article", body) if self._chance(0.6) else body)
        return self._part("article", title + body)

    def _section(self) -> str:
        blocks = [self._paragraph()]
        boilerplate_builders = (
            (self._menu, self._form)
            if self._style == _BARE
            else (self._advert, self._sidebar, self._form)
        )
        for _ in range(self._random.choice([0, 0, 1, 2, 4, 8])):
            blocks.append(
                self._some(0.08, self._heading, self._list, self._quote, self._table)
            )
            blocks += [self._some(0.04, *boilerplate_builders), self._paragraph()]
        return "".join(blocks)

    def _paragraph(self) -> str:
        parts = (
            [self._line(1, 4)]
            if self._chance(0.15)
            else [self._sentences(), self._words(1, 4), self._line(1, 20)]
        )
        self.main_blocks.append(" ".join(parts))
        if len(parts) > 1 and self._chance(0.3):
            parts[1] = f'<a href="/">{parts[1]}</a>'
        return self._tagged(self._paragraph_tag, " ".join(parts))

    def _heading(self) -> str:
        return self._main("h2", self._words(1, 6))

    def _list(self) -> str:
        return self._tagged(
            "ul", self._several(2, 5, lambda: self._main("li", self._line(1, 14)))
        )

    def _quote(self) -> str:
        if self._chance(0.5):
            return self._tagged("blockquote", self._paragraph())
        return self._main(
            self._random.choice(["blockquote", "pre", "figcaption"]), self._sentences()
        )

    def _table(self) -> str:
        def build_row() -> str:
            return self._tagged(
                "tr", self._several(2, 3, lambda: self._main("td", self._words(1, 4)))
            )

        return self._tagged("table", self._several(1, 3, build_row))

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        site_name = self._tagged("h1" if self._chance(0.2) else "div", site_name)
        return self._part(
            "header", site_name + self._some(0.4, self._remark, self._menu, self._form)
        )

    def _footer(self) -> str:
        legal_notice = self._some(0.7, lambda: "&copy; ") + self._line(2, 25)
        legal_notice = (
            self._tagged("p", legal_notice) if self._chance(0.5) else legal_notice
        )
        return self._part(
            "footer",
            self._some(0.5, lambda: self._links(1, 2), self._remark) + legal_notice,
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._chance(0.3) else "div"
            return self._tagged(
                tag,
                self._tagged("h4", self._link(3, 9)) + self._some(0.5, self._remark),
            )

        items = (
            self._links(2, 10)
            if self._chance(0.6)
            else self._several(1, 3, build_teaser)
        )
        return self._part(
            "sidebar", self._some(0.5, self._caption, self._remark) + items
        )

    def _advert(self) -> str:
        ad_text = self._sentences() if self._style != _BARE else ""
        return self._part(
            "advert",
            ad_text + (self._link(2, 10) if not ad_text or self._chance(0.3) else ""),
        )

    def _notice(self) -> str:
        action = (
            self._tagged("button", self._words(1, 2))
            if self._chance(0.6)
            else self._link(1, 2)
        )
        return self._part(
            "notice",
            (self._remark() if self._chance(0.5) else self._line(6, 30)) + action,
        )

    def _form(self) -> str:
        field = f"<label>{self._words(1, 3)}</label><input name=q><button>{self._words(1, 2)}</button>"
        return self._tagged(
            "form", self._some(0.4, self._caption, self._remark) + field
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.5) else self._words(1, 4)
            author = self._tagged(self._random.choice(["div", "b"]), author)
            return self._part("comment", author + self._tagged("p", self._sentences()))

        return self._part(
            "comments",
            self._some(0.7, self._caption) + self._several(1, 6, build_comment),
        )

    def _filler(self) -> str:
        return self._tagged(
            self._random.choice(["div", "td", "section"]), self._line(4, 25)
        )

    def _hidden(self) -> str:
        return f'<p style="display:none">{self._sentences()}</p>'

    def _caption(self) -> str:
        return self._tagged("h3", self._words(1, 3))

    def _remark(self) -> str:
        return self._tagged("p", self._line(4, 30))

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.3):
            return " | ".join(
                self._link(min_words, max_words)
                for _ in range(self._random.randint(2, 7))
            )
        return self._tagged(
            "ul",
            self._several(
                2, 6, lambda: self._tagged("li", self._link(min_words, max_words))
            ),
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._line(min_words, max_words, 0.15)}</a>'

    def _part(self, kind: str, inner_html: str) -> str:
        tag, class_names = _PARTS[kind]
        if self._style == _SEMANTIC and tag and self._chance(0.9):
            return self._tagged(tag, inner_html)
        if self._style == _BARE:
            return self._tagged("td" if self._chance(0.1) else "div", inner_html)
        return f'<div class="{self._random.choice(class_names.split())}">{inner_html}</div>'

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return self._tagged(tag, text)

    @staticmethod
    def _tagged(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _sentences(self) -> str:
        return " ".join(
            self._line(3, 20, 1) for _ in range(self._random.choice([1, 1, 2, 3, 5]))
        )

    def _line(
        self, min_words: int, max_words: int, full_stop_probability: float = 0.7
    ) -> str:
        return self._words(min_words, max_words) + "." * self._chance(
            full_stop_probability
        )

    def _words(self, min_words: int, max_words: int) -> str:
        getrandbits = self._random.getrandbits
        return " ".join(
            f"{getrandbits(16 + 4 * getrandbits(2)):x}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
