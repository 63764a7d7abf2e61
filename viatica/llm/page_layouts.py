"""Generate synthetic labelled pages from random words and common site layouts, to bootstrap training without labels.

Each page surrounds an article with menus, notices, adverts, sidebars, forms and comments. These
components have semantic tags, descriptive class names, or neither, so that a model trained on
them uses markup hints when available and falls back on text features otherwise.
"""

from __future__ import annotations

import random
from collections.abc import Callable

# Maps each page component to its semantic tag and commonly used class names.
_MARKUP = {
    "header": ("header", "site-header masthead header topbar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "notice": ("div", "cookie-banner consent notice alert modal"),
    "advert": ("div", "ad ad-slot advertisement sponsored promo"),
    "sidebar": ("aside", "sidebar widget related-posts share-bar trending"),
    "form": ("form", "newsletter search-box signup"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer copyright bottom"),
    "byline": ("div", "byline post-meta"),
    "frame": ("main", "main content container wrapper layout-with-sidebar"),
    "story": ("article", "post story article entry"),
    "text": ("div", "entry-content article-body text prose"),
}
_PHRASES = {
    "notice": (
        "We use cookies.",
        "See our privacy policy.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter.", "Sign up", "Log in"),
    "comments": ("Comments", "Leave a reply"),
    "comment": ("says:", "wrote:", "2 days ago"),
    "footer": ("©", "Copyright", "All rights reserved."),
    "sidebar": ("Related", "Read more", "Share this"),
}


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _SyntheticPageGenerator(random.Random(seed))
    return generator.page(), "\n\n".join(generator.main_blocks)


class _SyntheticPageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._rng = rng
        self._classes: dict[str, str] = {}
        self._uses_tags = rng.random() < 0.5
        self._uses_names = rng.random() < 0.55
        self._paragraph_tag = "p" if rng.random() < 0.8 else "div"

    def page(self) -> str:
        site_name = self._words(1, 2)
        title = self._words(3, 10)
        top_html = self._some(
            self._notice,
            lambda: self._header(site_name),
            self._menu,
            self._advert,
            chance=0.65,
        )
        article = self._story(title) if self._chance(0.96) else ""
        columns = [
            article
            + self._some(
                self._advert, self._sidebar, self._teasers, self._comments, self._form
            )
        ]
        for _ in range(self._rng.randint(1, 2)):
            side_column = self._some(
                self._sidebar, self._advert, self._menu, chance=0.4
            ) or self._some(self._aside_text)
            columns.insert(self._rng.randrange(2), side_column)
        if self._uses_tags or self._chance(0.8):
            columns_html = "".join(
                f"<div>{column}</div>" if self._chance(0.6) else column
                for column in columns
            )
        else:
            columns_html = (
                f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
            )
        body = top_html + (
            self._part("frame", columns_html) if self._chance(0.6) else columns_html
        )
        body += (
            self._some(self._advert, self._form)
            + self._some(self._footer, chance=0.9)
            + self._some(self._notice)
        )
        page_title = self._rng.choice((title, f"{title} | {site_name}", site_name))
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )

    def _story(self, title: str) -> str:
        heading = (
            self._main(self._rng.choice(("h1", "h1", "h1", "h2")), title)
            if self._chance(0.9)
            else ""
        )
        heading += self._some(
            lambda: self._part("byline", f"By {self._link(2, 2)}, {self._words(2, 3)}")
        )
        if self._chance(0.25):
            heading = self._part("header", heading)
        passages = [
            self._passage() for _ in range(self._rng.choice((1, 2, 3, 5, 8, 14)))
        ]
        if self._chance(0.25):
            wrappers = (
                '<div class="c0">{}</div>',
                '<div class="c0"><div>{}</div></div>',
                "<section>{}</section>",
            )
            wrapper = self._rng.choice(wrappers[: 2 + self._uses_tags])
            group_size = self._rng.randint(1, 4)
            groups = (
                "".join(passages[start : start + group_size])
                for start in range(0, len(passages), group_size)
            )
            passages = [
                wrapper.format(group) + self._some(self._advert) for group in groups
            ]
        text = (
            self._part("text", "".join(passages))
            if self._chance(0.4)
            else "".join(passages)
        )
        boilerplate = self._some(
            self._sidebar, self._footer, self._comments, self._form, chance=0.15
        )
        return self._part("story", heading + text + boilerplate)

    def _passage(self) -> str:
        """Generate a paragraph, sometimes followed by more main content or by boilerplate."""
        text = self._sentences(1, 7) if self._chance(0.85) else self._words(1, 12)
        if self._chance(0.05):
            text = f"{text} {self._phrase(self._rng.choice(list(_PHRASES)))}"
        build_next_block = self._rng.choice(
            (
                lambda: self._main(self._rng.choice(("h2", "h3")), self._words(1, 7)),
                lambda: f"<ul>{self._times(2, 5, lambda: self._main('li', self._words(1, 16)))}</ul>",
                lambda: f"<blockquote>{self._main('p', self._sentences(1, 2))}</blockquote>",
                lambda: self._main(
                    self._rng.choice(("pre", "blockquote")), self._words(4, 30)
                ),
                lambda: f"<figure><img>{self._main('figcaption', self._words(3, 12))}</figure>",
                lambda: f"<table>{self._times(2, 3, self._table_row)}</table>",
                self._advert,
                self._advert,
                lambda: f"<p>{self._link(2, 9)}</p>",
                lambda: f"<ul>{self._times(2, 6, lambda: f'<li>{self._link(1, 9)}</li>')}</ul>",
                self._sidebar,
                self._form,
                self._notice,
            )
        )
        return self._main(self._paragraph_tag, text) + self._some(build_next_block)

    def _table_row(self) -> str:
        return f"<tr>{self._times(2, 3, lambda: self._main(self._rng.choice(('td', 'th')), self._words(1, 3)))}</tr>"

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 4 and self._chance(0.25):
            start = self._rng.randrange(len(words) - 3)
            end = start + self._rng.randint(1, max(3, len(words) // 2))
            words[start:end] = [f'<a href="#">{" ".join(words[start:end])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self, site_name: str) -> str:
        tag = self._rng.choice(("h1", "div", "div"))
        brand_html = f'<a href="/">{site_name}</a>' if self._chance(0.7) else site_name
        return self._part(
            "header",
            f"<{tag}>{brand_html}</{tag}>"
            + self._some(self._aside_text, self._menu, self._form),
        )

    def _menu(self) -> str:
        if self._chance(0.3):
            return self._part(
                "menu", self._times(2, 7, lambda: f"{self._link(1, 2)} | ")
            )
        return self._part(
            "menu",
            f"<ul>{self._times(3, 8, lambda: f'<li>{self._link(1, 2)}</li>')}</ul>",
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._aside_text("notice") + self._some(lambda: self._link(1, 2))
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._aside_text("advert") if self._chance(0.7) else self._link(3, 12),
        )

    def _sidebar(self) -> str:
        links = self._times(
            2,
            5,
            lambda: f"<li>{self._link(2, 9)}{self._some(self._aside_text, chance=0.15)}</li>",
        )
        heading = self._some(lambda: f"<h3>{self._phrase('sidebar')}</h3>", chance=0.7)
        paragraphs = self._times(1, 2, lambda: f"<p>{self._sentences(1, 4)}</p>")
        content = self._rng.choice(
            (f"<ul>{links}</ul>", f"{paragraphs}<ul>{links}</ul>", paragraphs)
        )
        return self._part("sidebar", heading + content)

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "story", f"<h2>{self._link(3, 9)}</h2><p>{self._sentences(1, 3)}</p>"
            )

        return f"<div>{self._times(1, 3, build_teaser)}</div>"

    def _form(self) -> str:
        fields = f"{self._aside_text('form')}<label>{self._words(1, 3)}</label><input>"
        return self._part(
            "form", fields if self._uses_tags else f"<form>{fields}</form>"
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.5) else self._words(1, 2)
            byline = self._some(
                lambda: f"<div>{author} {self._phrase('comment')}</div>", chance=0.7
            )
            text = byline + self._times(1, 2, lambda: f"<p>{self._sentences(1, 5)}</p>")
            return self._part("comment", text) if use_wrapper else text

        tag = self._rng.choice(("h2", "h3"))
        use_wrapper = self._chance(0.8)
        heading = self._some(
            lambda: f"<{tag}>{self._phrase('comments')}</{tag}>", chance=0.7
        )
        return self._part("comments", heading + self._times(1, 6, build_comment))

    def _footer(self) -> str:
        return self._part("footer", self._some(self._menu) + self._aside_text("footer"))

    def _aside_text(self, component: str | None = None) -> str:
        text = (
            f"{self._phrase(component)} {self._sentences(1, 2)}"
            if component
            else self._sentences(1, 1)
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _part(self, component: str, content: str) -> str:
        tag, class_names = _MARKUP[component]
        tag = tag if self._uses_tags else "div"
        use_descriptive_class = self._chance(0.9) and (
            self._uses_names or self._uses_tags and tag in ("div", "section")
        )
        class_name = (
            self._rng.choice(class_names.split())
            if use_descriptive_class
            else f"c{len(self._classes) + 1}"
        )
        return f'<{tag} class="{self._classes.setdefault(component, class_name)}">{content}</{tag}>'

    def _phrase(self, component: str) -> str:
        """Return a stock English phrase or random words, since not all sites are in English."""
        return (
            self._rng.choice(_PHRASES[component])
            if self._chance(0.5)
            else self._words(1, 3)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="#">{self._words(min_words, max_words)}</a>'

    def _sentences(self, min_sentences: int, max_sentences: int) -> str:
        return self._times(
            min_sentences, max_sentences, lambda: f"{self._words(3, 18)}. "
        ).strip()

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._rng.choices(
            range(2, 9), k=self._rng.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._rng.choices("aeioubdfklmnrst", k=length))
            for length in lengths
        ).capitalize()

    def _times(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _some(self, *builders: Callable[[], str], chance: float = 0.35) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _chance(self, chance: float) -> bool:
        return self._rng.random() < chance
