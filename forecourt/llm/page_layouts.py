"""Render known main text in synthetic page layouts, to avoid overfitting to one site's markup.

Content labels come from how a page was generated, not from its tag, class or id names. Boilerplate
elements randomly get descriptive names, meaningless names or none, and the content often gets
misleading ones. This teaches a model how reliable each kind of name is.
"""

from collections.abc import Sequence
from html import escape
from random import Random

# Layouts for the main content and the boilerplate above, beside and below it.
PAGE_TEMPLATES = (
    "{top}<article>{story}</article>{side}{bottom}",
    "{top}<main><article class='post comments-open'>{story}</article>{side}</main>{bottom}",
    "{top}<div class='content-sidebar-wrap'><main>{story}</main>{side}</div>{bottom}",
    "<form id='page'>{top}<article>{story}</article>{side}</form>{bottom}",
    "<div class='page sticky-header'>{top}{side}<div role='main'>{story}</div></div>{bottom}",
    "{top}<div class='row'>{side}<div class='entry-content'>{story}</div></div>{bottom}",
    "{top}<div><div class='x7f'>{story}</div>{side}</div>{bottom}",
    "<table><tr><td>{top}{side}<td>{story}</table>{bottom}",
)

SECTION_IDS = ("side-effects", "related-work", "market-share", "discussion", "results")


def render_page(
    lines: Sequence[str], filler: Sequence[str], template: str, rng: Random
) -> str:
    """Render a page with ``lines`` as its main text and boilerplate generated from ``filler``."""
    builder = _PagePartBuilder(filler, rng)
    return template.format(
        top=builder.some(builder.skip_link, builder.menu, builder.notice),
        story=builder.story(lines),
        side=builder.some(
            builder.menu,
            builder.teaser,
            builder.teaser,
            builder.advert,
            builder.comments,
        ),
        bottom=builder.some(builder.menu, builder.footer),
    )


class _PagePartBuilder:
    def __init__(self, filler: Sequence[str], rng: Random):
        self._filler = filler
        self._draw = rng

    def some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._draw.random() < 0.6)

    def story(self, lines: Sequence[str]) -> str:
        title, *body_lines = map(escape, lines)
        return f"<h1>{title}</h1>" + "".join(map(self._passage, body_lines))

    def skip_link(self) -> str:
        return f"<p>{self._words(3)}</p>"

    def menu(self) -> str:
        links = [
            f"<li><a href='/'>{self._words(3)}</a>"
            for _ in range(self._draw.randint(3, 7))
        ]
        return self._named(
            f"<ul>{''.join(links)}</ul>", "nav", "div class='menu-toggle-target'"
        )

    def notice(self) -> str:
        return self._named(
            self._words(20), "div class='cookie-notice'", "div id='consent-prompt'"
        )

    def teaser(self) -> str:
        return f"<article><h3><a href='/'>{self._words(6)}</a></h3><p>{self._words(20)}</article>"

    def advert(self) -> str:
        return self._named(self._words(10), "aside", "div class='advert-leaderboard'")

    def comments(self) -> str:
        posts = [
            f"<div><p>{self._words(40)}</div>" for _ in range(self._draw.randint(1, 5))
        ]
        return self._named(
            "".join(posts), "section id='comments'", "div class='comments-latest'"
        )

    def footer(self) -> str:
        return self._named(f"<p>{self._words(12)}</p>", "footer", "div id='footer'")

    def _passage(self, line: str) -> str:
        section = (
            f"<section id='{self._draw.choice(SECTION_IDS)}'><p>{line}</p></section>"
        )
        links = f"<div id='related-reading'><a href='/'>{self._words(6)}</a></div>"
        advert = f"<div class='ad'>{self._words(10)}</div>"
        variants = [
            section,
            f"<ul><li>{line}</ul>",
            f"<p>{line}</p>{links}",
            f"<p>{line}</p>{advert}",
        ]
        return (
            self._draw.choice(variants)
            if self._draw.random() < 0.3
            else f"<p>{line}</p>"
        )

    def _named(self, inner_html: str, *descriptive_tags: str) -> str:
        tag = self._draw.choice(
            [*descriptive_tags, "div", f"div class='c{self._draw.randrange(99)}'"]
        )
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _words(self, max_words: int) -> str:
        words = self._draw.choice(self._filler).split(maxsplit=max_words)
        return escape(
            " ".join(words[: self._draw.randint(1 + max_words // 3, max_words)])
        )
