"""Generates synthetic labelled HTML pages by placing known text in random layouts, with no manual annotation.

Layouts vary as real sites do: semantic tags or plain ``div`` elements, descriptive, random or misleading class names,
and boilerplate beside, around and within the article. Boilerplate uses the same vocabulary as the article, so only
markup and structure distinguish the two. The names below are training data; the extractor never looks them up.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

# Maps each page section to its commonly used tags and class names or ids.
_PAGE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu site-nav topbar toolbar breadcrumb breadcrumbs pagination",
    ),
    "masthead": ("header", "header site-header masthead banner branding top logo"),
    "notice": (
        "dialog aside",
        "cookie-notice cookies cookie-banner consent notice alert modal popup overlay paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement ad-slot ad-container promo sponsor sponsored banner",
    ),
    "sidebar": (
        "aside",
        "sidebar side sidebar-right sidebar-left widget widget-area complementary secondary rail",
    ),
    "teasers": (
        "aside",
        "related related-posts related-articles recommended more-stories popular trending",
    ),
    "links": (
        "nav footer",
        "share share-buttons social social-share tags post-tags related links",
    ),
    "author": ("aside footer", "author-bio author-box about-author entry-footer"),
    "comments": (
        "section div div",
        "comments comments-area comment-list comment-section replies responses discussion",
    ),
    "comment": ("article", "comment reply comment-body comment-content message"),
    "form": ("form", "newsletter subscribe signup search login respond"),
    "footer": (
        "footer",
        "footer site-footer foot copyright contentinfo colophon bottom legal",
    ),
    "article": (
        "article",
        "post entry story article hentry blog-post content main-content mainContent text",
    ),
    "heading": ("header", "post-header entry-header article-header headline title"),
    "body": (
        "section",
        "entry-content post-body article-body story-text content body prose rich-text",
    ),
    "section": ("section", "section chapter text-block part"),
    "insert": (
        "figure",
        "highlight code table-wrap note example summary conclusion footnotes caption quote",
    ),
    "frame": (
        "main main section form",
        "page wrapper container row main content site primary inner layout column",
    ),
}
# Sites also name a wrapper or an article after adjacent boilerplate.
_MISLEADING_CLASS_TEMPLATES = "has-{0} no-{0} with-{0} {0}-right {0}-left {0}-enabled {0}-open content-{0}-wrap tag-{0} {0}-layout"
_BOILERPLATE_SECTIONS = (
    "menu",
    "masthead",
    "notice",
    "advert",
    "sidebar",
    "teasers",
    "links",
    "comments",
    "form",
    "footer",
)
# Fallback for a corpus with no paragraphs. The model uses a text's length and final character, not its words.
_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."


class _PageGenerator:
    """Generates one page from top to bottom, recording each main-content block in ``main_text``."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._draw = random.Random(seed)
        self.main_text = []
        self._words = " ".join(self._draw.choices(paragraphs, k=8)).split()
        self._semantic, self._telling = self._draw.choice(
            [0, 0.5, 0.9]
        ), self._draw.choice([0, 0.7, 1, 1])
        self._wordiness = self._draw.choice([20, 40, 40, 90])
        self._n_texts = 0

    def _maybe(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._draw.random() < probability
        )

    def _some(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, *, is_main: bool = False) -> str:
        """Sample consecutive words, prefixed with a counter so that each text is unique within the page."""
        start, self._n_texts = self._draw.randrange(len(self._words)), self._n_texts + 1
        words = (
            self._words[(start + i) % len(self._words)][:20]
            for i in range(self._draw.randint(min_words, max_words))
        )
        period = "." * (self._draw.random() < (0.7 if max_words > 9 else 0.2))
        text = f"{self._n_texts}{' '.join(words).rstrip('. ')}{period}"
        self.main_text += [text] * is_main
        return html.escape(text)

    def _prose(self, tag: str = "p", *, is_main: bool = False) -> str:
        min_words = 1 if self._draw.random() < 0.2 else self._wordiness // 2
        return f"<{tag}>{self._text(min_words, max(2 * min_words, 10), is_main=is_main)}</{tag}>"

    def _name(self, section: str) -> str:
        return self._draw.choice(_PAGE_SECTIONS[section][1].split())

    def _section(self, content: str) -> str:
        id_attr = self._maybe(0.6, lambda: f' id="{self._made_up_name()}"')
        return f"<section{id_attr}>{content}</section>"

    def _made_up_name(self) -> str:
        return "".join(self._draw.choices(string.ascii_lowercase, k=7))

    def _wrapper(
        self, section: str, *, marked: bool = False, misleading: float = 0
    ) -> Callable[[str], str]:
        """Return a function that wraps content in an element with a randomly chosen tag and class names.

        A ``marked`` section always gets a semantic tag or a descriptive class name, as nothing else identifies it.
        """
        rng = self._draw
        tag = (
            rng.choice(_PAGE_SECTIONS[section][0].split())
            if rng.random() < self._semantic
            else "div"
        )
        if rng.random() < (self._telling if tag in ("div", "section") else 0.3) or (
            marked and tag == "div"
        ):
            class_names = [self._name(section)]
        else:
            class_names = [self._made_up_name()] * (
                section == "comments" or rng.random() < 0.6
            )
        if rng.random() < misleading:
            boilerplate_name = rng.choice(
                ["sidebar", self._name(rng.choice(_BOILERPLATE_SECTIONS))]
            )
            class_names.append(
                rng.choice(_MISLEADING_CLASS_TEMPLATES.split()).format(boilerplate_name)
            )
        class_attr = f' class="{" ".join(class_names)}"' if class_names else ""
        return lambda content: f"<{tag}{class_attr}>{content}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _link_list(self) -> str:
        max_words = self._draw.choice([2, 2, 9])
        list_tag, item_tag = self._draw.choice(
            [("ul", "li")] * 3 + [("div", "p"), ("p", "b")]
        )
        return f"<{list_tag}>{self._some(2, 6, lambda: f'<{item_tag}>{self._link(max_words)}</{item_tag}> ')}</{list_tag}>"

    def _caption(self) -> str:
        tag = self._draw.choice(["h2", "h3", "h3", "h4"])
        return f"<{tag}>{self._text(1, 3)}</{tag}>"

    def _menu(self) -> str:
        return self._wrapper("menu")(self._link_list())

    def _masthead(self) -> str:
        tag = self._draw.choice(["h1", "div", "p"])
        site_name = self._draw.choice([self._link(), self._text(1, 3)])
        tagline = self._maybe(0.3, lambda: f"<p>{self._text(3, 12)}</p>")
        return self._wrapper("masthead")(
            f"<{tag}>{site_name}</{tag}>{tagline}{self._maybe(0.4, self._menu)}"
        )

    def _notice(self, marked: bool = False) -> str:
        button = self._maybe(0.4, lambda: f"<button>{self._text(1, 2)}</button>")
        return self._wrapper("notice", marked=marked)(
            self._prose(self._draw.choice("pb")) + button
        )

    def _advert(self, marked: bool = False) -> str:
        ad_content = self._draw.choice([self._prose("b"), self._prose(), self._link(9)])
        return self._wrapper("advert", marked=marked)(ad_content)

    def _sidebar(self) -> str:
        content = (
            self._maybe(0.5, self._caption)
            + self._some(0, 2, self._prose)
            + self._maybe(0.6, self._link_list)
        )
        return self._wrapper("sidebar")(content)

    def _teasers(self) -> str:
        tag = self._draw.choice(["article", "div", "li"])
        cards = self._some(
            2,
            3,
            lambda: f"<{tag}><h3>{self._link(8)}</h3><p>{self._text(8, 25)}</p></{tag}>",
        )
        return self._wrapper("teasers")(self._maybe(0.6, self._caption) + cards)

    def _links(self) -> str:
        if self._draw.random() < 0.4:
            return self._link_list()
        return self._wrapper("links")(
            self._maybe(0.4, self._caption) + self._link_list()
        )

    def _author(self) -> str:
        return self._wrapper("author", marked=True)(self._prose())

    def _form(self) -> str:
        fields = (
            self._maybe(0.5, self._caption, self._prose)
            + f"<label>{self._text(1, 3)}</label>"
        )
        return self._wrapper("form", marked=True)(
            f"{fields}<button>{self._text(1, 2)}</button>"
        )

    def _comments(self) -> str:
        wrap = self._draw.choice(
            [
                str,
                self._wrapper("comment"),
                self._wrapper("comment"),
                "<li>{}</li>".format,
            ]
        )
        has_author = self._draw.random() < 0.5
        thread = self._some(
            1,
            5,
            lambda: wrap(f"<div>{self._text(1, 5)}</div>" * has_author + self._prose()),
        )
        return self._wrapper("comments")(
            self._maybe(0.4, self._caption) + thread + self._maybe(0.2, self._form)
        )

    def _footer(self) -> str:
        line = self._draw.choice(
            [f"© {self._text(1, 12)}", f"<p>© {self._text(1, 8)}</p>", self._prose("b")]
        )
        return self._wrapper("footer")(self._maybe(0.3, self._link_list) + line)

    def _stray(self) -> str:
        """Generate a short boilerplate block whose class name falsely suggests main content."""
        return f'<div class="{self._name(self._draw.choice(["article", "frame"]))}">{self._text(1, 3)}</div>'

    def _subheading(self) -> str:
        tag = self._draw.choice(["h2", "h2", "h3"])
        boilerplate_name = self._name(self._draw.choice(_BOILERPLATE_SECTIONS))
        id_attr = self._maybe(0.4, lambda: f' id="{boilerplate_name}"')
        return f"<{tag}{id_attr}>{self._text(1, 7, is_main=True)}</{tag}>"

    def _insert(self) -> str:
        """Generate non-paragraph article content, such as a list, table, quote, figure or code block."""

        def build_items(tag: str, max_words: int) -> str:
            return self._some(
                1, 3, lambda: f"<{tag}>{self._text(1, max_words, is_main=True)}</{tag}>"
            )

        def build_link_item() -> str:
            return f'<li><a href="/">{self._text(1, 4, is_main=True)}</a></li>'

        builders = [
            lambda: f"<ul>{self._maybe(0.3, build_link_item)}{build_items('li', self._draw.choice([2, 14]))}</ul>",
            lambda: f"<ol>{build_items('li', 14)}</ol>",
            lambda: f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4)}</tr><tr>{build_items('td', 4)}</tr></table>",
            lambda: f"<dl>{build_items('dt', 2)}{build_items('dd', 14)}</dl>",
            lambda: f"<blockquote>{self._prose(self._draw.choice('pb'), is_main=True)}</blockquote>",
            lambda: f"<figure><img><figcaption>{self._text(2, 14, is_main=True)}</figcaption></figure>",
            lambda: self._prose(self._draw.choice(["pre", "div"]), is_main=True),
            lambda: self._wrapper("insert", marked=True)(
                self._prose(self._draw.choice(["pre", "p"]), is_main=True)
            ),
        ]
        return self._draw.choice(builders)()

    def _passage(self, tag: str) -> str:
        paragraphs = self._some(1, 3, lambda: self._prose(tag, is_main=True))
        boilerplate = self._maybe(
            0.08,
            lambda: self._advert(True),
            lambda: self._notice(True),
            self._form,
            self._links,
        )
        return paragraphs + boilerplate + self._maybe(0.4, self._insert)

    def _title(self) -> str:
        tag = self._draw.choice(["h1", "h1", "h1", "h2"])
        title = f"<{tag}>{self._text(1, 12, is_main=True)}</{tag}>"
        if self._draw.random() < 0.7:
            return title
        return self._wrapper("heading")(
            title + self._maybe(0.5, lambda: f"<p>{self._text(2, 6)}</p>")
        )

    def _body(self) -> str:
        tag = self._draw.choice(["p"] * 7 + ["div"])
        wrap = self._draw.choice([str] * 4 + [self._wrapper("section"), self._section])
        intro = self._draw.choice([wrap, str])(self._passage(tag))
        return intro + self._some(
            0, 2, lambda: wrap(self._maybe(0.8, self._subheading) + self._passage(tag))
        )

    def _article(self) -> str:
        rng = self._draw
        if rng.random() < 0.3:
            title = self._maybe(0.3, self._title)
            body = self._prose(is_main=True)
            body += self._maybe(0.2, lambda: self._advert(True))
        else:
            title = self._maybe(0.85, self._title)
            body = self._body()
        body = self._wrapper("body")(body) if rng.random() < 0.3 else body
        content = (
            title
            + body
            + self._maybe(
                0.15, self._links, self._author, self._teasers, self._comments
            )
        )
        return (
            self._wrapper("article", misleading=0.25)(content)
            if rng.random() < 0.9
            else content
        )

    def page(self) -> str:
        rng = self._draw
        boilerplate_rate = self._draw.choice([0.05, 0.25, 0.5])
        page = self._maybe(0.97, self._article)
        if not page:
            return self._menu() + self._maybe(0.5, self._form, self._footer)
        page = (
            self._maybe(boilerplate_rate / 3, self._links)
            + page
            + self._maybe(boilerplate_rate, self._links, self._comments)
        )
        for build_sibling in (self._teasers, self._sidebar, self._advert):
            page = (
                self._wrapper("frame", misleading=0.3)(page)
                if rng.random() < 0.45
                else page
            )
            page = "".join(
                rng.sample([page, self._maybe(boilerplate_rate, build_sibling)], 2)
            )
        header = self._maybe(boilerplate_rate, self._stray, self._notice) + self._maybe(
            2 * boilerplate_rate, self._masthead, self._menu
        )
        page = (
            header
            + page
            + self._maybe(0.08, self._prose, self._form)
            + self._maybe(2 * boilerplate_rate, self._footer)
        )
        return rng.choice(
            ["{}"] * 8 + ["<form>{}</form>", '<div id="page">{}</div>']
        ).format(page)


def generate_page(paragraphs: Sequence[str], seed: int) -> tuple[str, list[str]]:
    """Generate a page from the words in ``paragraphs`` and return its HTML and main-text blocks."""
    generator = _PageGenerator(paragraphs or [_FILLER], seed)
    return generator.page(), generator.main_text
