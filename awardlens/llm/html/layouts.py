"""Generate synthetic training pages in common web layouts, labelled with their main text.

These train the default model when no hand-labelled pages are available. Sites mark up components
with semantic elements, descriptive class names or neither, so the model must learn all three styles.
"""

import random
from collections.abc import Callable, Iterator

# Maps each page component to its semantic element and common class names.
_PAGE_COMPONENTS = {
    "menu": (
        "nav",
        "nav menu navbar main-menu site-navigation breadcrumbs top-nav pagination",
    ),
    "masthead": (
        "header",
        "header site-header masthead topbar top head banner page-header",
    ),
    "footer": ("footer", "footer site-footer foot legal copyright bottom"),
    "sidebar": ("aside", "sidebar side widget-area rail secondary sidebar-content"),
    "advert": ("aside", "ad ads advert ad-slot sponsored promo banner ad-content"),
    "notice": ("dialog", "notice cookie-banner consent alert popup modal gdpr cookies"),
    "form": ("form", "newsletter search signup login subscribe"),
    "comments": (
        "section",
        "comments comment-list discussion responses disqus_thread post-comments",
    ),
    "comment": ("article", "comment reply comment-body item c"),
    "related": (
        "aside",
        "related related-posts recommended popular trending more-stories",
    ),
    "share": ("footer", "share social tags post-meta share-buttons entry-footer"),
    "article": ("article", "article post story entry content main-content post-body"),
    "body": ("section", "entry-content article-body text story-body prose content"),
    "heading": ("header", "entry-header post-head article-header headline title"),
    "column": ("main", "main content primary container col-8 page"),
    "wrapper": (
        "div",
        "wrapper page container row inner layout has-sidebar content-sidebar-wrap site",
    ),
}
_ALWAYS_NAMED_COMPONENTS = ("advert", "notice", "comments")
# IDs containing a boilerplate token. Such IDs appear on both article sections and actual boilerplate.
_SLUGS = (
    "social-change related-research legal-history side-effects market-share".split()
)
# Inline and custom elements that are not part of the surrounding text.
_INSETS = (
    ("span", "class=ad"),
    ("span", "hidden"),
    ("a", "class=sponsored href=#"),
    ("ad-slot", ""),
    ("my-popup", ""),
)
_SYLLABLES = "a an ber con de en is la mi no or ra sto ta the tion un ve".split()


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(5000)]
    words = [
        word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]) for word in words
    ]
    for _ in range(count):
        page = _PageGenerator(rng, words)
        yield page.html(), "\n".join(page.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self.main_text: list[str] = []
        self._chance, self._words = rng, words
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 1), (0.6, 0.9), (0, 1), (0, 1), (0.2, 0.3), (0, 0)]
        )
        self._paragraph = rng.choice(["p"] * 7 + ["div"])

    def html(self) -> str:
        if self._happens(0.08):
            return self._article(enclosed=self._happens(0.5))
        top = self._some(0.6, self._masthead, self._menu) + self._some(
            0.3, self._notice, self._advert, self._menu
        )
        before = self._some(0.15, self._menu, self._advert, self._notice)
        after = self._some(
            0.35, self._share, self._related, self._advert, self._comments, self._form
        )
        article = self._article(enclosed=self._happens(0.93))
        columns = [
            self._maybe_in("column", before + article + after),
            self._some(0.5, self._sidebar),
        ]
        self._chance.shuffle(columns)
        bottom = self._some(
            0.15, self._comments, self._advert, self._notice
        ) + self._some(0.85, self._footer)
        if not self._semantic and self._happens(0.2):
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}{self._text(2, 20)}</table>"
        page = self._maybe_in(
            "wrapper", top + self._maybe_in("wrapper", "".join(columns)) + bottom
        )
        return f"<form>{page}</form>" if self._happens(0.03) else page

    def _article(self, enclosed: bool) -> str:
        title = (
            self._main(self._chance.choice(["h1"] * 6 + ["h2"]), 1, 14)
            if self._happens(0.8)
            else ""
        )
        if title and self._happens(0.2):
            title = self._part("heading", title + self._some(0.3, self._share))
        content_builders = (
            self._subheading,
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._chapter,
        )
        boilerplate_builders = (
            self._advert,
            self._advert,
            self._related,
            self._form,
            self._share,
            self._hidden,
            self._inset,
        )
        max_words = self._chance.choice([20, 60, 120, 300])
        body = ""
        for _ in range(self._chance.choice([1, 1, 1, 1, 2, 3])):
            section = "".join(
                self._main(self._paragraph, 1, 6 if self._happens(0.2) else max_words)
                + self._some(0.05, *content_builders)
                + self._some(0.02, *boilerplate_builders)
                for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 16]))
            )
            body += self._part("body", section) if self._happens(0.25) else section
        content = (
            title + body + self._some(0.15, self._share, self._comments, self._related)
        )
        return self._part("article", content) if enclosed else content

    def _subheading(self) -> str:
        return self._main(self._chance.choice(["h2", "h3"]), 1, 9)

    def _chapter(self) -> str:
        tag = self._chance.choice(["section", "div"])
        heading = self._some(0.8, self._subheading)
        paragraphs = self._repeat(1, 3, lambda: self._main(self._paragraph, 5, 80))
        return (
            f'<{tag} id="{self._chance.choice(_SLUGS)}">{heading}{paragraphs}</{tag}>'
        )

    def _inset(self) -> str:
        tag, attributes = self._chance.choice(_INSETS)
        return f"<div><{tag} {attributes}>{self._block(1, 45)}</{tag}></div>"

    def _list(self) -> str:
        return f"<ul>{self._repeat(2, 5, lambda: self._main('li', 1, 25))}</ul>"

    def _quote(self) -> str:
        return (
            f"<blockquote>{self._main('p', 4, 50)}</blockquote>"
            if self._happens(0.5)
            else self._main("pre", 2, 40)
        )

    def _table(self) -> str:
        rows = self._repeat(
            1, 3, lambda: f"<tr>{self._main('td', 1, 4)}{self._main('td', 1, 15)}</tr>"
        )
        return f"<table>{rows}</table>"

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "div", "div", "p"])
        name = self._text(1, 4)
        logo = (
            f'<{tag}><a href="/">{name}</a></{tag}>'
            if self._happens(0.6)
            else f"<{tag}>{name}</{tag}>"
        )
        return self._part(
            "masthead",
            logo + self._some(0.3, lambda: self._block(3, 15), self._menu, self._form),
        )

    def _footer(self) -> str:
        links = self._some(0.4, lambda: self._links(3))
        return self._part(
            "footer", links + self._repeat(1, 2, lambda: self._block(2, 40))
        )

    def _sidebar(self) -> str:
        about = (
            f"<h3>{self._text(1, 3)}</h3>{self._block(5, 80)}"
            if self._happens(0.6)
            else self._links(4)
        )
        return self._part(
            "sidebar",
            about
            + self._some(0.35, self._related, self._advert, self._form, self._menu),
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._block(1, 45) + self._some(0.3, lambda: self._link(3))
        )

    def _notice(self) -> str:
        message = self._block(5, 60)
        return self._part(
            "notice",
            message + self._some(0.5, lambda: f"<button>{self._text(1, 2)}</button>"),
        )

    def _hidden(self) -> str:
        return f"<div {self._chance.choice(['hidden', 'style=display:none'])}>{self._block(3, 40)}</div>"

    def _form(self) -> str:
        fields = f"{self._block(2, 20)}<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        return self._maybe_in("form", f"<form>{fields}</form>")

    def _comments(self) -> str:
        has_author = self._happens(0.6)
        max_words = self._chance.choice([20, 60, 150])

        def build_comment() -> str:
            author = self._block(1, 4) * has_author
            return self._part(
                "comment",
                author + self._repeat(1, 2, lambda: self._block(2, max_words)),
            )

        heading = self._some(0.6, lambda: f"<h3>{self._text(1, 3)}</h3>")
        return self._part("comments", heading + self._repeat(1, 6, build_comment))

    def _related(self) -> str:
        tag = self._chance.choice(["article", "div"])
        teasers = self._repeat(
            2, 4, lambda: f"<{tag}><h4>{self._link(9)}</h4>{self._block(5, 30)}</{tag}>"
        )
        return self._part(
            "related",
            f"<h3>{self._text(1, 3)}</h3>{teasers if self._happens(0.4) else self._links(10)}",
        )

    def _share(self) -> str:
        return self._part(
            "share", self._some(0.5, lambda: self._text(1, 4)) + self._links(2)
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        link_text = self._some(0.15, lambda: f" {self._text(1, 6)}")
        self.main_text.append(text + link_text)
        if tag != "div" and self._happens(
            {"h1": 0.2, "p": 0.02, "li": 0}.get(tag, 0.05)
        ):
            text = f'<a href="/">{text}</a>'
        elif self._happens(0.03):
            inset_tag, inset_attributes = self._chance.choice(_INSETS)
            text = text.replace(
                " ",
                f" <{inset_tag} {inset_attributes}>{self._text(1, 45)}</{inset_tag}>",
                1,
            )
        is_anchor = tag.startswith("h") and self._happens(0.2)
        attribute = (
            f" id={self._chance.choice(_SLUGS)}"
            if is_anchor
            else self._some(0.1, lambda: " class=lead")
        )
        return f'<{tag}{attribute}>{text}<a href="/">{link_text}</a></{tag}>'

    def _part(self, component: str, content: str) -> str:
        semantic_tag, class_names = _PAGE_COMPONENTS[component]
        tag = (
            semantic_tag
            if self._happens(
                self._semantic * (0.3 if component in _ALWAYS_NAMED_COMPONENTS else 1)
            )
            else "div"
        )
        is_descriptive = (
            self._happens(self._named)
            or component in _ALWAYS_NAMED_COMPONENTS
            and self._happens(self._semantic + 0.3)
        )
        name = self._chance.choice(
            class_names.split() if is_descriptive else ["", "x1"]
        )
        if is_descriptive and component == "article" and self._happens(0.15):
            name += " category-news author-someone comments-open"
        attribute = f'class="{name}"'
        if (
            is_descriptive
            and component in ("menu", "footer", "sidebar", "related", "share")
            and self._happens(0.1)
        ):
            attribute = f'id="our-{name}"'
        return f"<{tag} {attribute}>{f'<div>{content}</div>' if self._happens(0.1) else content}</{tag}>"

    def _maybe_in(self, component: str, content: str) -> str:
        return self._part(component, content) if self._happens(0.45) else content

    def _links(self, max_words: int) -> str:
        if self._happens(0.6):
            return f"<ul>{self._repeat(1, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._repeat(2, 7, lambda: f"{self._link(max_words)} | ")

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _block(self, min_words: int, max_words: int) -> str:
        return self._chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", " {} "]
        ).format(self._text(min_words, max_words))

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(len(self._words) - max_words)
        return " ".join(
            self._words[start : start + self._chance.randint(min_words, max_words)]
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._happens(probability))

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
