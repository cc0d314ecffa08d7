"""Infer an element's role on the page from its tag and attributes."""

import re
from functools import lru_cache

TEXT_NODE_TAG = "#text"

# Tags grouped by their role on a page.
TAG_KINDS = {
    "text": TEXT_NODE_TAG,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "ul ol dl li dt dd",
    "cell": "table td th caption figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "furniture": "nav menu aside footer dialog search button label",
}
# Tokens commonly found in classes, IDs, roles and custom element names.
TOKEN_KINDS = {
    "content": "article blogpost body content entry main markdown post prose story text",
    "banner": "head header masthead top",
    "advert": """ad ads adsbygoogle adv advert advertisement advertising annonce anuncio anzeige consent promo
        pubblicita publicidad publicidade publicite reklame sponsor sponsored werbung""",
    "clutter": """alert author banner bio breadcrumb breadcrumbs byline comentario comentarios comment commentaire
        commentaires commenti commentlist comments complementary contentinfo cookie cookies copyright dialog
        discussion disqus feedback foot footer gdpr kommentar kommentare legal login menu meta modal nav navbar
        navigation newsletter notice pager pagination paywall popular popup rail recommended related replies reply
        respond responses search share sharing side sidebar signup social subscribe tags teaser toolbar topbar
        trending widget""",
    "modifier": "has is no with without",
}
# Generic layout tokens that carry no signal alone. An ID with an unrecognized token may be a heading slug.
LAYOUT_WORDS = """area articles bar block bottom box buttons container form inner left links list page posts primary
    right secondary section site stories thread user wrap wrapper"""

FLAGS = (*TAG_KINDS, *TOKEN_KINDS, "hidden", "named", "chiefly_content", "slug")
FLAG_MASKS = {name: 1 << bit for bit, name in enumerate(FLAGS)}

_TAG_FLAGS = {
    tag: FLAG_MASKS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_TOKEN_FLAGS = dict.fromkeys(LAYOUT_WORDS.split(), 0) | {
    token: FLAG_MASKS[kind]
    for kind, tokens in TOKEN_KINDS.items()
    for token in tokens.split()
}
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(maxsize=4096)
def flags_of(tag: str, markup: str) -> int:
    """Return the :data:`FLAGS` bitmask for an element's tag and raw attribute string."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(markup))
    }
    names = " ".join(
        [
            tag * ("-" in tag),
            *(attributes.get(name, "") for name in ("class", "role", "itemprop")),
        ]
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    flags = _TAG_FLAGS.get(tag, 0) | FLAG_MASKS["hidden"] * bool(is_hidden)
    name_flags = _get_token_flags(names)
    id_flags = _get_token_flags(attributes.get("id", ""))
    if FLAG_MASKS["clutter"] in id_flags and (
        None in id_flags or flags & (FLAG_MASKS["title"] | FLAG_MASKS["heading"])
    ):
        id_flags = id_flags - {FLAG_MASKS["clutter"]} | {FLAG_MASKS["slug"]}
    # In a long class list, the first class identifies the element and the rest are categories or styling.
    if len(classes := attributes.get("class", "").split()) > 2 and _get_token_flags(
        classes[0]
    ) == {FLAG_MASKS["content"]}:
        flags |= FLAG_MASKS["chiefly_content"]
    return (
        flags
        | sum(filter(None, name_flags | id_flags))
        | FLAG_MASKS["named"] * bool(name_flags | id_flags)
    )


def _get_token_flags(names: str) -> set[int | None]:
    return {_TOKEN_FLAGS.get(token.lower()) for token in _TOKEN_PATTERN.findall(names)}


def is_inset(tag: str, markup: str) -> bool:
    """Return whether an inline or custom element may be unrelated to the surrounding text.

    A plain ``<span>`` with class ``author`` or ``comment`` is not an inset, as it belongs to a sentence or code sample.
    """
    inset_mask = (
        FLAG_MASKS["hidden"]
        | FLAG_MASKS["advert"]
        | FLAG_MASKS["clutter"] * ("-" in tag)
    )
    return bool(flags_of(tag, markup) & inset_mask)
