"""Tokenize HTML into block elements and text nodes for template inference.

A token's *role* is a hash of its DOM path and its own signature, so the same tag or sentence has different roles in
a menu and in an article. Unnamed containers are distinguished by sibling order. Malformed markup is parsed leniently
and never raises.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout containers, text flow elements, and elements whose content is not rendered as text.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary table th "
    "tr ul".split()
)
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": CONTAINER_TAGS | _FLOW_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_END_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _SKIPPED_TAGS}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|is|no|with|tag|category)[-_][\w-]+"
)


@dataclass(slots=True, eq=False)
class Token:
    """An HTML element, or a text node holding ``text`` if ``tag`` is empty.

    ``names`` holds the words in an element's class, id and role attributes. ``place`` is the token's index in the
    page, and ``end`` is the exclusive end index of its subtree.
    """

    role: int
    place: int
    end: int
    parent: Token | None
    tag: str = ""
    names: tuple[str, ...] = ()
    text: str = ""
    linked_chars: int = 0


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order, starting with a root that contains all others."""
    tokens = [Token(0, 0, 1, None, "body")]
    open_elements, open_tags, unnamed_counts = tokens[:], Counter(), Counter()
    text_buffer, linked_chars, in_link = [], 0, False

    def add_token(signature: str, **fields: object) -> Token:
        parent = open_elements[-1]
        role = xxhash.xxh64_intdigest(signature.encode(), parent.role) >> 1
        tokens.append(Token(role, len(tokens), len(tokens) + 1, parent, **fields))
        return tokens[-1]

    def flush_text() -> None:
        nonlocal linked_chars
        if text := " ".join("".join(text_buffer).split()):
            add_token(text, text=text, linked_chars=min(linked_chars, len(text)))
        text_buffer.clear()
        linked_chars = 0

    def close_element() -> str:
        element = open_elements.pop()
        element.end = len(tokens)
        open_tags[element.tag] -= 1
        return element.tag

    pos, unclosed_tags = 0, set()
    while pos < len(page):
        markup = _MARKUP.search(page, pos)
        if text := page[pos : markup.start() if markup else None]:
            text_buffer.append(_decode_entities(text))
            linked_chars += in_link and len(text_buffer[-1].strip())
        if not markup:
            break
        pos, tag, is_end_tag = markup.end(), (markup[2] or "").lower(), bool(markup[1])
        if tag == "a":
            in_link = not is_end_tag and "href" in markup[3].lower()
        elif tag in _END_TAGS and not is_end_tag and not markup[3].endswith("/"):
            if end_tag := tag not in unclosed_tags and _END_TAGS[tag].search(page, pos):
                pos = end_tag.end()
            elif tag in ("script", "style"):
                break
            else:
                unclosed_tags.add(tag)
        elif tag in ("br", "hr"):
            flush_text()
        elif tag in CONTAINER_TAGS or tag in _FLOW_TAGS:
            flush_text()
            if is_end_tag:
                in_link = in_link and tag in HEADING_TAGS
                while open_tags[tag] and close_element() != tag:
                    pass
            else:
                while tag in _IMPLICITLY_CLOSED_BY.get(open_elements[-1].tag, ()):
                    close_element()
                names = _extract_name_words(markup[3]) if markup[3] else ()
                label = " ".join(names)
                if tag in CONTAINER_TAGS and not names:
                    label = unnamed_counts[open_elements[-1], tag] = (
                        unnamed_counts[open_elements[-1], tag] + 1
                    )
                open_elements.append(
                    add_token(f"<{tag} {label}>", tag=tag, names=names)
                )
                open_tags[tag] += 1
    flush_text()
    while open_elements:
        close_element()
    return tokens


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric references become U+FFFD, like other invalid ones."""
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def _extract_name_words(attributes: str) -> tuple[str, ...]:
    """Extract the attribute words that identify an element. Digits are ignored because they vary between pages."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words.update(_NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", value)))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.add("invisible")
    return tuple(sorted({word.lower() for word in words}))
