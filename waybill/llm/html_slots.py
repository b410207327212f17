"""Apply a host's template to a page and extract the article from the remaining content slots."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise

from waybill.llm.html_tokens import CONTAINER_TAGS, HEADING_TAGS, Token

# Tags and attribute words that identify menus, footers, sidebars, notices, ads and reader comments.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer invisible masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Score multiplier for a slot that is marked up as the article or directly follows the headline.
_CONTENT_HINT_WEIGHT = 4

# The members of an equivalence class in page order, as (role, mean non-link text length) pairs.
EquivalenceClass = Sequence[tuple[int, float]]


def resolve_nested_classes(
    tokens: list[Token], classes: Sequence[EquivalenceClass]
) -> dict[int, float]:
    """Return the members of the equivalence classes that are valid on this page.

    Each class is validated against those accepted before it, and must be ordered and nested. It is *ordered* if its
    tokens form complete repetitions of its members. It is *nested* if no repetition crosses one of another class,
    i.e. each starts and ends in the same gap of the template built so far. A class that contains headline text but
    does not occur on every page is a heavily duplicated article, and is excluded.
    """
    class_by_role = {
        role: class_idx
        for class_idx, members in enumerate(classes)
        for role, _ in members
    }
    occurrences = defaultdict(list)
    for token in tokens:
        if token.role in class_by_role:
            occurrences[class_by_role[token.role]].append(token)

    template, gap_ids = {}, [None] * len(tokens)
    for class_idx, matches in sorted(occurrences.items()):
        roles = [role for role, _ in classes[class_idx]]
        repetitions = [
            matches[start : start + len(roles)]
            for start in range(0, len(matches), len(roles))
        ]
        is_ordered = all(
            [token.role for token in repetition] == roles for repetition in repetitions
        )
        is_nested = all(
            gap_ids[repetition[0].place] == gap_ids[repetition[-1].place]
            for repetition in repetitions
        )
        is_article = matches[0] is not tokens[0] and any(
            token.parent.tag == "h1" for token in matches
        )
        if is_ordered and is_nested and not is_article:
            template.update(classes[class_idx])
            for left, right in (
                pair for repetition in repetitions for pair in pairwise(repetition)
            ):
                span, outer_gap = (
                    slice(left.place + 1, right.place),
                    gap_ids[left.place],
                )
                gap_ids[span] = [
                    left.place if gap == outer_gap else gap for gap in gap_ids[span]
                ]
    return template


class Page:
    """A page's non-boilerplate text tokens, grouped by *slot*: the container whose paragraphs they form."""

    def __init__(self, tokens: list[Token]) -> None:
        self.tokens = tokens
        self._prose_before = [
            0,
            *accumulate(len(token.text) - token.linked_chars for token in tokens),
        ]
        self._landmarks_before = [
            0,
            *accumulate(token.tag in ("h1", "main") for token in tokens),
        ]
        self._layout_before = [0, *accumulate(bool(token.tag) for token in tokens)]
        self._siblings = Counter(
            (token.parent, token.tag, token.names)
            for token in tokens
            if token.tag in CONTAINER_TAGS
        )

        root = tokens[0]
        self.slots: dict[Token, list[Token]] = {root: []}
        self._holder = {root: root}
        self._article = {root: None}
        for token in tokens[1:]:
            if token.parent not in self._holder:
                continue
            if not token.tag:
                self.slots[self._holder[token.parent]].append(token)
            elif not self._is_furniture(token):
                self._article[token] = (
                    token if token.tag == "article" else self._article[token.parent]
                )
                self._holder[token] = (
                    token if self._is_slot(token) else self._holder[token.parent]
                )
                self.slots.setdefault(self._holder[token], [])

    def prose(self, slot: Token) -> int:
        return sum(len(text.text) - text.linked_chars for text in self.slots[slot])

    def article(self, template: dict[int, float]) -> list[str]:
        """Return the headline and the non-template text of the main slot or its enclosing article element."""
        texts = sorted(
            (text for slot_texts in self.slots.values() for text in slot_texts),
            key=lambda text: text.place,
        )
        variable_texts = [text for text in texts if text.role not in template]
        if template and texts and all(text.linked_chars for text in variable_texts):
            # The host's pages are duplicates, so the template cannot be distinguished from the content.
            return self.article({})
        headlines = [text for text in variable_texts if text.parent.tag == "h1"]
        main_slot = self._main_slot(template, variable_texts, headlines)
        start, end = self._extent(main_slot)
        content = [text for text in variable_texts if start < text.place < end]
        if self._article[main_slot]:
            content = [
                text
                for text in content
                if not (text.parent.tag == "li" and _is_menu_entry(text))
            ]
        else:
            content = self._without_trimmings(main_slot, content, template)
        if not any(text.parent.tag == "h1" for text in content):
            preceding = [text for text in variable_texts if text.place < start]
            has_heading = any(text.parent.tag in HEADING_TAGS for text in content[:1])
            heading = [
                text
                for text in preceding[-1:]
                if text.parent.tag in HEADING_TAGS and not has_heading
            ]
            content = (
                [text for text in headlines if text.place < start][-1:] or heading
            ) + content
        return [text.text for text in content]

    def _main_slot(
        self,
        template: dict[int, float],
        variable_texts: list[Token],
        headlines: list[Token],
    ) -> Token:
        """Return the slot with the most non-link text, using the host-wide mean for slots in the template.

        Slots in an article element with a headline take priority over all others.
        """
        lead_texts = [
            text
            for text in variable_texts
            if headlines and text.place > headlines[0].place and not text.linked_chars
        ]
        lead_slots = {self._holder[text.parent] for text in lead_texts[:2]}
        articles_with_headline = {self._article[text.parent] for text in headlines} - {
            None
        }

        def score_slot(slot: Token) -> tuple[bool, float]:
            template_chars = sum(
                len(text.text) - text.linked_chars
                for text in self.slots[slot]
                if text.role in template
            )
            content_chars = template.get(slot.role, self.prose(slot)) - template_chars
            has_content_hint = (
                slot.tag == "main" or slot in lead_slots or self._article[slot]
            )
            return self._article[slot] in articles_with_headline, content_chars * (
                _CONTENT_HINT_WEIGHT if has_content_hint else 1
            )

        return max(self.slots, key=score_slot)

    def _extent(self, main_slot: Token) -> tuple[int, int]:
        """Return the token range of the enclosing article element, or else of the slot and its same-role siblings."""
        if article := self._article[main_slot]:
            return article.place, article.end
        repetitions = [
            slot
            for slot in self.slots
            if slot.role == main_slot.role and slot.parent is main_slot.parent
        ]
        return repetitions[0].place, repetitions[-1].end

    def _without_trimmings(
        self, main_slot: Token, texts: list[Token], template: dict[int, float]
    ) -> list[Token]:
        """Filter out menu entries, and text in other template slots after the main slot's last paragraph."""
        last_idx = max(
            (
                text.place
                for text in texts
                if self._holder[text.parent].role == main_slot.role
            ),
            default=main_slot.end,
        )
        return [
            text
            for text in texts
            if not _is_menu_entry(text)
            and (
                text.place <= last_idx or self._holder[text.parent].role not in template
            )
        ]

    def _is_furniture(self, element: Token) -> bool:
        """Detect boilerplate by tag and attribute words, exempting the article's own header and its wrappers."""
        is_header = element.tag == "header" or element.names == ("header",)
        if not (
            is_header
            or element.tag in _BOILERPLATE_TAGS
            or _BOILERPLATE_NAMES.intersection(element.names)
        ):
            return False
        has_landmark = (
            self._landmarks_before[element.end] > self._landmarks_before[element.place]
        )
        prose_chars = (
            self._prose_before[element.end] - self._prose_before[element.place]
        )
        prose_ratio = prose_chars / max(self._prose_before[-1], 1)
        is_article_header = is_header and (
            self._article[element.parent] is not None or element.parent.tag == "main"
        )
        is_article_wrapper = has_landmark and (
            prose_ratio > 0.5 or element.tag in ("article", "main")
        )
        return not (
            is_article_header
            or is_article_wrapper
            or (element.tag == "form" and prose_ratio > 0.9)
        )

    def _is_slot(self, element: Token) -> bool:
        """Return whether the element is a container that is not just one of several paragraphs, cells or sections."""
        if element.tag not in CONTAINER_TAGS:
            return False
        is_text_only = (
            self._layout_before[element.end] == self._layout_before[element.place + 1]
        )
        is_unique = self._siblings[element.parent, element.tag, element.names] == 1
        return is_unique or not (is_text_only or element.tag == "section")


def _is_menu_entry(text: Token) -> bool:
    return text.parent.tag not in HEADING_TAGS and 3 * text.linked_chars > 2 * len(
        text.text
    )
