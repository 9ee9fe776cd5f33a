"""Build a site template from token equivalence classes and use it to extract page content.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages". A class is valid if
its tokens always occur in the same order and it nests properly with other classes. The gaps between
a class's tokens are its slots, which contain other classes and page-specific text. A slot's id is a
hash of the template tokens leading to it, so a class in two locations has two sets of slots.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from fundloom.llm.html_tokens import CLOSING, CONTAINER_TAGS, TEXT, Token

ROOT_SLOT = 0
# Minimum fraction of the prose in the main element when there is no article element or headline.
MAIN_SHARE = 0.85
# A slot is not content if links and boilerplate exceed this fraction of its text.
NON_CONTENT_SHARE = 0.9
# A template must keep at least this fraction of a page's detected article to match the page.
MIN_KEPT_SHARE = 0.25
_N_SUMS = 4
_PROSE, _LINKS, _STOCK, _COPIED = range(_N_SUMS)


class Placement(NamedTuple):
    """An equivalence class within the ``parent`` slot, with its ordered token keys and marks."""

    class_id: int
    parent: int
    keys: tuple[int, ...]
    marks: tuple[str, ...]


class Template(NamedTuple):
    """A map from transition keys to target slots, plus the slots that contain the main text.

    A content slot maps to true if the text token leading to it is part of a duplicated article.
    """

    steps: dict[int, int]
    content: dict[int, bool]


def transition_key(slot: int, key: int) -> int:
    """Return the hash that identifies the transition from ``slot`` on token ``key``."""
    return (slot * 1_000_003 + key) % (2**61 - 1)


def place_classes(
    tokens: list[Token], class_by_key: Mapping[int, int]
) -> dict[Placement, list[int]]:
    """Return the placements of a page's valid classes, with four character counts per slot.

    The counts cover prose, links, boilerplate (including static template text), and text that may
    recur only because the page's article is duplicated.
    """
    tokens_by_class = defaultdict(list)
    for token in tokens:
        class_id = class_by_key.get(token.key)
        # A text token is part of the template only if its element always contains it.
        if class_id is not None and class_id == class_by_key.get(token.element):
            tokens_by_class[class_id].append(token)
    orderings = {}
    for class_id, sequence in tokens_by_class.items():
        marks = {token.key: token.mark for token in sequence}
        if [token.key for token in sequence] == list(marks) * (
            len(sequence) // len(marks)
        ):
            orderings[class_id] = tuple(marks), tuple(marks.values())
    copied_keys = _find_copied_texts(tokens, class_by_key)
    while True:
        placements, conflicts = _nest_classes(
            tokens, orderings, class_by_key, copied_keys
        )
        if not conflicts:
            return placements
        del orderings[
            min(conflicts, key=lambda class_id: (len(orderings[class_id][0]), class_id))
        ]


def _find_copied_texts(
    tokens: list[Token], class_by_key: Mapping[int, int]
) -> set[int]:
    """Return the keys of recurring, non-layout texts if the page's article is duplicated.

    A recurring text is optional if each of its ancestor elements also occurs without it. The
    article counts as duplicated if the page has more optional text than page-specific prose.
    """
    recurring = [token for token in tokens if token.prose and token.key in class_by_key]
    n_recurring = sum(token.prose for token in recurring)
    n_page_specific = sum(token.prose for token in tokens) - n_recurring
    if n_recurring <= n_page_specific:
        return set()
    ancestor_counts, layout_classes, n_optional, max_prose = Counter(), set(), 0, 0
    for key, mark, element, _, prose, _ in tokens:
        if mark != TEXT:
            ancestor_counts[class_by_key.get(element)] += -1 if mark == CLOSING else 1
        elif key in class_by_key and not ancestor_counts[class_by_key[key]]:
            n_optional += prose
            if prose > max_prose:
                max_prose, layout_classes = prose, set(+ancestor_counts)
    if n_optional <= n_page_specific:
        return set()
    return {
        token.key
        for token in recurring
        if class_by_key[token.key] not in layout_classes
    }


def _nest_classes(
    tokens: list[Token],
    orderings: dict,
    class_by_key: Mapping[int, int],
    copied_keys: set[int],
) -> tuple[dict, tuple]:
    """Return the placements of the ordered classes, or the first improperly nested pair."""
    positions = {
        key: (class_id, i)
        for class_id, (keys, _) in orderings.items()
        for i, key in enumerate(keys)
    }
    placements, stack = {}, []
    current_class = None
    slot = ROOT_SLOT
    sums = [0] * _N_SUMS
    offset = 0
    for key, _, _, text, prose, links in tokens:
        if key in positions:
            class_id, i = positions[key]
            if i == 0:
                stack.append((current_class, slot, sums, offset))
                placement = Placement(class_id, slot, *orderings[class_id])
                current_class = class_id
                sums = placements.setdefault(
                    placement, [0] * _N_SUMS * (len(placement.keys) - 1)
                )
            elif class_id != current_class:
                return {}, (class_id, current_class)
            slot = transition_key(slot, key)
            offset = _N_SUMS * i
            if offset == len(sums):
                current_class, slot, sums, offset = stack.pop()
        if text:
            category = (
                _COPIED
                if key in copied_keys
                else _STOCK if key in class_by_key else _PROSE
            )
            sums[offset + category] += prose
            sums[offset + _LINKS] += links
    return placements, ()


def build_template(placements: Mapping[Placement, list[int]], n_chars: int) -> Template:
    """Build a template by nesting a host's frequent placements and finding the content slots.

    Classes with more than one token order are dropped. If the remaining slots cover too few of the
    host's ``n_chars`` characters, the template is empty. Duplicated articles do not affect
    boilerplate detection: their text is split using the boilerplate ratio of the slot's other text.
    """
    orderings = defaultdict(set)
    children = defaultdict(list)
    for placement in placements:
        orderings[placement.class_id].add(placement.keys)
    for placement in sorted(placements):
        if len(orderings[placement.class_id]) == 1:
            children[placement.parent].append(placement)

    transitions = {}
    skeleton = []
    slots_after_copied = set()
    n_covered = 0
    # The skeleton is a synthetic page with one text block per candidate content slot.
    stack: list[Placement | Token] = children[ROOT_SLOT][::-1]
    while stack:
        item = stack.pop()
        if isinstance(item, Token):
            skeleton.append(item)
            continue
        n_covered += sum(placements[item])
        slot, parts = item.parent, []
        for i, (key, mark) in enumerate(zip(item.keys[:-1], item.marks)):
            slot = transition_key(slot, key)
            transitions[slot] = slot
            prose, links, boilerplate, copied = placements[item][
                _N_SUMS * i : _N_SUMS * (i + 1)
            ]
            if mark == TEXT and copied and not boilerplate:
                slots_after_copied.add(slot)
            copied_boilerplate = copied * boilerplate // max(1, prose + boilerplate)
            prose = prose + copied - copied_boilerplate
            boilerplate = boilerplate + copied_boilerplate
            parts.append(Token(key, mark))
            if mark == "h1" or links + boilerplate <= NON_CONTENT_SHARE * (
                prose + links + boilerplate
            ):
                parts.append(Token(slot, TEXT, prose=prose))
            parts += children[slot]
        transitions[transition_key(slot, item.keys[-1])] = item.parent
        stack += [Token(item.keys[-1], item.marks[-1]), *reversed(parts)]
    if n_covered < MAIN_SHARE * n_chars:
        return Template({}, {})
    content_slots = [
        token.key for token in find_main_element(skeleton) if token.key in transitions
    ]
    return Template(
        transitions, {slot: slot in slots_after_copied for slot in content_slots}
    )


def extract_content_blocks(tokens: list[Token], template: Template) -> list[str] | None:
    """Return the text blocks in the content slots, or None if the template does not match."""
    transitions, content_slots = template
    slot = ROOT_SLOT
    extracted = []
    static = []
    has_content = False
    for token in tokens:
        next_slot = transitions.get(transition_key(slot, token.key))
        if next_slot is not None:
            slot = next_slot
            has_content |= slot in content_slots
            if token.text:
                (extracted if content_slots.get(slot) else static).append(token)
        elif token.text and slot in content_slots:
            extracted.append(token)
    if (
        not has_content
        or slot != ROOT_SLOT
        or _misses_article(tokens, set(extracted), set(static))
    ):
        return None
    return [token.text for token in extracted]


def _misses_article(
    tokens: list[Token], extracted: set[Token], static: set[Token]
) -> bool:
    """Check if too little was extracted from a main element that is an article or has a headline.

    Static template text is ignored outside an ``article`` element, since lengthy terms and
    conditions may appear next to a short article.
    """
    main_tokens = find_main_element(tokens)
    if not main_tokens or main_tokens[0].mark != "article":
        if not any(token.mark == "h1" for token in main_tokens):
            return False
        main_tokens = [token for token in main_tokens if token not in static]
    blocks = [token for token in main_tokens if token.prose]
    n_extracted = sum(token.prose for token in blocks if token in extracted)
    return n_extracted < MIN_KEPT_SHARE * sum(token.prose for token in blocks)


def extract_without_template(tokens: list[Token]) -> list[str]:
    """Return the main element's blocks that contain prose, for a page with no template."""
    return [token.text for token in find_main_element(tokens) if token.prose]


def find_main_element(tokens: list[Token]) -> list[Token]:
    """Return the tokens of the innermost article-like container with over half of the prose.

    Prefers an ``article`` element, then one with a headline, then one with nearly all the prose.
    """
    total_prose = sum(token.prose for token in tokens)
    candidates = []
    for start, stop, prose, has_headline in _iter_containers(tokens):
        mark = tokens[start].mark
        criteria = (
            mark == "article",
            has_headline and mark != "page",
            prose >= MAIN_SHARE * total_prose,
        )
        if 2 * prose > total_prose and any(criteria):
            candidates.append((criteria.index(True), stop, start))
    _, stop, start = min(candidates, default=(0, 0, 0))
    return tokens[start:stop]


def _iter_containers(tokens: list[Token]) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each container's first and last token index, prose length and headline flag."""
    stack, prose, headlines = [], 0, 0
    for i, token in enumerate(tokens):
        if token.mark == TEXT:
            prose += token.prose
            headlines += token.prose > 0 and tokens[i - 1].mark == "h1"
        elif token.mark != CLOSING:
            stack.append((i, prose, headlines))
        else:
            start, prose_before, headlines_before = stack.pop()
            if tokens[start].mark in CONTAINER_TAGS:
                yield start, i, prose - prose_before, headlines > headlines_before
