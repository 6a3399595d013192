"""Parse an HTML page into a tree of block elements and text blocks, and extract node features."""

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect the visible text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_CHILDLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta source wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements with an optional end tag: tag -> (open tags it closes, containers that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(["dd", "dt"], (("dd", "dt"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Keywords in tags, classes, ids and roles that indicate boilerplate (`furniture`). Topic words can
# also be the subject of an article section. Both may take a position prefix or a container suffix.
_ROLE_WORDS = (
    r"ads?|adv|advert\w*|adsby\w+|sponsor(?:s|ed)?|promo(?:s|tions?)?|banners?"
    r"|menus?|nav|navigation|topbar|toolbar|(?:bread)?crumbs?|pager|pagination"
    r"|masthead|header|foot|footer|contentinfo|side|rail|aside|complementary|widgets?|teasers?|tags"
    r"|cookies?|consent|gdpr|notices?|alert|dialog|popup|modal|overlay|copyright|disclaimer"
    r"|comments?|disqus|reply|replies|respond"
    r"|newsletter|subscribe|subscription|signup|login|search|form"
)
_TOPIC_WORDS = r"legal|discuss(?:ions?)?|related|recommend\w*|trending|popular|share|sharing|social"
_POSITION_WORDS = "site|page|main|top|bottom|left|right|sub|user|post"
_CONTAINER_WORDS = "bar|box|list|area|wrap|wrapper|links|posts|buttons|slot|unit|section|container|block|form"
_ROLE, _TOPIC = (
    re.compile(rf"\b(?:{_POSITION_WORDS})?(?:{words}){{1,2}}(?:{_CONTAINER_WORDS})?\b")
    for words in (_ROLE_WORDS, _TOPIC_WORDS)
)
_LAYOUT_PATTERN = re.compile(rf"\b(?:{_POSITION_WORDS}|{_CONTAINER_WORDS})\b")
_MAIN_CONTENT_PATTERN = re.compile(
    r"\b(?:article|main|content|post|entry|story|body|text|prose)\b"
)
# Words that commonly start boilerplate text in English, German, French and Spanish.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:comments?|repl(?:y|ies)|responses|says|wrote|related|read more|see also|share|cookies"
    r"|advertisement|sponsored|subscribe|newsletter|copyright|kommentare|anzeige|werbung"
    r"|commentaires|publicité|comentarios|publicidad)\b",
    re.IGNORECASE,
)


@dataclass(slots=True)
class Node:
    """An element or a text block (tag `#text`). `end` is the exclusive end index of its subtree."""

    parent: int
    depth: int
    tag: str
    hint: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    end: int = 0


@dataclass
class Page:
    """A parsed page: its nodes in document order, starting with the root, and its title."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, 0, "#root")])
    title: str = ""


def _split_identifiers(identifiers: str) -> str:
    return " ".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)).lower()


def _infer_content_hint(tag: str, classes: str = "", element_id: str = "") -> str:
    """Infer a hint from an element's tag, classes and id: `furniture`, `main` or an empty string.

    Ids and section classes often name a topic, as in `social-policy`. A boilerplate keyword in
    such a name is ambiguous, so the hint is `doubtful`.
    """
    role_words = _split_identifiers(f"{tag} {classes}")
    id_words = _split_identifiers(element_id)
    is_section = tag == "section"
    is_phrase = is_section and _LAYOUT_PATTERN.sub("", _ROLE.sub("", id_words)).strip()
    if _ROLE.search(role_words if is_phrase else f"{role_words} {id_words}"):
        return "furniture"
    if _TOPIC.search(role_words):
        return "doubtful" if is_section else "furniture"
    if _TOPIC.search(id_words) or _ROLE.search(id_words):
        return "doubtful"
    return "main" if _MAIN_CONTENT_PATTERN.search(f"{role_words} {id_words}") else ""


_TAG_HINTS = {tag: _infer_content_hint(tag) for tag in _BLOCK_TAGS}


class _OpenElement(NamedTuple):
    """An unclosed element, with its nearest block `node` and the flags its text inherits."""

    tag: str
    node: int
    is_link: bool = False
    is_hidden: bool = False
    is_inline_furniture: bool = False


class _TreeBuilder:
    """Build a tree from start and end tags, tolerating unclosed and unmatched tags like a browser."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [_OpenElement("#root", 0)]
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._link_chars = self._plain_chars = 0

    def text(self, raw_text: str) -> None:
        if not (parent := self._open[-1]).is_hidden:
            self._pieces.append(fragment := unescape(raw_text))
            n_chars = len(fragment.strip())
            self._link_chars += n_chars * parent.is_link
            self._plain_chars += n_chars * (not parent.is_inline_furniture)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _CHILDLESS_TAGS
            or (tag == "svg" and raw_attributes.endswith("/"))
        ):
            return
        if tag in _BLOCK_TAGS:
            self._imply_ends(tag)
        _, node_idx, is_link, is_hidden, is_boilerplate = self._open[-1]
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = is_hidden or tag in _NON_PROSE_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(_INVISIBLE.search(attributes.get("style", "")))
        classes, role, element_id = (
            attributes.get(name, "") for name in ("class", "role", "id")
        )
        is_named = classes or role or element_id
        hint = (
            _infer_content_hint(tag, f"{classes} {role}", element_id)
            if is_named
            else _TAG_HINTS.get(tag, "")
        )
        if tag in _BLOCK_TAGS:
            node_idx = self._add(node_idx, tag, hint)
        is_boilerplate = tag not in _BLOCK_TAGS and (
            is_boilerplate or hint == "furniture"
        )
        is_link = is_link or (tag == "a" and "href" in attributes)
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, node_idx, is_link, is_hidden, is_boilerplate)
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        stack_idx = self._places[tag][-1]
        element = self._open[stack_idx]
        if stack_idx and (
            tag in _BLOCK_TAGS
            or element.is_hidden
            or element.node == self._open[-1].node
        ):
            self._close_from(stack_idx)

    def end_block(self) -> None:
        """Flush buffered text as a block, wrapped in a `furniture` div if it is all inline boilerplate."""
        if text := " ".join("".join(self._pieces).split()):
            parent_idx = self._open[-1].node
            if not self._plain_chars:
                parent_idx = self._add(parent_idx, "div", "furniture")
            block = self.page.nodes[self._add(parent_idx, "#text", "")]
            block.text, block.chars, block.blocks = text, len(text), 1
            block.link_chars = min(self._link_chars, len(text))
        self._pieces, self._link_chars, self._plain_chars = [], 0, 0

    def _add(self, parent_idx: int, tag: str, hint: str) -> int:
        nodes = self.page.nodes
        nodes.append(
            Node(parent_idx, nodes[parent_idx].depth + 1, tag, hint, end=len(nodes) + 1)
        )
        return len(nodes) - 1

    def _imply_ends(self, tag: str) -> None:
        paragraph_idx = self._places["p"][-1]
        if (
            paragraph_idx
            and self._open[paragraph_idx].is_hidden == self._open[-1].is_hidden
        ):
            self._close_from(paragraph_idx)
        if tag in _IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                max(self._places[t][-1] for t in tags)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_idx > scope_idx:
                self._close_from(close_idx)

    def _close_from(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            self._places[self._open.pop()[0]].pop()


def parse(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace in blocks.

    A `doubtful` hint becomes `furniture` unless the element has an ancestor with the `main` hint.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if match[1]:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
            close_pos = (
                re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(unescape(html[pos:close_pos]).split())
            pos = close_pos
        elif tag:
            builder.start(tag, match[3])
    builder.text(html[pos:])
    builder.end_block()

    nodes = builder.page.nodes
    nodes[0].end, in_main = len(nodes), [False]
    for node in nodes[1:]:
        if node.hint == "doubtful" and not in_main[node.parent]:
            node.hint = "furniture"
        in_main.append(in_main[node.parent] or node.hint == "main")
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.end = max(parent.end, node.end)
    return builder.page


def _classify_zone(node: Node, parent_zone: str, page_chars: int) -> str:
    """Return a node's zone, if any: `furniture`, `main`, or an `inset` or `doubtful` part of `main`.

    An element with a boilerplate hint is treated as a layout wrapper if it covers most of the page.
    A header inside the main zone stays in that zone.
    """
    if node.hint == "doubtful" and parent_zone == "main":
        return node.hint
    if node.hint != "furniture":
        return parent_zone or node.hint
    if parent_zone == "main":
        return "inset" if node.tag != "header" and node.blocks > 1 else parent_zone
    is_wrapper = (
        node.tag != "header" and node.blocks > 3 and 2 * node.chars > page_chars
    )
    return parent_zone or ("" if is_wrapper else node.hint)


def _find_headline(page: Page, zones: list[str]) -> int:
    """Return the index of the most likely headline, or 0. A site name in the header is ignored."""
    nodes, candidates = page.nodes, []
    for idx, node in enumerate(nodes[1:], 1):
        heading = nodes[node.parent]
        if node.text and heading.tag in ("h1", "h2") and zones[idx] != "furniture":
            weight = 3 * (node.text in page.title) + (heading.tag == "h1")
            if weight or zones[idx] == "main":
                is_logo = node.link_chars == node.chars and zones[idx] != "main"
                candidates.append((not is_logo, weight * node.chars, -idx))
    is_headline, _, idx = max(candidates, default=(False, 0, 0))
    return -idx if is_headline else 0


def _flag_boilerplate(nodes: list[Node], headline_idx: int) -> list[bool]:
    """Flag the nodes in `furniture` subtrees, ignoring that hint on ancestors of the headline."""
    in_boilerplate = [False]
    for idx, node in enumerate(nodes[1:], 1):
        is_boilerplate = node.hint == "furniture" and not idx <= headline_idx < node.end
        in_boilerplate.append(in_boilerplate[node.parent] or is_boilerplate)
    return in_boilerplate


def _find_content_root(nodes: list[Node], headline_idx: int, zones: list[str]) -> int:
    """Return the index of the element whose child blocks contain the most non-link text.

    Text near the headline is weighted higher.
    """
    section_idx = max(nodes[headline_idx].parent, 0)
    while section_idx and nodes[section_idx].blocks <= 1:
        section_idx = nodes[section_idx].parent
    scores = [0.0] * len(nodes)
    in_main = [False] * len(nodes)
    for idx, (node, is_boilerplate) in enumerate(
        zip(nodes, _flag_boilerplate(nodes, headline_idx))
    ):
        in_main[idx] = in_main[node.parent] or node.hint == "main"
        if node.text:
            is_near_headline = section_idx < idx < nodes[section_idx].end
            is_suspect = is_boilerplate or zones[idx] == "doubtful"
            weight = 0.001**is_suspect * 5 ** in_main[idx] * 10**is_near_headline
            container_idx = (
                node.parent
                if nodes[node.parent].blocks > 1
                else nodes[node.parent].parent
            )
            scores[max(container_idx, 0)] += weight * (node.chars - node.link_chars)
    return scores.index(max(scores))


def _relative_position(
    idx: int, node: Node, reference_idx: int, reference_end: int
) -> str:
    if idx <= reference_idx:
        return (
            "is"
            if idx == reference_idx
            else "holds" if reference_idx < node.end else "before"
        )
    return "inside" if idx < reference_end else "after"


def node_features(page: Page) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of categorical features describing each node and its position."""
    nodes, zones = page.nodes, [""]
    for node in nodes[1:]:
        zones.append(_classify_zone(node, zones[node.parent], nodes[0].chars))
    headline_idx = _find_headline(page, zones)
    article_idx = content_idx = _find_content_root(nodes, headline_idx, zones)
    while headline_idx and not article_idx <= headline_idx < nodes[article_idx].end:
        article_idx = nodes[article_idx].parent
    ref_spans = [
        (idx, nodes[idx].end) for idx in (content_idx, article_idx, headline_idx)
    ]
    in_boilerplate = _flag_boilerplate(nodes, headline_idx)
    has_layout = any(node.hint or node.tag in ("div", "table") for node in nodes)
    prose_parents = {
        n.parent for n in nodes if n.tag in ("p", "#text") and n.chars > n.link_chars
    }

    features, has_cue = [], False
    for idx in range(len(nodes) - 1, -1, -1):
        node = nodes[idx]
        if node.text:
            has_cue = node.chars < 200 and bool(
                _BOILERPLATE_PATTERN.search(node.text, 0, 60)
            )
        to_content, to_article, to_headline = (
            _relative_position(idx, node, *span) for span in ref_spans
        )
        to_headline = to_headline if headline_idx else "none"
        node_kind = (
            "text" if node.text else ("empty", "single", "group")[min(node.blocks, 2)]
        )
        link_density_bin = bisect(
            (0.01, 0.25, 0.5, 0.8), node.link_chars / max(node.chars, 1)
        )
        block_size_bin = bisect((15, 40, 100), node.chars / max(node.blocks, 1))
        is_central = to_content in ("is", "holds") or to_headline in ("is", "holds")
        hint_context = (
            (to_article, link_density_bin, idx in prose_parents)
            if node.hint == "doubtful"
            else ""
        )
        features.append(
            (
                f"tag {node.tag}",
                f"hint {node.hint} {to_content if is_central else hint_context} {to_headline == 'holds'}",
                f"links {link_density_bin} {node_kind}",
                f"block size {block_size_bin} {node_kind}",
                f"place {to_content} {to_article} {in_boilerplate[idx]}",
                f"zone {zones[idx]} {in_boilerplate[idx]} {has_layout}",
                f"headline {to_headline} {to_article}",
                f"cue {has_cue and not is_central} {node_kind} {node.tag in ('div', 'section')}",
            )
        )
    return features[::-1]
