"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them.

Malformed HTML is common, so it never raises an error: unmatched end tags are ignored, unclosed elements are closed at
the end of their parent or of the page, and truncated tags are dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Block elements start a text block, void elements have no content, and raw text elements contain no markup.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea"
# Elements, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class names with these prefixes, such as "has-sidebar", describe a state or topic rather than the element's role.
_STATE_WORDS = frozenset("category has no tag with".split())
_CONTENT_TAGS = frozenset(["article", "main"])
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_TOKEN_PATTERN = re.compile(
    rf"""([^<]+)
    | <({_RAW_TEXT_TAG_PATTERN})(?![\w-]) (?:[^<>]*+(?<=/)> | (?:[^<]++|<(?!/\2))*+ [^>]*+>?)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+>?
    | (<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(slots=True)
class Page:
    """A parsed page. ``blocks`` holds its text blocks in order; the other lists hold ``(first, end)`` block ranges.

    ``subtrees`` holds a hash and a range for each block element that contains text. Hashes cover tag names and text
    but not attributes, so a menu has the same hash regardless of which entry is highlighted.
    """

    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)
    furniture: list[tuple[int, int]] = field(default_factory=list)
    content: list[tuple[int, int]] = field(default_factory=list)
    links: list[tuple[int, int]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser = _PageParser()
    for text, _, slash, tag, attributes, bracket in _TOKEN_PATTERN.findall(html):
        if not tag:
            parser.text(text or bracket)
        elif slash:
            parser.end(tag.lower())
        else:
            parser.start(tag.lower(), attributes)
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.page = Page()
        # One entry per open element: (tag, first block index, first part index, list to append its range to).
        self.stack: list[tuple[str, int, int, list | None]] = []
        self.open = Counter()
        # Hashes of the text blocks and closed subtrees inside the open elements.
        self.parts: list[int] = []
        self.pieces: list[str] = []
        self.has_plain_text = False
        self.muted = 0

    def text(self, text: str) -> None:
        if text and not self.muted:
            self.pieces.append(unescape(text))
            self.has_plain_text = (
                self.has_plain_text
                or not self.open["a"]
                and any(map(str.isalnum, text))
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self.open["p"]:
                self.end("p")
            while self.stack and self.stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._flush()
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            if tag == "main" or tag == "h1" and self.open["article"]:
                self._unmark_wrappers()
            target_ranges = self._marks(tag, attributes)
            self.muted += (
                target_ranges is self.page.furniture and tag not in _BLOCK_TAGS
            )
            self.stack.append(
                (tag, len(self.page.blocks), len(self.parts), target_ranges)
            )
            self.open[tag] += 1

    def end(self, tag: str) -> None:
        if self.open[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._flush()

    def finish(self) -> Page:
        while self.stack:
            self._close()
        self._flush()
        return self.page

    def _marks(self, tag: str, attributes: str) -> list | None:
        if tag in _BOILERPLATE_TAGS:
            return self.page.furniture
        if attributes and tag not in ("html", "body", "main"):
            attr_values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            if _is_boilerplate(attr_values):
                return self.page.furniture
            if attr_values.get("role") == "main":
                return self.page.content
        return self.page.content if tag in _CONTENT_TAGS else None

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate label from ancestors of the main content, such as a page-wide form or unclosed menu."""
        for depth, (tag, first_block, first_part, target_ranges) in enumerate(
            self.stack
        ):
            if target_ranges is self.page.content:
                break
            if tag in _BLOCK_TAGS and tag != "aside":
                self.stack[depth] = tag, first_block, first_part, None

    def _close(self) -> str:
        tag, first_block, first_part, target_ranges = self.stack.pop()
        self.open[tag] -= 1
        if tag not in _BLOCK_TAGS:
            self.muted -= target_ranges is self.page.furniture
            return tag
        self._flush()
        if (end := len(self.page.blocks)) > first_block:
            self.parts[first_part:] = [
                xxh3_64_intdigest(f"{tag}{self.parts[first_part:]}".encode()) >> 1
            ]
            self.page.subtrees.append((self.parts[-1], first_block, end))
            if target_ranges is not None:
                target_ranges.append((first_block, end))
        return tag

    def _flush(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            if not self.has_plain_text:
                self.page.links.append(
                    (len(self.page.blocks), len(self.page.blocks) + 1)
                )
            self.page.blocks.append(block)
            self.parts.append(xxh3_64_intdigest(block.encode()))
        self.pieces, self.has_plain_text = [], False


def _is_boilerplate(attr_values: dict[str, str]) -> bool:
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        return True
    names = f"{attr_values.get('class', '')} {attr_values.get('id', '')} {attr_values.get('role', '')}".lower().split()
    split_names = (re.split("[^a-z]+", name) for name in names)
    return any(
        words[0] not in _STATE_WORDS and not _BOILERPLATE_WORDS.isdisjoint(words)
        for words in split_names
    )
