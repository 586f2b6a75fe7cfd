"""Strip a page's HTML markup, leaving one line per block of text and blank lines between its regions.

Pages are rarely well formed, so the parser scans the tags in a single pass without building a DOM tree.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Tags grouped by how they affect text extraction.
RAW_TEXT_TAGS = (
    "script style title textarea noscript noframes noembed iframe xmp".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "address article aside center dialog div fieldset footer form header main menu nav section td".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "blockquote body br caption dd details dl dt figcaption figure hr li ol p pre summary table th tr ul".split()
    )
)
NON_CONTENT_TAGS = set(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
# Elements with an optional end tag, mapped to the start tags that close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
# The section under a heading ends with its container, or at the next heading of the same or a higher rank.
IMPLICITLY_CLOSED_BY |= {
    f"under {name}": {other for other in HEADING_TAGS if other <= name}
    for name in HEADING_TAGS
}

# Keywords in an element's class, id or role that mark it as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Headings of the sections that follow an article: reader comments and links to other articles.
_END_OF_ARTICLE_HEADING = re.compile(
    r"""(?:(?:\d[\d,.]*|no|one|all|reader|readers['’]?|user)\s)?
        (?:comments?|replies|comentarios|commentaires|kommentare)(?:\s\(?\d[\d,.]*\)?)?
      | (?:\d[\d,.]*|no|one)\s(?:comments?|responses?|thoughts?)(?:\s(?:on|to)\s["“].*)?
      | (?:add|leave|post|write)\s(?:a|your)\s(?:comment|reply)
      | join\sthe\s(?:conversation|discussion)
      | (?:more|popular|recommended|related)\s(?:articles|posts|stories)
      | you\s(?:may|might)\salso\slike""",
    re.IGNORECASE | re.VERBOSE,
)
# Such a heading counts once this many characters of prose follow the headline. Before that it is part of a byline.
MIN_PROSE_LENGTH = 200

_TOKEN = re.compile(
    rf"""<(?:
        (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe the subject or the layout of an element's content, rather than the element itself.
_CONTENT_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_WHITE_SPACE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+\d{8,};?")


class Line(NamedTuple):
    """A block of text. Its ``length`` counts the characters outside links."""

    text: str
    length: int
    is_heading: bool = False
    in_article: bool = False


BLANK_LINE = Line("", 0)


class _OpenElement(NamedTuple):
    """An open element, with a snapshot of the parser's text and landmark (``h1``, ``main``) counts at its start tag."""

    name: str
    role: str
    n_lines: int
    n_pieces: int
    n_landmarks: int
    n_prose: int


@dataclass
class _PageParser:
    gap: int
    lines: list[Line] = field(default_factory=list)
    pieces: list[tuple[str, bool]] = field(default_factory=list)
    stack: list[_OpenElement] = field(default_factory=list)
    open: Counter = field(default_factory=Counter)
    n_landmarks: int = 0
    n_prose: int = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REF.sub(
                    "\N{REPLACEMENT CHARACTER}", re.sub("&#0+", "&#0", text)
                )
            )
        self.pieces.append((text, self.open["a"] > 0))

    def end_line(self) -> None:
        if not self.pieces:
            return
        if text := _WHITE_SPACE.sub(
            " ", "".join(fragment for fragment, _ in self.pieces)
        ).strip():
            length = min(
                sum(
                    len(fragment.strip())
                    for fragment, is_link in self.pieces
                    if not is_link
                ),
                len(text),
            )
            is_heading = any(
                self.open[name] for name in HEADING_TAGS & self.open.keys()
            )
            self.lines.append(
                Line(text, length, is_heading, self.open["article text"] > 0)
            )
            self.n_prose += 0 if is_heading else length
        self.pieces.clear()

    def start(self, name: str, attributes: str) -> None:
        while self.stack and name in IMPLICITLY_CLOSED_BY.get(self.stack[-1].name, ()):
            self._pop()
        if name in BLOCK_TAGS:
            self.end_line()
        if name not in VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self.n_landmarks += name in ("h1", "main")
            self.n_prose = 0 if name == "h1" else self.n_prose
            self._push(name, _infer_role(name, attributes), len(self.lines))

    def end(self, name: str) -> None:
        if self.open[name]:
            while (element := self._pop()).name != name:
                pass
            if name in HEADING_TAGS and self._closes_article(element):
                self._push(f"under {name}", "likely furniture", element.n_lines)
        elif name in BLOCK_TAGS:
            self.end_line()

    def finish(self) -> list[Line]:
        while self.stack:
            self._pop()
        self.end_line()
        return self.lines

    def _push(self, name: str, role: str, n_lines: int) -> None:
        self.stack.append(
            _OpenElement(
                name, role, n_lines, len(self.pieces), self.n_landmarks, self.n_prose
            )
        )
        self.open[name] += 1
        self.open[role] += 1

    def _pop(self) -> _OpenElement:
        element = self.stack.pop()
        if element.name in BLOCK_TAGS:
            self.end_line()
        self.open[element.name] -= 1
        self.open[element.role] -= 1
        if self._is_furniture(element):
            self._discard(element)
        elif (
            element.name in CONTAINER_TAGS
            and not self.open["article text"]
            and len(self.lines) - element.n_lines > 1
        ):
            self._set_apart(element.n_lines)
        return element

    def _closes_article(self, heading: _OpenElement) -> bool:
        is_one_line = len(self.lines) == heading.n_lines + 1
        if not is_one_line or self.n_prose < MIN_PROSE_LENGTH:
            return False
        return (
            _END_OF_ARTICLE_HEADING.fullmatch(self.lines[-1].text.rstrip(" :"))
            is not None
        )

    def _is_furniture(self, element: _OpenElement) -> bool:
        """Return whether the element is boilerplate.

        Some sites wrap the whole page in a form or in a class named after their sidebar, so likely
        boilerplate is kept if it contains an ``h1`` or ``main``.
        """
        if element.role == "likely furniture":
            return self.n_landmarks == element.n_landmarks
        return element.role in ("sure furniture", "page header")

    def _discard(self, element: _OpenElement) -> None:
        """Remove the element's text from the output. A header inside an article keeps its headings."""
        element_lines = self.lines[element.n_lines :]
        keep_headings = element.role == "page header" and self.open["article text"]
        self.lines[element.n_lines :] = [
            line for line in element_lines if keep_headings and line.is_heading
        ]
        del self.pieces[0 if element_lines else element.n_pieces :]
        self.n_prose = min(self.n_prose, element.n_prose)

    def _set_apart(self, first_line: int) -> None:
        if self.lines[-1] is not BLANK_LINE:
            self.lines += [BLANK_LINE] * self.gap
        if self.lines[first_line] is not BLANK_LINE:
            self.lines[first_line:first_line] = [BLANK_LINE] * self.gap


def _infer_role(name: str, attributes: str) -> str:
    """Infer an element's role from its tag and attributes. Roles contain a space, so never collide with tag names."""
    if name in NON_CONTENT_TAGS:
        return "sure furniture"
    attrs = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )
    if name not in ("html", "body"):
        if (
            "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        ):
            return "sure furniture"
        labels = " ".join(
            attrs[key] for key in ("class", "id", "role", "itemprop") if key in attrs
        )
        words = (
            {
                word.lower()
                for word in _NAME_PART.findall(_CONTENT_MODIFIER.sub("", labels))
            }
            if labels
            else set()
        )
        if name == "main" or attrs.get("role") == "main":
            return "article text"
        if name == "header" or name in CONTAINER_TAGS and "header" in words:
            return "page header"
        if name == "form" or words & BOILERPLATE_KEYWORDS and name not in HEADING_TAGS:
            return "likely furniture"
        if name == "article" or attrs.get("itemprop") == "articleBody":
            return "article text"
    return "anything else"


def strip_markup(source: str, gap: int) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, controls, hidden elements and anything marked as boilerplate are removed
    with their text, as is any section whose heading introduces reader comments or other articles.
    Outside a declared article, a container with several blocks is padded with ``gap`` blank lines at
    both ends, like those its tags would leave in pretty-printed HTML.
    """
    parser, position = _PageParser(gap), 0
    for token in _TOKEN.finditer(source):
        if position < token.start():
            parser.add_text(source[position : token.start()])
        position = token.end()
        _, slash, name, attributes = token.groups()
        if slash:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
    parser.add_text(source[position:])
    return parser.finish()
