"""Lenient HTML parser that extracts visible text, head metadata and links in a single linear-time pass."""

import html
import re
from dataclasses import dataclass, field

# Unclosed constructs match to the end of the page, so the patterns never backtrack.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|template|noscript)(?=[\s/>]){_ATTRIBUTES}>?(?P<content>.*?)(?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Elements whose opening and closing tags start a new line.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)
# Maps each link element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


@dataclass
class ParsedPage:
    """Parsed HTML. ``text`` is the title, then one line per block. Links keep their unresolved URL and source path."""

    title: str = ""
    text: str = ""
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(markup: str) -> ParsedPage:
    """Parse possibly malformed HTML, dropping scripts, styles and comments and decoding entities."""
    page, lines, position = ParsedPage(), [[]], 0
    for match in MARKUP.finditer(markup):
        if match.start() > position:
            lines[-1].append(markup[position : match.start()])
        position = match.end()
        raw_tag, content, closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            if lines[-1]:
                lines.append([])
        elif raw_tag.lower() == "title":
            page.title = page.title or _to_plain_text([content])
        elif tag == "meta" and not closing:
            page.metas.append(_values(attributes))
        elif (
            tag in LINK_ATTRIBUTES
            and not closing
            and (url := _values(attributes).get(LINK_ATTRIBUTES[tag]))
        ):
            page.links.append(
                {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
            )
    lines[-1].append(markup[position:])
    page.text = "\n".join(filter(None, [page.title, *map(_to_plain_text, lines)]))
    return page


def _to_plain_text(pieces: list[str]) -> str:
    return " ".join("".join(map(_unescape_entities, pieces)).split())


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities("".join(groups))
        for name, *groups in ATTRIBUTE.findall(attributes)
    }


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Return the text unchanged if a numeric reference exceeds Python's integer digit limit."""
    try:
        return html.unescape(text)
    except ValueError:
        return text
