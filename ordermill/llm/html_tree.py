"""Parse HTML into an element tree, inferring omitted optional tags."""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from operator import attrgetter

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table""".split()
    )
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset(("table", "template"))

# Maps a start tag to the tags it implicitly closes and the scope boundaries that limit the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS - HEADINGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - ROW_GROUPS - {"tr"}, _TABLE_SCOPE)),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

_DEPTH = attrgetter("depth")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements or text strings."""

    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    depth: int = 0


def parse_html(html: str) -> Element:
    """Parse HTML and return the root element, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    """Builds the element tree.

    Omits `head`, which is often left unclosed. Its children are already hidden by their own tags.
    """

    def __init__(self):
        super().__init__()
        self.root = Element("html")
        # Both are sorted by depth to avoid scanning all open elements for each tag.
        self._open = [self.root]
        self._open_tags = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        is_misplaced_table_tag = tag in _TABLE_PARTS and not self._open_tags["table"]
        if is_misplaced_table_tag or tag in ("html", "head", "body"):
            self.handle_data(" ")
            return
        if tag in BLOCKS and self._open_tags["p"]:
            self._end_outermost({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._end_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in CELLS and self._open[-1].tag in ROW_GROUPS | {"table"}:
            self.handle_starttag("tr", [])

        element = Element(tag, dict(reversed(attrs)), depth=self._open[-1].depth + 1)
        self._open[-1].children.append(element)
        if tag not in _VOID:
            self._open.append(element)
            self._open_tags[tag].append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self._open_tags[tag]:
            if tag in ("br", "p"):
                self._open[-1].children.append(Element(tag))
            return
        scope_tags = (
            _TABLE_SCOPE if tag in _TABLE_PARTS or tag in _TABLE_SCOPE else _SCOPES
        )
        element = self._open_tags[tag][-1]
        if element is self._open[-1] or tag == "template":
            self._end_from(element.depth)
        elif self._innermost(scope_tags) <= element.depth:
            self._end_element(element)

    def handle_data(self, data):
        parent = self._open[-1]
        if parent.tag in ("pre", "textarea") and not parent.children:
            data = data.removeprefix("\n")
        parent.children.append(data)

    def parse_marked_section(self, i, report=1):
        """Treat `<![` as a comment, since some parser versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags):
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (
                open_elements[-1].depth
                for tag in tags
                if (open_elements := self._open_tags[tag])
            ),
            default=0,
        )

    def _end_element(self, element):
        """Close an element. A misnested formatting element leaves the blocks inside it open."""
        if element.tag in _FORMATTING and self._innermost(BLOCKS) > element.depth:
            del self._open[bisect_left(self._open, element.depth, key=_DEPTH)]
            self._open_tags[element.tag].pop()
        else:
            self._end_from(element.depth)

    def _end_outermost(self, tags, scope_tags):
        for tag in tags:
            if open_elements := self._open_tags[tag]:
                index = bisect_left(
                    open_elements, self._innermost(scope_tags), key=_DEPTH
                )
                if index < len(open_elements):
                    self._end_from(open_elements[index].depth)

    def _end_from(self, depth):
        while self._open[-1].depth >= depth:
            self._open_tags[self._open.pop().tag].pop()
