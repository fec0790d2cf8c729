"""Normalization of scraped HTML, the only page parsing step that runs in Python.

Matching opening and closing tags requires a stack, which SQL expressions lack. ``tidy`` does this once
per page and writes the nesting depth into both tags. Elements can then be matched with a plain regex,
so all selectors run in the JVM (see ``markup``). With ``<``, ``>`` and ``|`` standing for the
control characters below, ``<SPAN Class='a'>x &amp; y`` becomes ``<span|1|class=a|>x & y</1>``.

Tokens are streamed from Arrow buffers into one output buffer. ``tidy_pieces`` does so without loading a whole page.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from html import unescape
from io import BytesIO
from typing import Self

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# HTML forbids these control characters, so the decoded text between them needs no escaping.
TAG_START = "\x02"
TAG_END = "\x03"
FIELD_END = "\x1f"
LINE_BREAK = "\x1e"

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BREAKS = dict.fromkeys(
    ("br", "div", "p", "li", "tr", "th", "td", *_HEADINGS), LINE_BREAK
)
_VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Sites often leave these unclosed or misnested, so their closing tags never close an element outside this set.
_TEXT_TAGS = {"p", "b", "i", "u", "em", "strong", "small", "font"}
_IN_CELLS = {"a", "span", "div", "ul", "ol", "li", *_TEXT_TAGS}

# Opening tag -> (elements it implicitly closes, elements that may still be open inside them).
_IMPLIED_ENDS = {
    "a": ({"a"}, _TEXT_TAGS),
    "li": ({"li"}, {"a", "span", *_TEXT_TAGS}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _IN_CELLS)),
    **dict.fromkeys(("tr", "tbody", "tfoot"), ({"tr"}, {"td", "th", *_IN_CELLS})),
    **dict.fromkeys(("p", "div", "ul", "ol", "table", *_HEADINGS), ({"p"}, _TEXT_TAGS)),
}

_RESERVED = re.compile(f"[{TAG_START}{TAG_END}{FIELD_END}{LINE_BREAK}]".encode())
# Captures a run of text and the tag after it. Scripts, styles, comments and declarations are consumed but not captured.
_TOKEN = re.compile(
    rb"""( (?: [^<]++ | <(?! [!?] | /?[a-z] ) )*+ )
        (?: <(?: script(?=[\s/>]) .*? (?: </script[^>]*+>? | \Z )
               | style(?=[\s/>]) .*? (?: </style[^>]*+>? | \Z )
               | !-- .*? (?: --> | \Z )
               | [!?] [^>]*+ >?
               | ( /?[a-z] (?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+ >? ) )
          | \Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|\w+;|[a-zA-Z]{2,6}(?![\w=]))", re.ASCII)
_AMPERSAND = ord("&")


def _parse_tag(tag: str) -> tuple[str, str | None, bool]:
    """Return a tag's name, its serialized attributes (None for a closing tag) and whether it can have content."""
    (name, *_), *raw_attrs = _ATTRIBUTE.findall(tag)
    name = name.lower()
    if tag.startswith("/"):
        return name, None, False
    attrs = {
        key.lower(): _decode_attribute_value("".join(value_groups))
        for key, *value_groups in reversed(raw_attrs)
    }
    if "class" in attrs:
        attrs["class"] = " ".join(attrs["class"].split())
    fields = "".join(f"{key}={value}{FIELD_END}" for key, value in attrs.items())
    slash_is_in_value = bool(raw_attrs) and raw_attrs[-1][-1].endswith("/")
    return (
        name,
        fields,
        name not in _VOID and (slash_is_in_value or not tag.endswith("/>")),
    )


def _decode_attribute_value(value: str) -> str:
    """Decode HTML entities as a browser does, leaving the unterminated ``&copy`` in ``?id=1&copy=2`` unchanged."""
    return _ENTITY.sub(lambda entity: unescape(entity[0]), value)


class _Element:
    """An open element. Elements with the same tag path usually share an instance, which makes cache lookups fast."""

    __slots__ = ("closing", "depth", "name", "parent")

    def __init__(self, parent: Self | None, name: str) -> None:
        self.parent = parent
        self.name = name
        self.depth = parent.depth + 1 if parent else 0
        self.closing = f"{TAG_START}/{self.depth}{TAG_END}{_BREAKS.get(name, '')}"

    def opening(self, fields: str = "") -> str:
        return f"{_BREAKS.get(self.name, '')}{TAG_START}{self.name}{FIELD_END}{self.depth}{FIELD_END}{fields}{TAG_END}"

    def close_nearest(
        self, names: set[str], closable_tags: set[str] | None = None
    ) -> tuple[str, Self | None]:
        """Close elements through the nearest one in ``names``. Return the closing tags and the new innermost element."""
        end_tags, element = [], self
        while element:
            end_tags.append(element.closing)
            if element.name in names:
                return "".join(end_tags), element.parent
            if closable_tags and element.name not in closable_tags:
                break
            element = element.parent
        return "", self


_PAGE = _Element(None, "#page")


def _step(
    read_tag: Callable, child: Callable, innermost: _Element, tag: bytes
) -> tuple[bytes, _Element]:
    """Process one tag and return its normalized markup and the new innermost open element."""
    if not tag.endswith(b">"):
        return b"", innermost
    name, fields, has_content = read_tag(tag.decode())
    if fields is None:
        end_tags, parent = innermost.close_nearest(
            {name}, _TEXT_TAGS if name in _TEXT_TAGS else None
        )
        return (
            end_tags if name == innermost.name else end_tags + _BREAKS.get(name, "")
        ).encode(), parent
    end_tags, parent = (
        innermost.close_nearest(*_IMPLIED_ENDS[name])
        if name in _IMPLIED_ENDS
        else ("", innermost)
    )
    element = child(parent, name)
    markup = end_tags + element.opening(fields)
    return (
        (markup.encode(), element)
        if has_content
        else ((markup + element.closing).encode(), parent)
    )


def _tokenize(html: bytes | pa.Buffer) -> Iterator[re.Match]:
    if _RESERVED.search(html):
        html = _RESERVED.sub("\N{REPLACEMENT CHARACTER}".encode(), html)
    return _TOKEN.finditer(html)


class _Writer:
    """Writes normalized markup to one buffer. Sites repeat their markup, so most tags are cache hits."""

    def __init__(self, innermost: _Element | None = None) -> None:
        memoize = lru_cache(maxsize=4096)
        self._step = memoize(partial(_step, memoize(_parse_tag), memoize(_Element)))
        self.innermost = innermost
        self._out = BytesIO()
        self._ends = [0]

    def add(self, tokens: Iterable[re.Match], ends_page: bool = True) -> None:
        """Append one output string, continuing the current page or starting a new one if none is open."""
        write = self._out.write
        step = self._step
        innermost = self.innermost or _PAGE
        if not self.innermost:
            write(_PAGE.opening().encode())
        for text, tag in map(re.Match.groups, tokens):
            if text:
                write(unescape(text.decode()).encode() if _AMPERSAND in text else text)
            if tag:
                markup, innermost = step(innermost, tag)
                write(markup)
        if ends_page:
            end_tags, innermost = innermost.close_nearest({_PAGE.name})
            write(end_tags.encode())
        self.innermost = innermost
        self._ends.append(self._out.tell())

    def strings(self, kind: pa.DataType) -> pa.Array:
        offsets = pa.array(self._ends, pa.int64()).buffers()[1]
        data = pa.py_buffer(self._out.getvalue())
        return pa.LargeStringArray.from_buffers(
            len(self._ends) - 1, offsets, data
        ).cast(kind)


def tidy_page(html: str) -> str:
    """Normalize one page to balanced markup, decoding entities and removing comments, scripts and styles."""
    writer = _Writer()
    writer.add(_tokenize(html.encode()))
    return writer.strings(pa.large_string())[0].as_py()


@F.arrow_udf(StringType())
def tidy(html: pa.Array) -> pa.Array:
    """Normalize a column of HTML pages to balanced markup. Null pages are treated as empty."""
    writer = _Writer()
    for page in html:
        writer.add(_tokenize(page.as_buffer() if page.is_valid else b""))
    return writer.strings(html.type)


def tidy_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``tidy`` to pages streamed as ordered ``_piece`` chunks, with ``_is_last`` marking each page's final chunk.

    Pages may be split at any offset, and concatenating a page's output chunks gives the normalized page. The only
    state carried between chunks is the stack of open elements and one incomplete token.
    """
    innermost = None
    pending = bytearray()
    carryover_size = 0
    for batch in batches:
        writer = _Writer(innermost)
        for chunk, is_last in zip(batch["_piece"], batch["_is_last"].to_pylist()):
            pending += chunk.as_buffer()
            tokens = []
            # Rescan an incomplete token only once the buffer has doubled, to keep the running time linear.
            if is_last or len(pending) >= 2 * carryover_size:
                tokens = list(_tokenize(bytes(pending)))
                pending = bytearray()
                while not is_last and tokens and tokens[-1].end() == tokens[-1].endpos:
                    pending[:0] = tokens.pop()[0]
                carryover_size = len(pending)
            writer.add(tokens, is_last)
        innermost = writer.innermost
        yield batch.set_column(
            batch.schema.get_field_index("_piece"),
            "_piece",
            writer.strings(batch["_piece"].type),
        )
