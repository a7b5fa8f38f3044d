"""Reading records out of fetched HTML pages.

One page is parsed once for all fields with the standard library's
``html.parser``, inside Spark tasks (``mapInArrow``), so pages are never
collected or shuffled. This module is self-contained (standard library and
pyarrow only) because it is shipped to the Python workers by value.

Matching rules:

* A container is an element of the given tag whose whole ``class`` attribute
  equals one of the given values, words in order ('card result' matches
  neither 'card result sponsored' nor 'result card').
* A field is the container's first descendant, in document order, with the
  field's tag and a ``class`` containing the field's class word. Its value is
  an attribute of that element, or all text inside it joined with entities
  decoded and nothing trimmed: '' for an empty element, None when no element
  matches.
* A container still open when the page ends (a truncated body) is dropped.
* An end tag closes every element opened inside the element it names; an end
  tag naming no open element is ignored.
"""

from __future__ import annotations

from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain, groupby
from operator import itemgetter

VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input",
                           "link", "meta", "param", "source", "track", "wbr"])

# A page is read in pieces of this many bytes, and records are handed on in
# batches of this many rows or characters, so that one huge page never fills a
# worker's memory.
PIECE_BYTES = 1 << 20
ROWS_AT_ONCE = 5_000
CHARACTERS_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class Field:
    """A value read from a container: text of, or ``attr`` of, the first
    descendant with ``tag`` and class word ``class_word``."""
    name: str
    tag: str
    class_word: str
    attr: str | None = None


@dataclass(frozen=True)
class RecordSpec:
    """Which elements are records (``tag`` with a class in ``classes``) and their fields."""
    tag: str
    classes: tuple[str, ...]
    fields: tuple[Field, ...]


class _Record:
    __slots__ = ("position", "values")

    def __init__(self, position: int):
        self.position = position
        self.values: dict[str, object] = {}


class _Frame:
    __slots__ = ("tag", "record", "captures")

    def __init__(self, tag, record, captures):
        self.tag = tag
        self.record = record
        self.captures = captures


class _PageParser(HTMLParser):
    def __init__(self, spec: RecordSpec):
        super().__init__(convert_charrefs=True)
        self.spec = spec
        self.stack: list[_Frame] = []
        self.opened = 0
        self.closed: list[_Record] = []

    def take_closed(self) -> list[_Record]:
        """The records that ended since the last call."""
        closed, self.closed = self.closed, []
        return closed

    def _open_records(self):
        return [f.record for f in self.stack if f.record is not None]

    def handle_starttag(self, tag, attrs):
        values = {}
        for k, v in attrs:
            values.setdefault(k, v)
        words = (values.get("class") or "").split()
        captures = []
        for record in self._open_records():
            for field in self.spec.fields:
                if (field.tag == tag and field.class_word in words
                        and field.name not in record.values):
                    if field.attr is not None:
                        record.values[field.name] = values.get(field.attr)
                    else:
                        record.values[field.name] = []
                        captures.append(record.values[field.name])
        record = None
        if tag == self.spec.tag and values.get("class") in self.spec.classes:
            self.opened += 1
            record = _Record(self.opened)
        if tag in VOID_ELEMENTS:
            if record is not None:
                self.closed.append(record)
            return
        self.stack.append(_Frame(tag, record, captures))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                for frame in self.stack[depth:]:
                    if frame.record is not None:
                        self.closed.append(frame.record)
                del self.stack[depth:]
                return

    def handle_data(self, data):
        for frame in self.stack:
            for parts in frame.captures:
                parts.append(data)


def _cut_before_tags(texts: Iterable[str]) -> Iterator[str]:
    """The same text in pieces that end before a '<', so that no word or entity is cut."""
    held: list[str] = []
    for text in texts:
        at = text.rfind("<")
        if at < 0:
            held.append(text)
        else:
            yield "".join([*held, text[:at]])
            held = [text[at:]]
    yield "".join(held)


def _decoded(utf8: memoryview, size: int, decoder=None) -> Iterator[str]:
    decoder = decoder or getincrementaldecoder("utf-8")()
    for start in range(0, len(utf8), size):
        yield decoder.decode(utf8[start:start + size])


def _page_rows(batches: Iterable) -> Iterator[tuple[int, object, int]]:
    """(number of the page, batch, row in the batch) of every row with HTML."""
    page = 0
    for batch in batches:
        pieces = batch.column("piece").to_pylist() if "piece" in batch.schema.names else [0] * len(batch)
        for row, html in enumerate(batch.column("html")):
            if html.is_valid:
                page += pieces[row] == 0
                yield page, batch, row


def _page_texts(rows: Iterable[tuple[int, object, int]]) -> Iterator[str]:
    """The text of one page, from all its rows."""
    decoder = getincrementaldecoder("utf-8")()
    for _, batch, row in rows:
        yield from _decoded(memoryview(batch.column("html")[row].as_buffer()), PIECE_BYTES, decoder)


def page_records(texts: Iterable[str], spec: RecordSpec) -> Iterator[tuple[int, dict]]:
    """Records of one page, given in pieces, as (1-based position, {field: value}).

    Each record comes as soon as its container is closed, and isn't kept.
    """
    parser = _PageParser(spec)

    def ended():
        for record in parser.take_closed():
            found = {f.name: record.values.get(f.name) for f in spec.fields}
            yield record.position, {n: "".join(v) if isinstance(v, list) else v for n, v in found.items()}

    for text in _cut_before_tags(texts):
        parser.feed(text)
        yield from ended()
    parser.close()
    yield from ended()


def extract_page(html: str | None, spec: RecordSpec) -> list[tuple[int, dict]]:
    """Records of one page as (1-based position, {field: value}); closed containers only."""
    return [] if html is None else sorted(page_records([html], spec), key=lambda found: found[0])


def arrow_extractor(spec: RecordSpec, id_column: str, carry: tuple[str, ...]):
    """A ``mapInArrow`` function: pages (id, carried columns, html) in, records out.

    With a column ``piece``, a page may come as several rows that follow each
    other, also over several batches: ``piece`` counts them from 0, and each has
    the next bytes of its HTML.
    Output columns: the id, ``position``, the carried columns, then one string
    column per field.
    """
    import pyarrow as pa

    names = [f.name for f in spec.fields]
    out_schema = pa.schema([pa.field(id_column, pa.int64()), pa.field("position", pa.int64())]
                           + [pa.field(c, pa.string()) for c in carry]
                           + [pa.field(n, pa.string()) for n in names])

    def run(batches):
        out, characters = {n: [] for n in out_schema.names}, 0
        for _, rows in groupby(_page_rows(batches), key=itemgetter(0)):
            first = next(rows)
            page = [(c, first[1].column(c)[first[2]].as_py()) for c in (id_column, *carry)]
            texts = _page_texts(chain([first], rows))
            del first  # else the page's first batch stays in memory
            for position, values in page_records(texts, spec):
                out["position"].append(position)
                for c, value in (*page, *values.items()):
                    out[c].append(value)
                characters += sum(len(value) for value in values.values() if value)
                if len(out["position"]) >= ROWS_AT_ONCE or characters >= CHARACTERS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict(out, schema=out_schema)
                    out, characters = {n: [] for n in out_schema.names}, 0
        yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return run
