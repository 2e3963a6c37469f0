"""Secret scanning through nested encodings.

A text is the first layer on a worklist.  Each layer is searched for secrets;
then every part that decodes (URL escapes, Unicode escapes, base64, and
compressed data inside base64) is replaced by what it says, which gives the
next layer, until a layer holds nothing new.  Findings are reported by their
place in the original text: a secret inside an encoded part has that part's
span.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nftlens.llm.arrow_text import LOWER, owners, runs, slices
from nftlens.session import ship_package

KINDS = ("assign", "access", "hex")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6
KEYWORDS = (b"passw", b"secret", b"token", b"api")

ENCODED = re.compile(
    # Forms write a space as "+"; next to an encoded ":" or "=" it is one.
    r"(?P<url>(?:%[0-9A-Fa-f]{2}|\+(?=%3[ADad])|(?<=%3[ADad])\+)+)"
    r"|(?P<unicode>(?:\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2})+)"
    r"|(?P<base64>[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2})")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")

SHORTEST_BASE64 = 16

#: Of a part that unpacks to more bytes than this, stretches of this size are
#: scanned in turn.  They overlap, and an encoded part at the end of one is whole
#: in the next, however long it is.
STRETCH, OVERLAP = 16 << 20, 1 << 20

#: Control characters and what stands for bytes that are no text.
UNREADABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f\ufffd\ud800-\udfff]")

FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("layer", T.IntegerType()),
]))


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets written out in a text."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    return found


def _packed(data: bytes) -> bool:
    return (data[:3] in (b"\x1f\x8b\x08", b"BZh")
            or data[:1] == b"\x78" and len(data) > 6 and (data[0] * 256 + data[1]) % 31 == 0)


def _unpacked(data: bytes, cut_off: bool) -> Iterator[bytes]:
    """Compressed data unpacked, all members of it, in pieces; an error if it
    is damaged or ends too early, unless ``cut_off``."""
    while _packed(data):
        bz = data[:3] == b"BZh"
        stream = bz2.BZ2Decompressor() if bz else zlib.decompressobj(47)
        while not stream.eof:
            try:
                piece = stream.decompress(data, OVERLAP)
            except (OSError, zlib.error):
                if cut_off:
                    return
                raise
            data = b"" if bz else stream.unconsumed_tail
            if piece:
                yield piece
            elif not stream.eof and not data and (not bz or stream.needs_input):
                if cut_off:
                    return
                raise EOFError
        data = stream.unused_data


def _text(data: bytes) -> str | None:
    """Bytes as text, or None if more than a tenth of it can't be read."""
    codec = "utf-8"
    for other, zeros in (("utf-16-le", data[1::2]), ("utf-16-be", data[::2])):
        if len(data) >= 4 and zeros.count(0) * 10 >= len(zeros) * 7:
            codec = other
    text = data.decode(codec, "replace")
    return text if text and len(UNREADABLE.findall(text)) * 10 <= len(text) else None


def _last_part(data: bytearray) -> int:
    """Where the encoded part begins that the end of the data may cut: the last
    word, with all lines before it that are a single word."""
    end = len(data)
    while end > 0:
        line = data.rfind(b"\n", 0, end) + 1
        words = data[line:end].split()
        if len(words) > 1:
            return end if end < len(data) else data.rfind(words[-1], line, end)
        end = line - 1
    return 0


def _unpacked_text(data: bytes, cut_off: bool) -> str | None:
    """What compressed data says; of very long data, the passages with secrets."""
    held, passages, long, full = bytearray(), {}, False, STRETCH + OVERLAP

    def scan() -> None:
        text = held.decode("utf-8", "replace")
        passages.update(dict.fromkeys(text[start:end] for _, start, end, _ in scan_text(text)))

    for piece in _unpacked(data, cut_off):
        held += piece
        if len(held) >= full:
            long = True
            scan()
            del held[:min(len(held) - OVERLAP, _last_part(held))]
            full = len(held) + STRETCH
    if not long:
        return held.decode("utf-8", "replace") or None
    scan()
    return "\n \n".join(passages) or "\n"


def _decoded(kind: str, part: str, cut_off: bool = False) -> str | None:
    """What an encoded part says, or None if it isn't text.  Of compressed data
    that ends too early, the readable start counts only if ``cut_off``."""
    try:
        if kind == "url":
            data = bytes.fromhex(part.replace("+", "20").replace("%", ""))
            return _text(data) or _text(data.decode("latin-1").encode())
        if kind == "unicode":
            part = re.sub(r"\\u\{(\w+)\}", lambda m: chr(int(m[1], 16)).encode("utf-16-be", "replace").hex(), part)
            units = part.replace("\\x", "00").replace("\\u", "")
            return bytes.fromhex(units).decode("utf-16-be", "replace")
        body = "".join(part.split()).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
        try:
            return _packed(data) and _unpacked_text(data, cut_off) or _text(data)
        except (OSError, zlib.error):  # text may begin like compressed data
            return _text(data)
    except (ValueError, binascii.Error, EOFError):
        return None


def _blocks(part: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of what decodes in base64 lines that follow each other.

    An encoder wraps at one width: a block is a first line, lines of equal
    width and a shorter last one.  The first line may belong to something else,
    and so may the last.  Lines that don't decode together are tried alone.
    """
    lines = [m.span() for m in LINE.finditer(part)]
    sizes = [end - start for start, end in lines]
    i = 0
    while i < len(lines):
        stop = i + 1
        while stop < len(lines) and sizes[stop] == sizes[min(i + 1, stop)]:
            stop += 1
        if stop < len(lines) and sizes[stop] < sizes[stop - 1]:
            stop += 1
        tries = [(i, stop), (i, stop - 1), (i + 1, stop), (i + 1, stop - 1)]
        tries = [(a, b, False) for a, b in tries if b - a > 1] + [(i, stop, True)] * (stop - i > 1)
        for a, b, cut_off in tries:
            start, end = lines[a][0], lines[b - 1][1]
            if said := _decoded("base64", part[start:end], cut_off):
                if a > i and sizes[i] >= SHORTEST_BASE64 and (alone := _decoded("base64", part[slice(*lines[i])], True)):
                    yield *lines[i], alone
                yield start, end, said
                i = b
                break
        else:
            for start, end in lines[i:stop]:
                if end - start >= SHORTEST_BASE64 and (said := _decoded("base64", part[start:end], True)):
                    yield start, end, said
            i = stop


class Layer:
    """A text with the places in the original that its parts come from."""

    def __init__(self, text: str, parts: list[tuple[int, int, int, bool]]):
        #: (start here, start there, end there, whether character by character)
        self.text, self.parts = text, parts
        self.starts = [p[0] for p in parts]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original that a span of this layer comes from."""
        here, first, _, plain = self.parts[bisect_right(self.starts, start) - 1]
        low = first + start - here if plain else first
        here, first, last, plain = self.parts[bisect_right(self.starts, end - 1) - 1]
        return low, first + end - here if plain else last

    def unwrapped(self) -> Layer | None:
        """The next layer, or None if no part decodes."""
        texts, parts, size, done = [], [], 0, 0

        def copy(start: int, end: int) -> None:
            nonlocal size
            k = bisect_right(self.starts, start) - 1
            while start < end:
                here, first, last, plain = self.parts[k]
                k += 1
                stop = min(end, self.starts[k]) if k < len(self.parts) else end
                parts.append((size, first + start - here if plain else first,
                              first + stop - here if plain else last, plain))
                texts.append(self.text[start:stop])
                size += stop - start
                start = stop

        for m in ENCODED.finditer(self.text):
            found = _blocks(m[0]) if m.lastgroup == "base64" else [(0, len(m[0]), _decoded(m.lastgroup, m[0]))]
            for start, end, said in found:
                if not said or said == m[0]:
                    continue
                start, end = m.start() + start, m.start() + end
                copy(done, start)
                parts.append((size, *self.origin(start, end), False))
                texts.append(said)
                size += len(said)
                done = end
        if not done:
            return None
        copy(done, len(self.text))
        return Layer("".join(texts), parts)


def scan_text(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layer) of all secrets, by start and kind; layer 0 is
    the text itself.  A place that an earlier layer reported stays with it."""
    found = {(kind, start, end): 0 for kind, start, end in secrets_in(text)}
    layer, seen, depth = Layer(text, [(0, 0, len(text), True)]), {text}, 0
    while (layer := layer.unwrapped()) and layer.text not in seen:
        seen.add(layer.text)
        depth += 1
        for kind, start, end in secrets_in(layer.text):
            found.setdefault((kind, *layer.origin(start, end)), depth)
    return sorted(((*k, n) for k, n in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_HEX = _class(b"0123456789abcdef")
_BASE64 = _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def suspects(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts that may hold a secret or an encoded part; the others hold none."""
    out = np.zeros(len(bounds) - 1, bool)
    if not len(data):
        return out
    starts, ends = runs(_BASE64[data], bounds)
    long = ends - starts >= SHORTEST_BASE64
    starts, ends = starts[long], ends[long]
    # Decoded text has no control bytes: the first six bits of most characters
    # are below 32 in ASCII, and above 47 in the first byte of others.
    out[owners(starts, bounds)] = True
    low = LOWER[data].tobytes()
    for word in (*KEYWORDS, b"akia", b"\\u", b"\\x"):
        at = low.find(word)
        while at >= 0:
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            out[text] = True
            at = low.find(word, int(bounds[text + 1]))
    percent = np.flatnonzero(data[:-2] == ord("%"))
    percent = percent[_HEX[LOWER[data[percent + 1]]] & _HEX[LOWER[data[percent + 2]]]]
    out[owners(percent, bounds)] = True
    return out


def _masked(text: str, found: list[tuple[str, int, int, int]], mask: str) -> str:
    parts, done = [], 0
    for _, start, end, _ in found:
        if end > done:
            parts += [text[done:start], mask] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])


def _scan(column: pa.Array) -> Iterator[tuple[int, str, list]]:
    """(row, text, findings) of the texts that have any."""
    for first, data, bounds in slices(column):
        for i in np.flatnonzero(suspects(data, bounds)):
            text = data[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace")
            if found := scan_text(text):
                yield first + int(i), text, found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of (kind, start, end, layer), for
    every row of ``docs``.

    Places are in code points of the original text, ends exclusive, sorted by
    start and then kind.  Layer 0 is the text as written, deeper layers are
    decoded.  A null or empty text has no secrets; repeated rows and repeated
    or null ids are scanned row by row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(id_col, text_col)
    schema = T.StructType([narrow.schema[0], T.StructField("secrets", FOUND)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                               ("end", pa.int64()), ("layer", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for row, _, found in _scan(batch.column(1)):
                rows[row] = [dict(zip(("kind", "start", "end", "layer"), f)) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=schema.names)

    return narrow.mapInArrow(scan, schema)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret, encoded ones included, replaced by ``mask``.
    All rows and columns stay; null texts stay null."""
    ship_package(docs.sparkSession)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(text_col)
            changed = {row: _masked(text, found, mask) for row, text, found in _scan(batch.column(at))}
            if changed:
                texts = batch.column(at).to_pylist()
                for row, text in changed.items():
                    texts[row] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(masked, docs.schema)
