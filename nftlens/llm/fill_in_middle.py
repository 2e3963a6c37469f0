"""Fill-in-the-middle training texts, made from seekable compressed texts.

A text is kept as frames: independent zstandard streams of up to ``FRAME_UNITS``
characters, each with the number of characters before it.  To cut a text at a
character, only the frame with the cut is unpacked; whole frames move to their
new place as they are.  Digests and searches unpack one frame after another.
So a text of any length needs the memory of one frame beside its packed form,
and a table of frames serves every epoch of the training.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.session import ship_package

FRAME_UNITS = 1 << 16

#: What stands before the part before the gap, the part after it, and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

FRAMES = T.StructType().add("frames", T.ArrayType(
    T.StructType().add("first", "long").add("units", "long").add("data", "binary")))
CUTS = (T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long")
        .add("middle_chars", "long").add("output_sha256", "string"))
RESTORED = T.StructType().add("restored_sha256", "string")
TEXT = T.StructType().add("text", "string")
_FRAME = pa.struct([("first", pa.int64()), ("units", pa.int64()), ("data", pa.binary())])

_pack = zstandard.ZstdCompressor(level=3).compress
_unpack = zstandard.ZstdDecompressor().decompress


class FramedText:
    """A text as a list of frames (``first``, ``units``, ``data``)."""

    def __init__(self, frames: Iterable[dict] = ()):
        self.frames = list(frames)

    def __len__(self) -> int:
        return self.frames[-1]["first"] + self.frames[-1]["units"] if self.frames else 0

    @classmethod
    def joined(cls, parts: Iterable[str | dict]) -> FramedText:
        """From pieces of text and frames, in order.  Short pieces share a frame."""
        out, loose, units = cls(), [], 0

        def close() -> None:
            nonlocal units
            text = "".join(loose)
            for at in range(0, len(text), FRAME_UNITS):
                part = text[at:at + FRAME_UNITS]
                out.frames.append({"first": len(out), "units": len(part), "data": _pack(part.encode())})
            loose.clear()
            units = 0

        for part in parts:
            if isinstance(part, dict):
                close()
                out.frames.append(part | {"first": len(out)})
            else:
                loose.append(part)
                units += len(part)
                if units >= FRAME_UNITS:
                    close()
        close()
        return out

    def texts(self) -> Iterator[str]:
        """The text, one frame at a time."""
        for frame in self.frames:
            yield _unpack(frame["data"]).decode()

    def part(self, start: int, end: int) -> Iterator[str | dict]:
        """The characters from ``start`` to ``end``: whole frames as they are, and
        the text of frames that are cut."""
        for frame in self.frames:
            first = frame["first"]
            low, high = max(start - first, 0), min(end - first, frame["units"])
            if low == 0 and high == frame["units"] == FRAME_UNITS:
                yield frame
            elif low < high:
                yield _unpack(frame["data"]).decode()[low:high]

    def find(self, marker: str, start: int = 0) -> int:
        """The first place of ``marker`` from ``start`` on, or -1."""
        tail = ""
        for frame, text in zip(self.frames, self.texts()):
            window, first = tail + text, frame["first"] - len(tail)
            at = window.find(marker, max(start - first, 0))
            if at >= 0:
                return first + at
            tail = window[-(len(marker) - 1):]
        return -1

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for text in self.texts():
            digest.update(text.encode())
        return digest.hexdigest()


def rearrange(text: FramedText, name: str, epoch: int, plain_pct: int,
              suffix_first_pct: int) -> tuple[str, int | None, int | None, FramedText]:
    """Form, lengths of prefix and middle, and the rearranged text.  Cuts and
    form are drawn from a hash of the epoch and the name."""
    n = len(text)
    drawn = hashlib.sha256(f"{epoch}:{name}".encode()).hexdigest()
    one, two, plain, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if n == 0 or plain % 100 >= 100 - plain_pct or any(text.find(m) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    start, end = sorted((one % (n + 1), two % (n + 1)))
    prefix = [PREFIX, *text.part(0, start)]
    suffix = [SUFFIX, *text.part(end, n)]
    middle = [MIDDLE, *text.part(start, end)]
    if order % 100 < suffix_first_pct:
        return "spm", start, end - start, FramedText.joined([*suffix, *prefix, *middle])
    return "psm", start, end - start, FramedText.joined([*prefix, *suffix, *middle])


def restore(text: FramedText, form: str) -> FramedText:
    """The text that was rearranged, from the result and its form alone.

    A marker can't arise where parts meet: it begins with the only ``<`` in it,
    and no part holds a whole one.
    """
    if form == "plain":
        return text
    size = len(PREFIX)
    second = text.find(SUFFIX if form == "psm" else PREFIX, size)
    third = text.find(MIDDLE, second + size)
    one, two = text.part(size, second), text.part(second + size, third)
    middle = text.part(third + size, len(text))
    prefix, suffix = (one, two) if form == "psm" else (two, one)
    return FramedText.joined([*prefix, *middle, *suffix])


def _frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (FramedText.joined([x.as_py() or ""]).frames for x in batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.list_(_FRAME))],
                                         names=["row", "frames"])


def _middle_batches(batches: Iterator[pa.RecordBatch], **settings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts, frames = [], []
        for name, text in zip(batch.column(1), batch.column(2)):
            text = FramedText(text.as_py() or ())
            form, prefix, middle, out = rearrange(text, name.as_py() or "", **settings)
            cuts.append((len(text), form, prefix, middle, out.sha256()))
            frames.append(out.frames)
        columns = list(zip(*cuts)) or [()] * len(CUTS)
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, types), pa.array(frames, pa.list_(_FRAME))],
            names=["row", *CUTS.names, "frames"])


def _restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [restore(FramedText(text.as_py()), form.as_py())
                 for form, text in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([t.sha256() for t in texts], pa.string()),
             pa.array([t.frames for t in texts], pa.list_(_FRAME))],
            names=["row", *RESTORED.names, "frames"])


def _mapped(table: DataFrame, inputs: list, step, results: T.StructType) -> DataFrame:
    """``table`` with ``results`` from a step over Arrow batches of its other
    columns, packed into one, and of ``inputs``."""
    ship_package(table.sparkSession)
    given = [c for c in table.columns if c not in results.names]
    row = F.struct(*given) if given else F.struct(F.lit(0))
    packed = table.select(row.alias("row"), *[x.alias(f"input{i}") for i, x in enumerate(inputs)])
    out = packed.mapInArrow(step, T.StructType([packed.schema["row"], *results]))
    return out.select(*[F.col(f"row.`{c}`") for c in given], *results.names)


def frame_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``frames`` in place of the text.

    Frames hold ``first`` (characters before it), ``units`` (characters in it) and
    ``data`` (a zstandard stream); joined, they are one stream of the whole text.
    A null or empty text has no frames.  Columns named ``frames`` are replaced;
    repeated rows stay; an empty table stays empty.
    """
    text = F.col(text_col)
    rest = docs.select(*[c for c in docs.columns if c not in (text_col, "frames")], text.alias("frames"))
    return _mapped(rest, [F.col("frames")], _frame_batches, FRAMES)


def fill_in_middle(framed: DataFrame, id_col: str = "doc_id", epoch: int = 1, plain_pct: int = 10,
                   suffix_first_pct: int = 20) -> DataFrame:
    """Rows of ``frame_texts`` with their texts rearranged for training.

    Two places drawn for each row cut its text into prefix, middle and suffix.
    ``form`` is ``psm`` (prefix, suffix, middle, each after its marker), ``spm``
    (suffix, prefix, middle; ``suffix_first_pct`` percent of the rest) or ``plain``
    for about ``plain_pct`` percent of the texts, for empty ones and for those that
    hold a marker already: they stay as they are.

    Adds ``n`` (characters), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output_sha256`` (of the result in UTF-8), and replaces ``frames``
    by those of the result; columns of the same names go.  A null id counts as
    empty text; repeated rows are cut alike; an empty table stays empty.
    """
    step = partial(_middle_batches, epoch=epoch, plain_pct=plain_pct, suffix_first_pct=suffix_first_pct)
    return _mapped(framed, [F.col(id_col).cast("string"), F.col("frames")], step,
                   T.StructType([*CUTS, *FRAMES]))


def restore_texts(filled: DataFrame) -> DataFrame:
    """Rows of ``fill_in_middle`` with the frames of the text they were made from,
    rebuilt from the result and ``form``, and its ``restored_sha256``."""
    return _mapped(filled, [F.col("form"), F.col("frames")], _restore_batches,
                   T.StructType([*RESTORED, *FRAMES]))


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["".join(FramedText(x.as_py()).texts()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                         names=["row", "text"])


def unframe_texts(framed: DataFrame) -> DataFrame:
    """Rows with ``text`` in place of ``frames``."""
    rest = framed.select(*[c for c in framed.columns if c not in ("text", "frames")], F.col("frames").alias("text"))
    return _mapped(rest, [F.col("text")], _text_batches, TEXT)
