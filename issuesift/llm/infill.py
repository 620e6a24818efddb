"""Fill-in-the-middle rewriting of texts kept as seekable compressed frames.

A text is stored as independent zstandard frames.  Each frame carries how many
characters and line breaks the text has up to the frame's end, so the place behind any
line is found by unpacking the one frame that holds it.  Rewriting moves whole frames and
packs anew only those that a cut divides.  Readers take the frames in order, so they
never hold more than one unpacked frame of a text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the marked parts in each form; a plain text has none.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAME_CHARS = 1 << 16
FRAMES = "array<struct<data:binary,chars:long,breaks:long>>"


@cache
def packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def unpacker() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


class FramedText:
    """A text in frames; `chars` and `breaks` count characters and line breaks before each frame and after the last."""

    def __init__(self, frames: Iterable[dict] = ()) -> None:
        self.data: list[bytes] = []
        self.chars, self.breaks = [0], [0]
        for f in frames:
            self.data.append(f["data"])
            self.chars.append(f["chars"])
            self.breaks.append(f["breaks"])

    @classmethod
    def pack(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        framed = cls()
        for start in range(0, len(text), frame_chars):
            framed.add(text[start : start + frame_chars])
        return framed

    def frames(self) -> list[dict]:
        """The frames as rows of a table column."""
        return [{"data": d, "chars": c, "breaks": b} for d, c, b in zip(self.data, self.chars[1:], self.breaks[1:])]

    def add(self, piece: str) -> None:
        if piece:
            self.append(packer().compress(piece.encode()), len(piece), piece.count("\n"))

    def append(self, data: bytes, chars: int, breaks: int) -> None:
        self.data.append(data)
        self.chars.append(self.chars[-1] + chars)
        self.breaks.append(self.breaks[-1] + breaks)

    def piece(self, i: int) -> str:
        return unpacker().decompress(self.data[i]).decode()

    def behind_line(self, number: int) -> int:
        """Where the first `number` lines end; a last line without a break ends with the text."""
        if not 0 < number <= self.breaks[-1]:
            return self.chars[-1] if number > 0 else 0
        i = bisect_left(self.breaks, number) - 1
        piece = self.piece(i)
        rest = piece.split("\n", number - self.breaks[i])[-1]
        return self.chars[i] + len(piece) - len(rest)

    def copy_part(self, source: FramedText, start: int, end: int) -> None:
        """Append the characters [start, end) of another text; frames that lie inside are taken as they are."""
        for i, (first, last) in enumerate(zip(source.chars, source.chars[1:])):
            if start <= first and last <= end:
                self.append(source.data[i], last - first, source.breaks[i + 1] - source.breaks[i])
            elif first < end and start < last:
                self.add(source.piece(i)[max(start - first, 0) : end - first])

    def read(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The characters [start, end) in pieces, one frame at a time."""
        end = self.chars[-1] if end is None else end
        for i, (first, last) in enumerate(zip(self.chars, self.chars[1:])):
            if first < end and start < last:
                yield self.piece(i)[max(start - first, 0) : end - first]

    def find(self, mark: str) -> int:
        """Where `mark` first stands, also across frames; -1 if it is missing."""
        at, tail = 0, ""
        for piece in self.read():
            seen = tail + piece
            if (found := seen.find(mark)) >= 0:
                return at - len(tail) + found
            at += len(piece)
            tail = seen[1 - len(mark) :]
        return -1


def choices(name: str, seed: int) -> list[int]:
    """Four numbers that depend on a document's name alone."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, name: str, seed: int, rewritten: int, suffix_first: int) -> tuple[int, str, int | None, int | None, FramedText]:
    """Lines, form, characters of prefix and middle, and the rewritten text."""
    source = FramedText.pack(text)
    lines = source.breaks[-1] + (text[-1:] not in ("", "\n"))
    one, other, chance, order = choices(name, seed)
    if not text or chance % 100 >= rewritten or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return lines, "plain", None, None, source
    form = "spm" if order % 100 < suffix_first else "psm"
    first, second = (source.behind_line(n) for n in sorted((one % (lines + 1), other % (lines + 1))))
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    output = FramedText()
    for mark in FORMS[form]:
        output.add(mark)
        output.copy_part(source, *parts[mark])
    return lines, form, first, second - first, output


def restore(output: FramedText, form: str) -> Iterator[str]:
    """The original text in pieces, from a rewritten text and its form."""
    if form not in FORMS:
        return output.read()
    starts = [output.find(mark) for mark in FORMS[form]]
    ends = [*starts[1:], None]
    parts = {mark: (start + len(mark), end) for mark, start, end in zip(FORMS[form], starts, ends)}
    return (piece for mark in (PREFIX, MIDDLE, SUFFIX) for piece in output.read(*parts[mark]))


def fill_in_middle(docs: DataFrame, seed: int = 7, rewritten: int = 100, suffix_first: int = 50) -> DataFrame:
    """`doc_id`, `n` lines, `form`, `prefix_chars`, `middle_chars` and the rewritten text's `frames` for every document.

    Two cuts behind randomly chosen lines divide a text into prefix, middle and suffix,
    which move to the order of its form: `psm` or, for `suffix_first` of 100, `spm`.  The
    choices depend on `seed` and `doc_id` only.  `rewritten` of 100 texts are rewritten;
    the others, empty and null texts, and texts that contain one of the marks stay
    `plain`, with null lengths.  Repeated rows stay; a null id counts as an empty one.
    """
    kinds = T.StructType.fromDDL(f"n long, form string, prefix_chars long, middle_chars long, frames {FRAMES}")
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string"))
    schema = T.StructType([rows.schema["doc_id"], *kinds.fields])
    frames_type = pa.list_(pa.struct([("data", pa.binary()), ("chars", pa.int64()), ("breaks", pa.int64())]))
    arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), frames_type]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, 256) for p in parts for i in range(0, len(p), 256)):
            named = zip(part.column("text"), part.column("name"))
            found = [rearrange(t.as_py() or "", n.as_py(), seed, rewritten, suffix_first) for t, n in named]
            columns = [*zip(*((*row[:-1], row[-1].frames()) for row in found))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns, arrow)], schema.names)

    return rows.mapInArrow(batches, schema)


def with_digests(rewritten: DataFrame) -> DataFrame:
    """`output_sha256` of every text in `frames` and `restored_sha256` of the text restored from it, in place of the frames."""
    kept = [f for f in rewritten.schema.fields if f.name != "frames"]
    schema = T.StructType([*kept, *T.StructType.fromDDL("output_sha256 string, restored_sha256 string").fields])

    def digest(pieces: Iterable[str]) -> str:
        state = hashlib.sha256()
        for piece in pieces:
            state.update(piece.encode())
        return state.hexdigest()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [FramedText(frames.as_py()) for frames in part.column("frames")]
            restored = [digest(restore(t, form.as_py())) for t, form in zip(texts, part.column("form"))]
            digests = [pa.array([digest(t.read()) for t in texts], pa.string()), pa.array(restored, pa.string())]
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *digests], schema.names)

    return rewritten.mapInArrow(batches, schema)
