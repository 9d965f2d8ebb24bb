"""Reading monthly zip archives into a table of member lines.

No task holds an archive. Spark's text reader cuts the files at line ends into splits of
``spark.sql.files.maxPartitionBytes``, whatever their size and storage, and gives back their exact
bytes. These are kept as small pieces with their places in the archive. The last pieces hold the
list of members. Each member's pieces then pass, in order, through one task that inflates them and
hands on the lines in batches.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.session import new_work_dir

BATCH_ROWS = 8192
#: Bytes at the end of an archive in which its list of members must lie: enough for over 100,000 members.
DIRECTORY_BYTES = 1 << 24
_PIECE = 1 << 14
_CELL = 1 << 20
_PIECES = "path string, archive string, size long, split long, at long, content binary"
_MEMBERS = "path string, member string, stored boolean, crc long, first long, last long, packed long"
# Fixed part of the header before a member's bytes; the lengths of its name and extra field end it.
_LOCAL_HEADER, _LENGTHS_AT, _LONGEST_NAMES = 30, 26, 2 * 65535


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of a split joined again and cut into pieces, with the place of each in the split."""
    current, at = None, 0
    for batch in batches:
        for split, rows in batch.groupby(["path", "archive", "size", "split"], sort=False):
            at = at if split == current else 0
            current = split
            content = b"".join(bytes(line) + b"\n" for line in rows["line"])
            cuts = range(0, len(content), _PIECE)
            path, archive, size, first = split
            places = {"path": path, "archive": archive, "size": size, "split": first, "at": [at + c for c in cuts]}
            yield pd.DataFrame({**places, "content": [content[c : c + _PIECE] for c in cuts]})
            at += len(content)


def read_pieces(spark: SparkSession, files: str) -> DataFrame:
    """``path, archive, size, start, content``: the exact bytes of all files of a glob, in pieces of at most 16 KiB.

    A file's bytes are written once to the shared working folder, and each split's place follows
    from the lengths of those before it.
    """
    lines = spark.read.option("lineSep", "\n").text(files)
    about = ["_metadata.file_path path", "_metadata.file_name archive", "_metadata.file_size size", "_metadata.file_block_start split"]
    folder = new_work_dir(spark, "archive-pieces")
    lines.selectExpr(*about, "cast(value as binary) line").mapInPandas(_pieces, _PIECES).write.parquet(folder)
    pieces = spark.read.schema(_PIECES).parquet(folder)
    splits = pieces.groupBy("path", "split").agg(F.max(F.col("at") + F.octet_length("content")).alias("length"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("begins"))
    placed = pieces.join(splits, ["path", "split"]).withColumn("start", F.col("begins") + F.col("at"))
    # The reader ends every line, also a last one without an end of its own.
    return placed.select("path", "archive", "size", "start", F.substring("content", F.lit(1), (F.col("size") - F.col("start")).cast("int")).alias("content"))


def _members(tail: pd.DataFrame) -> pd.DataFrame:
    """Members of one archive, from the pieces at its end."""
    tail = tail.sort_values("start")
    path, missing = tail["path"].iloc[0], int(tail["start"].iloc[0])
    rows = []
    with zipfile.ZipFile(io.BytesIO(b"".join(map(bytes, tail["content"])))) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            if info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED) or info.flag_bits & 1:
                raise ValueError(f"{path}: {info.filename} is encrypted or compressed in an unknown way")
            # Places are counted from the first byte that was given.
            first = info.header_offset + missing
            last = first + _LOCAL_HEADER + _LONGEST_NAMES + info.compress_size
            rows.append((path, info.filename, info.compress_type == zipfile.ZIP_STORED, info.CRC, first, last, info.compress_size))
    return pd.DataFrame(rows, columns=["path", "member", "stored", "crc", "first", "last", "packed"])


def _packed(pieces: Iterable[bytes], size: int) -> Iterator[bytes]:
    """The ``size`` bytes of a member that follow its header."""
    head, pieces = b"", iter(pieces)
    while len(head) < _LOCAL_HEADER or len(head) < _LOCAL_HEADER + sum(struct.unpack_from("<HH", head, _LENGTHS_AT)):
        head += next(pieces)
    start = _LOCAL_HEADER + sum(struct.unpack_from("<HH", head, _LENGTHS_AT))
    for piece in chain([head[start:]], pieces):
        if size <= 0:
            return
        yield piece[:size]
        size -= len(piece)


def _lines(pieces: Iterable[bytes], stored: bool, crc: int) -> Iterator[bytes]:
    """The member's lines, ended by ``\\n`` alone; raises if the member is damaged."""
    inflate = None if stored else zlib.decompressobj(-zlib.MAX_WBITS)
    seen, rest = 0, b""
    for piece in pieces:
        piece = inflate.decompress(piece) if inflate else piece
        seen = zlib.crc32(piece, seen)
        *whole, rest = (rest + piece).split(b"\n")
        yield from whole
    if seen != crc:
        raise ValueError("a member of the archive is damaged")
    if rest:
        yield rest


def _text(line: bytes) -> str | None:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return None


def read_zip_archives(spark: SparkSession, folder: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Lines of every member of the ``.zip`` archives in ``folder``; its subfolders are not read.

    One row per line: archive file name, member path inside the archive,
    1-based line number and the text without its ``\\n``. A line whose bytes
    are not UTF-8 has null as its text. A folder without archives is an error.
    """
    pieces = read_pieces(spark, f"{folder.rstrip('/')}/*.zip")
    tail = pieces.where(F.col("start") >= F.col("size") - DIRECTORY_BYTES).select("path", "start", "content")
    members = tail.groupBy("path").applyInPandas(_members, _MEMBERS)
    # A member meets the pieces that start in the same cells of the archive as its own bytes.
    cells = F.sequence(F.floor((F.col("first") - _PIECE) / _CELL), F.floor(F.col("last") / _CELL))
    members = members.withColumn("cell", F.explode(cells))
    held = pieces.withColumn("cell", F.floor(F.col("start") / _CELL)).join(members, ["path", "cell"])
    held = held.where((F.col("start") < F.col("last")) & (F.col("start") + F.octet_length("content") > F.col("first")))
    content = F.expr("substring(content, cast(greatest(first - start, 0) as int) + 1)").alias("content")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        held.select("archive", "path", "member", "stored", "crc", "first", "packed", "start", content)
        .repartition(tasks, "path", "first")
        .sortWithinPartitions("path", "first", "start")
    )

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, parts in groupby(rows, key=lambda r: (r.path, r.first)):
            m = next(parts)
            packed = _packed((bytes(p.content) for p in chain([m], parts)), m.packed)
            texts, first = [], 1
            for line in _lines(packed, m.stored, m.crc):
                texts.append(_text(line))
                if len(texts) == batch_rows:
                    yield _rows(m, first, texts)
                    texts, first = [], first + batch_rows
            if texts:
                yield _rows(m, first, texts)

    def _rows(m, first: int, texts: list) -> pd.DataFrame:
        numbers = range(first, first + len(texts))
        return pd.DataFrame({"archive": m.archive, "member": m.member, "line_no": numbers, "line": pd.Series(texts, dtype=object)})

    return ordered.mapInPandas(expand, schemas.CSV_LINES)
