"""Large CSV files as many small ones, also when quoted text holds line breaks.

Spark can split a file between tasks only at line breaks, and a quoted field may hold some.
Whether a line break ends a record depends on everything before it. So the lines are read
twice. First each part of a file tells in which state it ends, inside quotes or not, for either
state in which it may begin; that is one small row for each part, and following them through
the file gives every part's real state. Then each task puts whole records together and passes
them on as small CSV texts with the file's header. A record cut between parts is joined from
its pieces. A task holds about ``piece_bytes`` of records at a time, or one record.

The texts have the columns of ``csv_files.read_csv_files``, so the same parser and jobs take
them. A file is split at line breaks like the one after its header; other kinds end records as
well, but don't help to split it. A file's last line break is not kept if it lies in an
unterminated quoted field.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtotals.schema import CSV_EXTRACTS_SCHEMA
from subtotals.sources.storage import read_beginning

PIECE_BYTES = 1 << 20
# Text from the beginning of a record up to a quoted part that doesn't end in it.
_OPEN = r'\A(?:(?:"(?:[^"]++|"")*+"[^,\r\n]*+|(?!")[^,\r\n]*+)[,\r\n]++)*+"(?:[^"]++|"")*+\z'
_HEADER = re.compile(r'[^\r\n](?:"[^"]*"|[^"\r\n])*')
# Files are numbered in the bits above the positions in a file.
_POSITION_BITS = 44
_CUT = "file long, begin long, place int, number long, body string"


def _ends_open(line: Column, inside: bool) -> Column:
    """Whether a line that begins at a record's start, or ``inside`` quotes, ends inside quotes."""
    text = F.concat(F.lit('"'), line) if inside else line
    return F.when(F.instr(line, '"') == 0, F.lit(inside)).otherwise(text.rlike(_OPEN))


def _lines(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    raw = spark.read.text(paths, lineSep=separator)
    return raw.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"),
        F.col("value").alias("line"),
        _ends_open(F.col("value"), False).alias("opens"),
        _ends_open(F.col("value"), True).alias("stays_open"),
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The batches cut where another part of a file begins, with (file, begin) of the part."""
    for batch in batches:
        file, begin = (batch.column(c).to_numpy() for c in ("file", "begin"))
        cuts = np.flatnonzero((begin[1:] != begin[:-1]) | (file[1:] != file[:-1])) + 1
        bounds = [0, *cuts.tolist(), len(begin)]
        for first, end in zip(bounds, bounds[1:], strict=False):
            if end > first:
                yield (int(file[first]), int(begin[first])), batch.slice(first, end - first)


def _flags(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(c).to_numpy(zero_copy_only=False) for c in ("opens", "stays_open")]


def _follow(opens: np.ndarray, stays_open: np.ndarray, inside: bool) -> bool:
    """The state after some lines, from the state before them."""
    fixed = np.flatnonzero(opens == stays_open)  # these lines end alike from either state
    if len(fixed):
        inside = bool(opens[fixed[-1]])
    after = slice(fixed[-1] + 1 if len(fixed) else 0, None)
    return inside ^ bool((opens[after] & ~stays_open[after]).sum() % 2)


def _inside_at_begin(lines: DataFrame) -> dict[tuple[int, int], bool]:
    """For each part of a file, whether it begins inside quotes."""

    def ends(batches):
        found: dict[tuple[int, int], list[bool]] = {}
        for part, batch in _parts(batches):
            found[part] = [_follow(*_flags(batch), x) for x in found.get(part, (False, True))]
        rows = [(*part, *x) for part, x in found.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "begin", "if_out", "if_inside"])

    found = lines.select("file", "begin", "opens", "stays_open").mapInArrow(ends, "file long, begin long, if_out boolean, if_inside boolean")
    out, last, inside = {}, None, False
    for file, begin, if_out, if_inside in sorted(tuple(r) for r in found.collect()):  # one row for each part
        inside = inside and file == last
        out[file, begin], last = inside, file
        inside = if_inside if inside else if_out
    return out


def _split(
    lines: DataFrame, separator: str, headers: dict[int, str], inside_at_begin: dict[tuple[int, int], bool], piece_bytes: int
) -> DataFrame:
    """Whole records as small CSV texts (``place`` null), and the pieces of records that are cut:
    the beginning (1) in one part of a file, the rest (0) in those after it."""

    def texts(batches):
        part, inside, cut, number, size = None, False, False, 0, 0
        complete: list[str] = []
        record: list[str] = []

        def row(place, text):
            values = [part[0], part[1], place, number, text]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()], strict=True)], ["file", "begin", "place", "number", "body"])

        def piece():
            header = [] if part[1] == 0 and number == 0 else [headers[part[0]]]
            return row(None, separator.join([*header, *complete]))

        def last_of_part():
            if complete:
                yield piece()
            if inside:
                yield row(0 if cut else 1, separator.join(record))

        for here, batch in _parts(batches):
            if here != part:
                if part is not None:
                    yield from last_of_part()
                part, number, size, complete, record = here, 0, 0, [], []
                inside = cut = inside_at_begin[here]
            opens, stays_open = _flags(batch)
            found = batch.column("line").to_pylist()
            if not inside and not opens.any():
                complete += found
                size += batch.column("line").nbytes
            else:
                for line, opening, staying in zip(found, opens.tolist(), stays_open.tolist(), strict=True):
                    record.append(line)
                    size += len(line)
                    inside = staying if inside else opening
                    if inside:
                        continue
                    text, record = separator.join(record), []
                    if cut:
                        yield row(0, text)
                        cut = False
                    else:
                        complete.append(text)
            if size >= piece_bytes and complete:
                yield piece()
                number, size, complete = number + 1, 0, []
        if part is not None:
            yield from last_of_part()

    return lines.mapInArrow(texts, _CUT)


def _joined(pieces: DataFrame, separator: str) -> DataFrame:
    """Records that are cut between parts, put together; one or two pieces for each part."""
    along = Window.partitionBy("file").orderBy("begin", "place")
    records = pieces.where("place is not null").withColumn("record", F.sum("place").over(along))
    whole = records.groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("begin", "place", "body"))).alias("pieces"),
        F.coalesce(F.min(F.when(F.col("place") == 0, F.col("begin"))) - 1, F.max("begin")).alias("position"),
    )
    return whole.select("file", "position", F.array_join(F.transform("pieces", lambda p: p["body"]), separator).alias("record"))


def split_csv_files(spark: SparkSession, path: str, kind: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The records of the CSV files at ``path`` as small CSV texts, each with its file's header.

    Returns (extract_id, kind, file_name, received_at, body). ``extract_id`` rises with the
    file's name and along each file, so it keeps the records' order. Files may be of any size.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.file_name", F.col("modificationTime").alias("received_at"))
    files = sorted((tuple(r) for r in listed.collect()), key=lambda r: r[0])  # one row for each file
    if not files:
        return spark.createDataFrame([], CSV_EXTRACTS_SCHEMA)
    known, groups = [], defaultdict(list)
    for order, (name, file, file_name, received_at) in enumerate(files):
        beginning = read_beginning(spark, name).decode(errors="ignore")
        header = _HEADER.search(beginning)
        after = beginning[header.end() :] if header else ""
        separator = "\r" if after[:1] == "\r" and after[:2] != "\r\n" else "\n"
        groups[separator].append(name)
        known.append((file, file_name, received_at, order << _POSITION_BITS, header[0] if header else ""))
    about = F.broadcast(spark.createDataFrame(known, "file long, file_name string, received_at timestamp, first_id long, header string"))
    headers = {row[0]: row[4] for row in known}

    def named(texts: DataFrame, body: Column) -> DataFrame:
        found = texts.join(about, "file")
        return found.select((F.col("first_id") + F.col("position")).alias("extract_id"), F.lit(kind).alias("kind"), "file_name", "received_at", body.alias("body"))

    found = []
    for separator, names in groups.items():
        lines = _lines(spark, names, separator)
        inside = _inside_at_begin(lines)
        pieces = _split(lines, separator, headers, inside, piece_bytes)
        found.append(named(pieces.where("place is null").withColumn("position", F.col("begin") + F.col("number")), F.col("body")))
        if any(inside.values()):  # reads the files once more
            found.append(named(_joined(pieces, separator), F.concat("header", F.lit(separator), F.col("record"))))
    return reduce(DataFrame.unionByName, found)
