"""CSV files with line breaks inside quotes, read by many tasks a file.

A task that starts in the middle of a file can't see whether its first line stands inside
quotes.  A first pass counts the quotes of every part of a file, and their running sum tells how each
part begins.  A record that crosses the edge of a part comes out in pieces, which are put
together at the end; there are at most two pieces a part.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.sources.sinks import stage

ROWS_AT_ONCE = 5000
PIECE = ("piece_file", "piece_start", "piece_is_end", "piece_text")


def _records(lines: Iterator[str], left: list[str]) -> Iterator[str]:
    """Whole records of lines that start outside quotes; the lines of a last record that stays open go to ``left``."""
    for line in lines:
        left.append(line)
        if line.count('"') % 2 == (len(left) > 1):  # quotes are closed at the end of the line
            yield "\n".join(left) + "\n"
            left.clear()


def _parser(columns: list[str]):
    """Rows of ``columns`` and of ``PIECE`` from lines in file order."""
    names = [*columns, *PIECE]

    def table(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"piece_start": pa.int64(), "piece_is_end": pa.bool_()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in names], names)

    def part(file: str, start: int, inside: bool, header: str, lines: Iterator[str]) -> Iterator[dict]:
        if inside:
            end, closed = [], False
            for line in lines:
                end.append(line)
                if closed := line.count('"') % 2 == 1:
                    break
            yield dict(zip(PIECE, (file, start, True, "\n".join(end))))
            if not closed:
                return
        fields, left = next(csv.reader([header])), []
        for record in csv.reader(_records(lines, left)):
            if record and (start > 0 or record != fields):
                yield {c: value or None for c, value in zip(fields, record)}
        if left:
            yield dict(zip(PIECE, (file, start, False, "\n".join(left))))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        lines = chain.from_iterable(zip(*(batch[c].to_pylist() for c in ("file", "start", "inside", "header", "value"))) for batch in batches)
        rows = chain.from_iterable(part(*key, (line[4] for line in own)) for key, own in groupby(lines, lambda line: line[:4]))
        for some in batched(rows, ROWS_AT_ONCE):
            yield table(some)

    return parse


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of headed CSV files, every column as text; empty fields are null.

    Fields may stand in double quotes, with inner quotes doubled, and then hold commas and line
    breaks.  Files may order their columns differently or lack some.  Fields beyond the header are
    left out, and a header is one line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.first("value").alias("line"))
    before = Window.partitionBy("file").orderBy("start")
    parts = stage(parts.select("file", "start", (F.sum("quotes").over(before) - F.col("quotes")) % 2 == 1, F.first("line").over(before))
                  .toDF("file", "start", "inside", "header").withColumn("header", F.rtrim("header", F.lit("\r"))), "csv-parts")
    headers = [r["header"] for r in parts.select("header").distinct().collect()]
    columns = list(dict.fromkeys(chain.from_iterable(next(csv.reader([h]), []) for h in sorted(headers))))
    schema = ", ".join([f"`{c}` string" for c in columns] + [f"{c} {t}" for c, t in zip(PIECE, ("string", "long", "boolean", "string"))])

    # One row for each part of a file, so the table is small; a join by shuffle would lose the order of lines.
    known = lines.join(F.broadcast(parts), ["file", "start"], "left")
    known = known.withColumn("inside", F.coalesce("inside", F.raise_error(F.lit("a file changed, or was cut differently, while it was read")).cast("boolean")))
    found = stage(known.select("file", "start", "inside", "header", "value").mapInArrow(_parser(columns), schema), "csv-records")
    pieces = found.where("piece_text is not null")
    number = F.count_if(~F.col("piece_is_end")).over(Window.partitionBy("piece_file").orderBy("piece_start", F.desc("piece_is_end")))
    crossing = (pieces.withColumn("number", number).groupBy("piece_file", "number")
                .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece_start", "piece_text"))), lambda p: p["piece_text"]), "\n").alias("value"))
                .join(parts.groupBy(F.col("file").alias("piece_file")).agg(F.first("header").alias("header")), "piece_file"))
    joined = crossing.select(F.col("piece_file").alias("file"), F.col("number").alias("start"), F.lit(False).alias("inside"), "header", "value").mapInArrow(_parser(columns), schema)
    return found.where("piece_text is null").unionByName(joined).select(*[F.col(f"`{c}`") for c in columns])
