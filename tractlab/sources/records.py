"""Records of CSV files whose quoted fields may hold line breaks.

A line break ends a record if an even number of quotes lies before it in the
file. So the quotes of every split are counted first, and each task then knows
whether its split starts inside a field. Large files are read by many tasks;
only records that lie across two splits are put together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ``piece`` is null for a whole record, else its place among the pieces of its file.
_SCHEMA = "file long, piece long, starts boolean, header boolean, record string"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files under ``path`` as text, without header rows.

    Lines end with a line feed, after a carriage return or not. Quotes must only
    occur in quoted fields, doubled within them. Empty lines between records
    are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row per split of a file, whatever the number of lines.
    splits = lines.groupBy("file", "split").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    cut = (splits.withColumn("inside", F.coalesce(F.sum("odd").over(before) % 2, F.lit(0)) == 1)
           .where("inside OR odd = 1"))
    # A broadcast join keeps the lines of a split in order.
    known = lines.join(F.broadcast(cut), ["file", "split"], "left").select(
        "file", "split", F.coalesce("inside", F.lit(False)).alias("inside"),
        F.col("odd").isNotNull().alias("cut"), "value")
    whole = known.mapInArrow(_records, _SCHEMA).where("piece IS NULL").select("record")
    pieces = known.where("cut").mapInArrow(_records, _SCHEMA).where("piece IS NOT NULL")
    number = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("piece"))
    joined = (pieces.withColumn("number", number).groupBy("file", "number")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "record"))).alias("parts"),
                   F.bool_or("header").alias("header"))
              .where("NOT header")
              .select(F.array_join("parts.record", "\n").alias("record")))
    # The carriage return of the line end is no part of the last field.
    ended = whole.unionByName(joined).select(F.rtrim("record", F.lit("\r")).alias("record"))
    return ended.where("record != ''")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record; a record cut by a split's end is given in pieces."""
    split: tuple[int, int] | None = None
    is_open = continued = first = False
    held: list[str] = []

    def piece(place: int) -> pa.RecordBatch:
        header = first and not continued
        return _rows(split[0], [2 * split[1] + place], [not continued], [header], ["\n".join(held)])

    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([c.to_numpy() for c in batch.columns[:2]])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *changes], [*changes, len(batch)]):
            rows = batch.slice(start, end - start)
            here = (int(keys[0, start]), int(keys[1, start]))
            if here != split:
                if held:
                    yield piece(1)
                split, held = here, []
                is_open = continued = rows.column("inside")[0].as_py()
                first = split[1] == 0
            lines = rows.column("value")
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            closed = (quotes + is_open) % 2 == 0
            is_open = not closed[-1]
            done: list[str] | pa.Array = lines
            if held or not closed.all():
                done = []
                for line, ends in zip(lines.to_pylist(), closed.tolist()):
                    held.append(line)
                    if ends:
                        if continued:
                            yield piece(0)
                            continued = False
                        else:
                            done.append("\n".join(held))
                        held = []
            elif continued:  # the first line closes what an earlier split began
                held = [lines[0].as_py()]
                yield piece(0)
                held, continued, done = [], False, lines[1:]
            if first:
                texts = iter(done.to_pylist() if isinstance(done, pa.Array) else done)
                empty = sum(1 for _ in takewhile(lambda text: text in ("", "\r"), texts))
                first = empty == len(done)
                done = done[empty + 1 :]
            yield _rows(split[0], None, None, None, done)
    if held:
        yield piece(1)


def _rows(file: int, piece, starts, header, records) -> pa.RecordBatch:
    n = len(records)
    columns = [pa.array([file] * n, pa.int64()),
               pa.array(piece or [None] * n, pa.int64()),
               pa.array(starts or [None] * n, pa.bool_()),
               pa.array(header or [None] * n, pa.bool_()),
               records if isinstance(records, pa.Array) else pa.array(records, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["file", "piece", "starts", "header", "record"])
