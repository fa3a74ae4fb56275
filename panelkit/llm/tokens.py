"""Token counts of the documents in flat token files, which have no index.

Such a file is nothing but token ids of fixed width, little-endian; one id ends
each document. Tasks read blocks of a few megabytes and find that id with one
vectorised comparison. A document may begin blocks before it ends, so a prefix
scan over the blocks of a file, a slim row for each, tells every block where its
first document began and how many came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import RunFolder

BLOCK_TOKENS = 1 << 21
#: Blocks that one task reads at most, one after the other.
TASK_BLOCKS = 64
_SPANS = "file string, block long, ends long, last long, spans array<struct<start: long, end: long>>"


def _open(path: str) -> pa.NativeFile:
    """Open a file of any store that Arrow knows; Spark writes local paths with a single slash."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)


def document_ends(ids: np.ndarray, separator: int, at_end: bool) -> np.ndarray:
    """Places of the ids that end a document; the end of a file ends one that is still open."""
    ends = np.flatnonzero(ids == separator)
    return np.append(ends, len(ids)) if at_end and len(ids) and ids[-1] != separator else ends


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, tokens) for every document of the token files below ``path``.

    ``document`` counts from 0 in each file; ``start`` is the place of its first token;
    ``tokens`` leaves the separator out, so two separators in a row hold a document of
    0 tokens. Ids after the last separator are a document too. An empty file has none.
    A file that ends within an id is an error. ``width`` is 1, 2, 4 or 8 bytes.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    size = block_tokens * width
    blocks = files.where("length > 0").select(F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))
    many = blocks.count()
    tasks = max(1, min(many, max(4 * spark.sparkContext.defaultParallelism, many // TASK_BLOCKS)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(file) as source:
                    ids = np.frombuffer(source.read_at(min(size, length - block * size), block * size), dtype=f"<u{width}")
                ends = document_ends(ids, separator, (block + 1) * size >= length) + block * block_tokens
                starts = pa.array(np.append(-1, ends[:-1] + 1), mask=np.arange(len(ends)) == 0) if len(ends) else pa.array([], pa.int64())
                spans = pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.StructArray.from_arrays([starts, pa.array(ends, pa.int64())], ["start", "end"]))
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([len(ends)], pa.int64()), pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), spans],
                                                 ["file", "block", "ends", "last", "spans"])

    found = RunFolder(spark, "token-counts").table("blocks")
    blocks.repartition(tasks, "file", "block").mapInArrow(scan, _SPANS).write.parquet(found)
    scanned = spark.read.parquet(found)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.where("ends > 0").select("file", "block", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("earlier"),
                                               F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    placed = scanned.join(carried, ["file", "block"]).select("file", "earlier", "open", F.posexplode("spans").alias("place", "span"))
    return (placed.select("file", (F.col("earlier") + F.col("place")).alias("document"), F.coalesce("span.start", "open").alias("start"), "span.end")
            .select("file", "document", "start", (F.col("end") - F.col("start")).alias("tokens")))
