"""Document boundaries and token counts for flat token files without an index.

Each file is a raw sequence of fixed-width token ids, with a separator after each document. Files
are split into blocks that tasks read by byte range and scan with NumPy. A document can span many
blocks, so a prefix scan gives each block the number of preceding documents and the end position of
the last one. Only separator positions are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from overstrata.llm import arrays
from overstrata.llm.columns import column, add_computed_columns
from overstrata.operators.ranking import with_preceding_totals
from overstrata.session import stage

_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    *,
    block_tokens: int = 1 << 22,
    stretch: int = 256,
) -> DataFrame:
    """Count the tokens in the files at ``path``, returning one row per document.

    The columns are ``file``, ``doc_no`` (zero-based per file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``, so the result also works as an index.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator form
    an unterminated document. Trailing bytes shorter than one id are ignored, and empty files and
    directories produce no rows. Duplicate documents are counted separately, and a document may span
    any number of blocks. The files must be on a filesystem that PyArrow supports: HDFS, S3, GCS or
    a mounted directory.

    The prefix scan runs within each group of ``stretch`` blocks and over one summary row per group,
    so no single task processes all of a large file.
    """
    blocks = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", f"length DIV {token_format.width} AS file_tokens")
        .where("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, (file_tokens - 1) DIV {block_tokens})) AS block"
        )
    )
    n_blocks = blocks.count()
    n_tasks = max(
        math.ceil(n_blocks / _BLOCKS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    scanned = blocks.repartition(n_tasks, "file", "block").mapInArrow(
        lambda batches: _scan(batches, token_format, block_tokens),
        "file string, file_tokens long, block long, ends array<long>",
    )
    scanned = stage(scanned, "separators").where("size(ends) > 0")
    prefix_aggs = {
        "docs_before": ("sum", "size(ends)"),
        "end_before": ("max", "element_at(ends, -1)"),
    }
    previous_ends = (
        "slice(array_prepend(ends, coalesce(end_before, -1)), 1, size(ends))"
    )
    return (
        with_preceding_totals(
            scanned, ["file"], f"block DIV {stretch}", "block", prefix_aggs
        )
        .selectExpr("*", f"{previous_ends} AS previous_ends")
        .selectExpr("*", "posexplode(arrays_zip(previous_ends, ends)) AS (place, doc)")
        .selectExpr(
            "file",
            "docs_before + place AS doc_no",
            "doc.previous_ends + 1 AS start",
            "doc.ends - doc.previous_ends - 1 AS n_tokens",
            "doc.ends < file_tokens AS terminated",
        )
    )


def write_token_files(
    docs: DataFrame, path: str, token_format: TokenFormat, *, ids_col: str = "token_ids"
) -> None:
    """Write one flat token file per partition to the new directory ``path``, preserving row order.

    A null list is written as an empty document, and null ids are skipped. An id that does not fit
    the dtype or equals the separator raises an error, because it would not round-trip.
    """

    def serialise_ids(id_lists: pa.Array) -> arrays.Columns:
        ids, offsets = arrays.flatten_lists(id_lists)
        offsets = arrays.lengths_to_offsets(
            ids.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        ids = ids.drop_null().to_numpy()
        cast_ids = ids.astype(token_format.dtype)
        if ((cast_ids != ids) | (cast_ids == token_format.separator)).any():
            raise ValueError(
                f"a document holds an id that cannot be stored as {token_format}"
            )
        packed = arrays.to_binary_array(
            cast_ids.view(np.uint8), offsets * token_format.width
        )
        return {"value": arrays.to_string_array(packed)}

    # The text writer passes bytes through unchanged and writes the separator as the line ending.
    separator = (
        np.array(token_format.separator, token_format.dtype).tobytes().decode("latin-1")
    )
    packed = add_computed_columns(
        docs, column(ids_col), serialise_ids, "value string"
    ).select("value")
    packed.write.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=separator
    )


def _scan(
    batches: Iterator[pa.RecordBatch], token_format: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Read each block and append an ``ends`` column with the end positions of its documents."""
    token_bytes = token_format.width
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            end = min(start + block_tokens, block["file_tokens"])
            data = _read_range(
                block["file"], start * token_bytes, (end - start) * token_bytes
            )
            is_separator = (
                np.frombuffer(data, token_format.dtype) == token_format.separator
            )
            doc_ends = start + np.flatnonzero(is_separator)
            if end == block["file_tokens"] and not is_separator[-1]:
                doc_ends = np.append(doc_ends, end)
            yield batch.slice(i, 1).append_column(
                "ends", arrays.to_list_array(doc_ends, [0, len(doc_ends)])
            )


def _read_range(path: str, offset: int, length: int) -> bytes:
    uri = quote(path, safe="/:@").replace("s3a://", "s3://", 1)
    filesystem, file_path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(file_path) as file:
        return file.read_at(length, offset)
