"""Read extracts from UTF-8 CSV files with a header line and an optional byte order mark.

A path may be a file, a folder (read recursively) or a glob. Tasks first fetch only the header line
of each file. A single scan then splits large files across tasks and parses each record using its
own file's header. LF, CRLF and CR line endings are supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from overstrata.functions.sql import is_in, window_clause
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.schema import (
    HEADER_ALIASES,
    PER_FILE,
    REQUIRED_COLUMNS,
    STANDARD_ALIASES,
)
from overstrata.session import stage
from overstrata.sources.deliveries import Delivery
from overstrata.sources.records import assemble_records

_HEAD_BYTES = 16 * 1024
# Compression formats that use Hadoop-specific framing.
_HADOOP_SUFFIXES = (".deflate", ".lz4", ".snappy")


def read_delivery(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    *,
    required: Sequence[str] = REQUIRED_COLUMNS,
    multiline: bool = False,
) -> Delivery:
    """Parse and stage CSV files with bank-specific headers.

    Each line is one record, unless ``multiline`` allows quoted fields to span lines. Invalid files
    and malformed records are reported in the result instead of failing the read. ``file_id`` is a
    hash of the file path, so it is stable across runs.
    """
    text = spark.read.text(path, recursiveFileLookup=True)
    files_df = _files(text)
    if multiline:
        lines_df = _with_line_numbers(
            stage(_read_lines_preserving_cr(path, files_df), "lines")
        )
        records_df = assemble_records(lines_df.where("line_no > 1"))
        return Delivery.parse(files_df, records_df, aliases, required).staged()
    delivery = Delivery.parse(files_df, _lines(text), aliases, required).staged()
    return Delivery(
        delivery.layouts, _with_line_numbers(delivery.lines).where("line_no > 1")
    )


def read_standard_extracts(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> Delivery:
    """Read a delivery whose files must contain all 16 standard headers, in any order."""
    required = list(STANDARD_ALIASES.values())
    return read_delivery(
        spark, path, STANDARD_ALIASES, required=required, multiline=multiline
    )


def _strip_local_scheme(uri: str) -> str:
    """Return SQL that strips a URI's ``file:`` scheme, which Spark formats in two ways."""
    return f"regexp_replace({uri}, '^file:/+', '/')"


def _file_id(uri: str) -> str:
    return f"shiftrightunsigned(xxhash64({_strip_local_scheme(uri)}), 1)"


def _lines(text: DataFrame) -> DataFrame:
    """Return each line with its ``file_id`` and a provisional ``line_no`` of (block, serial)."""
    position = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS serial)"
    return text.selectExpr(
        f"{_file_id('_metadata.file_path')} AS file_id",
        f"{position} AS line_no",
        "value AS line",
    )


def _read_lines_preserving_cr(path: str, files_df: DataFrame) -> DataFrame:
    """Split each file only on its own line separator, preserving other line breaks in fields."""

    def read_lines(line_sep: str, condition: str) -> DataFrame:
        text = files_df.sparkSession.read.text(
            path, lineSep=line_sep, recursiveFileLookup=True
        )
        return _lines(text.where(condition))

    cr_file_ids = (
        files_df.where("bare_returns").selectExpr("collect_list(file_id)").first()[0]
    )
    is_cr_file = is_in(_file_id("_metadata.file_path"), cr_file_ids)
    lf_lines_df = read_lines("\n", f"NOT ({is_cr_file})")
    return (
        lf_lines_df.union(read_lines("\r", is_cr_file)) if cr_file_ids else lf_lines_df
    )


def _files(text: DataFrame) -> DataFrame:
    """Return one row per file with its decoded path and header line (null for an empty file)."""
    source_file = (
        f"url_decode(replace({_strip_local_scheme('uri')}, '+', '%2B')) AS source_file"
    )
    files_df = _with_header_lines(_list_files(text))
    files_df = stage(
        files_df.selectExpr("*", f"{_file_id('uri')} AS file_id", source_file), "files"
    )
    if files_df.where("NOT opened").isEmpty():
        return files_df
    # Fall back to a full scan: Spark supports more file systems than PyArrow, but cannot stop
    # after a file's first line.
    headers_df = aggregate(
        _lines(text), PER_FILE, {"header_line": "min_by(line, line_no)"}
    )
    return stage(
        files_df.drop("header_line").join(headers_df, "file_id", "left"), "files"
    )


def _list_files(text: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones. The list stays in the JVM."""
    spark = text.sparkSession
    jvm = text.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(text._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def _with_header_lines(uris_df: DataFrame) -> DataFrame:
    """Add ``header_line``, ``bare_returns`` (CR line ending) and ``opened`` (read succeeded)."""

    def read_first_line(uri: str) -> tuple[str | None, bool, bool]:
        if uri.endswith(_HADOOP_SUFFIXES):
            return None, False, False
        head = b""
        try:
            filesystem, path = fs.FileSystem.from_uri(
                quote(uri, "%/:@").replace("s3a:", "s3:", 1)
            )
            with filesystem.open_input_stream(path) as file:
                while chunk := file.read(len(head) + _HEAD_BYTES):
                    head += chunk
                    if re.search(rb"\n|\r.", head):
                        break
        except (OSError, pa.ArrowException):
            return None, False, False
        line, line_sep = re.match(rb"([^\r\n]*)(\r?\n?)", head).groups()
        return line.decode(errors="replace") if head else None, line_sep == b"\r", True

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, ends_in_cr, opened = zip(
                *map(read_first_line, batch["uri"].to_pylist())
            )
            columns = [batch["uri"], pa.array(lines, pa.string()), ends_in_cr, opened]
            yield pa.record_batch(
                columns, ["uri", "header_line", "bare_returns", "opened"]
            )

    schema = "uri string, header_line string, bare_returns boolean, opened boolean"
    return uris_df.mapInArrow(read_headers, schema)


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines of each file using the cumulative line count of the preceding blocks.

    ``lines_df`` must be materialized, because ``serial`` depends on how the scan was partitioned.
    """
    block_key = ["file_id", "block"]
    flat_df = lines_df.selectExpr("* EXCEPT (line_no)", "line_no.*")
    offsets_df = aggregate(
        flat_df, block_key, {"first": "min(serial)", "size": "count(*)"}
    ).selectExpr(
        *block_key,
        f"sum(size) {window_clause(PER_FILE, 'block')} - size - first + 1 AS shift",
    )
    joined_df = join_lookup(flat_df, stage(offsets_df, "blocks"), block_key)
    return joined_df.selectExpr("*", "serial + shift AS line_no").selectExpr(
        *lines_df.columns
    )
