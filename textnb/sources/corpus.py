"""A class-per-directory corpus: ``<root>/<class>/<file>``.

The corpus arrives as rows ``path, content`` (raw bytes), either from a table
of files or from a real directory tree, which is listed and read here, since
Spark's own file sources skip names that begin with ``.`` or ``_``.
Each file exactly two levels below a root is one document: the directory
name is its class and the file name its id, both kept exactly as in the path.
Files directly under a root are ignored; a file nested deeper is an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.functions import KEY_SEPARATOR, clean_alpha_lines, decode_utf8, is_valid_utf8
from textnb.sources import tables


def _parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def path_root(path: Column | str = "path") -> Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", 1)


def class_directory(path: Column, forbid_colon: bool) -> Column:
    """Class directory of a file exactly at root/CLASS/FILE; null for top-level
    files; an error for deeper files (and for classes with a colon, if asked)."""
    parts = _parts(path)
    depth = F.size(parts)
    cls = parts.getItem(1)
    checked = F.when(depth > 3, F.raise_error(F.concat(F.lit("file nested below a class directory: "), path)))
    if forbid_colon:
        checked = checked.when(
            (depth == 3) & (F.instr(cls, KEY_SEPARATOR) > 0),
            F.raise_error(F.concat(F.lit("class directory name contains a colon: "), path)),
        )
    return checked.when(depth == 3, cls).cast("string")


def corpus_documents(files: DataFrame, root: str, forbid_colon: bool = False) -> DataFrame:
    """``label, doc_id, text`` for every file exactly at ``root/CLASS/FILE``.

    ``text`` is the content decoded as UTF-8, each invalid byte sequence
    replaced by U+FFFD; line ends and everything else are kept.
    """
    path = F.col("path")
    label = class_directory(path, forbid_colon)
    return (
        files.where(path_root(path) == root)
        .select(
            label.alias("label"),
            _parts(path).getItem(2).alias("doc_id"),
            decode_utf8("content").alias("text"),
        )
        .where(F.col("label").isNotNull())
    )


def ingest_corpus(files: DataFrame, root: str) -> DataFrame:
    """Documents of one root, decoded but not cleaned: ``label, doc_id, text``."""
    return corpus_documents(files, root)


def pack_corpus(files: DataFrame, root: str) -> DataFrame:
    """Packed records of one root: ``record_key = CLASS:FILE`` and the cleaned ``body``.

    The body keeps the letter-only lines of the decoded content, each followed
    by one space.  A class directory whose name contains a colon is an error,
    since its key could not be split back.
    """
    docs = corpus_documents(files, root, forbid_colon=True)
    return docs.select(
        F.concat("label", F.lit(KEY_SEPARATOR), "doc_id").alias("record_key"),
        clean_alpha_lines("text").alias("body"),
    )


def corpus_file_report(files: DataFrame) -> DataFrame:
    """Per root and class directory (null for top-level files): file audit.

    ``root, class, n_files, n_bytes, n_empty, n_bad_utf8, n_clean_empty``.
    """
    path = F.col("path")
    parts = _parts(path)
    cls = F.when(F.size(parts) >= 3, parts.getItem(1))
    body = clean_alpha_lines(decode_utf8("content"))
    return (
        files.select(
            path_root(path).alias("root"),
            cls.alias("class"),
            F.col("size_bytes"),
            (F.length("content") == 0).alias("_empty"),
            (~is_valid_utf8("content")).alias("_bad"),
            (body == "").alias("_clean_empty"),
        )
        .groupBy("root", "class")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
            F.count(F.when(F.col("_empty"), 1)).alias("n_empty"),
            F.count(F.when(F.col("_bad"), 1)).alias("n_bad_utf8"),
            F.count(F.when(F.col("_clean_empty"), 1)).alias("n_clean_empty"),
        )
    )


# Bytes of file content that a task hands over at a time; a larger file goes alone.
READ_BYTES = 32 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if re.match(r"[a-z][a-z0-9+.-]*://", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:/*(?=/)", "", path)


def _files_below(directories: Iterable[str], base: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Everything in ``directories`` (relative to ``base``), with its path relative to ``base``."""
    system, inner = file_system(base)
    for directory in directories:
        for info in system.get_file_info(fs.FileSelector(f"{inner}/{directory}".rstrip("/"), recursive=recursive)):
            yield info.path[len(inner) :].lstrip("/"), info


def read_corpus_dir(spark: SparkSession, base: str, roots: Sequence[str] | None = None) -> DataFrame:
    """Files under ``base`` as ``path, size_bytes, modified_at, content`` rows, whatever their names.

    ``path`` is relative to ``base`` (``<root>/<class>/<file>``).  ``roots``
    limits the files to some roots; one that does not exist is an error.  The
    driver lists no more than the class directories; tasks list what is in
    them, deal the files out evenly, and read them.
    """
    base, found, directories = base.rstrip("/"), [], []
    if roots is None:
        roots = [path for path, info in _files_below([""], base, False) if info.type == fs.FileType.Directory]
    for path, info in _files_below(roots, base, False):
        (directories if info.type == fs.FileType.Directory else found).append((path,))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [path for path, info in _files_below(batch.column("path").to_pylist(), base, True) if info.type == fs.FileType.File]
            yield pa.RecordBatch.from_pydict({"path": pa.array(files, pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(base)
        for batch in batches:
            infos = system.get_file_info([f"{inner}/{path}" for path in batch.column("path").to_pylist()])
            ends = list(accumulate(info.size for info in infos))
            for _, group in groupby(range(len(infos)), lambda i: ends[i] // READ_BYTES):
                part = [infos[i] for i in group]
                content = [system.open_input_stream(info.path, compression=None).read() for info in part]
                columns = {
                    "path": pa.array([info.path[len(inner) + 1 :] for info in part]),
                    "size_bytes": pa.array([info.size for info in part], pa.int64()),
                    "modified_at": pa.array([info.mtime for info in part], pa.timestamp("us", "UTC")),
                    "content": pa.array(content, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    slots = tables.task_slots(spark)
    inside = spark.createDataFrame(directories, "path string").repartition(max(1, min(len(directories), slots))).mapInArrow(listed, "path string")
    files = inside.unionAll(spark.createDataFrame(found, "path string"))
    return files.repartition(F.xxhash64("path")).mapInArrow(read, "path string, size_bytes long, modified_at timestamp, content binary")
