"""Token sequences in Arrow files: equal-length rows that readers can map into memory."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climgrid.llm.word_tokens import slices, word_tokenizer
from climgrid.session import fresh_output_dir

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 256
FILES = "file long, path string, n_documents long, n_tokens long"
SPANS = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder's URI, also of ``file:/...`` as Hadoop writes it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    """One row per sequence: ``length`` ids, a mask that is false on padding, and the documents' spans in it."""
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("spans", SPANS)])


class _Writer:
    """Cuts a stream of documents' ids into sequences and writes them batch by batch."""

    def __init__(self, sink, schema: pa.Schema):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.file = pa.ipc.new_file(sink, schema)
        self.held: list[np.ndarray] = []
        self.spans: list[list[tuple]] = [[]]
        self.n_held = self.n_tokens = self.n_documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_documents += 1
        self.n_tokens += len(ids)
        start = 0
        while start < len(ids):
            stop = min(len(ids), start + self.length - self.n_held % self.length)
            self.spans[-1].append((doc_id, start, stop - start))
            self.held.append(ids[start:stop])
            self.n_held += stop - start
            if self.n_held % self.length == 0:
                self.spans.append([])
                if self.n_held == self.length * ROWS_PER_BATCH:
                    self._write()
            start = stop

    def _write(self) -> None:
        rows = -(-self.n_held // self.length)
        kind = self.schema.field("ids").type
        ids = np.zeros(rows * self.length, kind.value_type.to_pandas_dtype())
        ids[: self.n_held] = np.concatenate(self.held)
        spans = [[dict(zip(("doc_id", "start", "length"), s)) for s in row] for row in self.spans[:rows]]
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < self.n_held), self.length),
            pa.array(spans, SPANS)], schema=self.schema))
        self.held, self.spans, self.n_held = [], [[]], 0

    def close(self) -> None:
        if self.n_held:
            self._write()
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Writes the ids of all ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order; returns the list of files.

    Each document's ids are followed by ``end_id``.  Rows are dealt to tasks by ranges of
    ``doc_id``, and each task streams its range into one file of sequences of ``length``
    ids; only the last one is padded.  A task that runs again writes under a new name, and
    only files of tasks that Spark counts as done are listed.  ``folder`` must be on storage
    that all executors share; by default a new one next to the checkpoints.

    Returns ``file, path, n_documents, n_tokens``; ``file`` numbers the files in the order
    of their documents.  A null text counts as empty; an empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or fresh_output_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        system, base = open_folder(folder)
        number, writer, path = TaskContext.get().partitionId(), None, ""
        for batch in batches:
            for start, stop in slices(batch["text"]):
                if writer is None:
                    system.create_dir(base)
                    path = f"{base}/{number:06d}-{uuid.uuid4().hex}.arrow"
                    sink = system.open_output_stream(path)
                    writer = _Writer(sink, file_schema(length, words.tokenizer.get_vocab_size()))
                ids, ends = words.encode(batch["text"][start:stop], end_id)
                for doc_id, own in zip(batch["doc_id"][start:stop].to_pylist(), np.split(ids, ends[:-1])):
                    writer.add(doc_id, own)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch([[number], [path], [writer.n_documents], [writer.n_tokens]],
                                  names=["file", "path", "n_documents", "n_tokens"])

    listing = fresh_output_dir(spark, "token-file-list")
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, FILES).write.parquet(listing))
    return spark.read.parquet(listing)


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads files of :func:`write_token_files` back: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    Each file is mapped into memory and read batch by batch in a task of its own.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for path, start in zip(*(listed[c].to_pylist() for c in ("path", "before"))):
                system, plain = open_folder(path)
                source = pa.memory_map(plain) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(plain)
                with source:
                    yield from _documents(pa.ipc.open_file(source), start)

    n_files = max(1, files.count())
    return placed.repartition(n_files, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(file: pa.ipc.RecordBatchFileReader, start: int) -> Iterator[pa.RecordBatch]:
    """Rows of all documents in one file; those that span sequences or batches are put together."""
    current: list | None = None
    for number in range(file.num_record_batches):
        batch, done = file.get_batch(number), []
        ids, flat = batch["ids"].values.to_numpy(), batch["spans"].values
        sizes = flat.field("length").to_numpy()
        ends = np.cumsum(sizes)  # sequences are full, but for the file's last
        firsts = flat.field("start").to_numpy()
        for doc_id, first, size, end in zip(flat.field("doc_id").to_pylist(), firsts, sizes, ends):
            if first == 0:
                if current:
                    done.append(current)
                current = [doc_id, start, 0, 0]
            current[2] += int(size)
            current[3] = zlib.crc32(ids[end - size:end].astype("<u4").tobytes(), current[3])
            start += int(size)
        if number == file.num_record_batches - 1 and current:
            done.append(current)
        if done:
            columns = [pa.array(c, pa.int64()) for c in zip(*done)]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])
