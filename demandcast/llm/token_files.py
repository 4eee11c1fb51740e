"""Token ids in Arrow stream files whose batches hold equal-length sequences and their masks.

Documents are put in ascending order of id and written one file per range.  Each file
is an Arrow stream of record batches of the same number of rows; a row is one sequence:

- ``ids``: fixed-size list of token ids, the documents' ids one after the other, in 16 bits each
  if the vocabulary fits and else in 32;
- ``ends``: fixed-size list of single bits, set for the last token of a document; what follows a
  file's last set bit is filling;
- ``doc_ids``: the documents that end in the sequence.

As all lists have one length, any sequence of a memory-mapped file is reached by
arithmetic, without copying (:func:`open_sequences`).

Defined cases: a null or empty text is its end id alone; rows with a null id come first;
rows that repeat an id are written one after the other; an empty table gives no files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import whole_text
from demandcast.llm.token_ids import encoder, tokenizer_path
from demandcast.session import new_run_dir

#: Closes every document.
END_ID = 2
#: Tokens in a sequence, and sequences in a record batch.
LENGTH, BATCH_ROWS = 2048, 256

DOCUMENTS = "path string, doc_id long, start long, n_tokens long, ids_crc32 long"


def schema(length: int = LENGTH, vocabulary: int = 1 << 16) -> pa.Schema:
    """The columns of a token file, for ids below ``vocabulary``."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFile:
    """Writes documents to one file, batch by batch."""

    def __init__(self, sink, length: int = LENGTH, vocabulary: int = 1 << 16):
        self.length, self.schema = length, schema(length, vocabulary)
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.parts, self.ends, self.held, self.total = [], [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document; its last id closes it."""
        self.parts.append(ids)
        self.held, self.total = self.held + len(ids), self.total + len(ids)
        self.ends.append((self.held - 1, doc_id))
        if self.held >= self.length * BATCH_ROWS:
            self._write(self.held // (self.length * BATCH_ROWS) * BATCH_ROWS)

    def _write(self, rows: int) -> None:
        """Write so many sequences of what is held, in batches; missing tokens are filling."""
        ids, size = np.concatenate(self.parts), rows * self.length
        now, self.parts, self.held = ids[:size], [ids[size:]], max(0, len(ids) - size)
        tokens, marks = np.zeros(size, self.schema.field("ids").type.value_type.to_pandas_dtype()), np.zeros(size, bool)
        tokens[:len(now)] = now
        marks[[end for end, _ in self.ends if end < size]] = True
        done = [(end, doc_id) for end, doc_id in self.ends if end < size]
        self.ends = [(end - size, doc_id) for end, doc_id in self.ends if end >= size]
        offsets = np.searchsorted([end for end, _ in done], np.arange(rows + 1) * self.length).astype(np.int32)
        batch = pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length), pa.FixedSizeListArray.from_arrays(pa.array(marks), self.length),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array([doc_id for _, doc_id in done], pa.int64()))], schema=self.schema)
        for start in range(0, rows, BATCH_ROWS):
            self.writer.write_batch(batch.slice(start, BATCH_ROWS))

    def close(self) -> None:
        """Write what is left, the last sequence filled up, and end the stream."""
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()


def open_sequences(path: str) -> pa.Table:
    """A local token file as a memory-mapped table: row ``i`` is sequence ``i``, and nothing is copied."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def documents_in(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of an open token file, in order."""
    rest: list[np.ndarray] = []
    for batch in pa.ipc.open_stream(source):
        ids, ends = batch.column("ids").flatten().to_numpy(), batch.column("ends").flatten().to_numpy(zero_copy_only=False)
        start = 0
        for end, doc_id in zip((np.flatnonzero(ends) + 1).tolist(), batch.column("doc_ids").flatten().to_pylist()):
            yield doc_id, np.concatenate([*rest, ids[start:end]])
            start, rest = end, []
        rest.append(ids[start:].copy())


def _write_partition(folder: str, path: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, out = encoder(path).encode, np.array([END_ID], "<u4").tobytes(), None
        vocabulary = encoder(path).tokenizer.get_vocab_size()
        # Each attempt writes a file of its own; only those of attempts that succeed are ever listed.
        name = f"{folder}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if out is None:
                    system, target = _open(name)
                    system.create_dir(target.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(target)
                    out = TokenFile(sink, length, vocabulary)
                out.add(doc_id, np.frombuffer(encode(text.as_py()) + end, "<u4"))
        if out:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [name], "tokens": [out.total]})
    return run


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Write all texts in ascending order of ``doc_id`` below a shared folder.

    Returns the list of files: ``path, tokens, start`` (tokens in earlier files).  The
    list has one row per file, so it passes through the driver.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = sorted(ordered.mapInArrow(_write_partition(folder, tokenizer_path(tokenizer), length), "part long, path string, tokens long").collect())
    starts = np.cumsum([0, *(file["tokens"] for file in files)]).tolist()
    return spark.createDataFrame([(file["path"], file["tokens"], start) for file, start in zip(files, starts)], "path string, tokens long, start long")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            system, target = _open(path)
            rows = []
            with system.open_input_stream(target) as source:
                for doc_id, ids in documents_in(source):
                    rows.append((path, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] + [pa.int64()] * 4)],
                                             ["path", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """The documents found in listed token files, with their place in the whole stream of tokens and a checksum of their ids."""
    return files.repartition(max(1, files.count()), "path").mapInArrow(_read_files, DOCUMENTS)
