"""Token ids in Arrow files of equal-length sequences, ready for memory-mapped training reads.

Documents are encoded, ended by an end id, and laid one after the other into
sequences of a fixed length.  An Arrow IPC file holds them as batches of two
fixed-size lists: ``ids`` and ``mask`` (true for a token, false for the padding
after a file's last token).  Ids take two bytes if the vocabulary allows.  All values of a column lie in one buffer, so sequence
``i`` is found by arithmetic and read without copying or decoding.  A second
file beside each holds where its documents begin.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.tokens import encoder, slices

_FILE = "part int, path string, n_tokens bigint, n_documents bigint"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    batch: int = 512,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the token ids of every whole text in ascending id order; returns one row per file.

    The result's columns are ``part`` (the files' order), ``path``,
    ``n_tokens``, ``n_documents`` and ``start``, the tokens in all files before.
    Rows with a NULL id come first, rows with equal ids follow each other in
    the order of a hash of their texts; NULL and empty texts give an end id
    alone.  ``folder`` must be one that all executors share.  A task that is
    run again writes files of new names, and only those of the run that Spark
    accepted are listed.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        coder, total, count = encoder(tokenizer), 0, 0
        schema = _sequence_schema(length, max(coder.size, end_id + 1))
        kind = schema.field("ids").type.value_type.to_pandas_dtype()
        rest = np.zeros(0, kind)
        index = None
        with (
            system.open_output_stream(posixpath.join(root, f"{name}.arrow")) as out,
            pa.ipc.new_file(out, schema) as sequences,
            system.open_output_stream(posixpath.join(root, f"{name}.documents.arrow")) as notes,
        ):

            def put(ids: np.ndarray, mask: np.ndarray) -> None:
                lists = (pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask))
                sequences.write_batch(pa.RecordBatch.from_arrays(list(lists), schema=schema))

            for rows_ in slices(batches):
                ids, borders = coder.encode(rows_.column(1).cast(pa.string()))
                ids = np.insert(ids, borders[1:], end_id).astype(kind)
                ends = borders[1:] + np.arange(1, len(borders))
                starts = np.concatenate(([0], ends[:-1]))
                known = pa.RecordBatch.from_arrays(
                    [rows_.column(0), pa.array(total + starts), pa.array(ends - starts)], ["id", "start", "n_tokens"]
                )
                index = index or pa.ipc.new_file(notes, known.schema)
                index.write_batch(known)
                total, count = total + len(ids), count + rows_.num_rows
                rest = np.concatenate((rest, ids))
                full = len(rest) // (length * batch) * length * batch
                for at in range(0, full, length * batch):
                    put(rest[at : at + length * batch], np.ones(length * batch, bool))
                rest = rest[full:]
            if len(rest):
                mask = np.zeros(-(-len(rest) // length) * length, bool)
                mask[: len(rest)] = True
                put(np.pad(rest, (0, len(mask) - len(rest))), mask)
            if index:
                index.close()
        if count:
            values = [[part], [posixpath.join(folder, name)], [total], [count]]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, types)], ["part", "path", "n_tokens", "n_documents"]
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(rows, _FILE), "sequence-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _pieces(batches: list[np.ndarray], width: int, start: int, end: int) -> Iterator[np.ndarray]:
    """Views of the ids from ``start`` to ``end``; all batches but the last hold ``width`` ids."""
    while start < end:
        batch, at = divmod(start, width)
        stop = min(width, at + end - start)
        yield batches[batch][at:stop]
        start += stop - at


def read_documents(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(``id``, ``start``, ``n_tokens``, ``ids_crc32``) of every document in files of :func:`write_sequences`.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is
    the CRC-32 of its ids as little-endian 32-bit integers.  Each file is
    memory-mapped where the folder is mounted.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, local = _open(path)
                here = isinstance(system, fs.LocalFileSystem)
                opened = pa.memory_map if here else system.open_input_file
                with opened(f"{local}.arrow") as data, opened(f"{local}.documents.arrow") as notes:
                    sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(notes)
                    held = [
                        sequences.get_batch(i).column("ids").flatten().to_numpy()
                        for i in range(sequences.num_record_batches)
                    ]
                    for i in range(index.num_record_batches):
                        known = index.get_batch(i)
                        first, sizes = known.column("start").to_numpy(), known.column("n_tokens").to_numpy()
                        sums = []
                        for a, n in zip(first.tolist(), sizes.tolist()):
                            crc = 0
                            for piece in _pieces(held, len(held[0]), a, a + n):
                                crc = zlib.crc32(piece.astype("<u4"), crc)
                            sums.append(crc)
                        columns = [known.column("id"), pa.array(first + start), pa.array(sizes), pa.array(sums, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    spread = files.select("path", "start").repartition(count)
    return spread.mapInArrow(rows, f"id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
