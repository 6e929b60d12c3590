"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in order of their id and put end to end, each with an end
token, and the stream is cut into sequences of a fixed length. An Arrow file
stores them in record batches of fixed-size lists: a reader maps the file and
gets any sequence and its mask as arrays on the mapped bytes, without parsing or
copying. All full sequences share one stored mask, and only the last of a file,
which is filled up, has its own. Each sequence also lists the documents that begin
in it, so texts can be found again.

Every task writes one file under a new name and reports it. Only reported files
count, so a task that is run again leaves nothing behind that is read.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.staging import staged
from vitrine.llm.tokens import Chunk, chunks

#: Tokens of a sequence, and sequences of a record batch.
LENGTH, BATCH = 2048, 512
#: Bytes of text encoded at once, and words whose ids a process remembers.
TEXT_BYTES, KNOWN_WORDS = 8 << 20, 1 << 20


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _marks(*ranges: str) -> np.ndarray:
    table = np.zeros(256, bool)
    for r in ranges:
        table[ord(r[0]): ord(r[-1]) + 1] = True
    return table


_LETTER, _DIGIT, _GRAPHIC = _marks("AZ", "az"), _marks("09"), _marks("!~")
_PUNCTUATION = _GRAPHIC & ~_LETTER & ~_DIGIT


def word_cuts(chunk: Chunk) -> np.ndarray:
    """Byte positions, ends included, at which byte-level BPE always splits a text before merging.

    Its split pattern takes a run of letters with one space before it, a run of
    digits or of other marks likewise, or white space. So a text is always split before a single space
    or line feed between two words, after such a line feed, and between a letter and
    ASCII punctuation. Only ASCII and the Latin letters that start with byte C3
    are looked at; elsewhere longer pieces stay whole, which is harmless.
    """
    data = chunk.data
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter_end = _LETTER[data] | accented
    begins = _GRAPHIC[data]
    begins[:-1] |= accented[1:]
    ends = _GRAPHIC[data] | accented
    alone = np.zeros(len(data), bool)
    alone[1:-1] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & ends[:-2] & begins[2:]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = alone
    cut[1:] |= alone & (data == 10)
    cut[1:-1] |= letter_end[:-1] & _PUNCTUATION[data[1:]]
    cut[chunk.offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes many texts at once; words are encoded once and remembered.

    The strings of special tokens are ordinary text when they occur in one.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        before = spec["pre_tokenizer"] or {}
        #: Whether texts are split by the pattern that ``word_cuts`` knows.
        self.by_word = (spec["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space"))
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.words, self.flat = pa.array([], pa.large_binary()), np.zeros(0, self.dtype)
        self.sizes = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), self.dtype, int(sizes.sum())), sizes

    def __call__(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of the chunk, end to end, and the bounds of each text in them."""
        cuts = (word_cuts(chunk) if self.by_word else np.unique(chunk.offsets)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(chunk.data))])
        named = pieces.dictionary_encode()
        if len(self.words) + len(named.dictionary) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(named.dictionary, self.words)
        new = named.dictionary.filter(at.is_null())
        flat, sizes = self._encode(new.cast(pa.large_string()).to_pylist())
        at = at.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        word = at[named.indices.to_numpy()]
        length = self.sizes[word]
        ends = np.cumsum(length)
        shift = (np.cumsum(self.sizes) - self.sizes)[word] - (ends - length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(shift, length) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, chunk.offsets)].astype(np.int64)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class SequenceWriter:
    """Writes a stream of tokens with document ids as fixed-length sequences."""

    def __init__(self, path: str, id_type: pa.DataType, token_type: pa.DataType, length: int):
        self.length = length
        self.schema = pa.schema([
            ("ids", pa.list_(token_type, length)), ("mask", pa.dictionary(pa.int8(), pa.list_(pa.uint8(), length))),
            ("documents", pa.list_(pa.struct([("id", id_type), ("at", pa.int32())])))])
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self.sink = system.open_output_stream(inner)
        # The mask of the last sequence is added to the stored ones when it is known.
        self.file = pa.ipc.new_file(self.sink, self.schema, options=pa.ipc.IpcWriteOptions(emit_dictionary_deltas=True))
        self.ids = np.zeros(0, token_type.to_pandas_dtype())
        self.documents, self.starts = pa.array([], id_type), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, documents: pa.Array, starts: np.ndarray) -> None:
        """Append tokens; ``starts`` says where in them each document begins."""
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.documents = pa.concat_arrays([self.documents, documents])
        self.ids = np.concatenate([self.ids, ids])
        # All batches but the last are full, so that a sequence's number tells its place.
        full = len(self.ids) // (self.length * BATCH)
        if full:
            self._write(full * BATCH, len(self.ids))

    def _write(self, sequences: int, real: int) -> None:
        taken = sequences * self.length
        masks, mask_of = np.ones(self.length, np.uint8), np.zeros(sequences, np.int8)
        if real < taken:
            masks = np.concatenate([masks, np.arange(taken - self.length, taken) < real]).astype(np.uint8)
            mask_of[-1] = 1
        bounds = np.searchsorted(self.starts, np.arange(sequences + 1) * self.length).astype(np.int32)
        began = pa.StructArray.from_arrays(
            [self.documents[: bounds[-1]], pa.array((self.starts[: bounds[-1]] % self.length).astype(np.int32))], ["id", "at"])
        table = pa.Table.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:taken]), self.length),
             pa.DictionaryArray.from_arrays(mask_of, pa.FixedSizeListArray.from_arrays(pa.array(masks), self.length)),
             pa.ListArray.from_arrays(bounds, began)],
            schema=self.schema)
        self.file.write_table(table, max_chunksize=BATCH)
        self.ids, self.starts = self.ids[taken:], self.starts[bounds[-1]:] - taken
        self.documents = self.documents[bounds[-1]:]

    def close(self) -> None:
        """Fill up the last sequence with zeros that the mask leaves out, and finish the file."""
        real = len(self.ids)
        if real:
            self.ids = np.concatenate([self.ids, np.zeros(-real % self.length, self.ids.dtype)])
            self._write(len(self.ids) // self.length, real)
        self.file.close()
        self.sink.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = LENGTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents in ascending order of id into files below ``folder``, a new one that all executors reach.

    Returns one row per file: part (files in order), path, n_documents and
    n_tokens. Each document ends with ``end_id``; a null or empty text is that
    token alone. Null ids come first; rows that share an id are ordered by their
    text's hash. Other columns are ignored. An empty table gives no file.
    """
    order = [F.col("id"), F.col("text_key"), F.col("copy")]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumns(
        {"text_key": F.xxhash64("text"), "copy": F.monotonically_increasing_id()})
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, n_documents, n_tokens = encoder(tokenizer), None, 0, 0
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for chunk in chunks(batch.column(1), TEXT_BYTES):
                out = out or SequenceWriter(path, id_type, pa.from_numpy_dtype(encode.dtype), length)
                ids, bounds = encode(chunk)
                ids = np.insert(ids, bounds[1:], end_id)
                size = chunk.last - chunk.first
                out.add(ids, batch.column(0).slice(chunk.first, size), bounds[:-1] + np.arange(size))
                n_documents, n_tokens = n_documents + size, n_tokens + len(ids)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path,
                                               "n_documents": n_documents, "n_tokens": n_tokens}])

    return staged(rows.mapInArrow(compute, "part long, path string, n_documents long, n_tokens long").withColumn(
        "id_type", F.lit(rows.schema["id"].dataType.simpleString())), "sequence-files")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file for random access; a local one is mapped into memory."""
    system, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner))


def sequence(file: pa.ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of the file's sequence ``k``, as arrays on the file's own bytes."""
    size = file.get_batch(0).num_rows
    batch = file.get_batch(k // size)
    masks, mask = batch.column(1).dictionary, batch.column(1).indices[k % size].as_py()
    return tuple(x.values.to_numpy(zero_copy_only=True) for x in (batch.column(0)[k % size], masks[mask]))


def _documents(path: str) -> Iterator[tuple]:
    """(id, start, tokens, crc32 of the ids as little-endian 32-bit numbers) of each document of a file."""
    file = open_sequences(path)
    document, before = None, 0
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        masks = batch.column(1).dictionary.flatten().to_numpy().reshape(-1, batch.column(0).type.list_size)
        real = int(masks.sum(axis=1)[batch.column(1).indices.to_numpy()].sum())
        ids = batch.column(0).flatten().to_numpy()[:real].astype("<u4")
        began = batch.column(2)
        places = began.flatten()
        rows = pc.list_parent_indices(began).to_numpy()
        starts = rows.astype(np.int64) * batch.column(0).type.list_size + places.field(1).to_numpy()
        if document:
            # A document may go on over any number of batches.
            head = ids[: starts[0] if len(starts) else real]
            document = (*document[:2], document[2] + len(head), zlib.crc32(head, document[3]))
        for name, a, b in zip(places.field(0).to_pylist(), starts, np.append(starts, real)[1:], strict=True):
            if document:
                yield document
            document = (name, before + int(a), int(b - a), zlib.crc32(ids[a:b]))
        before += real
    if document:
        yield document


def read_documents(files: DataFrame) -> DataFrame:
    """Read files back: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32 per document.

    ``files`` is what ``write_sequences`` returned. The checksum is that of the
    ids, end token included, as little-endian unsigned 32-bit numbers.
    """
    spark = files.sparkSession
    first = files.select("id_type").first()
    id_type = T._parse_datatype_string(first[0] if first else "long")
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("doc_id", id_type), T.StructField(
        "start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for row in _documents(path):
                    rows.append((part, *row))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], schema.names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], schema.names)

    n_files = files.count()
    # One row per file: small enough for one task and for a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    dealt = files.select("part", "path").repartition(max(n_files, 1))
    return dealt.mapInArrow(compute, schema).join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
