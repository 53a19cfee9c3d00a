"""Read and write training sequences as Arrow IPC stream files.

A directory holds one stream of token ids split across files, listed in a Parquet ``manifest``.
Each row is a fixed-length sequence, and rows are written in fixed-size batches:

``input_ids``  fixed-size list of the smallest unsigned type that fits the vocabulary
``mask``       fixed-size list of booleans, false for the padding in a file's last sequence
``documents``  list of ``(doc_id, end)`` for the documents that end in the sequence, where ``end``
               is a token offset in the file

A trainer can memory-map a file for zero-copy access to any sequence and its mask.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, to_list_array
from tallyhouse.llm.steps import stored
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.llm.words import slices
from tallyhouse.llm.workers import releases_memory
from tallyhouse.operators.measures import running_sum
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.session import session_settings
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Most words repeat within a large partition, which improves the encoder's cache hit rate.
LARGE_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
DOCUMENT_TYPE = pa.struct([("doc_id", pa.int64()), ("end", pa.int64())])
WRITTEN_FILES_SCHEMA = "part bigint, name string, n_documents bigint, n_tokens bigint"


class TokenFileLayout(NamedTuple):
    sequence_length: int = 2048
    batch_sequences: int = 256
    end_id: int = 0


class _SequencePacker:
    """Packs a stream of documents into batches of fixed-length sequences."""

    def __init__(self, layout: TokenFileLayout, dtype: np.dtype):
        self._layout = layout
        self._ids = np.empty(0, dtype)
        self._documents = pa.array([], DOCUMENT_TYPE)
        self.n_tokens = self.n_documents = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(dtype), layout.sequence_length
                ),
                "mask": pa.list_(pa.bool_(), layout.sequence_length),
                "documents": pa.list_(DOCUMENT_TYPE),
            }
        )

    def pack(
        self, batches: Iterable[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[pa.RecordBatch]:
        tokens_per_batch = self._layout.sequence_length * self._layout.batch_sequences
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], self._layout.end_id)
            end_offsets = self.n_tokens + np.cumsum(np.diff(offsets) + 1)
            doc_ends = pa.StructArray.from_arrays(
                [batch["doc_id"], end_offsets], fields=list(DOCUMENT_TYPE)
            )
            self._ids = np.concatenate([self._ids, ids])
            self._documents = pa.concat_arrays([self._documents, doc_ends])
            self.n_tokens += len(ids)
            self.n_documents += len(batch)
            while len(self._ids) >= tokens_per_batch:
                yield self._take(tokens_per_batch)
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        seq_offsets = (
            self.n_tokens - len(self._ids) + np.arange(0, len(ids) + 1, seq_len)
        )
        doc_offsets = np.searchsorted(
            self._documents.field("end").to_numpy(), seq_offsets, side="right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, seq_len),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, seq_len
            ),
            to_list_array(self._documents[: doc_offsets[-1]], doc_offsets),
        ]
        self._ids, self._documents = (
            self._ids[num_tokens:],
            self._documents[doc_offsets[-1] :],
        )
        return pa.record_batch(columns, schema=self.schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path)


def _batches(path: str) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as source:
        yield from pa.ipc.open_stream(source)


class SequenceFile(Sequence):
    """Random access to a token file's ``(ids, mask)`` pairs. Local files are memory-mapped."""

    def __init__(self, path: str):
        self._batches = list(_batches(path))
        self._places = range(sum(map(len, self._batches)))

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, place: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row_index = divmod(self._places[place], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["mask"][row_index].values,
        )


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    tokenizer_path: str | None = None,
    order: Column | str = "doc_id",
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``token_dir`` by ascending ``order``.

    Each text's ids are followed by ``layout.end_id``. Returns the manifest, which lists each file's
    ``name``, ``n_documents``, ``n_tokens`` and ``start`` (its global token offset). Each task
    attempt writes its own file, so only files in the manifest are valid. Raises ``FileExistsError``
    if a manifest already exists. The tokenizer defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``.

    Null text is treated as empty. Nulls sort first, ties are broken by a row hash, and duplicate
    rows are kept. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    token_dir = files.qualify_path(spark, token_dir)
    if files.exists(spark, f"{token_dir}/manifest"):
        raise FileExistsError(f"{token_dir} already holds token files")
    tokenizer_path = tokenizer_path or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.min_scalar_type(max(max_token_id, layout.end_id))

    @releases_memory
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slices(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        filesystem, fs_path = _resolve_filesystem(token_dir)
        filesystem.create_dir(fs_path)
        packer = _SequencePacker(layout, dtype)
        with filesystem.open_output_stream(f"{fs_path}/{file_name}") as sink:
            with pa.ipc.new_stream(sink, packer.schema) as writer:
                for batch in packer.pack(
                    chain([first_chunk], chunks), Encoder(tokenizer_json, dtype)
                ):
                    writer.write_batch(batch)
        counts = {"n_documents": [packer.n_documents], "n_tokens": [packer.n_tokens]}
        yield pa.record_batch({"part": [partition_id], "name": [file_name], **counts})

    with_sort_keys = documents.select(
        col("doc_id").cast("bigint"),
        "text",
        (col(order) if isinstance(order, str) else order).alias("place"),
        xxhash64("doc_id", "text").alias("tie"),
    )
    ordered = with_sort_keys.orderBy("place", "tie").select("doc_id", "text")
    with session_settings(spark, LARGE_PARTITION_SETTINGS):
        file_stats = stored(ordered.mapInArrow(write_partition, WRITTEN_FILES_SCHEMA))
    with_offsets = OrderedGroups(file_stats, [], ["part"]).scan(
        file_stats, end=running_sum("n_tokens")
    )
    manifest = with_offsets.selectExpr(*file_stats.columns, "end - n_tokens AS start")
    manifest.write.parquet(f"{token_dir}/manifest")
    return read_manifest(spark, token_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(f"{WRITTEN_FILES_SCHEMA}, start bigint").parquet(
        f"{token_dir}/manifest"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the documents back as ``(doc_id, start, n_tokens, ids)``, without padding.

    ``ids`` holds the document's token ids and end id as little-endian unsigned 32-bit integers.
    """
    token_dir = files.qualify_path(spark, token_dir)

    @releases_memory
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _documents(f"{token_dir}/{entry['name']}", entry["start"])

    manifest = (
        read_manifest(spark, token_dir)
        .select("name", "start")
        .repartition(get_shuffle_task_count(spark))
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _documents(path: str, base_offset: int) -> Iterator[pa.RecordBatch]:
    ids, tokens_emitted = np.empty(0, "<u4"), 0
    for batch in _batches(path):
        unpadded = batch["input_ids"].flatten().filter(batch["mask"].flatten())
        ids = np.concatenate([ids, unpadded.to_numpy()], dtype="<u4")
        doc_ends = batch["documents"].flatten()
        offsets = np.append(0, doc_ends.field("end").to_numpy() - tokens_emitted)
        yield pa.record_batch(
            {
                "doc_id": doc_ends.field("doc_id"),
                "start": base_offset + tokens_emitted + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        ids = ids[offsets[-1] :]
        tokens_emitted = tokens_emitted + offsets[-1]


def compute_token_checksums(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return each document's token offset, token count and the CRC-32 of its stored token ids."""
    documents = read_token_files(spark, token_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write token files in ``doc_id`` order, then read them back and return their checksums."""
    token_dir = location or new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), token_dir)
    return compute_token_checksums(spark, token_dir)
