"""Read and write compressed token id files, sorted by ascending ``doc_id``.

A token file directory contains two Parquet tables. Parquet serves only as a container, so that
Spark's commit protocol handles the files on any storage system, even if executors are lost.

- ``blocks``: one file per *shard* (a range of documents) and one row per block of whole documents.
  ``coded`` is the block as encoded by ``range_coder``. ``doc_ids`` and ``lengths`` describe its
  documents, and ``offset`` is its token offset within the shard.
- ``shards``: the global token offset of each shard. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillroll.llm.tasks import Batches, Columns, map_batches, slices
from tillroll.llm.tokenizing import ID_TYPE, LibraryTokenizer
from tillroll.sources.files import join_path

IDS_PER_BLOCK = 1 << 21

_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, coded binary"
)
# Blocks are several MB and already compressed: check the buffer after each row and don't recompress.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: LibraryTokenizer,
    end_id: int | None = None,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the ids to the new directory ``path``.

    A block is flushed after the document that brings it to ``block_ids`` ids, so a very long text
    produces a larger block. Null or empty texts produce only the end id. Every row is written: null
    ``doc_id`` values sort first, and ties are broken by text. Other columns are ignored, and empty
    input produces no blocks.
    """

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for doc_ids, documents in _group_into_blocks(
            _tokenize_documents(batches, tokenizer, end_id), block_ids
        ):
            ids = np.concatenate(documents)
            non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [
                None
            ]
            yield {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_ids": [len(ids)],
                "first_doc_id": non_null_doc_ids[:1],
                "last_doc_id": non_null_doc_ids[-1:],
                "doc_ids": [doc_ids],
                "lengths": [list(map(len, documents))],
                "coded": [encode_block(ids)],
            }
            offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = map_batches(sorted_texts, encode_partition, _BLOCK_SCHEMA)
    blocks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(join_path(path, "blocks"))

    # An unpartitioned window is safe here because there is only one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_blocks(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
    )
    shard_offsets = shard_sizes.select(
        "shard", F.coalesce(F.sum("n").over(preceding_shards), F.lit(0)).alias("start")
    )
    shard_offsets.write.parquet(join_path(path, "shards"))


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed ``ids``.

    If an inclusive ``doc_id_range`` is given, only the blocks that overlap it are decoded. A
    corrupt block fails the read.
    """
    blocks = _read_blocks(spark, path)
    doc_filter = F.lit(True)
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        blocks = blocks.filter(
            (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
        )
        doc_filter = F.col("doc_id").between(min_doc_id, max_doc_id)
    schema = "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
    documents = map_batches(blocks, _decode_blocks, schema).filter(doc_filter)
    # Safe to broadcast: there is one row per file, and the driver already lists every file.
    shards = spark.read.schema("shard int, start bigint").parquet(
        join_path(path, "shards")
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(join_path(path, "blocks"))


def _tokenize_documents(
    batches: Batches, tokenizer: LibraryTokenizer, end_id: int | None
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slices(batches, "text"):
        data, offsets = arrays.flat_bytes(tokenizer.encode(batch["text"]))
        ids = data.view(ID_TYPE)
        ends = offsets[1:] // ID_TYPE.itemsize
        if end_id is not None:
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        yield from zip(batch["doc_id"].to_pylist(), np.split(ids, ends[:-1]))


def _group_into_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, token_arrays, block_size = [], [], 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        token_arrays.append(ids)
        block_size += max(len(ids), 1)
        if block_size >= block_ids:
            yield doc_ids, token_arrays
            doc_ids, token_arrays, block_size = [], [], 0
    if doc_ids:
        yield doc_ids, token_arrays


def _decode_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "coded"):
        for block in batch.to_pylist():
            ids = decode_block(block["coded"])
            offsets = arrays.lengths_to_offsets(block["lengths"])
            if offsets[-1] != len(ids):
                raise CorruptBlockError("the block's documents don't add up to its ids")
            yield {
                "shard": [block["shard"]] * len(block["doc_ids"]),
                "doc_id": block["doc_ids"],
                "offset": block["offset"] + offsets[:-1],
                "n_tokens": block["lengths"],
                "ids": arrays.to_binary_array(
                    ids.view(np.uint8), offsets * ID_TYPE.itemsize
                ),
            }
