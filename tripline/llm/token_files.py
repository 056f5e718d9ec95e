"""Store a corpus as a single sequence of token ids, bit-packed into blocks that support random access.

``blocks/`` has one row per block of consecutive documents: its ``shard``, its ``offset`` in tokens
from the start of the shard, the ``doc_ids`` and their ``lengths``, and the ``packed`` ids.
``shards/`` has each shard's ``start`` in the full sequence, its ``size`` and the ``bits`` per
id. It is written last, so its presence marks the store as complete.

Parquet serves only as a container, with compression and encoding disabled. It provides Spark's commit
protocol, so task retries leave no duplicate output, and lets readers skip to the block they need.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tripline.llm.arrays import counts_to_offsets, to_lists
from tripline.llm.memory import Batches, releasing
from tripline.llm.texts import slice_bounds, text_key, text_slices
from tripline.llm.tokenizing import Encoder, get_token_bit_width, pack_ids, unpack_ids
from tripline.operators.ordering import with_exclusive_prefix_sum

BLOCK_IDS = 1 << 16
MAX_READ_IDS = 1 << 26
_ENCODING_SLICE_BYTES = 1 << 22
_CONTAINER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
}


def file_order_columns() -> list[Column]:
    """Return sort keys for ``TokenStore.write`` that preserve the row order of the input files.

    Spark file names contain a task number and a per-task file counter, and both can exceed their zero padding.
    """
    folder, name = (
        substring_index(input_file_name(), "/part-", side) for side in (1, -1)
    )
    task = substring_index(name, "-", 1).try_cast("long")
    return [
        folder,
        task,
        octet_length(name),
        name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def _make_block_packer(
    tokenizer_json: str, end_id: int, bits: int, block_ids: int
) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that tokenizes a shard's sorted documents and packs them into blocks."""

    @releasing
    def pack_blocks(batches: Batches) -> Batches:
        encoder, tokens_written = None, 0
        for batch in filter(len, batches):
            encoder = encoder or Encoder(tokenizer_json)
            for rows, texts in text_slices(batch["text"], _ENCODING_SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
                doc_bounds = np.array(
                    [first for first, _ in slice_bounds(lengths, block_ids)]
                    + [len(lengths)]
                )
                bounds = counts_to_offsets(lengths)[doc_bounds]
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][: len(bounds) - 1],
                        "offset": tokens_written + bounds[:-1],
                        "size": np.diff(bounds),
                        "doc_ids": to_lists(batch["doc_id"][rows], doc_bounds),
                        "lengths": to_lists(lengths, doc_bounds),
                        "packed": [
                            pack_ids(ids[start:stop], bits)
                            for start, stop in itertools.pairwise(bounds)
                        ],
                    }
                )
                tokens_written += len(ids)

    return pack_blocks


class TokenStore:
    """Reads and writes the token files in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._blocks = spark.read.parquet(f"{folder}/blocks")
        self._shards = spark.read.parquet(f"{folder}/shards").withColumnRenamed(
            "size", "shard_size"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        order: Sequence[Column] | None = None,
        block_ids: int = BLOCK_IDS,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id``, and write the token ids to a new folder.

        Documents are sorted by ``order`` (default: ``doc_id``, nulls last), with ties broken by text hash.
        A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD.
        Texts are never truncated and duplicate rows are kept. Empty input produces an empty store.
        Fails if the store already exists.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        bits = max(get_token_bit_width(tokenizer_json), end_id.bit_length())
        sort_keys = [*(order or [isnull("doc_id"), col("doc_id")]), text_key()]
        key_names = [f"key_{index}" for index in range(len(sort_keys))]
        shards = (
            docs.select(
                "doc_id",
                "text",
                *(key.alias(name) for key, name in zip(sort_keys, key_names)),
            )
            .repartitionByRange(*key_names)
            .sortWithinPartitions(*key_names)
            .select(
                spark_partition_id().alias("shard"),
                "doc_id",
                make_valid_utf8("text").alias("text"),
            )
        )
        schema = (
            StructType.fromDDL("shard int, offset long, size long")
            .add("doc_ids", ArrayType(shards.schema["doc_id"].dataType))
            .add("lengths", ArrayType(LongType()))
            .add("packed", "binary")
        )
        blocks = shards.mapInArrow(
            _make_block_packer(tokenizer_json, end_id, bits, block_ids), schema
        )
        blocks.write.options(**_CONTAINER_OPTIONS).parquet(f"{folder}/blocks")

        spark = docs.sparkSession
        sizes = (
            spark.read.parquet(f"{folder}/blocks")
            .groupBy("shard")
            .agg(F.sum("size").alias("size"))
        )
        shard_index = with_exclusive_prefix_sum(
            sizes, ["shard"], "size", "start"
        ).withColumn("bits", lit(bits))
        shard_index.coalesce(1).write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def _decode(
        self,
        field_ddl: str,
        derive_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        """Decode blocks into one row per document, adding a column derived from each block's ids and offsets."""
        (field,) = StructType.fromDDL(field_ddl)
        name = field.name

        @releasing
        def decode_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(len(batch)):
                    lengths = batch["lengths"][row].values.to_numpy()
                    offsets = counts_to_offsets(lengths)
                    ids = unpack_ids(
                        batch["packed"][row].as_py(),
                        batch["bits"][row].as_py(),
                        0,
                        offsets[-1],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_ids"][row].values,
                            "start": batch["start"][row].as_py() + offsets[:-1],
                            "n_tokens": lengths,
                            name: derive_column(ids, offsets),
                        }
                    )

        schema = StructType().add(
            "doc_id", self._blocks.schema["doc_ids"].dataType.elementType
        )
        # The shard index has one row per write task, so it is small enough to broadcast.
        blocks = self._blocks.join(broadcast(self._shards), "shard").selectExpr(
            "start + offset AS start", "bits", "doc_ids", "lengths", "packed"
        )
        return blocks.mapInArrow(
            decode_blocks,
            schema.add("start", "long").add("n_tokens", "long").add(field),
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, end id included."""
        return self._decode(
            "ids array<long>",
            lambda ids, offsets: to_lists(ids.astype(np.int64), offsets),
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

        def compute_crc32(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in itertools.pairwise(offsets)
                ],
                pa.int64(),
            )

        return self._decode("ids_crc32 long", compute_crc32)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, at most ``MAX_READ_IDS``, reading only the overlapping blocks."""
        if stop - start > MAX_READ_IDS:
            raise ValueError(
                f"cannot read more than {MAX_READ_IDS} ids at once; use documents()"
            )
        parts = [np.empty(0, "<u4")]
        for shard in sorted(
            self._shards.where(
                f"start < {stop} AND start + shard_size > {start}"
            ).collect()
        ):
            local_start = start - shard.start
            local_stop = stop - shard.start
            blocks = self._blocks.where(
                f"shard = {shard.shard} AND offset < {local_stop}"
            )
            (offset,) = (
                blocks.where(f"offset <= {max(local_start, 0)}")
                .agg(F.max("offset"))
                .first()
            )
            for block in sorted(
                blocks.where(f"offset >= {offset or 0}")
                .select("offset", "size", "packed")
                .collect()
            ):
                span = max(local_start - block.offset, 0), min(
                    local_stop - block.offset, block.size
                )
                parts.append(unpack_ids(bytes(block.packed), shard.bits, *span))
        return np.concatenate(parts)
