"""On-disk storage for a tokenised corpus, with random access to any token without decoding its neighbours.

A store is a directory with two Parquet tables, which Spark can write and commit on any file system::

    segments    runs of whole documents sorted by doc_id, with token ids stored as directly addressable codes
    index       the corpus position of the first token of each part (the segments written by one task)

Each segment records its ``offset`` within its part. The index has only one row per task, so reading a
store of any size needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersieve.llm.addressable_codes import LEVEL_SCHEMA, Level, access, pack, unpack
from ordersieve.llm.arrays import to_binary_array, sizes_to_offsets
from ordersieve.llm.batches import split_batches, distribute_package
from ordersieve.llm.byte_bpe import encoder_of
from ordersieve.llm.corpus import sanitize_text
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

SEGMENTS_SCHEMA = f"part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, levels array<{LEVEL_SCHEMA}>"
INDEX_SCHEMA = "part int, part_start long"
# Each row is a whole segment, so use small row groups to keep read batches small.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
SEGMENT_BYTES = 1 << 21
POSITIONS_PER_CELL = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

        ``ids`` is binary: little-endian unsigned 32-bit integers, including the end token id.
        """
        return self._segments().mapInArrow(
            _unpack_segments, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct corpus ``position``, dropping null and out-of-range positions."""
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        position = F.col("position")
        buckets = F.sequence(
            F.floor(start / POSITIONS_PER_CELL), F.floor((end - 1) / POSITIONS_PER_CELL)
        )
        positions_by_segment = stage(
            positions.select(
                position.cast("long"),
                F.floor(position / POSITIONS_PER_CELL).alias("cell"),
            )
            .distinct()
            .join(
                self._segments().select(
                    start, "n_tokens", F.explode(buckets).alias("cell")
                ),
                "cell",
            )
            .where((start <= position) & (position < end))
            .groupBy(start)
            .agg(F.collect_list("position").alias("positions")),
            "token-positions",
        )
        segments = (
            self._segments()
            .select(start, "levels")
            .join(broadcast_if_small(positions_by_segment), "start")
        )
        return segments.mapInArrow(
            _read_tokens_at_positions, "position long, token_id long"
        )

    def _segments(self) -> DataFrame:
        distribute_package(self.spark)
        index = broadcast_if_small(
            self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")
        )
        segments = (
            self.spark.read.schema(SEGMENTS_SCHEMA)
            .parquet(f"{self.folder}/segments")
            .join(index, "part")
        )
        return segments.withColumn("start", F.col("part_start") + F.col("offset"))


def write_token_store(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = SEGMENT_BYTES,
) -> TokenStore:
    """Tokenise each full text, append ``end_id``, and write a store to ``output_dir``, which must not already contain one.

    A segment holds about ``segment_bytes`` of text, or a single larger document. The index is written last,
    so its presence marks the store as complete. Null text is treated as empty and produces only ``end_id``.
    Every row is stored: null ids sort first, and ties on id are broken by the text's CRC-32. Other columns are ignored.
    """
    store = TokenStore(documents.sparkSession, output_dir)
    broadcast_tokenizer = store.spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        segment_offset = 0
        for batch in split_batches(batches, "text", segment_bytes):
            token_ids, doc_offsets = encoder_of(broadcast_tokenizer.value).encode(
                batch["text"]
            )
            terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            row = [
                partition_id,
                segment_offset,
                len(terminated_ids),
                batch["doc_id"].to_pylist(),
                np.diff(doc_offsets) + 1,
                pack(terminated_ids),
            ]
            yield pa.record_batch([[value] for value in row], schema)
            segment_offset += len(terminated_ids)

    distribute_package(store.spark)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    # The last two keys spread a skewed doc_id across tasks, even if its rows are identical.
    partition_keys = {
        "doc_id": F.col("doc_id"),
        "checksum": F.crc32("text"),
        "origin": F.spark_partition_id(),
    }
    sorted_texts = (
        texts.withColumns(partition_keys)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, "text")
    )
    writer = sorted_texts.mapInArrow(pack_segments, SEGMENTS_SCHEMA).write.options(
        **ROW_GROUP_OPTIONS
    )
    writer.parquet(f"{output_dir}/segments", compression="none")

    segments = store.spark.read.schema(SEGMENTS_SCHEMA).parquet(
        f"{output_dir}/segments"
    )
    part_sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{output_dir}/index"
    )
    return store


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            yield segment, [Level(**level) for level in segment["levels"]]


def _unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        doc_offsets = sizes_to_offsets(np.array(segment["lengths"]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary_array(
                    unpack(levels, segment["n_tokens"]).astype("<u4"), doc_offsets
                ),
            }
        )


def _read_tokens_at_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        positions = np.array(segment["positions"], np.int64)
        yield pa.record_batch(
            {
                "position": positions,
                "token_id": access(levels, positions - segment["start"]),
            }
        )
