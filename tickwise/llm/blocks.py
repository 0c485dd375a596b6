"""Question-and-answer exchange between blocks of documents and hash shards.

Some operators must know, for every window or word of every document, what
the rest of the corpus holds.  One shuffled row per window would weigh many
times the text.  Here documents are packed into compressed blocks of bounded
size.  A block sends each shard of the hash space one row with its sorted,
distinct keys; the shard, which sees all blocks, answers with one row per
block; block and answer meet again and the block is finished.  Keys that
repeat inside a block travel once, so a passage that fills a third of the
corpus weighs a shard no more than one entry for each block.

The blocks' exchange appears several times in one plan in the same form, so
Spark shuffles the text once and reuses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.arrays import mix

BLOCK_BYTES = 8 << 20


def packed(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` as (block, rows): compressed blocks of about ``block_bytes``.

    A row larger than that has a block to itself.  A block's number is taken
    from its content, so a retried task gives the same blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                each = max(1, batch.nbytes // batch.num_rows)
                take = min(batch.num_rows - at, max(1, (block_bytes - size) // each))
                piece = batch.slice(at, take)
                while take > 1 and piece.nbytes > 2 * block_bytes:
                    take //= 2
                    piece = batch.slice(at, take)
                held.append(piece)
                size += piece.nbytes
                at += take
                if size >= block_bytes:
                    yield _block(held)
                    held, size = [], 0
        if held:
            yield _block(held)

    return rows.mapInArrow(pack, "block long, rows binary")


def _block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    body = sink.getvalue()
    data = np.frombuffer(body, np.uint8)
    words = np.zeros(-(-len(data) // 8), np.uint64)
    words.view(np.uint8)[: len(data)] = data
    number = mix(words + np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pa.record_batch(
        {"block": pa.array([int(np.bitwise_xor.reduce(number).view(np.int64))]), "rows": pa.array([body.to_pybytes()], pa.binary())}
    )


def opened(block: pa.Table) -> pa.Table:
    """The rows of a block; blocks of equal content come as one with repeats."""
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in block["rows"])


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted 64-bit keys begins."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64))


def shards_for(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ask(blocks: DataFrame, question: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """One question row for each block and shard: ``schema`` begins with block, shard."""
    return blocks.groupBy("block").applyInArrow(lambda key, x: _keyed(key, question(opened(x))), schema)


def ask_again(blocks: DataFrame, answers: DataFrame, question: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """As ``ask``, with what the shards have answered to each block."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda key, x, y: _keyed(key, question(opened(_met(x, y)), y)), schema
    )


def answer(questions: DataFrame, reply: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """The shards' answers: ``reply`` sees all questions to one shard."""
    return questions.groupBy("shard").applyInArrow(reply, schema)


def finish(blocks: DataFrame, answers: DataFrame, result: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The rows that each block makes of its documents and the answers."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda x, y: result(opened(_met(x, y)), y), schema
    )


def _met(block: pa.Table, answers: pa.Table) -> pa.Table:
    if not block.num_rows or not answers.num_rows:
        raise RuntimeError("a block and its answers differ: the input changed while the job read it")
    return block


def _keyed(key: tuple, rows: pa.Table) -> pa.Table:
    block = pa.array(np.full(rows.num_rows, key[0].as_py(), np.int64))
    return rows.add_column(0, "block", block)

