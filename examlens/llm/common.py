"""Helpers shared by the text operators: staged tables and byte views of text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from examlens.session import job_dir

BLOCK_BYTES = 2 << 20


_HELD: dict[Hashable, Any] = {}


def worker_state(key: Hashable, make: Callable[[], Any] = object) -> Any:
    """What a Python worker keeps from task to task, made on first use.

    Workers outlive the stages they serve, so only one operator's state is kept:
    asking for another frees it, with the Arrow memory that earlier batches left.
    """
    if key not in _HELD:
        _HELD.clear()
        pa.default_memory_pool().release_unused()
        _HELD[key] = make()
    return _HELD[key]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    Later steps then start from stored files: a lost executor costs only its
    own tasks, and nothing upstream runs twice.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Walk a text column as UTF-8 bytes in blocks of about `limit` bytes.

    Yields (rows, offsets, data): row i of the block is data[offsets[i]:offsets[i+1]].
    Nulls count as empty.  Only whole texts are yielded, so one longer than
    `limit` forms a block by itself.
    """
    col = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    n = len(col)
    if not n:
        return
    offsets = np.frombuffer(col.buffers()[1], np.int64, n + 1, col.offset * 8)
    data = np.frombuffer(col.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield slice(first, last), offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last
