"""Helpers for running this package's NumPy code inside Spark tasks, on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import awardlens
from awardlens.sources import files
from awardlens.sources.scratch import get_scratch_root

Batches = Iterator[pa.RecordBatch]
Kept = TypeVar("Kept")

# Bytes of text that a task processes at a time. Intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()
_worker_state: dict = {}


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later."""
    sc = spark.sparkContext
    with _ship_lock:
        root = Path(awardlens.__file__).parent
        # A package loaded from an archive was already distributed through --py-files.
        if sc.applicationId in _shipped_app_ids or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(root.parent)), source.read_bytes()
                )
        path = f"{files.ManagedFolder(spark, get_scratch_root(spark), 'package').path}/awardlens-tasks.zip"
        with closing(files.create(spark, path)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: StructType | str, /, *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_task(func, batches, args), schema)


def kept(factory: Callable[..., Kept], *args) -> Kept:
    """Return ``factory(*args)``, caching the latest result on the worker until it runs a different operator."""
    if _worker_state.get("key") != (factory, args):
        _worker_state.update(value=None, key=None)
        _worker_state.update(value=factory(*args), key=(factory, args))
    return _worker_state["value"]


def _run_task(func: Callable[..., Batches], batches: Batches, args: tuple) -> Batches:
    """Run ``func``, clearing the cache when the operator changes because workers are reused across tasks."""
    if _worker_state.get("operator") != func.__module__:
        _worker_state.update(operator=func.__module__, value=None, key=None)
        _release_unused_memory()
    yield from func(batches, *args)
    _release_unused_memory()


def _release_unused_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows so that each batch holds about ``limit`` bytes of ``column``."""
    for batch in coalesce_batches(batches, limit):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        num_chunks = max(1, round(sizes.sum() / limit))
        for start, end in pairwise(
            find_run_offsets(
                lengths_to_offsets(sizes)[:-1] * num_chunks // (sizes.sum() + 1)
            )
        ):
            yield batch[start:end]


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last batch may be smaller."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        if (size := size + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per slice of ``values`` between consecutive offsets."""
    values = np.ascontiguousarray(values)
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file in shared storage for writing from inside a task."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_file(f"{path}/{name}")
