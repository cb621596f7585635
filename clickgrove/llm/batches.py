"""NumPy helpers for processing Arrow text batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickgrove.llm.expressions import text_or_empty
from clickgrove.session import ship_package

SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at a few slices, unless a limit is already configured.

    A default text batch is tens of megabytes, and the JVM and Python each hold several copies of it.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each, so that working arrays do not grow with Spark's batch size."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    boundaries = [
        *np.flatnonzero(np.diff(offsets[:-1] // max_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, passing nulls as empty strings."""
    prepare_workers(spark)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])

    return arrow_udf(map_slices, data_type)(text_or_empty("text"))


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches using ``iter_slices`` on the ``text`` column, which must not contain nulls."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


class SortedHashIndex:
    """Index of sorted 64-bit hashes, bucketed by leading bits so that a lookup usually takes one or two probes."""

    def __init__(self, keys: np.ndarray):
        n_bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - n_bits)
        self._firsts = np.searchsorted(
            keys, np.arange(2**n_bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)
        self._keys = np.append(keys, np.uint64(2**64 - 1))

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = self._firsts[(keys >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(
            (self._keys[positions] == keys) & (positions < len(self)), positions, -1
        )
