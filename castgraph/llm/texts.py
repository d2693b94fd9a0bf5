"""Helpers for passing texts to vectorised code in size-bounded batches. Texts are never split."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.arrays import bounded_slices
from castgraph.tasks import Batches, ship_package

# Bytes of text a worker processes at once. Intermediate arrays use about 20x this much memory.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def slice_text_batches(batches: Batches) -> Batches:
    """Slice batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of its input.

    The UDF's first argument must be the text column. If the session has no Arrow batch size
    configured, it is set to a few slices. Spark's default equals sixteen slices, which wastes
    memory in both the JVM and the Python worker.
    """
    ship_package()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(int(2.9 * SLICE_BYTES)))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = list(_slice_by_bytes(columns[0], slice_bytes)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
