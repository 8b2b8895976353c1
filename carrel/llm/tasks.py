"""Run NumPy code on a text column inside Spark tasks, in batches of bounded byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carrel.sources.folders import Folder
from carrel.sources.scratch import get_application_dir

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2**20
# Lower than Spark's 64 MiB default because each Arrow batch is held in several copies, off-heap and in Python.
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors so it need not be installed there. No-op if loaded from a ``--py-files`` zip."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_application_dir(spark))
    zip_name = f"carrel-{uuid.uuid4().hex}.zip"
    folder.create_file(zip_name, buffer.getvalue())
    sc.addPyFile(folder.child(zip_name))
    _shipped_app_ids.add(sc.applicationId)


def iter_slices(sizes: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to about ``SLICE_BYTES``. Rows are never split."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to batches of whole texts using an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD. Sets the session's Arrow
    batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    ship_package(spark := SparkSession.active())
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) or BATCH_BYTES,
    )

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(pc.binary_length(texts))]
        )
        pa.default_memory_pool().release_unused()
        return results

    return process_batch(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))
