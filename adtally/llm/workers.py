"""Run vectorized functions on executors in size-bounded batches."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors, like ``--py-files``, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{_PACKAGE_DIR.name}-modules.zip",
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(path))
        _shipped_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    batch_fn: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    output_ddl: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``batch_fn`` to a string or array column.

    Only ``input_col`` is sent to Python. ``batch_fn`` receives whole values in slices of about
    ``slice_size`` bytes or elements, with nulls replaced by empty values and invalid UTF-8 by
    U+FFFD. Existing columns with the same names are overwritten.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    names = schema.fieldNames()

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch, slice_size):
                result = batch_fn(values)
                yield pa.StructArray.from_arrays(
                    [result[name] for name in names], names
                )

    is_array = isinstance(df.select(input_col).schema[0].dataType, ArrayType)
    fields = compute_columns(
        F.col(input_col) if is_array else F.make_valid_utf8(input_col)
    )
    return df.withColumns({name: fields[name] for name in names})


def slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield string or list slices under ``slice_size`` plus one value, filling nulls as empty."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end].fill_null(pa.scalar([] if is_list else "", values.type))
