"""Single entry point for running Python on executors, for file operations that Spark lacks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call `func` with each row's columns as keyword arguments and flatten the results.

    Data is transferred in Arrow batches, but converted to Python objects one row at a time.
    Columns missing from an output row are null.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        output_rows = chain.from_iterable(func(**row) for row in input_rows)
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
