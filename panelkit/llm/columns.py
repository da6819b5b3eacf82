"""Add a column that Python computes on Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from panelkit.llm.wordhash import text_chunks


def with_column(df: DataFrame, source: str, out: str, kind: DataType, step: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``out``, which ``step`` makes from ``source``. An earlier ``out`` is replaced. Texts come in
    pieces of bounded size. Columns are numbered on the way, as their names may be ones that Spark cannot look up."""
    df = df.drop(out)
    names = df.columns
    numbered = df.toDF(*(f"c{i}" for i in range(len(names))))
    column = f"c{names.index(source)}"
    is_text = isinstance(numbered.schema[column].dataType, (StringType, BinaryType))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, column) if is_text else batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, step(batch.column(column))], [*batch.schema.names, "out"])

    schema = StructType([*numbered.schema.fields, StructField("out", kind)])
    return numbered.mapInArrow(extend, schema).toDF(*names, out)
