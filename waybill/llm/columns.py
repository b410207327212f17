"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

# Number of rows converted to Python objects at a time.
_ROW_BATCH_SIZE = 256


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def sanitize_utf8(name: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, no matter how many downstream filters and projections use its fields.
    """
    names = df.select(struct).schema[0].dataType.fieldNames()
    rename_map = {unique_column_name(df, name): name for name in names}
    return (
        df.select("*", F.inline(F.array(struct)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def with_python_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    make_batch_fn: Callable[[], Callable[..., Iterable[tuple]]],
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are sent from the JVM to Python.

    ``make_batch_fn`` is called once per task. The function it returns is called for each batch with one list of
    values per input column, and must produce one result tuple per row.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                values = [
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).flatten()
                ]
                yield pa.array(list(batch_fn(*values)), arrow_type)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(
        df, F.arrow_udf(process_batches, output_schema)(input_struct)
    )
