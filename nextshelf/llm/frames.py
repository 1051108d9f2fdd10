"""DataFrame helpers for adding operator results to a table of documents.

All input rows and columns are preserved, except that a result column overwrites an input column of
the same name. Temporary columns get names that do not collide with the input schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextshelf.llm.ragged import iter_chunk_slices
from nextshelf.operators.skew import lookup, unique_column_name
from nextshelf.session import freeing_shuffles, session_conf
from nextshelf.sources.storage import scratch_folder, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text a task processes at a time. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
ROW_BYTES = 128
STAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * CHUNK_BYTES,
}


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_text_chunks(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split an array of non-null strings or lists into size-bounded chunks."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return iter_chunk_slices(lengths.to_numpy() + ROW_BYTES, chunk_size)


def make_batched_udf(
    batch_fn: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build a struct-valued UDF where ``batch_fn`` maps Arrow columns to the fields of ``schema``.

    ``batch_fn`` is called on chunks bounded by the size of its first argument.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_text_chunks(columns[0], chunk_bytes):
                results = batch_fn(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(process_batches, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into top-level columns.

    The struct is wrapped in ``explode`` to stop Spark from re-evaluating it in a downstream filter.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a struct column, returning the result and that column's name.

    The struct is null for unmatched rows. The first join key must be an integer; its hot values in
    ``df`` are spread across tasks to mitigate skew.
    """
    key_aliases = {key: unique_column_name(df, key) for key in join_keys}
    match_col = unique_column_name(df, "match")
    value_struct = F.struct(
        [column for column in lookup_df.columns if column not in join_keys]
    )
    skew_key, *other_keys = key_aliases.values()
    joined_df = lookup(
        df.withColumns({key_aliases[key]: expr for key, expr in join_keys.items()}),
        lookup_df.select(
            *[F.col(key).alias(name) for key, name in key_aliases.items()],
            value_struct.alias(match_col),
        ),
        skew_key,
        "left",
        more_keys=other_keys,
    )
    return joined_df.drop(*key_aliases.values()), match_col


def run_with_scratch_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build_fn`` to a scratch table and clean up its intermediate files."""
    result_dir = scratch_folder(spark)
    with scratch_scope(spark), session_conf(spark, STAGE_CONF), freeing_shuffles(spark):
        return result_dir.write(build_fn())
