"""Column computations over whole texts, one Arrow batch at a time.

``annotate`` is the shared frame of the operators that judge each document by
itself: Spark deals out the rows, a task sees a few megabytes of text at once,
and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from remitflow.sources import tables

PIECE_BYTES = 8 << 20

# Bytes of text to words of ASCII digits, letters and everything beyond ASCII:
# A-Z become a-z, all other ASCII bytes become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of one UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def annotate(
    df: DataFrame,
    fields: Sequence[StructField],
    task: Callable[[], Callable[[list[bytes]], Sequence]],
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """``carry`` columns of ``df`` plus ``fields`` computed from each row's text.

    ``task()`` runs once in each Spark task and returns the function that turns a
    list of texts into one list or array per field.  A carried column whose name
    is also a new field's is replaced.
    """
    made = {f.name for f in fields}
    kept = [c for c in dict.fromkeys(carry) if c not in made]
    schema = StructType([df.schema[c] for c in kept] + list(fields))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in batches:
            for piece in pieces(batch, text):
                columns = compute(texts_of(piece.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(c) for c in kept]
                    + [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                    names=[f.name for f in schema],
                )

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage."""
    return tables.materialize(spark, df, tables.work_folder(spark, label), "rows")


#: What ``side`` is for rows of a block that meets itself.
ALONE = 2


def dealt_in_blocks(rows: DataFrame, item: str, limit: int) -> DataFrame:
    """``rows`` (``item``, ``bin`` and others), where no bin has many more than ``limit`` rows.

    A larger bin's rows are dealt in blocks by ``item``, and every two blocks meet in a
    new bin.  There ``side`` is 0 or 1 by block, so that only pairs of different sides
    are new; in bins that hold one block all rows have side ALONE.
    """
    crowded = rows.groupBy("bin").count().where(F.col("count") > limit)
    blocks = rows.join(crowded, "bin", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int"))
    mine = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    met = blocks.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("mine") == F.col("other"), ALONE).otherwise((F.col("mine") > F.col("other")).cast("int"))
    return met.select(
        *[c for c in rows.columns if c != "bin"],
        F.xxhash64("bin", F.least("mine", "other"), F.greatest("mine", "other")).alias("bin"),
        side.alias("side"),
    )
