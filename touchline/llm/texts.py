"""Texts in Arrow batches, and the definition of a word shared by the operators.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. ``bytes.split()`` cuts UTF-8
text in exactly this way, and ``bytes.lower()`` lower-cases only A-Z, so the
operators work on the encoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The same definition for the JVM's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_ROWS = 1000


def encoded_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """Each text as a string; null counts as empty."""
    return [text or "" for text in column.to_pylist()]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of ``SLICE_ROWS`` rows, so few texts are Python objects at once."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        yield batch.slice(start, SLICE_ROWS)


def map_documents(
    docs: DataFrame,
    extend: Callable[[pa.Array], dict[str, Iterable]],
    fields: str,
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """One row per input row: ``document`` (a struct of the ``keep`` columns) and ``fields``.

    ``extend`` gets an array of texts and returns the values of the new fields.
    Kept columns travel inside a struct, so none of their names can clash with
    a new field; a kept text travels once.
    """
    document = F.struct(*[docs[name] for name in keep]).alias("document")
    apart = text not in keep
    rows = docs.select(document, *([docs[text].cast("string").alias("text")] if apart else []))
    schema = rows.select("document").schema
    wanted = StructType.fromDDL(fields)
    for field in wanted.fields:
        schema = schema.add(field)

    def extended(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(wanted)
        for part in slices(batch):
            kept = part.column("document")
            new = extend(part.column("text") if apart else pc.struct_field(kept, text))
            arrays = [pa.array(new[f.name], type=f.type) for f in types]
            yield pa.RecordBatch.from_arrays([kept, *arrays], ["document", *types.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from extended(batch)
            del batch
        # Spark keeps the worker for later tasks, which need the memory elsewhere.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())
