"""Running a Python function over the texts of a distributed table.

The functions here see Arrow batches inside Spark tasks.  A batch is cut into
small slices before any text becomes a Python object, so a task's memory
follows the slice, not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts turned into Python objects at a time.
SLICE_ROWS = 256
# Bytes of text in a part of a batch, unless a single text is longer.
SLICE_BYTES = 1_000_000


def with_text_columns(
    docs: DataFrame, make: Callable[[], Callable[..., list[pa.Array]]], fields: str, inputs: Sequence[str] = ("text",)
) -> DataFrame:
    """``docs`` plus the columns ``fields`` (a DDL string) computed from its column ``inputs``, by default the text.

    ``make()`` runs once per task and returns a function from one Arrow array per
    input to one Arrow array per new column.  It gets about ``SLICE_BYTES`` of the
    first input at a time; only a single longer value makes it work on more.  All
    other columns pass through; a column that already has a new column's name is
    replaced.
    """
    added = StructType.fromDDL(fields)
    names = [f.name for f in added.fields]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotate = make()
        for batch in batches:
            for part in text_slices(batch, inputs[0]):
                given = [part.column(part.schema.get_field_index(name)) for name in inputs]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *annotate(*given)], names=[*part.schema.names, *names]
                )

    return kept.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``SLICE_BYTES`` of a column of texts or lists each; a longer value ends its part."""
    values = batch.column(batch.schema.get_field_index(column))
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    part = np.cumsum(pc.fill_null(lengths, 0).to_numpy().astype(np.int64)) // SLICE_BYTES
    starts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the ``n + 1`` offsets that separate them.

    Reads Arrow's own buffers, so no text is copied.  Null texts are empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


BLANK = 32
# Lower-cases A-Z, keeps a-z and all bytes of non-ASCII characters, blanks the rest.
_FOLD = np.full(256, BLANK, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts end to end with everything else blanked, and each text's first and end position.

    Texts are set apart by blanks -- one before, two after -- so that a short run
    of bytes that starts in one text, or at its leading blank, never reaches
    letters of the next.
    """
    raw, offsets = byte_view(texts)
    lengths, index = np.diff(offsets), np.arange(len(texts))
    letters = np.full(len(raw) + 3 * len(texts), BLANK, np.uint32)
    letters[np.arange(len(raw)) + np.repeat(3 * index + 1, lengths)] = _FOLD[raw]
    starts = offsets[:-1] + 3 * index
    return letters, starts, starts + lengths + 1


def with_own_names(docs: DataFrame, used: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, which keeps all columns, with those not in ``used`` out of the way of any name that it adds."""
    others = {c: f"_kept{i}" for i, c in enumerate(docs.columns) if c not in used}
    done = work(docs.toDF(*[others.get(c, c) for c in docs.columns]))
    return done.select(*[F.col(others[c]).alias(c) if c in others else F.col(c) for c in docs.columns])


def split_remainder(doc_id: str, folds: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``folds``: a stable split of documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def text_key(text: str = "text") -> Column:
    """A 64-bit hash that tells the texts under one repeated document id apart."""
    return F.xxhash64(F.col(text))
