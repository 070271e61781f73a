"""Convert text batches to flat byte, code point or word arrays, and derive columns from them."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from stoplag.llm.arrays import lengths_to_offsets, flatten

Columns = Sequence[np.ndarray | pa.Array]

SPACE = ord(" ")
SLICE_BYTES = 2**19
_SLICE_ROWS = 1024
_HASH_SEED = 42


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def with_text_columns(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, overwriting existing columns with the same names.

    ``compute_columns`` receives complete, non-null ``text`` values in slices of about
    ``slice_bytes`` and returns one array per new column. Its memory usage therefore depends on the
    longest text rather than on Spark's batch size.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                pairs = zip(compute_columns(texts), fields, strict=True)
                arrays = [pa.array(values).cast(field.type) for values, field in pairs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Workers are reused, so memory retained by Arrow's pool would accumulate over a job.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter on its result.
    computed = F.arrow_udf(process_batches, struct_type).asNondeterministic()(
        text_or_empty()
    )
    new_columns = {name: F.col("_computed")[name] for name in struct_type.names}
    return (
        docs.withColumn("_computed", computed)
        .withColumns(new_columns)
        .drop("_computed")
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``slice_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8(texts)
    start = 0
    while start < len(texts):
        n_fitting = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(n_fitting, 1), _SLICE_ROWS)
        yield texts.slice(start, n_rows)
        start += n_rows


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets of each text."""
    binary = texts.cast(pa.large_binary())
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without validating the bytes. This is the inverse of :func:`to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets of each text."""
    data, _ = to_utf8(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def translate(
    code_points: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``map_char`` once per distinct value."""
    indices = code_points.astype(np.intp)
    counts = np.bincount(indices)
    unique_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[unique_code_points] = [
        map_char(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[indices]


def normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or ``SPACE`` otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and the offsets of each text."""
    words, offsets = flatten(pc.ascii_split_whitespace(texts))
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span with XXH64, using the same seed as Spark's ``xxhash64``."""
    content = data.tobytes()
    spans = map(content.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    hashes = map(xxhash.xxh64_intdigest, spans, repeat(_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts))
