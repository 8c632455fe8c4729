"""Words of a text, and functions that run over a text column a task at a time.

Texts travel as UTF-8 bytes. A null text counts as an empty one.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A task turns so many bytes of text into Python objects at a time.
CHUNK_BYTES = 8 << 20

# Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(FOLD).split()


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The column's texts in order, in lists of about ``most`` bytes; a longer text comes alone."""
    raw = column.cast(pa.binary())
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(raw), 0).to_pylist()):
        if i > start and size + n > most:
            yield [t or b"" for t in raw.slice(start, i - start).to_pylist()]
            start, size = i, 0
        size += n
    if start < len(raw):
        yield [t or b"" for t in raw.slice(start).to_pylist()]


def per_text(schema: str, start: Callable[[], Callable[[list[bytes]], dict]], most: int = CHUNK_BYTES):
    """A column function from texts to a struct of ``schema``.

    ``start`` runs once per task; what it returns is called with a list of
    texts, of about ``most`` bytes, and gives, for every field of the schema,
    the values in that order.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            parts = [pa.array([], kind)]
            for texts in chunks(batch, most):
                found = work(texts)
                columns = [pa.array(found[field.name], field.type) for field in kind]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, f"struct<{schema}>").asNondeterministic()


def spare_name(df, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
