"""Running Python functions over the text column of a table, and keeping results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickvault.session import checkpointed

#: Rows handed to Python code at a time; long texts make small batches necessary.
ROWS_PER_STEP = 256


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    added: str,
    carry: Iterable[str] = ("doc_id",),
    needs: Iterable[str] = ("text",),
) -> DataFrame:
    """The columns ``carry`` of each row and those that ``compute`` makes from its row batches.

    ``added`` is the schema of the new columns; they replace carried columns of the same
    names. ``compute`` sees ``carry`` and ``needs`` and gets ``ROWS_PER_STEP`` rows at a
    time, so memory follows that many texts.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    carried = [c for c in carry if c.lower() not in taken]
    source = docs.select(*dict.fromkeys([*carried, *needs]))
    schema = StructType(source.schema.fields[: len(carried)] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_STEP):
                rows = batch.slice(start, ROWS_PER_STEP)
                columns = [*rows.columns[: len(carried)], *compute(rows)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def with_columns_aside(
    operator: Callable[[DataFrame, list[str]], DataFrame], docs: DataFrame, carry: Iterable[str], inner: Iterable[str]
) -> DataFrame:
    """``operator(docs, carry)``, with other names meanwhile for carried columns named like its ``inner`` ones."""
    names = {c: f"carried_{i}_{c}" for i, c in enumerate(carry) if c.lower() in inner}
    found = operator(docs.withColumnsRenamed(names), [names.get(c, c) for c in carry])
    return found.withColumnsRenamed({new: old for old, new in names.items()})


#: Computes a table once into the shared checkpoint folder, and reads it from there.
keep = checkpointed
