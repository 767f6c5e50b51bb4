"""Arrow adapters that apply a NumPy kernel or a stateful filter to each group."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tickframe.schemas import DOUBLE, struct_of

Kernel = Callable[..., Mapping[str, Any]]
Rule = Callable[[Iterator[dict[str, Any]]], Iterable[dict[str, Any]]]

_ROWS_PER_BATCH = 10_000


def extend_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    inputs: Sequence[str],
    kernel: Kernel,
    outputs: Sequence[str],
) -> DataFrame:
    """Append ``outputs`` to each group as double columns. Group size must be bounded.

    ``kernel`` receives ``inputs`` as arrays sorted by ``order``, with NaN for null. For each output
    it returns an array of the same length or a scalar. Non-finite values become null.
    """
    schema = struct_of(rows.schema, **dict.fromkeys(outputs, DOUBLE))

    def append_outputs(group: pa.Table) -> pa.Table:
        group = group.sort_by(order)
        results = _run_kernel(kernel, group, inputs)
        for name in outputs:
            values = np.full(group.num_rows, results[name], dtype=float)
            group = group.append_column(
                name, pa.array(values, mask=~np.isfinite(values))
            )
        return conform_to_schema(group, schema)

    return rows.groupBy(*keys).applyInArrow(append_outputs, schema)


def summarize_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    inputs: Sequence[str],
    kernel: Kernel,
    **outputs: DataType,
) -> DataFrame:
    """Apply ``kernel`` to each group and return its output rows with the grouping keys.

    Group size must be bounded. ``kernel`` receives ``inputs`` as arrays sorted by ``order``. It
    returns ``outputs`` as equal-length sequences, or an empty mapping to emit no rows.
    """
    input_df = rows.select(*dict.fromkeys([*keys, order, *inputs]))
    schema = struct_of(StructType([input_df.schema[key] for key in keys]), **outputs)
    arrow_schema = to_arrow_schema(struct_of(**outputs))

    def summarize(group: pa.Table) -> pa.Table:
        results = _run_kernel(kernel, group.sort_by(order), inputs)
        summary = (
            pa.table(dict(results), arrow_schema)
            if results
            else arrow_schema.empty_table()
        )
        for key in keys:
            summary = summary.append_column(
                key, pa.repeat(group[key][0], summary.num_rows)
            )
        return summary.select(schema.names)

    return input_df.groupBy(*keys).applyInArrow(summarize, schema)


def filter_groups_statefully(
    rows: DataFrame, key: str, order: Sequence[str], filter_fn: Rule
) -> DataFrame:
    """Keep the rows that ``filter_fn`` yields in a single ordered pass over each key's rows.

    Use this when each decision depends on all previous ones. Rows are streamed from a sort that can
    spill to disk, but each key is processed by a single task, so pre-aggregate the input.
    """
    arrow_schema = to_arrow_schema(rows.schema)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        filtered = (
            record
            for _, group in groupby(records, itemgetter(key))
            for record in filter_fn(group)
        )
        while chunk := list(islice(filtered, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(filter_partition, rows.schema)
    )


def conform_to_schema(group: pa.Table, schema: StructType) -> pa.Table:
    """Cast to ``schema``: input timestamps use the session time zone, but output must be UTC."""
    return group.cast(to_arrow_schema(schema))


def _run_kernel(
    kernel: Kernel, group: pa.Table, inputs: Sequence[str]
) -> Mapping[str, Any]:
    with np.errstate(all="ignore"):
        return kernel(*[group[name].to_numpy() for name in inputs])
