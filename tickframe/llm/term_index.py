"""Term frequencies by single-pass in-memory indexing (SPIMI; Heinz and Zobel, 2003).

Each task accumulates postings in a block with its own term dictionary. A full block is sorted by
term and spilled as a run, split into pages by language and hash shard. Each shard's runs are then
combined by a heap-based k-way merge with bounded fan-in. Only runs are shuffled, never texts or
individual occurrences. A run has one posting per language, term and source, which limits skew from
frequent terms and large sources.
"""

import heapq
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from tickframe.functions.clock import floor_div
from tickframe.llm.corpus import stored, text_or_empty
from tickframe.llm.tasks import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    run_starts,
    stream_groups,
    to_lists,
)
from tickframe.schemas import INT, LONG, STRING, struct_of

# (term, document frequency, packed postings)
Entry = tuple[bytes, int, bytes]

_POSTING_DTYPE = np.dtype([("source_id", "<i8"), ("count", "<i8")])
# Terms never contain spaces, so they are stored space-delimited. Other fields are packed arrays.
_PAGE_CONTENT_FIELDS = dict.fromkeys(
    ["terms", "doc_counts", "posting_counts", "postings"], BinaryType()
)
_PAGE_SCHEMA = struct_of(
    lang=STRING, shard=INT, run_no=LONG, first_term=BinaryType(), **_PAGE_CONTENT_FIELDS
)
_FREQUENCY_SCHEMA = struct_of(
    lang=STRING,
    term=BinaryType(),
    doc_count=LONG,
    source_ids=ArrayType(LONG),
    counts=ArrayType(LONG),
)

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Block keys are bit-packed (term, group) pairs; initial run numbers are (task, spill) pairs.
_GROUP_BITS = _SPILL_BITS = 31


@dataclass(frozen=True)
class IndexLimits:
    """Per-task memory limits: postings per block, postings per page and runs per merge.

    These settings do not affect the results. ``shards`` defaults to one per core.
    """

    block_postings: int = 1_500_000
    page_postings: int = 8192
    fan_in: int = 256
    shards: int | None = None

    def __post_init__(self) -> None:
        if self.fan_in < 2 or min(self.block_postings, self.page_postings) < 1:
            raise ValueError(
                "A merge takes at least two runs, and blocks and pages one posting"
            )


def source_id() -> Column:
    """Return the 64-bit hash that identifies ``source`` in postings, treating null as empty."""
    return xxhash64(coalesce("source", lit("")))


def term_frequencies(
    docs: DataFrame, min_docs: int = 1, limits: IndexLimits = IndexLimits()
) -> DataFrame:
    """Return one row per (``lang``, ``term``) that occurs in at least ``min_docs`` documents.

    Each row has the ``doc_count``, the ``source_ids`` that use the term and their occurrence
    ``counts``. A term is a sequence of ASCII letters, which are lowercased, and any non-ASCII
    characters. A null text, language or source is treated as an empty string. Every input row
    counts as a document.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    shards = limits.shards or spark.sparkContext.defaultParallelism
    texts = docs.select(coalesce("lang", lit("")), source_id(), text_or_empty())
    pages = stored(
        texts.mapInArrow(partial(_spill_runs, limits, shards), _PAGE_SCHEMA),
        "term-runs",
    )
    task_no = shiftright("run_no", _SPILL_BITS)
    spill_no = col("run_no") % (1 << _SPILL_BITS)
    n_tasks, max_spills = (
        (last or 0) + 1 for last in pages.agg(F.max(task_no), F.max(spill_no)).first()
    )
    pages, last_run = (
        pages.withColumn("run_no", task_no * max_spills + spill_no),
        n_tasks * max_spills - 1,
    )
    while last_run:
        last_run //= limits.fan_in
        merge = partial(_merge_runs, limits.page_postings, 1 if last_run else min_docs)
        grouped = pages.withColumn("run_no", floor_div(col("run_no"), limits.fan_in))
        pages = stream_groups(
            grouped, _PAGE_SCHEMA.names[:3], ["first_term"], merge, _PAGE_SCHEMA, 1
        )
    frequencies = stored(pages, "term-pages").mapInArrow(
        _unpack_pages, _FREQUENCY_SCHEMA
    )
    frequent_terms = frequencies.where(col("doc_count") >= min_docs)
    return frequent_terms.withColumn("term", col("term").cast(STRING))


class _PostingsBlock:
    """In-memory postings buffer. Terms and (language, source) groups get ids in insertion order."""

    def __init__(self) -> None:
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.groups: dict[tuple[str, int], int] = defaultdict(count().__next__)
        self.parts: list[tuple[np.ndarray, ...]] = []

    def __len__(self) -> int:
        return sum(len(keys) for keys, _, _ in self.parts)

    def add(self, langs: pa.Array, source_ids: pa.Array, texts: pa.Array) -> None:
        """Add a batch of rows, counting occurrences and documents per term and group."""
        words = pc.ascii_split_whitespace(_folded(texts))
        is_term = pc.greater(pc.binary_length(words.flatten()), 0)
        row_indices = pc.list_parent_indices(words).filter(is_term).to_numpy()
        encoded_terms = (
            words.flatten().filter(is_term).view(pa.large_binary()).dictionary_encode()
        )
        if not len(encoded_terms):
            return
        terms = encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        term_ids = np.fromiter(map(self.terms.__getitem__, terms), np.int64)
        groups = zip(
            langs.to_numpy(zero_copy_only=False), source_ids.to_numpy().tolist()
        )
        group_ids = np.fromiter(map(self.groups.__getitem__, groups), np.int64)

        term_row_keys = (
            term_ids[encoded_terms.indices.to_numpy()] << _GROUP_BITS | row_indices
        )
        term_row_keys, counts = np.unique(term_row_keys, return_counts=True)
        row_indices = term_row_keys & (1 << _GROUP_BITS) - 1
        keys = term_row_keys - row_indices + group_ids[row_indices]
        self.parts.append(_sum_by_key(keys, counts, np.ones_like(counts)))

    def compact(self) -> None:
        """Merge postings that share a key across batches by summing their counts."""
        self.parts = [_sum_by_key(*map(np.concatenate, zip(*self.parts)))]

    def pages(self, shards: int, page_postings: int) -> Iterator[tuple]:
        """Sort the block and yield the language, shard, first term and content of each page."""
        self.compact()
        ((keys, counts, doc_counts),) = self.parts
        terms = pa.array(self.terms, pa.large_binary())
        group_ids = keys & (1 << _GROUP_BITS) - 1
        shard_ids = (
            np.fromiter(map(xxhash.xxh32_intdigest, self.terms), np.int64) % shards
        )
        term_order = pc.sort_indices(terms).to_numpy()
        term_order = term_order[np.argsort(shard_ids[term_order], kind="stable")]
        langs, source_ids = zip(*self.groups)
        langs, lang_ids = np.unique(np.array(langs, object), return_inverse=True)

        sort_keys = (
            lang_ids[group_ids] * len(terms)
            + np.argsort(term_order)[keys >> _GROUP_BITS]
        )
        order = np.argsort(sort_keys)
        postings = np.rec.fromarrays(
            [np.array(source_ids)[group_ids], counts], dtype=_POSTING_DTYPE
        )[order]
        starts = run_starts(sort_keys[order])
        entry_langs, ranks = np.divmod(sort_keys[order[starts]], len(terms))
        entry_terms = term_order[ranks]
        entry_doc_counts = np.add.reduceat(doc_counts[order], starts)
        entry_shards = shard_ids[entry_terms]
        posting_offsets = np.append(starts, len(order))

        vocabulary = np.array(list(self.terms), object)
        shard_starts = run_starts(entry_langs * shards + entry_shards)
        page_bounds = [
            *np.union1d(shard_starts, run_starts(starts // page_postings)),
            len(starts),
        ]
        for start, stop in zip(page_bounds, page_bounds[1:]):
            content = _pack_page(
                vocabulary[entry_terms[start:stop]],
                entry_doc_counts[start:stop],
                np.diff(posting_offsets[start : stop + 1]),
                postings[posting_offsets[start] : posting_offsets[stop]],
            )
            yield langs[entry_langs[start]], entry_shards[start], *content


def _folded(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace every other ASCII character with a space."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_CASE_FOLD_TABLE)),
    ]
    return pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)


def _sum_by_key(keys: np.ndarray, *measures: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order and the per-key sums of each measure."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(values[order], starts) for values in measures
    )


def _pack_page(
    terms: np.ndarray | list[bytes], *arrays: np.ndarray
) -> tuple[bytes, ...]:
    return terms[0], b" ".join(terms), *(array.tobytes() for array in arrays)


def _spill_runs(
    limits: IndexLimits, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_blocks() -> Iterator[_PostingsBlock]:
        block = _PostingsBlock()
        for batch in batches:
            block.add(*batch.columns)
            if len(block) >= limits.block_postings:
                block.compact()
                if 2 * len(block) >= limits.block_postings:
                    yield block
                    block = _PostingsBlock()
        if len(block):
            yield block

    task_context = TaskContext.get()
    schema = to_arrow_schema(_PAGE_SCHEMA)
    for spill_no, block in enumerate(iter_blocks()):
        run_no = task_context.partitionId() << _SPILL_BITS | spill_no
        for lang, shard, *content in block.pages(shards, limits.page_postings):
            page = lang, shard, run_no, *content
            yield pa.record_batch([[value] for value in page], schema=schema)


def _merge_runs(
    page_postings: int, min_docs: int, key: tuple, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Merge sorted runs into one, dropping terms found in fewer than ``min_docs`` documents."""
    page: list[Entry] = []
    remaining_bytes = page_postings * _POSTING_DTYPE.itemsize
    for term, term_entries in groupby(_iter_sorted_entries(pages), itemgetter(0)):
        _, doc_counts, postings = zip(*term_entries)
        if sum(doc_counts) >= min_docs:
            page.append((term, sum(doc_counts), b"".join(postings)))
            remaining_bytes -= len(page[-1][2])
        if remaining_bytes <= 0:
            yield *key, *_aggregate_entries(page)
            page = []
            remaining_bytes = page_postings * _POSTING_DTYPE.itemsize
    if page:
        yield *key, *_aggregate_entries(page)


def _iter_sorted_entries(pages: Iterable[tuple]) -> Iterator[Entry]:
    """Yield entries in term order from the interleaved pages of several sorted runs.

    ``pages`` must be sorted by first term. A page is pushed onto the heap only when the merge
    reaches it, so the heap holds at most one page per run.
    """
    heap: list[tuple[Entry, int, Iterator[Entry]]] = []

    def drain(stop_term: bytes | None) -> Iterator[Entry]:
        while heap and (stop_term is None or heap[0][0][0] < stop_term):
            entry, page_no, remaining_entries = heap[0]
            yield entry
            if next_entry := next(remaining_entries, None):
                heapq.heapreplace(heap, (next_entry, page_no, remaining_entries))
            else:
                heapq.heappop(heap)

    for page_no, page in enumerate(pages):
        yield from drain(page.first_term)
        offsets = lengths_to_offsets(
            np.frombuffer(page.posting_counts, "<i8") * _POSTING_DTYPE.itemsize
        ).tolist()
        postings = map(page.postings.__getitem__, map(slice, offsets, offsets[1:]))
        doc_counts = np.frombuffer(page.doc_counts, "<i8").tolist()
        entries = zip(page.terms.split(b" "), doc_counts, postings)
        heapq.heappush(heap, (next(entries), page_no, entries))
    yield from drain(None)


def _aggregate_entries(entries: list[Entry]) -> tuple[bytes, ...]:
    """Pack ``entries`` into a page, summing postings by term and source."""
    terms, doc_counts, packed = zip(*entries)
    postings = np.frombuffer(b"".join(packed), _POSTING_DTYPE)
    source_ids, source_indices = np.unique(postings["source_id"], return_inverse=True)
    term_indices = np.repeat(
        np.arange(len(terms)), [len(blob) // _POSTING_DTYPE.itemsize for blob in packed]
    )
    keys, counts = _sum_by_key(
        term_indices * len(source_ids) + source_indices, postings["count"]
    )
    term_indices, source_indices = np.divmod(keys, len(source_ids))
    summed = np.rec.fromarrays(
        [source_ids[source_indices], counts], dtype=_POSTING_DTYPE
    )
    return _pack_page(terms, np.array(doc_counts), np.bincount(term_indices), summed)


def _unpack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_FREQUENCY_SCHEMA)
    for page in (page for batch in batches for page in batch.to_pylist()):
        terms, postings = page["terms"].split(b" "), np.frombuffer(
            page["postings"], _POSTING_DTYPE
        )
        offsets = lengths_to_offsets(np.frombuffer(page["posting_counts"], "<i8"))
        posting_columns = [
            to_lists(postings[name].copy(), offsets) for name in _POSTING_DTYPE.names
        ]
        langs = [page["lang"]] * len(terms)
        doc_counts = np.frombuffer(page["doc_counts"], "<i8")
        yield pa.record_batch(
            [langs, terms, doc_counts, *posting_columns], schema=schema
        )
