"""Exact copies by Grace hashing: texts are partitioned until each bucket fits in memory.

A task that reads documents first merges the copies it meets itself, so a text
that a third of all rows share travels once per task and table, not once per
row.  The merged texts are dealt into buckets by hash.  A bucket keeps its texts
in an open-addressing hash table, a Python dict, which compares complete keys.
What no longer fits is written out and dealt again by another hash, until
nothing is left.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import table_path, write_and_read

TABLE_BYTES = 64 << 20  # texts that a hash table holds
ENTRY_BYTES = 200  # what an entry takes beside its text
ROWS = 10_000  # result rows handed over at a time

# A document points to the first of its text in the same table.  A text comes
# with that first row, the number of rows, and the document that stays.
MARKED = "row long, first long, doc_id long, text binary, size long, copies long, keep_id long, keep_row long"
MATCHED = "first long, keep_id long, keep_row long, group_size long, text_sha256 string, text binary, size long, copies long"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _order(doc_id: int | None, row: int) -> tuple:
    """Order in which documents of equal text stay: largest doc_id, null before all, then the later row."""
    return doc_id is not None, doc_id or 0, row


def merge_copies(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Every document with the row of an equal text, and each distinct text that a task met, once per table."""
    schema = _arrow_schema(MARKED)

    def texts(table: dict[bytes, list]) -> pa.RecordBatch:
        rows = [(None, first, None, text, len(text), n, best[1] if best[0] else None, best[2])
                for text, (first, n, best) in table.items()]
        return _batch(rows, schema)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, table, held = TaskContext.get().partitionId() << 33, {}, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                entry = table.get(text)
                if entry is None:
                    if held > table_bytes:
                        yield texts(table)
                        table, held = {}, 0
                    entry = table[text] = [row, 0, _order(doc_id, row)]
                    held += len(text) + ENTRY_BYTES
                entry[1] += 1
                entry[2] = max(entry[2], _order(doc_id, row))
                rows.append((row, entry[0], doc_id, None, None, None, None, None))
                row += 1
            if rows:
                yield _batch(rows, schema)
        if table:
            yield texts(table)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(mark, MARKED)


def match_bucket(texts: DataFrame, table_bytes: int) -> DataFrame:
    """Results of the texts that fit in their bucket's table; the others come back with their text."""
    schema = _arrow_schema(MATCHED)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            left = []
            for first, text, n, keep_id, keep_row in zip(
                batch["first"].to_pylist(), batch["text"], *(batch[c].to_pylist() for c in ("copies", "keep_id", "keep_row"))
            ):
                text = text.as_py()
                entry = table.get(text)
                if entry is None:
                    if held > table_bytes:  # a text left out here is left out each time it comes
                        left.append((first, keep_id, keep_row, None, None, text, len(text), n))
                        continue
                    entry = table[text] = [[], 0, _order(keep_id, keep_row)]
                    held += len(text) + ENTRY_BYTES
                entry[0].append(first)
                entry[1] += n
                entry[2] = max(entry[2], _order(keep_id, keep_row))
            if left:
                yield _batch(left, schema)
        rows = []
        for text, (firsts, n, (known, keep_id, keep_row)) in table.items():
            found = (keep_id if known else None, keep_row, n, hashlib.sha256(text).hexdigest(), None, None, None)
            for first in firsts:
                rows.append((first, *found))
                if len(rows) == ROWS:
                    yield _batch(rows, schema)
                    rows = []
        if rows:
            yield _batch(rows, schema)

    return texts.select("first", "text", "copies", "keep_id", "keep_row").mapInArrow(match, MATCHED)


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents are copies if their texts are identical, unchanged; a null text
    counts as empty.  Of each group the document with the largest ``doc_id``
    stays, and ``keep_id`` names it.  Repeated rows count as documents of their
    own, of which one stays at most.  A document without doc_id stays only if no
    copy has one; ``keep_id`` is then null.
    """
    spark = docs.sparkSession
    folder = table_path(spark, "exact_copies", uuid.uuid4().hex)
    marked = write_and_read(merge_copies(docs, table_bytes), f"{folder}/marked")
    texts, matched = marked.where("row is null"), []
    while left := texts.agg(F.sum(F.col("size") + ENTRY_BYTES)).first()[0]:
        deal = F.xxhash64("text", F.lit(len(matched)))
        dealt = texts.repartition(2 * left // table_bytes + 1, deal)
        result = write_and_read(match_bucket(dealt, table_bytes), f"{folder}/matched_{len(matched)}")
        matched.append(result.where("text is null"))
        texts = result.where("text is not null")
    found = reduce(DataFrame.union, matched) if matched else match_bucket(texts, table_bytes)
    documents = marked.where("row is not null").select("row", "first", "doc_id")
    joined = documents.join(found.select("first", "keep_id", "keep_row", "group_size", "text_sha256"), "first")
    kept = (F.col("row") == F.col("keep_row")).alias("kept")
    return joined.select("doc_id", "keep_id", "group_size", kept, "text_sha256")
