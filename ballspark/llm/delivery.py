"""Join findings to their documents without shuffling the texts or using a broadcast.

Findings are small relative to the texts, but they grow with the corpus, so they are co-partitioned with the texts:
a scan of the keys records each document's partition ID, the findings are written to shared storage partitioned by
that ID, and each task of the final scan reads only its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from ballspark.checkpoints import new_scratch_dir
from ballspark.llm.documents import DOC_KEY, key_columns
from ballspark.llm.storage import shuffle_cleanup_enabled, resolve_filesystem
from ballspark.llm.texts import text_bytes

PARTITION_COLUMN = "partition"

# Takes a batch of binary texts and their findings, and returns the rewritten bytes of each text.
RewriteFn = Callable[[pa.Array, pa.StructArray], pa.Array]


def join_findings(
    docs: DataFrame, findings: DataFrame, column: str, rewrite: RewriteFn | None = None
) -> DataFrame:
    """Left-join ``findings``, which has at most one row per key, to ``docs`` as a struct named ``column``.

    If ``rewrite`` is given, the struct also holds the transformed text in the field ``rewritten``. Rewriting in a
    separate step would require a second Python worker per task.

    Keys of documents without findings are written too, so a task can detect a row that changed partition between
    the two scans and fall back to searching all files. The fallback is correct but slow, so materialize any input
    that is produced by a shuffle.
    """
    scratch_dir = new_scratch_dir(docs.sparkSession, "findings")
    doc_keys = docs.select(
        *key_columns(), F.spark_partition_id().alias(PARTITION_COLUMN)
    ).distinct()
    joined = doc_keys.join(
        findings.select(*DOC_KEY, F.struct("*").alias("found")).hint("merge"),
        list(DOC_KEY),
        "left",
    )
    with shuffle_cleanup_enabled(docs.sparkSession):
        joined.repartition(PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(scratch_dir)
    schema = joined.drop(PARTITION_COLUMN).schema.toNullable()

    def read_tables(uri: str) -> Iterator[pa.Table]:
        filesystem, path = resolve_filesystem(uri)
        yield (empty_table := to_arrow_schema(schema).empty_table())
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        ):
            if entry.extension == "parquet":
                with filesystem.open_input_file(entry.path) as file:
                    yield pq.ParquetFile(file).read(use_threads=False).cast(
                        empty_table.schema
                    )

    extra_fields = [StructField("rewritten", BinaryType())] if rewrite else []

    @F.arrow_udf(StructType([*schema["found"].dataType, *extra_fields]))
    def lookup_findings(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_partition = lru_cache(1)(
            lambda pid: pa.concat_tables(
                read_tables(f"{scratch_dir}/{PARTITION_COLUMN}={pid}")
            )
        )
        for partition_ids, *key_arrays, texts in batches:
            lookup = load_partition(partition_ids[0].as_py())
            batch_keys = _pack_keys(pa.table(key_arrays, DOC_KEY))
            if len(
                missing_keys := batch_keys.filter(
                    pc.invert(pc.is_in(batch_keys, _pack_keys(lookup)))
                )
            ):
                fallback = (
                    table.filter(pc.is_in(_pack_keys(table), missing_keys))
                    for table in read_tables(scratch_dir)
                )
                lookup = pa.concat_tables([lookup, *fallback])
            matches = (
                lookup["found"]
                .take(pc.index_in(batch_keys, _pack_keys(lookup)))
                .combine_chunks()
            )
            yield _with_rewritten_text(matches, texts, rewrite) if rewrite else matches
            pa.default_memory_pool().release_unused()

    tagged_docs = docs.withColumn(column, F.spark_partition_id())
    texts = text_bytes("text" if rewrite else F.lit(""))
    return tagged_docs.withColumn(
        column, lookup_findings.asNondeterministic()(column, *key_columns(), texts)
    )


def _with_rewritten_text(
    matches: pa.StructArray, texts: pa.Array, rewrite: RewriteFn
) -> pa.StructArray:
    has_findings = matches.is_valid().to_numpy(zero_copy_only=False)
    findings = matches.drop_null()
    rewritten = (
        rewrite(texts.filter(has_findings), findings)
        if len(findings)
        else pa.array([], pa.binary())
    )
    extended = pa.StructArray.from_arrays(
        [*findings.flatten(), rewritten], [*matches.type.names, "rewritten"]
    )
    return extended.take(pa.array(np.cumsum(has_findings) - 1, mask=~has_findings))


def _pack_keys(table: pa.Table) -> pa.Array:
    keys = np.column_stack([table[field].to_numpy() for field in DOC_KEY])
    return pa.Array.from_buffers(
        pa.binary(keys.itemsize * len(DOC_KEY)), len(keys), [None, pa.py_buffer(keys)]
    )
