"""Exactly-once ingestion of raw files into typed tables.

A load writes three tables under its output folder: the typed rows, a ``quarantine`` table of
rejected lines, and a ``files`` ledger. The ledger entry is written first and records which files
belong to the load, so the next run can complete an interrupted load, and a file that is already
in the ledger is never loaded again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.operators.partitioning import lookup_join
from ballspark.sources.lines import (
    filter_accepted_lines,
    raise_on_rejected_lines,
    filter_rejected_lines,
    clear_accepted_text,
)
from ballspark.sources.outputs import AppendTable
from ballspark.sources.point_files import numbered_points
from ballspark.sources.transactions import numbered_transactions

TRANSACTIONS_SCHEMA = "file_name string, line_no bigint, product_id string, quantity int, customer_id bigint, country string"
POINTS_SCHEMA = "file_name string, point_no bigint, coords array<double>"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


def load_transactions(
    lines: DataFrame,
    output: str,
    strict: bool = False,
    header: bool = False,
    quote: str | None = None,
) -> DataFrame:
    """Append new transaction files to ``output/transactions``. If ``strict``, a malformed line fails the load."""
    table = AppendTable(
        lines.sparkSession, f"{output}/transactions", TRANSACTIONS_SCHEMA
    )
    return _load_new_files(
        lines,
        output,
        table,
        partial(numbered_transactions, header=header, quote=quote),
        strict,
    )


def load_points(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Append new point files to ``output/points``. If ``strict``, a malformed line fails the load."""
    table = AppendTable(lines.sparkSession, f"{output}/points", POINTS_SCHEMA)
    return _load_new_files(lines, output, table, numbered_points, strict)


def _load_new_files(
    lines: DataFrame,
    output: str,
    table: AppendTable,
    parse: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> DataFrame:
    ledger = AppendTable(lines.sparkSession, f"{output}/files", "file_name string")
    quarantine = AppendTable(
        lines.sparkSession, f"{output}/quarantine", QUARANTINE_SCHEMA
    )

    def parse_files(files: DataFrame | None) -> DataFrame:
        selected_lines = (
            lines
            if files is None
            else lookup_join(lines, files.select("file_name"), ["file_name"], "semi")
        )
        rows = checkpoint(clear_accepted_text(parse(selected_lines)))
        if strict:
            raise_on_rejected_lines(rows)
        return rows

    def write_version(rows: DataFrame, version: int) -> None:
        quarantine.write(filter_rejected_lines(rows), version)
        table.write(
            filter_accepted_lines(rows).select(*StructType.fromDDL(table.schema).names),
            version,
        )

    ledger_versions = ledger.versions()
    if ledger_versions != table.versions():
        write_version(
            parse_files(ledger.read_versions(ledger_versions[-1:])), ledger_versions[-1]
        )
    new_files, n_new_files = checkpoint_with_count(
        lines.select("file_name").distinct().join(ledger.read(), "file_name", "anti")
    )
    if n_new_files:
        rows = parse_files(new_files if ledger_versions else None)
        ledger.write(new_files)
        write_version(rows, ledger.versions()[-1])
    return table.read()
