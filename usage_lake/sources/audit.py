"""The stored audit table: Snappy Parquet in a folder that holds nothing else.

Every run appends its own sub-folder (``run=<label>-<id>`` for batch runs,
``stream_batch=<n>`` for micro-batches, where a replayed batch overwrites only its
own files). Appends need no coordination with each other or with a merge.

A merge writes one folder per event date below ``_merged`` and then commits a list in
``_merges``: the folder of each date, and the appended folders whose rows these now hold.
Readers take the last list and every appended folder that it doesn't name, so they see
all of a merge or nothing of it, and rows appended while it ran are kept.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ..schemas import AUDIT_COLUMNS, AUDIT_SCHEMA
from .files import current_path, file_system


class AuditFiles(NamedTuple):
    """What the audit table consists of at one moment."""

    root: str
    merges: int  # how many merges were committed
    dates: dict[str, str]  # the merged folder of each event date
    merged: frozenset[str]  # names of appended files and folders that the dates hold
    appended: list[str]  # names of those that they don't hold yet


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path, _ = file_system(spark, folder)
    found = (st.getPath().getName() for st in fs.listStatus(path)) if fs.exists(path) else ()
    return sorted(name for name in found if name[0] not in "._")


def _last_merge(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and list of the last committed merge; a list that was not written to its end doesn't count."""
    for name in reversed(_names(spark, f"{root}/_merges")):
        fs, path, jvm = file_system(spark, f"{root}/_merges/{name}")
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("\n"):
            return int(name), json.loads(text)
    return 0, {"dates": {}, "merged": []}


def audit_files(spark: SparkSession, target: str) -> AuditFiles:
    """The table's present files. An absent table has none."""
    root = current_path(spark, target).rstrip("/")
    # Appended folders are listed first: one that a merge takes up meanwhile is then in its list.
    names = _names(spark, root)
    number, last = _last_merge(spark, root)
    merged = frozenset(last["merged"])
    return AuditFiles(root, number, last["dates"], merged, [n for n in names if n not in merged])


def finished(spark: SparkSession, files: AuditFiles) -> list[str]:
    """The appended folders whose run has written all of its files."""
    fs, _, jvm = file_system(spark, files.root)
    return [n for n in files.appended if not n.startswith("run=") or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{files.root}/{n}/_SUCCESS"))]


def read_audit_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """The rows of some of the table's files and folders."""
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)


def commit_merge(spark: SparkSession, before: AuditFiles, taken: Iterable[str], rewritten: Iterable[str], folder: str) -> None:
    """Let the dates in ``folder`` replace the dates ``rewritten`` and the appended folders ``taken``.

    Fails, and changes nothing, if another merge was committed since ``before`` was read.
    """
    dates = {d: path for d, path in before.dates.items() if d not in set(rewritten)}
    dates |= {name.partition("=")[2]: f"{folder}/{name}" for name in _names(spark, f"{before.root}/{folder}")}
    text = json.dumps({"dates": dates, "merged": sorted({*before.merged, *taken})}) + "\n"
    fs, path, _ = file_system(spark, f"{before.root}/_merges/{before.merges + 1:010d}")
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_audit(rows: DataFrame, target: str, label: str = "run") -> DataFrame:
    """Append shaped audit rows as Snappy Parquet in a new run folder and return them,
    read back from that folder.

    A rebalance before the write lets adaptive execution size the output files,
    so hourly runs do not leave one small file per input split.
    """
    folder = f"{current_path(rows.sparkSession, target).rstrip('/')}/run={label}-{uuid.uuid4().hex[:12]}"
    rows.select(*AUDIT_COLUMNS).hint("rebalance").write.mode("error").option("compression", "snappy").parquet(folder)
    return rows.sparkSession.read.schema(AUDIT_SCHEMA).parquet(folder)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """All stored audit rows, repeats included; an absent table reads as empty."""
    files = audit_files(spark, path)
    return read_audit_files(spark, (f"{files.root}/{name}" for name in (*files.dates.values(), *files.appended)))
