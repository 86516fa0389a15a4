"""Writing envelope files: one indented JSON document for each fetch of an indicator, ``<run_date>/<source>/<indicator>.json``.

The files are written by a Spark data source. Tasks write to a staging folder of the job; only when all of them are done are the files
moved to their places. A job that fails removes its staging folder, so it leaves no file behind and the old ones stay.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from gapwise.sources.snapshots import raw_records
from gapwise.sources.tables import SnapshotStore

FORMAT = "gapwise_envelopes"
HEAD = ["source", "indicator_code", "indicator_name", "ingested_at", "row_count"]
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[][{},:]|[^][{},:"\s]+')


def indented(record: str, level: int) -> str:
    """A JSON text with each field and element on a line of its own, two spaces a level.

    Only white space and the escapes in strings change; numbers stay as they are written, and so do fields that come twice.
    """
    out, before = [], ""
    for token in _TOKEN.findall(record):
        if token in "]}":
            level -= 1
            out.append("" if before in ("[", "{") else "\n" + "  " * level)
        elif before in ("[", "{", ","):
            out.append("\n" + "  " * level)
        if token in "[{":
            level += 1
        out.append(": " if token == ":" else json.dumps(json.loads(token, strict=False)) if token[0] == '"' else token)
        before = token
    return "".join(out)


def indented_record(record: str) -> str:
    """``indented`` for an element of ``rows``, much faster for an object of plain values in the usual spacing."""
    fields = json.loads(record, strict=False)
    if type(fields) is dict and fields and not any(type(value) in (dict, list) for value in fields.values()):
        # Written again in its own spacing, the record must come out as it was; else a number or a repeated field would change.
        spacing = (", ", ": ") if '": ' in record else (",", ":")
        if json.dumps(fields, ensure_ascii="\\u" in record, separators=spacing) == record:
            return "{\n      " + json.dumps(fields, separators=(",\n      ", ": "))[1:-1] + "\n    }"
    return indented(record, 2)


def document(head: dict, records: Iterator[str] | None) -> Iterator[str]:
    """The text of an envelope, piece by piece; without records it has no ``rows``."""
    yield indented(json.dumps(head), 0)[:-2]
    if records is not None:
        first = next(records, None)
        yield ',\n  "rows": ['
        if first is not None:
            yield "\n    " + indented_record(first)
            for record in records:
                yield ",\n    " + indented_record(record)
            yield "\n  "
        yield "]"
    yield "\n}"


@dataclass
class Written(WriterCommitMessage):
    """The staged files of a task, by the place each one belongs in."""

    files: dict[str, str]


class EnvelopeFiles(DataSource):
    """A sink for rows of :func:`envelope_rows` less their position, each envelope's together and in order."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _EnvelopeWriter(self.options["path"])


class _EnvelopeWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = re.sub("^file:/+", "/", root.rstrip("/"))
        self.staging = f"{self.root}/.staging-{uuid.uuid4().hex}"

    def _files(self, path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(path)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files = {}
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (path, has_rows, *head), group in groupby(rows, key=lambda row: row[:-1]):
            records = (record for *_, record in group if record is not None) if has_rows else None
            store, staged = self._files(f"{self.staging}/{uuid.uuid4().hex}")
            store.create_dir(staged.rsplit("/", 1)[0])
            with store.open_output_stream(staged) as out:
                for text in document(dict(zip(HEAD, head)), records):
                    out.write(text.encode("ascii"))
            files[path] = staged
        return Written(files)

    def commit(self, messages: list[Written]) -> None:
        store, root = self._files(self.root)
        for path, staged in (file for message in messages if message for file in message.files.items()):
            store.create_dir(f"{root}/{path}".rsplit("/", 1)[0])
            store.move(staged, f"{root}/{path}")
        self._remove_staging()

    def abort(self, messages: list[Written]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        """The job's own staging folder, which has a new name for each job."""
        store, staging = self._files(self.staging)
        if store.get_file_info(staging).type == fs.FileType.Directory:
            store.delete_dir(staging)


def envelope_rows(store: SnapshotStore) -> DataFrame:
    """Every envelope's fields with each of its records, or once with none."""
    key = ["run_date", "source", "indicator_name"]
    records = raw_records(store).select(*key, "row_pos", "record")
    counts = records.groupBy(*key).agg(F.count(F.lit(1)).alias("_records"))
    listed = store.snapshot_files.join(counts, key, "left")
    kept = F.when(F.col("has_rows"), F.col("_records"))
    rows = listed.withColumn("row_count", F.coalesce(kept, F.lit(0).cast("bigint"))).join(records, key, "left")
    return rows.select("path", "has_rows", *HEAD, "record", "row_pos")


def write_envelope_files(store: SnapshotStore, root: str) -> None:
    """Write each envelope of a store to its place in the folder tree at ``root``, replacing the file there.

    An envelope's records pass through one task, which doesn't hold them. ``root`` must be writable by every executor.
    """
    store.spark.dataSource.register(EnvelopeFiles)
    rows = envelope_rows(store).repartition("path").sortWithinPartitions("path", "row_pos").drop("row_pos")
    rows.write.format(FORMAT).mode("append").save(root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """(path, document): the text of every envelope file under ``root``, with its place in the tree."""
    texts = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    place = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r"[^/]+/[^/]+/[^/]+$", 0)
    return texts.select(place.alias("path"), F.col("value").alias("document"))
