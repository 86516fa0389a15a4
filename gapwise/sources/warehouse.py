"""Written tables that can be replaced while others read them.

Each write goes to a folder of its own. Only when it is complete does a note in the table's log name the folders that make up the
new version; so a stop at any point leaves the version before it readable, and a frame that was opened earlier keeps its files.
Old folders aren't removed here: how long they are kept is for the owner of the warehouse to decide.

A table can be written in parts, such as one for each indicator. Replacing some of them leaves the folders of the others in place.
What is measured while a version is written (its number of rows, or violations of rules) is kept in the log.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapwise.session import last_note, write_note

LOG = "_versions"
PART = "_part"
WHOLE = ""


@dataclass(frozen=True)
class Version:
    """One state of a table: its folders by part, what it was made from, and what was measured while writing it."""

    schema: dict
    folders: dict[str, str]
    stamp: str = ""
    measures: dict = field(default_factory=dict)
    number: int = 0

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]

    def made_from(self, stamp: str) -> Version:
        """The same rows, known to be what another input gives."""
        return replace(self, stamp=stamp)


def part_of(*columns: Column | str) -> Column:
    """The name of the part for some values: safe in a path, whatever the values are."""
    shown = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\x00")) for c in columns]
    return F.concat(F.lit("p"), F.md5(F.concat_ws("\x1f", *shown)))


def part_name(*values: str) -> str:
    """The part that ``part_of`` gives for these values."""
    return "p" + hashlib.md5("\x1f".join(values).encode()).hexdigest()


class Warehouse:
    """The tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def newest(self, name: str, stamp: str | None = None) -> Version | None:
        """The table's newest version, if there is one and, with ``stamp``, if it was made from that."""
        told = last_note(self.spark, f"{self.root}/{name}/{LOG}")
        found = Version(**json.loads(told)) if told else None
        return found if found and stamp in (None, found.stamp) else None

    def open(self, version: Version, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version, or of those of its parts that are named."""
        schema = StructType.fromJson(version.schema)
        chosen = version.folders if parts is None else {p: version.folders[p] for p in parts if p in version.folders}
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in chosen.values()))

    def read(self, name: str) -> DataFrame | None:
        """The newest version's rows, or None when nothing has been written."""
        version = self.newest(name)
        return None if version is None else self.open(version)

    def write(self, name: str, df: DataFrame, stamp: str = "", measures: Iterable[Column] = ()) -> Version:
        """Replace the whole table. ``measures`` are aggregates of its rows, taken as these are written."""
        folder = self._new_folder(name)
        measured = self._measured(df, measures, lambda rows: rows.write.parquet(f"{self.root}/{folder}"))
        return self.switch(name, Version(df.schema.jsonValue(), {WHOLE: folder}, stamp, measured))

    def write_parts(
        self, name: str, df: DataFrame, part: Column, stamp: str = "", measures: Iterable[Column] = (), onto: Version | None = None,
        dealt: bool = False,
    ) -> Version:
        """Replace the parts that ``df`` has rows of; the others are those of the version ``onto``, if given.

        ``part`` names a row's part, in letters, digits and hyphens. ``measures`` cover the rows written. A part with many rows
        is written by several tasks. Rows that are ``dealt`` out by part already are written where they are.
        """
        folder = self._new_folder(name)
        rows = df.withColumn(PART, part)
        rows = rows if dealt else rows.hint("rebalance", PART)
        measured = self._measured(rows, measures, lambda rows: rows.write.partitionBy(PART).parquet(f"{self.root}/{folder}"))
        found = self.spark.read.schema(f"{PART} string").parquet(f"{self.root}/{folder}").distinct().collect()
        folders = {row[PART]: f"{folder}/{PART}={row[PART]}" for row in found}
        return self.switch(name, Version(df.schema.jsonValue(), (onto.folders if onto else {}) | folders, stamp, measured))

    def switch(self, name: str, version: Version) -> Version:
        """Make a version, of this table or another one, the newest of the table."""
        before = self.newest(name)
        version = replace(version, number=before.number + 1 if before else 1)
        write_note(self.spark, f"{self.root}/{name}/{LOG}", f"{version.number:012d}-{uuid.uuid4().hex}.json", json.dumps(asdict(version)))
        return version

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/data-{uuid.uuid4().hex}"

    @staticmethod
    def _measured(df: DataFrame, measures: Iterable[Column], write: Callable[[DataFrame], None]) -> dict:
        observed = Observation()
        write(df.observe(observed, F.count(F.lit(1)).alias("row_count"), *measures))
        return observed.get
