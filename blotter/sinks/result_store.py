"""A store of named result tables, reached by format name and options alone.

    ResultStore.register(spark)
    df.write.format("result_store").options(store="/shared/results", table="type_counts").mode("overwrite").save()
    spark.read.format("result_store").options(store="/shared/results", table="type_counts").load()

Tasks write their rows to new files.  Once all are done, one small list names
the files of the new version; readers follow the newest list.  So a write
that fails, or a task that runs twice, leaves nothing that a reader can see.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType


class _Table:
    """The folder of one named table: ``files`` with the rows and ``versions`` with the lists of current files."""

    def __init__(self, options: dict[str, str]):
        missing = [o for o in ("store", "table") if not options.get(o)]
        if missing:
            raise ValueError(f"the result store needs the option {' and '.join(missing)}")
        name = options["table"]
        if name in (".", "..") or "/" in name:
            raise ValueError(f"not a table name: {name}")
        self.uri = f"{options['store'].rstrip('/')}/{name}"

    def open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def versions(self) -> list[str]:
        """Paths of the complete lists, oldest first."""
        files, folder = self.open()
        found = files.get_file_info(fs.FileSelector(f"{folder}/versions", allow_not_found=True))
        return sorted(f.path for f in found if f.path.endswith(".json"))

    def current(self) -> dict:
        versions = self.versions()
        if not versions:
            raise ValueError(f"no table at {self.uri}")
        with self.open()[0].open_input_stream(versions[-1]) as stream:
            return json.loads(stream.read())


@dataclass
class _Written(WriterCommitMessage):
    file: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, table: _Table, schema: StructType):
        self.table, self.schema = table, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written | None:
        files, folder = self.table.open()
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        files.create_dir(f"{folder}/files")
        for batch in iterator:
            writer = writer or pq.ParquetWriter(f"{folder}/files/{name}", batch.schema, filesystem=files)
            writer.write_batch(batch)
        if writer:
            writer.close()
        return _Written(name if writer else "")

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = self.table.open()
        listed = {"schema": self.schema, "files": [m.file for m in messages if m and m.file]}
        versions = self.table.versions()
        number = int(versions[-1].rsplit("/", 1)[-1].removesuffix(".json")) + 1 if versions else 0
        files.create_dir(f"{folder}/versions")
        # The list is written aside and renamed, so that a reader meets a whole one or none.
        aside = f"{folder}/versions/{uuid.uuid4().hex}.part"
        with files.open_output_stream(aside) as stream:
            stream.write(json.dumps(listed).encode())
        files.move(aside, f"{folder}/versions/{number:012d}.json")

    def abort(self, messages: list[_Written | None]) -> None:
        """Nothing to undo: no list names the files written."""


@dataclass
class _File(InputPartition):
    name: str


class _Reader(DataSourceReader):
    def __init__(self, table: _Table):
        self.table, self.names = table, table.current()["files"]

    def partitions(self) -> list[_File]:
        return [_File(name) for name in self.names] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if partition.name:
            files, folder = self.table.open()
            with files.open_input_file(f"{folder}/files/{partition.name}") as file:
                yield from pq.ParquetFile(file).iter_batches()


class ResultStore(DataSource):
    """Options: ``store``, a folder that all machines share, and ``table``.  A write replaces the table whole."""

    @classmethod
    def name(cls) -> str:
        return "result_store"

    @classmethod
    def register(cls, spark: SparkSession) -> None:
        spark.dataSource.register(cls)

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(_Table(self.options).current()["schema"]))

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(_Table(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        if not overwrite:
            raise ValueError("the result store replaces tables whole; use mode overwrite")
        return _Writer(_Table(self.options), schema)
