"""Table storage: versioned tables replaced at once, and an append-only bronze table.

A versioned table is a folder of immutable version folders plus a ``_versions`` log. A new
version is written in full and then committed by creating the next numbered log entry, an
atomic create-if-absent. Readers resolve the highest entry, so they see the old or the new
version, never a mix, and a failed write leaves the previous version readable. A version can
also be the one before plus a small folder of further rows.

The bronze table is append-only. Each append writes a chunk in a staging folder, including a
parquet ledger of the delivered files whose rows it holds, then renames the folder into
``chunks/``. The rename is the commit: an interrupted append leaves only an uncommitted
staging folder, never partial rows, and the ledgers tell a restarted job, through an anti
join, which files are already loaded. Data files can be replaced by others with the same or fewer
rows; the ledgers stay, so nothing is loaded again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventstrata.schemas import BRONZE_SCHEMA
from eventstrata.sinks.filesystem import HadoopFiles


# How long a log entry may stay empty before its writer counts as stopped.
COMMIT_SECONDS = 10


def settled_entry(files: HadoopFiles, log: str) -> int:
    """The number of a log's last entry, once its writer has filled it or had time to do so."""
    deadline = time.monotonic() + COMMIT_SECONDS
    while True:
        last = max((int(n) for n in files.list_names(log) if n.isdigit()), default=0)
        if not last or files.read_text(f"{log}/{last:012d}") or time.monotonic() > deadline:
            return last
        time.sleep(0.1)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFiles(spark)

    def _log(self) -> str:
        return f"{self.path}/_versions"

    def _entries(self) -> list[str]:
        return [n for n in self.files.list_names(self._log()) if n.isdigit()]

    def current(self) -> str | None:
        """Folders of the committed version, one a line, or None when the table has none yet."""
        for entry in sorted(self._entries(), key=int, reverse=True):
            version = self.files.read_text(f"{self._log()}/{entry}").strip()
            if version:  # a writer that stopped while committing leaves an empty entry
                return version
        return None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Table at {self.path} has no committed version")
        return self.spark.read.parquet(*version.split("\n"))

    def folders(self) -> list[str]:
        """The folder of the last full version, then those added to it since."""
        return (self.current() or "").split("\n")

    def replace(self, df: DataFrame, partitions: int | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version folder."""
        entries = self._entries()
        number = (max(int(e) for e in entries) + 1) if entries else 1
        version = f"{self.path}/v-{uuid.uuid4().hex}"
        out = df if partitions is None else df.repartition(partitions)
        out.write.parquet(version)
        self.files.mkdirs(self._log())
        if not self.files.create_exclusive(f"{self._log()}/{number:012d}", version):
            raise RuntimeError(f"Another writer committed version {number} of {self.path} first")
        return version


    def update(self, build: Callable[[], DataFrame]) -> str:
        """Commit what ``build`` returns as a new version; if another writer is first, build it again.

        A table built from all of another one is thus never older than the version it replaces.
        """
        self.files.mkdirs(self._log())
        while True:
            last, version = settled_entry(self.files, self._log()), f"{self.path}/v-{uuid.uuid4().hex}"
            build().write.parquet(version)
            if self.files.create_exclusive(f"{self._log()}/{last + 1:012d}", version):
                return version

    def extend(self, df: DataFrame) -> str:
        """Write ``df`` and commit a version that holds the current one's rows and these.

        Writers that extend a table at once all succeed, one after the other.
        """
        folder = f"{self.path}/v-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        self.files.mkdirs(self._log())
        while True:
            last = settled_entry(self.files, self._log())
            text = "\n".join([*(self.folders() if self.exists() else []), folder])
            if self.files.create_exclusive(f"{self._log()}/{last + 1:012d}", text):
                return folder


# Folder inside each bronze chunk listing the delivered files whose rows the chunk holds. Its
# leading underscore hides it from the parquet reader of the chunk's rows.
LEDGER = "_files"
LEDGER_SCHEMA = "file_id BIGINT"


class BronzeTable:
    """Append-only bronze rows: an optional base dataset plus committed chunks.

    ``schema`` names the columns to store and read; chunks may hold more than a reader asks for.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None, schema: StructType = BRONZE_SCHEMA):
        self.schema = schema
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.files = HadoopFiles(spark)

    def _chunks(self) -> str:
        return f"{self.path}/chunks"

    def chunk_paths(self) -> list[str]:
        return [f"{self._chunks()}/{n}" for n in self.files.list_names(self._chunks()) if not n.startswith((".", "_"))]

    def loaded_files(self) -> DataFrame:
        """Delivered file ids (one column, file_id) whose rows are committed in some chunk.

        Every chunk carries a parquet ledger of its files, so the answer is a distributed
        dataset however many files have been loaded; nothing is gathered on the driver.
        """
        ledgers = [f"{chunk}/{LEDGER}" for chunk in self.chunk_paths()]
        if not ledgers:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*ledgers)

    def append(self, files: DataFrame, file_ids: DataFrame, to_rows, before_commit=None) -> bool:
        """Append the rows of the files listed in ``file_ids`` as one chunk.

        The ledger of files is written first. A semi join against it selects from ``files``, and
        ``to_rows`` turns those into bronze rows, so a chunk holds exactly the rows of the files
        its ledger names and other files' records are never unfolded.
        ``before_commit`` is called after the staging folder is complete and before it is
        renamed into the table; a stop at that point leaves the table unchanged. Returns False
        when there is nothing to append.
        """
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        file_ids.select(F.col("file_id").cast("bigint")).distinct().write.parquet(f"{staging}/{LEDGER}")
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{staging}/{LEDGER}")
        if ledger.isEmpty():
            return False
        chunk_rows = to_rows(files.join(ledger, ["file_id"], "left_semi")).select(*self.schema.names)
        chunk_rows.write.mode("append").parquet(staging)
        if before_commit is not None:
            before_commit()
        self.commit(staging)
        return True

    def add(self, rows: DataFrame) -> None:
        """Append rows that belong to no delivered file, such as those of an older table."""
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self.spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{staging}/{LEDGER}")
        rows.select(*self.schema.names).write.mode("append").parquet(staging)
        self.commit(staging)

    def create(self) -> None:
        """Store the table's columns without any row, unless the table exists already."""
        if self.base is not None or self.chunk_paths():
            return
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self.spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{staging}/{LEDGER}")
        self.spark.createDataFrame([], self.schema).write.mode("append").parquet(staging)
        self.commit(staging)

    def commit(self, staging: str) -> None:
        """Make a complete chunk part of the table."""
        self.files.mkdirs(self._chunks())
        chunk = f"{self._chunks()}/{uuid.uuid4().hex}"
        if not self.files.rename(staging, chunk):
            raise OSError(f"The complete chunk {staging} could not be moved to {chunk}")

    def _replacements(self) -> tuple[list[str], set[str]]:
        """Chunks that hold rewritten rows, and the data files (chunk/file) that no longer count."""
        log = f"{self.path}/_replaced"
        changes = [json.loads(self.files.read_text(f"{log}/{n}") or "{}") for n in self.files.list_names(log) if n.isdigit()]
        return [c["added"] for c in changes if c], {f for c in changes if c for f in c["removed"]}

    def data_paths(self) -> list[str]:
        """What to read: whole chunks, and single files of those in which some were replaced."""
        added, removed = self._replacements()
        partly = {f.split("/")[0] for f in removed}
        paths = []
        for chunk in [*self.chunk_paths(), *(f"{self.path}/rewritten/{name}" for name in added)]:
            name = chunk.rsplit("/", 1)[1]
            if name in partly:
                files = [f for f in self.files.list_names(chunk) if f.endswith(".parquet")]
                paths += [f"{chunk}/{f}" for f in files if f"{name}/{f}" not in removed]
            else:
                paths.append(chunk)
        return paths

    def appended(self) -> DataFrame:
        """Only the rows committed by appends, without the base dataset."""
        paths = self.data_paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_files(self, old: list[str], rows: DataFrame) -> None:
        """Put ``rows`` in the place of the data files ``old``, given by their paths, at once.

        Appends may go on meanwhile. Of two writers that replace the same file, the later one fails
        and changes nothing.
        """
        names = ["/".join(path.rsplit("/", 2)[1:]) for path in old]
        added = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.path}/rewritten/{added}")
        log = f"{self.path}/_replaced"
        self.files.mkdirs(log)
        entry = json.dumps({"added": added, "removed": names})
        while True:
            last = settled_entry(self.files, log)
            if self._replacements()[1] & set(names):
                raise RuntimeError(f"Another writer replaced the same files of {self.path} first")
            if self.files.create_exclusive(f"{log}/{last + 1:012d}", entry):
                return

    def read(self) -> DataFrame:
        appended = self.appended()
        if self.base is None:
            return appended
        return self.base.select(*self.schema.names).unionByName(appended)
