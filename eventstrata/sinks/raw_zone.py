"""Archive delivered files, unparsed, under their raw-zone keys.

The copy runs on executors: each task receives a batch of (file_id, key, body) rows through
Arrow and writes every body to ``{root}/{key}`` with the filesystem layer of pyarrow. A key
that already exists is never overwritten. When its bytes equal the body, the earlier copy is
kept as is (a retried task or a restarted job lands the same file again); when they differ,
the job fails. A body is written to a unique temporary name first and then published under its
key in one step that fails if the key is taken. So a killed task never leaves a partial object under
a real key, and of two writers that find a key free at the same time only one gets it.

On local and mounted storage publishing is a hard link, on HDFS a rename, which refuses a taken name.
Object stores reached through pyarrow offer no such step; there, writers of one key must take turns.
"""

from __future__ import annotations

import os
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("raw_object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("already_present", T.BooleanType()),
    ]
)


# Hadoop's names for object-store schemes, and the names pyarrow's filesystems use for them.
HADOOP_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def arrow_filesystem(root: str):
    """The pyarrow filesystem and base path of a local path or URI (Hadoop S3 names accepted)."""
    from pyarrow import fs

    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    for hadoop, arrow in HADOOP_SCHEMES.items():
        if root.startswith(hadoop):
            root = arrow + root[len(hadoop):]
    if "://" in root:
        filesystem, path = fs.FileSystem.from_uri(root)
        return filesystem, path.rstrip("/")
    return fs.LocalFileSystem(), root.rstrip("/")


def _same_content(filesystem, path: str, body: bytes) -> bool:
    with filesystem.open_input_stream(path) as stream:
        if stream.read() != body:
            raise FileExistsError(f"Raw object {path} already exists with other content")
    return True


def _publish(filesystem, temporary: str, path: str) -> bool:
    """Give the complete file ``temporary`` its real name; False when that name is taken."""
    from pyarrow import fs

    if isinstance(filesystem, fs.LocalFileSystem):
        try:
            os.link(temporary, path)
        except FileExistsError:
            return False
        finally:
            os.unlink(temporary)
        return True
    try:
        filesystem.move(temporary, path)
    except OSError:
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            raise
        filesystem.delete_file(temporary)
        return False
    return True


def _store(filesystem, path: str, body: bytes) -> bool:
    """Write ``body`` at ``path`` unless present; returns True when it was already there."""
    from pyarrow import fs

    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        return _same_content(filesystem, path, body)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary = f"{parent}/.landing-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temporary) as out:
        out.write(body)
    return not _publish(filesystem, temporary, path) and _same_content(filesystem, path, body)


def _copier(root: str):
    def copy(batches):
        filesystem, base = arrow_filesystem(root)
        for batch in batches:
            ids = batch.column("file_id").to_pylist()
            keys = batch.column("raw_object_key").to_pylist()
            sizes, present = [], []
            for key, body in zip(keys, batch.column("body")):
                body = body.as_py()  # one copy at a time
                present.append(_store(filesystem, f"{base}/{key}", body))
                sizes.append(len(body))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(keys, pa.string()),
                    pa.array(sizes, pa.int64()),
                    pa.array(present, pa.bool_()),
                ],
                names=[f.name for f in MANIFEST_SCHEMA.fields],
            )

    return copy


def land_files(keyed_files: DataFrame, root: str) -> DataFrame:
    """Lazily copy each body to ``{root}/{raw_object_key}``; yields one manifest row per file.

    ``keyed_files`` needs file_id, raw_object_key and body. The result must be consumed by
    exactly one action (for example, a manifest write) to perform the copies.
    """
    return keyed_files.select("file_id", "raw_object_key", "body").mapInArrow(_copier(root), MANIFEST_SCHEMA)


# Executors run this module's functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
