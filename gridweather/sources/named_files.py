"""File I/O on paths stored in DataFrame rows, for which Spark has no built-in reader or writer.

Spark's readers cannot take paths from a column and skip empty files, and its writers generate their
own file names. The file operations here run inside executor tasks, on paths relative to a root.
"""

import posixpath
import re
import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridweather.errors import UnreachableStorage
from gridweather.functions.paths import DATA_FILE
from gridweather.sources.folders import Folder

# File systems with atomic uploads: an object becomes visible only once it is complete.
_OBJECT_STORES = ("s3", "gcs")
_DATE_PARTITION_PATTERNS = ("year=([0-9]{4})", "month=([0-9]{1,2})", "day=([0-9]{1,2})")
_BATCH_BYTES = 2**22


def map_column(
    df: DataFrame, root: Folder, func: Callable, input_col: str, output_ddl: str
) -> DataFrame:
    """Replace ``input_col`` with ``func(storage, value)``, named and typed by ``output_ddl``."""
    schema = StructType([*df.drop(input_col).schema, *StructType.fromDDL(output_ddl)])
    uri = require_arrow_uri(root)
    output_field = to_arrow_schema(schema)[-1]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base_path = resolve_filesystem(uri)
        storage = SubTreeFileSystem(base_path, storage)
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, value in enumerate(batch[input_col], start=1):
                results.append(func(storage, value.as_py()))
                buffered_bytes += sys.getsizeof(results[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    chunk = batch.drop_columns(input_col)[end - len(results) : end]
                    yield chunk.append_column(
                        output_field, pa.array(results, output_field.type)
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(map_batches, schema)


def write_files(storage: SubTreeFileSystem, files: list[tuple[str, bytes]]) -> int:
    """Write (path, content) pairs in order. Each write is atomic, so task retries are safe."""
    for path, content in files:
        write_path = path
        if storage.base_fs.type_name not in _OBJECT_STORES:
            storage.create_dir(posixpath.dirname(path))
            write_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
        with storage.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != path:
            storage.move(write_path, path)
    return len(files)


def read_bytes(storage: FileSystem, path: str | None) -> bytes | None:
    if path is None:
        return None
    with storage.open_input_file(path) as file:
        return file.read()


def newest_file(storage: FileSystem, paths: list[str]) -> str | None:
    """Return the path of the most recently modified file, or None if none of them exist."""
    candidates = [
        (info.mtime_ns, info.path)
        for info in storage.get_file_info(paths)
        if info.is_file
    ]
    return max(candidates)[1] if candidates else None


def files_below(storage: FileSystem, folder: str) -> list[tuple]:
    """Recursively list files as (path, size, modification time), including empty files."""
    entries = storage.get_file_info(
        FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return [(entry.path, entry.size, entry.mtime) for entry in entries if entry.is_file]


def latest_day(
    storage: FileSystem, folders: list[str], numbers: tuple = ()
) -> date | None:
    """Return a feed's latest date with a data file, searching partitions in descending order."""
    if len(numbers) == len(_DATE_PARTITION_PATTERNS):
        try:
            day = date(*numbers)
        except ValueError:
            return None
        return (
            day
            if newest_file(storage, [f"{day_dir}/{DATA_FILE}" for day_dir in folders])
            else None
        )

    partition_dirs = defaultdict(list)
    for folder in folders:
        for entry in storage.get_file_info(FileSelector(folder, allow_not_found=True)):
            match = re.fullmatch(
                _DATE_PARTITION_PATTERNS[len(numbers)], entry.base_name
            )
            if match and entry.type == FileType.Directory:
                partition_dirs[int(match[1])].append(entry.path)
    partition_values = sorted(partition_dirs, reverse=True)
    days = (
        latest_day(storage, partition_dirs[value], (*numbers, value))
        for value in partition_values
    )
    return next(filter(None, days), None)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def require_arrow_uri(root: Folder) -> str:
    """Return the root's URI after validating that PyArrow can access it.

    PyArrow does not use Hadoop's mounts or credentials.
    """
    uri, exists_in_hadoop = root.uri, root.exists()
    try:
        storage, base_path = resolve_filesystem(uri)
        exists_in_arrow = storage.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException) as error:
        raise UnreachableStorage(f"PyArrow cannot open {root.path}: {error}") from error
    if exists_in_hadoop and not exists_in_arrow:
        raise UnreachableStorage(
            f"PyArrow does not find {root.path}, although Spark does"
        )
    return uri
