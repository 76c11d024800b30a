"""Merge the part files of a distributed write into a single output file.

Tasks sort and write their part files in parallel to a hidden staging directory next to the target.
The commit uses the file system's native concat where supported (a metadata-only operation on HDFS)
and otherwise copies the bytes through a small buffer. The merged file is then moved into place with
a single rename, so an interrupted job leaves any existing file unchanged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from starcast.sources.filesystem import to_hadoop_array, get_hadoop_class, resolve_path

CHAINING = "fs.capability.paths.concat"

_PART_NAME = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.\w+")
_BUFFER_BYTES = 1 << 20


def publish_file(
    spark: SparkSession, path: str, head: bytes, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging directory, then merge ``head`` and the part files into ``path``.

    Overwrites an existing file. Raises ``IsADirectoryError`` if ``path`` is a directory.
    """
    store, target_path = resolve_path(spark, path)
    if is_local := store.getScheme() == "file":
        # The default LocalFileSystem would leave a checksum file next to the output.
        store = store.getRawFileSystem()
    if store.isDirectory(target_path):
        raise IsADirectoryError(f"{path} is a folder")
    path_class = get_hadoop_class(spark, "fs.Path")
    staging_dir = path_class(
        store.makeQualified(target_path).getParent(), f".parts-{uuid.uuid4().hex}"
    )
    header_path = path_class(staging_dir, "head")
    temp_path = path_class(staging_dir, "draft")
    try:
        write(staging_dir.toString())
        with closing(store.create(header_path, False)) as stream:
            stream.write(head)
        _concat_parts(
            spark,
            store,
            [header_path, *_list_sorted_parts(store, staging_dir)],
            temp_path,
        )
        if not is_local:
            _rename_with_overwrite(spark, store, temp_path, target_path)
        elif not store.rename(temp_path, target_path):
            raise OSError(f"{path} could not be replaced")
    finally:
        store.delete(staging_dir, True)


def _list_sorted_parts(store: JavaObject, directory: JavaObject) -> list[JavaObject]:
    paths_by_index = {}
    for status in store.listStatus(directory):
        if (
            match := _PART_NAME.fullmatch(status.getPath().getName())
        ) and status.getLen():
            paths_by_index[int(match[1]), int(match[2])] = status.getPath()
    return [paths_by_index[index] for index in sorted(paths_by_index)]


def _concat_parts(
    spark: SparkSession,
    store: JavaObject,
    parts: Sequence[JavaObject],
    draft: JavaObject,
) -> None:
    if store.hasPathCapability(draft, CHAINING):
        store.create(draft, False).close()
        store.concat(draft, to_hadoop_array(spark, "fs.Path", parts))
        return
    with closing(store.create(draft, False)) as output_stream:
        for part in parts:
            with closing(store.open(part)) as input_stream:
                get_hadoop_class(spark, "io.IOUtils").copyBytes(
                    input_stream, output_stream, _BUFFER_BYTES
                )


def _rename_with_overwrite(
    spark: SparkSession, store: JavaObject, draft: JavaObject, to: JavaObject
) -> None:
    file_context = get_hadoop_class(spark, "fs.FileContext").getFileContext(
        draft.toUri(), store.getConf()
    )
    overwrite_option = get_hadoop_class(spark, "fs.Options$Rename").OVERWRITE
    file_context.rename(
        draft, to, to_hadoop_array(spark, "fs.Options$Rename", [overwrite_option])
    )
