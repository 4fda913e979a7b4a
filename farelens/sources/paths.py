"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def resolve(context: SparkContext, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def exists(context: SparkContext, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve(context, location)
    return file_system.exists(path)


def size(context: SparkContext, location: str) -> int:
    """Return the size of a file in bytes."""
    file_system, path = resolve(context, location)
    return file_system.getFileStatus(path).getLen()


def make_folder(context: SparkContext, location: str) -> bool:
    """Create the folder if it does not exist, and return whether it was created."""
    file_system, path = resolve(context, location)
    return not file_system.exists(path) and file_system.mkdirs(path)


def qualify(context: SparkContext, location: str) -> str:
    """Return the fully qualified URI. The catalog would resolve a relative path against a different folder."""
    file_system, path = resolve(context, location)
    return file_system.makeQualified(path).toString()


def list_file_sizes(context: SparkContext, folder: str, prefix: str) -> dict[str, int]:
    """Map each name in the folder that starts with ``prefix`` to its size in bytes. Empty if the folder is missing."""
    file_system, path = resolve(context, folder)
    if not file_system.exists(path):
        return {}
    statuses = file_system.listStatus(
        path, getattr(context._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    )
    return {status.getPath().getName(): status.getLen() for status in statuses}


def create_marker(context: SparkContext, location: str) -> None:
    """Atomically create an empty marker file."""
    file_system, path = resolve(context, location)
    file_system.createNewFile(path)


def move(context: SparkContext, source: str, destination: str) -> None:
    """Rename a file within its file system."""
    file_system, path = resolve(context, source)
    if not file_system.rename(path, resolve(context, destination)[1]):
        raise OSError(f"{source} could not be moved to {destination}.")
