"""Python worker utilities: code distribution, Arrow batch limits and shared storage access."""

import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from flightmart.sources.files import Folder

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_WORKER_SETUP_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    archive = Path(
        SparkFiles.getRootDirectory(), "outbox", f"{_PACKAGE_DIR.name}-workers.zip"
    )
    with _WORKER_SETUP_LOCK:
        if archive.exists():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(archive))


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create a task output folder and return its URI. Raise ``FileExistsError`` if not empty."""
    folder = Folder(spark, location)
    if folder.last_name("*"):
        raise FileExistsError(f"{folder.location} is not empty")
    folder.make_folder(".")
    return folder.location


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so that task retries are safe."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
