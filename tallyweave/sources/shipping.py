"""Distribute this package to executors for tasks that run its code in Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyweave.sources.files import FileSystem
from tallyweave.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application, so it need not be installed there.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    archive_path = f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-code.zip"
    fs = FileSystem(spark, archive_path)
    if fs.exists(archive_path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    fs.create(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(archive_path))
