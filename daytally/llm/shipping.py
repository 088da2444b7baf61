"""Distribute this library to the executors so that their Python workers can import the corpus operators."""

import io
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from daytally.sources import files
from daytally.sources.scratch import create_scratch_folder


def ship_library() -> None:
    """Send the library's modules to the executors of the active session, once per application."""
    _add_library_archive(SparkSession.active().sparkContext)


@lru_cache(1)
def _add_library_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the library runs from an archive, it was submitted with ``--py-files`` and is already on the executors.
    if not package_dir.is_dir():
        return
    with ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-modules.zip"
    files.create(spark, path, buffer.getvalue())
    context.addPyFile(path)
