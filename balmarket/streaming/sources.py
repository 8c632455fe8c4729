"""Streaming sources over raw line tables, and where streaming state lives."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

from balmarket.session import checkpoint_root
from balmarket.sources import fs
from balmarket.sources.tables import read_table


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the files of ``<folder>/<name>.parquet`` as they appear.

    The table may be a folder of part files (each new part file is new input)
    or a single file, which is matched by name inside ``folder``. The schema
    is taken from the table as it stands, so the stream never infers types.
    """
    path = posixpath.join(folder, f"{name}.parquet")
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


# Version of the layout of checkpoints and partial tables; a new layout starts
# from fresh state instead of reading state written by an older one.
STATE_LAYOUT = "v2"


def state_dir(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Folder for one job's checkpoint and tables over one source.

    It lies under ``root``, by default the shared folder named by
    ``spark.checkpoint.dir``, so a restarted driver finds its progress. Only a
    local session with neither gets a fresh temporary folder (and records it
    as the setting); a job started anew then begins from the first line.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    place = posixpath.join("balmarket", STATE_LAYOUT, job, digest)
    if root:
        return posixpath.join(root, place)
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise
        root = tempfile.mkdtemp(prefix="balmarket-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Core settings may be read-only at run time; the folder is still used.
            pass
    return posixpath.join(root, place)
