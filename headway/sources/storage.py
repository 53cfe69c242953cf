"""What a storage root really holds: its layers, their files and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import hadoop_path

LAYERS = ("bronze", "gold", "quarantine", "exports", "checkpoints")
MISSING, EMPTY, PRESENT = "missing", "empty", "present"
INVENTORY = "layer string, status string, files bigint, bytes bigint, mb double, rows bigint"


class UnreadableLayer(RuntimeError):
    """A layer has files that can't be read as its format."""


def layer_contents(spark: SparkSession, folder: str, file_format: str = "parquet") -> tuple[str, int, int, int]:
    """Status, data files, bytes and rows of one folder, at any depth.

    Spark lists the files, in parallel where there are many folders, and leaves out names that
    start with a dot or an underscore.  Parquet rows are counted from the files' footers.
    """
    files, place = hadoop_path(spark, folder)
    if not files.exists(place):
        return MISSING, 0, 0, 0
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Spark's scans skip files of 0 bytes, its listing has them.
    number = len(listing._jdf.inputFiles())
    filled, size = listing.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if file_format == "parquet" and filled < number:
        raise UnreadableLayer(f"{number - filled} Parquet file(s) below {folder} have no content")
    if not filled:
        return EMPTY, number, 0, 0
    reader = spark.read.format(file_format).option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "false")
    rows = reader.load(folder).count()
    return (PRESENT if rows else EMPTY), number, size, rows


def storage_check(spark: SparkSession, root: str, layers: Sequence[str | tuple[str, str]] = LAYERS) -> DataFrame:
    """One row per layer of ``root``: layer, status, files, bytes, mb and rows.

    ``layers`` names folders below ``root``, with their file format where it isn't Parquet.  A
    layer is ``missing`` without a folder and ``empty`` without rows.  A file that can't be read
    fails the check.
    """
    found = []
    for layer in layers:
        name, file_format = (layer, "parquet") if isinstance(layer, str) else layer
        status, number, size, rows = layer_contents(spark, f"{root.rstrip('/')}/{name}", file_format)
        found.append((name, status, number, size, size / 1048576, rows))
    return spark.createDataFrame(found, INVENTORY)
