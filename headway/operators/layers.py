"""Storage-layer diagnostics over a file listing: files, inventory, export keys.

A listing has one row per entry (path, is_dir, length, modified_at), as Spark's
``binaryFile`` source or an object-store inventory gives it.  A file belongs to
a layer when it lies below ``root/layer`` at any depth; names are matched as
case-sensitive shell globs on the base name, and hidden or marker files (base
names starting with '.' or '_') never match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions import stamps

DEFAULT_ROOT = "/data"
# Layers the inventory checks by default, with the file pattern of each.
DEFAULT_LAYERS = (("bronze", "*.json"), ("gold", "*.parquet"))
# Files the exporter uploads.
EXPORT_PATTERN = "transformed_*.json"
BYTES_PER_MB = 1024 * 1024


def _layer_dir(root: str, layer: str) -> str:
    return root.rstrip("/") + "/" + layer.strip("/")


def list_layer_files(listing: DataFrame, layer: str, root: str = DEFAULT_ROOT,
                     pattern: str = "*") -> DataFrame:
    """Files of one layer whose base name matches ``pattern``: path and length."""
    prefix = _layer_dir(root, layer) + "/"
    files = listing.filter(~F.col("is_dir") & F.col("path").startswith(prefix))
    return files.filter(stamps.name_matches(stamps.base_name(F.col("path")), pattern)).select("path", "length")


def layer_inventory(listing: DataFrame, layers: Sequence[tuple[str, str]] = DEFAULT_LAYERS,
                    root: str = DEFAULT_ROOT) -> DataFrame:
    """Per requested layer: status ('missing', 'empty' or 'present'), files, bytes and MB.

    The listing is scanned once by a single global aggregate that counts, for
    every requested layer, its directory entry and its matching files and bytes
    (the layers are a short parameter list, so they become a fixed set of
    conditional aggregates); ``stack`` then turns that one row into one row per
    layer, in the order requested.  No join and no sort.
    """
    if not layers:
        raise ValueError("layer_inventory needs at least one (layer, pattern)")
    aggs = []
    for i, (layer, pattern) in enumerate(layers):
        layer_dir = _layer_dir(root, layer)
        is_root = F.col("is_dir") & (F.col("path") == layer_dir)
        is_file = (~F.col("is_dir") & F.col("path").startswith(layer_dir + "/")
                   & stamps.name_matches(stamps.base_name(F.col("path")), pattern))
        aggs += [F.count_if(is_root).alias(f"d{i}"), F.count_if(is_file).alias(f"f{i}"),
                 F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint").alias(f"b{i}")]
    per_layer = ", ".join(f"'{layer.replace(chr(39), chr(39) * 2)}', d{i}, f{i}, b{i}"
                          for i, (layer, _) in enumerate(layers))
    rows = listing.agg(*aggs).selectExpr(
        f"stack({len(layers)}, {per_layer}) AS (layer, _dirs, files, bytes)")
    status = (F.when(F.col("_dirs") == 0, F.lit("missing"))
              .when(F.col("files") == 0, F.lit("empty")).otherwise(F.lit("present")))
    return rows.select("layer", status.alias("status"), F.col("files").cast("bigint").alias("files"),
                       F.col("bytes").cast("bigint").alias("bytes"),
                       (F.col("bytes").cast("double") / F.lit(float(BYTES_PER_MB))).alias("mb"))


def export_keys(listing: DataFrame, export_date: dt.date | None = None,
                pattern: str = EXPORT_PATTERN) -> DataFrame:
    """Object key ``gold/YYYY/MM/DD/{base name}`` of each file to export on ``export_date``.

    ``export_date`` defaults to today in UTC.  Unlike layer listings, the
    pattern alone decides which files match.
    """
    day = export_date or dt.datetime.now(dt.timezone.utc).date()
    name = stamps.base_name(F.col("path"))
    files = listing.filter(~F.col("is_dir") & name.rlike(stamps.glob_to_regex(pattern)))
    return files.select("path", stamps.export_key(F.lit(day), F.col("path")).alias("object_key"))
