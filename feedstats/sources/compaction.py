"""Rewriting the many small files of a ledgered table into few.

Streaming leaves a few files per batch and partition folder. ``compact`` merges those of all
recorded batches into files of about ``FILE_BYTES`` and then records a new layout, which switches
readers of the whole table to the new files at once. Until then, and for good if the rewrite
fails, they use the old ones. Ledger and rows' tags stay as they are, so writers go on
meanwhile and recognise replayed batches as before.

The old files stay: readers that started earlier and reads of a single batch use them. A table's
owner deletes batch folders below ``data`` once neither is needed."""

from __future__ import annotations

import posixpath
import re
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.session import staged
from feedstats.sources.ledgered import LedgeredTable

FILE_BYTES = 128 << 20
# The partition folders at the end of a file's path.
PART = r"((?:/_part_[^/]*)*)/[^/]*$"
SIZES = ["folder", "part", "files", "bytes"]


def _sizes(table: LedgeredTable, folders: list[str]) -> DataFrame:
    """Number and bytes of the data files in each folder at or below ``folders``, without reading them."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    root = re.sub(r"^\w+:(//[^/]*)?", "", table.path).rstrip("/") + "/"
    files = reader.load([posixpath.join(table.path, folder) for folder in folders]).select(
        F.regexp_replace(F.substring_index("path", root, -1), "/[^/]*$", "").alias("folder"),
        F.regexp_extract("_metadata.file_path", PART, 1).alias("part"), "length")
    return files.groupBy("folder", "part").agg(F.count("length").alias("files"), F.sum("length").alias("bytes"))


def _planned(sizes: DataFrame, file_bytes: int) -> DataFrame:
    """``sizes`` with ``target``, the number of files that a partition's small files become; null for
    folders that stay.

    Folders whose files have half the size aimed at stay, unless the whole partition fits in one
    file, so that a row is rewritten few times in its life. So does a partition without new
    files, and one that would not get fewer."""
    part = Window.partitionBy("part")
    small = (F.sum("bytes").over(part) < file_bytes) | (F.col("bytes") < F.col("files") * (file_bytes / 2))
    of_small = lambda value: F.when(F.col("small"), value)
    target = F.greatest(F.ceil(F.sum(of_small(F.col("bytes"))).over(part) / file_bytes), F.lit(1))
    fewer = F.sum(of_small(F.col("files"))).over(part) > target
    changed = F.max(of_small(F.col("new"))).over(part)
    return sizes.withColumn("small", small).withColumn("target", F.when(F.col("small") & fewer & changed, target))


def _rewrite(table: LedgeredTable, merged: DataFrame, target: str) -> None:
    """Write the rows in the folders of ``merged`` to ``target``, in the same partition folders. Rows are
    dealt to the files by their place in the old ones, so that a large partition is written by many
    tasks and a repeated task deals them alike."""
    parts = merged.groupBy("part").agg(F.first("target").alias("target")).collect()
    rows = table.read_folders([row["folder"] for row in merged.select("folder").collect()])
    ends = list(accumulate(row["target"] for row in parts))
    plan = table.spark.createDataFrame(
        [(row["part"], end - row["target"], row["target"]) for row, end in zip(parts, ends)],
        "_compact_part string, _compact_first long, _compact_files long")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = rows.select("*", F.regexp_extract("_metadata.file_path", PART, 1).alias("_compact_part"), place.alias("_compact_place"))
    file = F.col("_compact_first") + F.pmod("_compact_place", "_compact_files")
    rows = rows.join(plan, "_compact_part").repartitionById(ends[-1], file.cast("int"))
    rows = rows.drop("_compact_part", "_compact_place", "_compact_first", "_compact_files")
    names = list(dict.fromkeys(re.findall(r"/_part_([^/=]+)=", "".join(row["part"] for row in parts))))
    writer = rows.withColumns({f"_part_{name}": F.col(name) for name in names}).write if names else rows.write
    writer.partitionBy(*[f"_part_{name}" for name in names]).parquet(target)


def compact(table: LedgeredTable, file_bytes: int = FILE_BYTES) -> bool:
    """Merge the small files of ``table`` into files of about ``file_bytes``; whether any were.

    A partition that fits in one file gets one. A second run straight afterwards changes nothing. Of
    two runs at the same time, the layout recorded first counts, and each row is still seen once."""
    if table.batches().isEmpty():
        return False
    places = staged(table.places(), "compaction-places")
    new = [row["folder"] for row in places.where("folder is not null and files is null").select("folder").collect()]
    if not new:
        return False
    known = places.where("files is not null").select(*SIZES, F.lit(False).alias("new"))
    sizes = known.unionByName(_sizes(table, new).withColumn("new", F.lit(True)))
    sizes = staged(_planned(sizes, file_bytes), "compaction-plan")
    merged = sizes.where("target is not null")
    if merged.isEmpty():
        return False
    target = posixpath.join("compacted", uuid.uuid4().hex)
    _rewrite(table, merged, posixpath.join(table.path, target))
    folders = sizes.where("target is null").select(*SIZES).unionByName(_sizes(table, [target]))
    batches = places.where("batch_id is not null").select("stream_id", "batch_id")
    table.layout.write(folders.unionByName(batches, allowMissingColumns=True))
    return True
