"""Packing small files into archives of limited size, with an index of byte ranges.

Which archive a file belongs to depends on all files before it in its directory.
To keep a large directory out of a single task, its files are cut into ranges.
Each range first works out, for every free space that the archive before it may
have left, how many archives it starts and how full the last one gets. One row
for each range is then enough to find what every range really starts with.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import by_range, stage_table


def next_starts(ends: np.ndarray, target: int) -> np.ndarray:
    """For an archive that starts at each file, the file that starts the next one; ``ends[i]`` is the size of the first ``i`` files."""
    files = np.arange(len(ends) - 1)
    return np.maximum(files + 1, np.searchsorted(ends, ends[:-1] + target, "right") - 1)


def first_start(ends: np.ndarray, room: int) -> int:
    """The first file that no longer fits in the ``room`` left by the archive before."""
    return max(0, int(np.searchsorted(ends, room, "right")) - 1)


def outcomes(sizes: np.ndarray, target: int) -> dict[str, list[int]]:
    """What a range of files does to an archive with some room left.

    Entry ``i`` holds for a room of at least ``room[i]`` bytes (the last such
    one counts): the range starts ``started[i]`` archives and leaves ``filled[i]``
    bytes in the last, on top of what was there if it starts none.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    following = next_starts(ends, target).tolist()
    started, filled = [0] * len(ends), [int(ends[-1])] * len(ends)
    for i in range(len(sizes) - 1, -1, -1):
        j = following[i]
        started[i] = started[j] + 1
        filled[i] = filled[j] if j < len(sizes) else int(ends[-1] - ends[i])
    reachable = int(np.searchsorted(ends, target, "right"))
    kept = [i for i in range(reachable) if i == 0 or (started[i], filled[i]) != (started[i - 1], filled[i - 1])]
    return {"room": [int(ends[i]) if i else -1 for i in kept], "started": [started[i] for i in kept], "filled": [filled[i] for i in kept]}


def assign_archives(files: DataFrame, target_bytes: int, partitions: int | None = None) -> DataFrame:
    """``(dir, file_name, archive_no, start_byte, n_bytes)`` for files ``(dir, file_name, n_bytes)``.

    Files are taken in name order (UTF-8 bytes) within their directory. Each
    joins the current archive if that stays within ``target_bytes``, and else
    starts the next one, so only a single larger file exceeds the limit.
    ``partitions`` sets the number of ranges; by default Spark chooses it.
    """
    ranged = by_range(files.select("dir", "file_name", "n_bytes"), ["dir", "file_name"], partitions).withColumn("_range", F.spark_partition_id())
    ranged = stage_table(ranged, "archive-ranges")

    def summarise(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        sizes = part.sort_values("_order")["n_bytes"].to_numpy(np.int64)
        return pd.DataFrame([{"dir": key[0], "_range": key[1], **outcomes(sizes, target_bytes)}])

    def enter(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        number, used, rows = -1, target_bytes + 1, []  # as if a full archive came before
        for found in parts.sort_values("_range").to_dict("records"):
            rows.append((key[0], found["_range"], number, used))
            i = max(0, int(np.searchsorted(found["room"], target_bytes - used, "right")) - 1)
            started, filled = int(found["started"][i]), int(found["filled"][i])
            number, used = number + started, filled if started else used + filled
        return pd.DataFrame(rows, columns=["dir", "_range", "number", "used"])

    def place(key: tuple, part: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_order")
        number, used = int(entry["number"].iloc[0]), int(entry["used"].iloc[0])
        ends = np.concatenate([[0], np.cumsum(part["n_bytes"].to_numpy(np.int64))])
        following, starts = next_starts(ends, target_bytes), []
        at = first_start(ends, target_bytes - used)
        while at < len(part):
            starts.append(at)
            at = int(following[at])
        archive = np.searchsorted(starts, np.arange(len(part)), "right")  # 0: still in the archive before
        origin = np.concatenate([[-used], ends[starts]]).astype(np.int64)
        return pd.DataFrame({"dir": part["dir"], "file_name": part["file_name"], "archive_no": number + archive,
                             "start_byte": ends[:-1] - origin[archive], "n_bytes": part["n_bytes"]})

    ordered = ranged.withColumn("_order", F.col("file_name").cast("binary"))
    summaries = ordered.groupBy("dir", "_range").applyInPandas(
        summarise, "dir string, _range int, room array<long>, started array<long>, filled array<long>")
    entries = summaries.groupBy("dir").applyInPandas(enter, "dir string, _range int, number long, used long")
    return ordered.groupBy("dir", "_range").cogroup(entries.groupBy("dir", "_range")).applyInPandas(
        place, "dir string, file_name string, archive_no long, start_byte long, n_bytes long")


def write_archives(files: DataFrame, out: str, target_bytes: int, mode: str = "error") -> None:
    """Pack files ``(dir, file_name, body)`` into ``<out>/archives`` and their byte ranges into ``<out>/index``.

    Both are tables in the order of their keys, so Parquet's statistics lead a
    lookup to the few pages that hold one archive. Bodies are kept unchanged.
    """
    spark = files.sparkSession
    index = stage_table(assign_archives(files.withColumn("n_bytes", F.octet_length("body").cast("long")), target_bytes), "archive-index")
    by_range(index, ["dir", "file_name"]).sortWithinPartitions("dir", "file_name").write.mode(mode).parquet(f"{out}/index")
    # Empty files add nothing to an archive, so an archive gathers at most a file for each of its bytes.
    placed = files.select("dir", "file_name", "body").join(index.where("n_bytes > 0"), ["dir", "file_name"])
    pieces = F.sort_array(F.collect_list(F.struct("start_byte", "body")))
    packed = placed.groupBy("dir", "archive_no").agg(F.array_join(pieces["body"], "").cast("binary").alias("content"))
    by_range(packed, ["dir", "archive_no"]).sortWithinPartitions("dir", "archive_no").write.mode(mode).parquet(f"{out}/archives")


def read_archived(spark: SparkSession, out: str, directory: str, file_name: str) -> str | None:
    """The body of one file, from its own archive; None if there is no such file."""
    found = spark.read.parquet(f"{out}/index").where((F.col("dir") == directory) & (F.col("file_name") == file_name)).first()
    if found is None or found["n_bytes"] == 0:
        return found and ""
    archives = spark.read.parquet(f"{out}/archives").where((F.col("dir") == directory) & (F.col("archive_no") == found["archive_no"]))
    piece = F.substring("content", found["start_byte"] + 1, found["n_bytes"])
    return archives.select(piece.cast("string").alias("body")).first()["body"]
