"""Readers and writers.

* ``read_landed`` reads one landed table (Parquet) with its explicit schema.
* ``list_game_files`` lists the per-game files of a folder.
* ``read_raw_review_files`` scans per-game JSON-lines files, recovering the
  game id from the file or folder name and isolating lines that do not parse.
* ``read_raw_metadata_files``, ``read_entity_list`` and ``read_manifest`` read
  per-game store documents, the game-list document and a progress manifest.
* ``append_by_game`` appends review records as JSON lines, one folder per game.
* ``write_table``/``read_table`` replace and read back a typed Parquet table.
* ``publish_version``/``newest_version`` publish several tables together as one
  new version folder, and pin the newest complete one for a reader.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from cohortlens.functions.columns import app_id_from_file
from cohortlens.sources import schemas


# Order of landed lines in files scanned by read_raw_review_files.
JSONL_ORDER = ("file_path", "block_start", "row_pos")


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir`` with its explicit schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def list_game_files(spark: SparkSession, folder: str) -> DataFrame:
    """(app_id, kind, length) of every ``{app_id}_reviews.jsonl`` and
    ``{app_id}_metadata.json`` in ``folder``; other and empty files are ignored.
    No content is read, so a file that holds only blank lines is there too."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*_{reviews.jsonl,metadata.json}").load(folder)
    name = r"/(\d+)_(reviews\.jsonl|metadata\.json)$"
    return files.select(F.regexp_extract("path", name, 1).try_cast("bigint").alias("app_id"),
                        F.substring_index(F.regexp_extract("path", name, 2), ".", 1).alias("kind"),
                        "length").where("app_id IS NOT NULL")


def read_raw_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan landed review JSON lines below ``folder``.

    Accepts both layouts: ``{app_id}_reviews.jsonl`` files and the
    ``app_id=<id>/`` folders written by :func:`append_by_game`; files that name
    no game are ignored.  Blank lines
    and empty files yield nothing; a line that does not parse keeps its text
    in ``corrupt_record`` with every review field NULL.  ``file_path``,
    ``block_start`` and ``row_pos`` together follow file then line order
    (``row_pos`` is taken right after the scan, before any shuffle), so
    :data:`JSONL_ORDER` can rank copies of a record by where they landed.
    """
    schema = StructType([*schemas.REVIEW_RECORD.fields, StructField("corrupt_record", StringType(), True)])
    raw = (spark.read.schema(schema)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "corrupt_record")
           .option("pathGlobFilter", "{*_reviews.jsonl,part-*}")
           .json(folder))
    fields = [c for c in raw.columns if c != "app_id"]
    with_pos = raw.select(
        *fields,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
        *(["app_id"] if "app_id" in raw.columns else []),
    )
    from_folder = F.regexp_extract("file_path", r"app_id=(\d+)/", 1)
    app_id = F.coalesce(app_id_from_file("file_name"),
                        F.when(from_folder != "", from_folder.try_cast("bigint")))
    if "app_id" in raw.columns:
        app_id = F.coalesce(F.col("app_id").cast("bigint"), app_id)
    return with_pos.select(
        app_id.alias("app_id"), *fields,
        "file_path", "file_name", "block_start", "row_pos",
    ).where(F.col("app_id").isNotNull())


def read_raw_metadata_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pretty-printed ``{app_id}_metadata.json`` document below
    ``folder`` (``app_id``, ``appdetails``, ``query_summary``)."""
    return (spark.read.schema(schemas.RAW_METADATA).option("multiLine", True)
            .option("pathGlobFilter", "*_metadata.json").json(folder)
            .where(F.col("_metadata.file_name").rlike(r"^\d+_metadata\.json$")))


def read_entity_list(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of the ``games`` array of a game-list document."""
    doc = StructType([StructField("games", ArrayType(schemas.GAME_LIST), True)])
    return spark.read.schema(doc).option("multiLine", True).json(path).select(F.inline("games"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A collection manifest - one JSON object keyed by game id - as one row
    per game with its entry's fields."""
    entry = StructType([f for f in schemas.FETCH_MANIFEST.fields if f.name != "app_id"])
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", MapType(StringType(), entry))).alias("k", "e"))
    return entries.select(F.col("k").try_cast("bigint").alias("app_id"), "e.*")


def append_by_game(records: DataFrame, folder: str, key: str = "app_id", mode: str = "append") -> None:
    """Append records as UTF-8 JSON lines into one folder per ``key`` value
    (``mode`` "overwrite" replaces what ``folder`` held).

    Rows of a key are brought together first, and a dominant key is split by
    size, so folders get few files of even size."""
    records.hint("rebalance", key).write.mode(mode).partitionBy(key).json(folder)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.
    Any other failure to read is an error and must not look like an empty table."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write every table into a new version folder, then mark it complete.

    Readers only trust versions listed under ``_versions``; the marker is
    written after all tables, so a failure part way leaves no visible version.
    Returns the version id.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    base = f"{root.rstrip('/')}/v={version}"
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    marker = spark.createDataFrame([(version, sorted(tables))], "version string, tables array<string>")
    marker.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/_versions/{version}")
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version under ``root``, or None."""
    try:
        markers = spark.read.schema("version string").json(f"{root.rstrip('/')}/_versions/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = markers.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


@dataclass(frozen=True)
class PublishedVersion:
    """One complete version below ``root``.  A reader that holds it keeps reading
    the same data while newer versions appear."""
    root: str
    version: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/v={self.version}/{name}")


def newest_version(spark: SparkSession, root: str) -> PublishedVersion:
    """The newest complete version below ``root``, pinned."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return PublishedVersion(root, version)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete version."""
    return newest_version(spark, root).read(spark, name)
