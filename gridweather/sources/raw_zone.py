"""The raw zone: one JSON document per feed and day, stored as received."""

from collections.abc import Callable
from datetime import date
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridweather.functions.json_text import is_parseable_json
from gridweather.functions.paths import (
    DATA_FILE,
    SIDECAR_FILE,
    extract_dataset,
    day_partition_path,
    document_name,
    document_path_variants,
    escape_name,
    folder_date,
    path_part,
    unescape_name,
    extract_zone_id,
)
from gridweather.functions.times import utc_text
from gridweather.operators.dedupe import dedupe
from gridweather.periods import DateRange, parse_date
from gridweather.runtime import (
    materialize,
    prevent_broadcast,
    session_setting,
    get_parallelism,
)
from gridweather.schemas import (
    BALANCE_DATASET,
    CLIMATE_DATASET,
    FEED_KEYS,
    FEED_DAY_KEYS,
)
from gridweather.sources import named_files
from gridweather.sources.folders import Folder, literally
from gridweather.sources.tables import Table
from gridweather.sources.warehouse import Warehouse

MANIFEST = Table(
    "manifest",
    "manifest",
    keys=(*FEED_KEYS, "requested_date"),
    date_column="requested_date",
)
PENDING_MANIFEST = Table("pending_manifest", "pending_manifest", keys=MANIFEST.keys)
BACKFILL_JOURNAL = Table(
    "backfill_journal",
    "backfill_journal",
    keys=("request_id", *FEED_DAY_KEYS),
    date_column="raw_date",
)
PAYLOAD_LOG = Table(
    "payload_log", "payload_log", keys=("payload_id",), date_column="requested_date"
)

# By default Spark runs one listing task per directory, up to 10,000 tasks.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Serialize concurrent loads so that each one restores the original session setting.
_listing_lock = Lock()


class RawZone:
    """Date-partitioned documents under one root, with their audit tables in ``_audit``.

    Each document is stored at ``SOURCE/DATASET/year=YYYY/month=MM/day=DD/data.json`` with a
    ``metadata.json`` sidecar. Directories without zero padding are also read; if a day has several
    files, the latest is used.

    :meth:`scan` and :meth:`infer_schema` read all sources through Spark's file sources. The other
    methods access only the directories referenced by their input rows, and raise
    :class:`UnreachableStorage` if tasks cannot open the root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.audit = Warehouse(spark, f"{self.root.path}/_audit")

    def scan(
        self, dataset: str | None = None, within: DateRange | None = None
    ) -> DataFrame:
        """Read documents as (source, dataset, raw_date, source_file, document), one per feed day.

        Listing is pruned to the months in the range, and only files for its days are opened. An
        unparseable file fails the job, since it would otherwise be treated as an empty day.

        Documents are small, so Spark would start a task for every few dozen of them, in every step
        up to the next shuffle. The result is coalesced to the cluster's parallelism to avoid this.
        """
        month_glob = f"/{_build_month_glob(within)}" if within else ""
        files = self._load("binaryFile", dataset, month_glob) or self.spark.read.load(
            [], "binaryFile"
        )
        # A metadata filter prunes the listing before any file is opened. The driver evaluates it for
        # every file, so keep it cheap and leave the exact checks to the executors.
        path_suffix = F.substring_index("_metadata.file_path", "/", -4)
        path = F.col("path")
        if within:
            files = files.filter(path_suffix.isin(_build_day_file_paths(within)))
        all_zero_padded = files.filter(path_suffix.rlike("=[0-9]/")).isEmpty()
        key_columns = zip(
            FEED_DAY_KEYS,
            [
                unescape_name(extract_zone_id(path)),
                extract_dataset(path),
                folder_date(path),
            ],
        )
        files = (
            files.withColumn(
                "path", F.substr(path, F.lit(len(self.root.listed_as) + 2))
            )
            .withColumns(dict(key_columns))
            .dropna(subset="raw_date")
        )
        # A day can have duplicate files only if some directory is not zero-padded.
        latest_files = files if all_zero_padded else _keep_latest_files(files)
        return _files_to_documents(latest_files).coalesce(get_parallelism(self.spark))

    def infer_schema(self, dataset: str, day: date | str) -> StructType:
        """Return the schema that Spark's JSON reader infers from one day's documents."""
        day = parse_date(day)
        day_glob = f"/{_build_month_glob(DateRange.day(day))}/day={_glob_alternation(_zero_padding_variants(day.day))}"
        documents = self._load("json", dataset, day_glob, multiLine=True)
        return documents.schema if documents else StructType()

    def write(self, documents: DataFrame) -> DataFrame:
        """Write (source, dataset, raw_date, downloaded_at, document) rows, one per feed day.

        Only these days are overwritten. Returns the feed days written.
        """
        folder = day_partition_path(*_feed_path_segments(), F.col("raw_date"))
        sidecar = F.struct(
            *FEED_KEYS,
            F.col("raw_date").cast("string").alias("requested_date"),
            utc_text(F.col("downloaded_at")).alias("downloaded_at"),
            F.octet_length("document").alias("content_length"),
        )
        # Write the document last, since its presence marks the day as stored.
        paths = F.transform(
            F.lit([SIDECAR_FILE, DATA_FILE]), lambda f: F.concat_ws("/", folder, f)
        )
        contents = F.array(F.to_json(sidecar), "document").cast("array<binary>")
        files = documents.select(
            *FEED_DAY_KEYS, F.map_from_arrays(paths, contents).alias("files")
        )
        self.root.create()
        written_df = self._in_tasks(
            files, named_files.write_files, "files", "written int"
        )
        return materialize(written_df.select(*FEED_DAY_KEYS))

    def locate(self, feed_days: DataFrame) -> DataFrame:
        """Add the document ``path`` for each (source, dataset, raw_date), or null if it is missing."""
        candidates_df = self._spread(feed_days, *FEED_DAY_KEYS).withColumn(
            "spellings",
            document_path_variants(*_feed_path_segments(), F.col("raw_date")),
        )
        return self._in_tasks(
            candidates_df, named_files.newest_file, "spellings", "path string"
        )

    def stored_days(self, feed_days: DataFrame) -> DataFrame:
        """Return the (source, dataset, raw_date) keys that have a document, without opening files."""
        paths_df = self.locate(feed_days.select(*FEED_DAY_KEYS).distinct())
        return paths_df.dropna(subset="path").drop("path")

    def read(self, paths_df: DataFrame) -> DataFrame:
        """Read the documents found by :meth:`locate`, with the same schema as :meth:`scan`."""
        files = paths_df.dropna(subset="path").select(
            *FEED_DAY_KEYS, "path", F.col("path").alias("file")
        )
        contents_df = self._in_tasks(
            prevent_broadcast(files), named_files.read_bytes, "file", "content binary"
        )
        return _files_to_documents(contents_df)

    def latest_days(self, feeds: DataFrame) -> DataFrame:
        """Return each feed's latest stored day as ``raw_date``, without listing older months."""
        folder = F.array(F.concat_ws("/", *_feed_path_segments())).alias("folder")
        folders = self._spread(feeds.select(*FEED_KEYS, folder), *FEED_KEYS)
        return self._in_tasks(
            folders, named_files.latest_day, "folder", "raw_date date"
        )

    def listing(self, feeds: DataFrame) -> DataFrame:
        """Return (path, size_bytes, modified_at, sidecar) for all files under these feeds' sources.

        Paths are relative to the root. Only sidecars are opened.
        """
        sources = self._spread(
            feeds.select(_feed_path_segments()[0].alias("folder")), "folder"
        ).distinct()
        files_ddl = "files array<struct<path: string, size_bytes: bigint, modified_at: timestamp>>"
        files = (
            self._in_tasks(sources, named_files.files_below, "folder", files_ddl)
            .select(F.inline("files"))
            .withColumn(
                "file",
                F.when(path_part(F.col("path"), 1) == SIDECAR_FILE, F.col("path")),
            )
        )
        listing_df = self._in_tasks(
            files, named_files.read_bytes, "file", "sidecar binary"
        )
        return listing_df.withColumn("sidecar", F.col("sidecar").cast("string"))

    def _load(
        self, format_: str, dataset: str | None, partition_glob: str, **options
    ) -> DataFrame | None:
        """Load documents under ``partition_glob`` from all sources; return None if no path matches."""
        dataset_glob = dataset or _glob_alternation([BALANCE_DATASET, CLIMATE_DATASET])
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=DATA_FILE
        )
        path_glob = f"{literally(self.root.path)}/[^._]*/{dataset_glob}{partition_glob}"
        try:
            with _listing_lock, session_setting(
                self.spark, _LISTING_PARALLELISM_KEY, str(get_parallelism(self.spark))
            ):
                return reader.load(path_glob, format_, **options)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _spread(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        return df.repartition(get_parallelism(self.spark), *partition_columns)

    def _in_tasks(
        self, df: DataFrame, func: Callable, input_column: str, output_ddl: str
    ) -> DataFrame:
        return named_files.map_column(df, self.root, func, input_column, output_ddl)


def _files_to_documents(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    corrupt_file_error = F.raise_error(
        F.concat(F.lit("corrupt raw file "), F.col("path"))
    )
    return files.select(
        *FEED_DAY_KEYS,
        document_name(*map(F.col, FEED_DAY_KEYS)).alias("source_file"),
        F.when(is_parseable_json(text), text)
        .otherwise(corrupt_file_error)
        .alias("document"),
    )


def _keep_latest_files(files: DataFrame) -> DataFrame:
    """Keep the latest file for each feed day, using only file metadata."""
    latest_paths = dedupe(files, FEED_DAY_KEYS, ["modificationTime", "path"]).select(
        "path"
    )
    return files.join(
        materialize(files.select("path").subtract(latest_paths)), "path", "left_anti"
    )


def _feed_path_segments() -> list[Column]:
    return [escape_name(F.col(name)) for name in FEED_KEYS]


def _build_month_glob(within: DateRange) -> str:
    months = [
        (year, month_str)
        for year, month in within.months()
        for month_str in _zero_padding_variants(month)
    ]
    return _glob_alternation(
        [f"year={year:04d}/month={month}" for year, month in months]
    )


def _build_day_file_paths(within: DateRange) -> list[str]:
    return [
        f"year={day.year:04d}/month={month_str}/day={day_str}/{DATA_FILE}"
        for day in sorted(within.days())
        for month_str in _zero_padding_variants(day.month)
        for day_str in _zero_padding_variants(day.day)
    ]


def _zero_padding_variants(number: int) -> list[str]:
    return sorted({f"{number:02d}", str(number)})


def _glob_alternation(patterns: list[str]) -> str:
    return "{" + ",".join(patterns) + "}"
