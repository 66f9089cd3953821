"""Build and parse raw document paths: ``SOURCE/DATASET/year=YYYY/month=MM/day=DD/data.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each day partition contains the document and its audit sidecar.
DATA_FILE = "data.json"
SIDECAR_FILE = "metadata.json"

_DAY_PARTITION_FILE_PATTERN = (
    r"\A[^/]+/[^/]+/year=(?!0000)[0-9]{4}/month=[0-9]{1,2}/day=[0-9]{1,2}/[^/]+\z"
)

# Names that Spark treats as hidden or that must be escaped to be used as a directory name.
_UNSAFE_NAME_PATTERN = r"\A[._]|[/\\:%=\p{Cntrl}]"
# Directory name that represents the empty string.
_EMPTY_NAME_PLACEHOLDER = "%"


def day_partition_path(source: Column, dataset: Column, day: Column) -> Column:
    """Build the zero-padded partition path for a feed and day."""
    pattern = "%s/%s/year=%04d/month=%02d/day=%02d"
    return F.format_string(
        pattern, source, dataset, F.year(day), F.month(day), F.day(day)
    )


def document_name(source: Column, dataset: Column, day: Column) -> Column:
    """Build the canonical document path, used as ``source_file`` in every layer."""
    return F.concat(day_partition_path(source, dataset, day), F.lit(f"/{DATA_FILE}"))


def document_path_variants(source: Column, dataset: Column, day: Column) -> Column:
    """Return the candidate paths for a day's document, with and without zero padding."""
    parts = (source, dataset, F.year(day), F.month(day), F.day(day))
    int_formats = ("%02d", "%d")
    patterns = [
        f"%s/%s/year=%04d/month={m}/day={d}/{DATA_FILE}"
        for m in int_formats
        for d in int_formats
    ]
    return F.array_distinct(
        F.array(*(F.format_string(pattern, *parts) for pattern in patterns))
    )


def escape_name(name: Column) -> Column:
    """Convert a name to a single non-hidden path segment, percent-encoding only unsafe names."""
    encoded = F.url_encode(name)
    for character, code in {"+": "%20", ".": "%2E", "_": "%5F"}.items():
        encoded = F.replace(encoded, F.lit(character), F.lit(code))
    escaped = F.when(name == "", _EMPTY_NAME_PLACEHOLDER).when(
        name.rlike(_UNSAFE_NAME_PATTERN), encoded
    )
    return escaped.otherwise(name)


def unescape_name(folder: Column) -> Column:
    """Decode an escaped directory name; the inverse of :func:`escape_name`."""
    decoded = F.try_url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return F.when(folder == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        F.coalesce(decoded, folder)
    )


def path_part(path: Column, index_from_end: int) -> Column:
    """Return a slash-separated path segment, counting from the end; 1 is the file name."""
    return F.substring_index(F.substring_index(path, "/", -index_from_end), "/", 1)


def folder_date(path: Column) -> Column:
    """Parse the partition date from a file path, with or without zero padding.

    Returns null unless the file is directly inside a feed's day partition.
    """
    date_parts = [
        F.substring_index(path_part(path, level), "=", -1) for level in (4, 3, 2)
    ]
    return F.when(
        path.rlike(_DAY_PARTITION_FILE_PATTERN),
        F.concat_ws("-", *date_parts).try_cast("date"),
    )


def extract_zone_id(source_file: Column | str = "source_file") -> Column:
    """Extract the grid zone from a source file path, aliased as ``zone_id``."""
    return F.substring_index(source_file, "/", 1).alias("zone_id")


def extract_dataset(source_file: Column | str = "source_file") -> Column:
    """Extract the dataset name from a source file path."""
    return F.get(F.split(source_file, "/", 3), 1)
