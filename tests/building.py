"""Builders for small synthetic test tables and payloads. Omitted columns default to null."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridweather import schemas
from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET
from gridweather.sources.snapshot import TABLE_SCHEMAS


def day(number):
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_timestamp(number, hour=7):
    return datetime.combine(day(number), datetime.min.time(), UTC) + timedelta(
        hours=hour
    )


def make_raw_path(source, dataset, number):
    return f"{source}/{dataset}/{day(number):year=%Y/month=%m/day=%d}/data.json"


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_snapshot(directory, tables):
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])),
            Path(directory) / f"{name}.parquet",
        )
    return str(directory)


def write_raw_file(raw_zone, path, text):
    """Write a file directly to the raw zone, bypassing the ``RawZone`` API."""
    file = Path(raw_zone.root.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text, encoding="utf-8")
    return file


def get_file_mtimes(directory, pattern="**/*"):
    """Map each matching file to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).glob(pattern)
        if file.is_file()
    }


def feeds(spark, *sources, bootstrap=None):
    lags = {BALANCE_DATASET: 1, CLIMATE_DATASET: 3}
    rows = [
        (source, dataset, lag, bootstrap)
        for source in sources
        for dataset, lag in lags.items()
    ]
    return make_df(spark, schemas.FEEDS, rows)


def make_balance_series(
    technology_id, number, value, group="Renovable", title=None, composite=False
):
    """Return the parent group ID and a balance series with a single measurement."""
    values = [
        {
            "datetime": f"{day(number)}T00:00:00.000+01:00",
            "value": value,
            "percentage": 0.5,
        }
    ]
    attributes = {
        "title": title or technology_id,
        "composite": composite,
        "values": values,
    }
    return group, {"id": technology_id, "groupId": "other", "attributes": attributes}


def balance_body(*entries):
    included = [
        {"id": group, "attributes": {"title": group, "content": [content]}}
        for group, content in entries
    ]
    return json.dumps({"data": {"type": "Balance"}, "included": included}, indent=2)


def make_climate_record(station_id, number, **fields):
    return {"fecha": str(day(number)), "indicativo": station_id, **fields}


def make_balance_payload(number, *entries, source="z1", **columns):
    return (
        _make_payload(source, BALANCE_DATASET, number, balance_body(*entries)) | columns
    )


def make_climate_payload(number, *records, source="z1", **columns):
    return _make_payload(source, CLIMATE_DATASET, number, json.dumps(records)) | columns


def assign_payload_ids(*responses):
    """Assign each response a ``payload_id`` from its 1-based position, unless it already has one."""
    return [
        {"payload_id": index, **row} for index, row in enumerate(responses, start=1)
    ]


def payloads(spark, *responses):
    return make_df(spark, schemas.PAYLOADS, assign_payload_ids(*responses))


def climate_row(row_id, station_id, number, source="z1", **columns):
    lineage = {
        "source_file": make_raw_path(source, CLIMATE_DATASET, number),
        "loaded_at": make_timestamp(number + 3),
    }
    return {
        "row_id": row_id,
        **lineage,
        **make_climate_record(station_id, number),
        **columns,
    }


def balance_row(row_id, technology, number, value, source="z1", **columns):
    return {
        "row_id": row_id,
        "source_file": make_raw_path(source, BALANCE_DATASET, number),
        "group_id": "Renovable",
        "technology_id": technology,
        "technology_title": technology,
        "is_composite": False,
        "datetime": f"{day(number)}T00:00:00.000+01:00",
        "value": value,
        "loaded_at": make_timestamp(number + 1),
        **columns,
    }


def make_technology_row(technology_id, name, group="Renovable"):
    return (
        technology_id,
        name,
        group,
        group,
        group == "Renovable",
        group == "Almacenamiento",
    )


def make_generation_row(technology_id, number, mwh, source="z1"):
    return (
        day(number),
        technology_id,
        mwh,
        None,
        make_raw_path(source, BALANCE_DATASET, number),
        make_timestamp(number),
    )


def make_weather_row(station_id, number, temperature=None, source="z1", **columns):
    return {
        "fecha": day(number),
        "estacion_id": station_id,
        "temperatura_media_c": temperature,
        "source_file": make_raw_path(source, CLIMATE_DATASET, number),
        "loaded_at": make_timestamp(number + 3),
        **columns,
    }


def _make_payload(source, dataset, number, body):
    return {
        "source": source,
        "dataset": dataset,
        "requested_date": day(number),
        "downloaded_at": make_timestamp(number + 1),
        "body": body,
    }


def _make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
