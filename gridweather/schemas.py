"""Table schemas and definitions of the two datasets that every grid zone publishes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Dataset names, as they appear in feed configuration and raw zone paths.
BALANCE_DATASET = "balance-electrico"
CLIMATE_DATASET = "climatologia-diaria"

FEED_KEYS = ("source", "dataset")
FEED_DAY_KEYS = (*FEED_KEYS, "raw_date")

_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schemas for each nesting level of a balance document. Array elements are read as JSON strings,
# because a type mismatch in one element would make Spark's parser discard the whole array.
_STRING_ARRAY = ArrayType(_TEXT)
BALANCE_DOCUMENT = _struct(
    data=_struct(
        type=_TEXT, id=_TEXT, attributes=_struct(title=_TEXT).add("last-update", _TEXT)
    ),
    included=_STRING_ARRAY,
)
BALANCE_GROUP = _struct(
    id=_TEXT, type=_TEXT, attributes=_struct(title=_TEXT, content=_STRING_ARRAY)
)
BALANCE_SERIES = _struct(
    id=_TEXT,
    type=_TEXT,
    groupId=_TEXT,
    attributes=_struct(
        title=_TEXT, composite=_FLAG, values=_STRING_ARRAY, total=_DOUBLE
    ).add("total-percentage", _DOUBLE),
)
BALANCE_MEASUREMENT = _struct(datetime=_TEXT, value=_DOUBLE, percentage=_DOUBLE)

CLIMATE_DOCUMENT = _struct(data=_STRING_ARRAY)

# String fields of a station record used to build silver, named as in the source feed.
# The bronze columns use the same names in lower case.
CLIMATE_FIELDS = (
    "fecha",
    "indicativo",
    "nombre",
    "provincia",
    "altitud",
    "tmed",
    "tmin",
    "tmax",
    "prec",
    "velmedia",
    "racha",
    "dir",
    "hrMedia",
    "hrMin",
    "hrMax",
    "sol",
)

FEEDS = _struct(source=_TEXT, dataset=_TEXT, lag_days=_INT, bootstrap_date=_DATE)

BACKFILL_REQUESTS = _struct(
    request_id=_LONG,
    source=_TEXT,
    dataset=_TEXT,
    start_date=_DATE,
    end_date=_DATE,
    replace_existing=_FLAG,
)

RAW_LISTING = _struct(path=_TEXT, size_bytes=_LONG, modified_at=_TIME, sidecar=_TEXT)

SIDECAR = _struct(
    source=_TEXT, dataset=_TEXT, requested_date=_TEXT, content_length=_DOUBLE
)

PAYLOADS = _struct(
    payload_id=_LONG,
    source=_TEXT,
    dataset=_TEXT,
    requested_date=_DATE,
    downloaded_at=_TIME,
    body=_TEXT,
)

BRONZE_BALANCE = _struct(
    row_id=_LONG,
    source_file=_TEXT,
    dataset_type=_TEXT,
    dataset_id=_TEXT,
    dataset_title=_TEXT,
    dataset_last_update=_TEXT,
    group_id=_TEXT,
    group_type=_TEXT,
    group_title=_TEXT,
    technology_id=_TEXT,
    technology_type=_TEXT,
    technology_group_id=_TEXT,
    technology_title=_TEXT,
    is_composite=_FLAG,
    total=_DOUBLE,
    total_percentage=_DOUBLE,
    datetime=_TEXT,
    value=_DOUBLE,
    percentage=_DOUBLE,
    loaded_at=_TIME,
)

BRONZE_CLIMATE = _struct(
    row_id=_LONG,
    source_file=_TEXT,
    **{field.lower(): _TEXT for field in CLIMATE_FIELDS},
    loaded_at=_TIME,
)

TECHNOLOGIES = _struct(
    tecnologia_id=_TEXT,
    tecnologia_nombre=_TEXT,
    grupo_energia_id=_TEXT,
    grupo_energia_nombre=_TEXT,
    es_renovable=_FLAG,
    es_almacenamiento=_FLAG,
)

GENERATION = _struct(
    fecha=_DATE,
    tecnologia_id=_TEXT,
    generacion_mwh=_DOUBLE,
    porcentaje_grupo=_DOUBLE,
    source_file=_TEXT,
    loaded_at=_TIME,
)

STATIONS = _struct(
    estacion_id=_TEXT, estacion_nombre=_TEXT, provincia=_TEXT, altitud_metros=_INT
)

WEATHER = _struct(
    fecha=_DATE,
    estacion_id=_TEXT,
    temperatura_media_c=_DOUBLE,
    temperatura_minima_c=_DOUBLE,
    temperatura_maxima_c=_DOUBLE,
    precipitacion_mm=_DOUBLE,
    velocidad_media_viento=_DOUBLE,
    racha_maxima_viento=_DOUBLE,
    direccion_viento=_TEXT,
    humedad_media_pct=_INT,
    humedad_minima_pct=_INT,
    humedad_maxima_pct=_INT,
    horas_sol=_DOUBLE,
    source_file=_TEXT,
    loaded_at=_TIME,
)
