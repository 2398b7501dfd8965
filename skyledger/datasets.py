"""Definitions of the two datasets: raw, clean and stored schemas, keys and column limits."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Arrival order of staged rows. A batch is a single delivery of both clean files.
STAGED_ORDER = ("batch_id", "line_no")

# A feed covers its run date and this many days after it.
FEED_WINDOW_DAYS = 7

# One row per request attempt.
RESPONSE_SCHEMA = (
    "response_id bigint, feed string, run_at timestamp, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)


@dataclass(frozen=True)
class Field:
    """A curated table column. ``limit`` is the maximum string length or integer digit count."""

    name: str
    warehouse_name: str
    clean_type: DataType = StringType()
    stored_type: DataType = StringType()
    required: bool = False
    limit: int | None = None


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schemas and metadata for one feed, from API response to curated table."""

    name: str
    feed: str
    source: str
    raw_name: str
    clean_name: str
    warehouse_name: str
    data_field: str
    document_schema: StructType
    fields: tuple[Field, ...]
    clean_columns: tuple[str, ...]
    key: tuple[str, ...]

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)

    @property
    def landed_schema(self) -> StructType:
        return StructType(
            [StructField("file_name", StringType()), *self.document_schema]
        )

    @property
    def clean_schema(self) -> StructType:
        return StructType(
            [StructField(n, self.field(n).clean_type) for n in self.clean_columns]
        )

    @property
    def staged_schema(self) -> StructType:
        return StructType(
            [*(StructField(n, LongType()) for n in STAGED_ORDER), *self.clean_schema]
        )

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.stored_type) for field in self.fields]
        )

    @property
    def to_warehouse_names(self) -> dict[str, str]:
        return {field.name: field.warehouse_name for field in self.fields}


def _json_object_schema(*leaf_fields: str, **nested_fields: DataType) -> StructType:
    """Build a JSON object schema. Leaves are strings to tell missing values from malformed ones."""
    field_types = {**dict.fromkeys(leaf_fields, StringType()), **nested_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_FEED_ENTRY = _json_object_schema(
    "id",
    "name",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    estimated_diameter=_json_object_schema(
        kilometers=_json_object_schema(
            "estimated_diameter_min", "estimated_diameter_max"
        )
    ),
    close_approach_data=ArrayType(
        _json_object_schema(
            "close_approach_date_full",
            relative_velocity=_json_object_schema("kilometers_per_second"),
            miss_distance=_json_object_schema("kilometers"),
        )
    ),
)

# Provenance labels, file names, and the warehouse's table names, column names, types and limits
# must stay compatible with users' existing files and tables.
POSITIONS = Dataset(
    name="positions",
    feed="position",
    source="open_notify_iss",
    raw_name="iss_raw",
    clean_name="iss_clean.csv",
    warehouse_name="ISS_POSITIONS",
    data_field="iss_position",
    document_schema=_json_object_schema(
        "timestamp",
        "message",
        "_ingestion_ts",
        "_source",
        iss_position=_json_object_schema("latitude", "longitude"),
    ),
    fields=(
        Field(
            "timestamp_unix", "TIMESTAMP_UNIX", DoubleType(), LongType(), required=True
        ),
        Field(
            "timestamp_utc",
            "TIMESTAMP_UTC",
            TimestampType(),
            TimestampType(),
            required=True,
        ),
        Field("latitude", "LATITUDE", DoubleType(), DecimalType(10, 6), required=True),
        Field(
            "longitude", "LONGITUDE", DoubleType(), DecimalType(10, 6), required=True
        ),
        Field("hour_utc", "HORA_UTC", IntegerType(), IntegerType(), limit=2),
        Field("quadrant", "QUADRANTE", limit=3),
        Field("message", "MESSAGE", limit=50),
        Field("ingestion_ts", "INGESTION_TS", limit=30),
        Field("source", "SOURCE", limit=50),
    ),
    clean_columns=(
        "timestamp_unix",
        "latitude",
        "longitude",
        "message",
        "ingestion_ts",
        "source",
        "timestamp_utc",
        "hour_utc",
        "quadrant",
    ),
    key=("timestamp_unix",),
)

_APPROACH_FIELDS = (
    Field("object_id", "NEO_ID", required=True, limit=20),
    Field("name", "NOME", limit=200),
    Field("reference_date", "DATA_REFERENCIA", DateType(), DateType(), required=True),
    Field("approach_time", "DATA_APROXIMACAO", limit=50),
    Field("diameter_km", "DIAMETRO_KM_AVG", DoubleType(), DecimalType(12, 6)),
    Field("velocity_kms", "VELOCIDADE_KMS", DoubleType(), DecimalType(12, 6)),
    Field("distance_km", "DISTANCIA_KM", DoubleType(), DecimalType(20, 3)),
    Field("is_hazardous", "IS_PERIGOSO", BooleanType(), IntegerType()),
    Field("magnitude", "MAGNITUDE", DoubleType(), DecimalType(8, 3)),
    Field("ingestion_ts", "INGESTION_TS", limit=30),
    Field("source", "SOURCE", limit=50),
)

APPROACHES = Dataset(
    name="approaches",
    feed="approach",
    source="nasa_neows",
    raw_name="neo_raw",
    clean_name="neo_clean.csv",
    warehouse_name="NEO_OBJECTS",
    data_field="near_earth_objects",
    document_schema=_json_object_schema(
        "element_count",
        "_ingestion_ts",
        "_source",
        near_earth_objects=MapType(StringType(), ArrayType(_FEED_ENTRY)),
    ),
    fields=_APPROACH_FIELDS,
    clean_columns=tuple(field.name for field in _APPROACH_FIELDS),
    key=("object_id", "reference_date"),
)

DATASETS = (POSITIONS, APPROACHES)
