"""Schemas of the stored tables and the join keys that jobs use."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
DOUBLE = DoubleType()
PRICE = DecimalType(10, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINES_SCHEMA = _build_schema(
    batch_id=ID, service=TEXT, destination=TEXT, price=PRICE, status=INT
)

# Tables populated by upstream systems: staged price files, their mapping and the rate catalog.
INPUT_SCHEMAS = {
    "price_inbox": _build_schema(
        file_name=TEXT, line_no=ID, arrived_at=TIME, raw_line=TEXT
    ),
    "price_batches": _build_schema(
        batch_id=ID,
        file_name=TEXT,
        loaded_at=TIME,
        effective_at=TIME,
        status=INT,
        error_text=TEXT,
    ),
    "price_lines": _LINES_SCHEMA,
    "price_mapping": _build_schema(
        service=TEXT,
        destination=TEXT,
        package_code=TEXT,
        service_code=TEXT,
        zone_name=TEXT,
        band_name=TEXT,
        usage_code=TEXT,
        rate_type_code=TEXT,
        tier=INT,
    ),
    "catalog_codes": _build_schema(code_id=ID, kind=TEXT, code=TEXT),
    "model_versions": _build_schema(
        model_id=ID, kind=TEXT, model_version=INT, valid_from=TIME
    ),
    "plan_links": _build_schema(
        plan_id=ID,
        plan_version=INT,
        package_id=ID,
        service_id=ID,
        usage_id=ID,
        card_id=ID,
    ),
    "card_versions": _build_schema(
        card_id=ID,
        card_version=INT,
        valid_from=TIME,
        card_state=TEXT,
        modified_by=TEXT,
        modified_at=TIME,
        drop_threshold=DOUBLE,
        row_version=INT,
        profile_id=ID,
        profile_version=INT,
    ),
    "card_zones": _build_schema(
        card_id=ID,
        card_version=INT,
        zone_model_id=ID,
        zone_model_version=INT,
        zone_id=ID,
        time_split_flag=TEXT,
        rating_mode=TEXT,
        quality_split_flag=TEXT,
    ),
    "card_entries": _build_schema(
        entry_id=ID,
        card_id=ID,
        card_version=INT,
        zone_model_id=ID,
        zone_model_version=INT,
        zone_id=ID,
        time_model_id=ID,
        time_model_version=INT,
        band_id=ID,
        rate_type_id=ID,
        row_version=INT,
        rating_flag=TEXT,
        external_scale=DOUBLE,
        has_external_charge=FLAG,
    ),
    "card_elements": _build_schema(
        element_id=ID,
        entry_id=ID,
        quantity_id=ID,
        module_code=INT,
        logical_quantity_id=ID,
        element_scale=DOUBLE,
        pricing_type=TEXT,
        alternative_id=ID,
    ),
    "card_params": _build_schema(
        element_id=ID, slot=INT, tier=INT, param_value=DOUBLE, card_id=ID
    ),
}

# Tables managed by the jobs. They read as empty until their first write.
MANAGED_SCHEMAS = {
    "price_history": _LINES_SCHEMA,
    "price_quarantine": _build_schema(
        file_name=TEXT, line_no=ID, raw_line=TEXT, reason=TEXT
    ),
    "publications": _build_schema(batch_id=ID, card_id=ID, card_version=INT),
    "card_traces": _build_schema(
        batch_id=ID,
        card_id=ID,
        status=INT,
        card_action=TEXT,
        card_version=INT,
        valid_from=TIME,
        new_version=INT,
        traced_at=TIME,
    ),
    "latest_prices": _build_schema(
        service=TEXT, destination=TEXT, price=PRICE, batch_id=ID, effective_at=TIME
    ),
}

# Output and state tables of the streaming jobs.
STREAM_SCHEMAS = {
    "staged_lines": _build_schema(
        file_name=TEXT, line_no=ID, service=TEXT, destination=TEXT, price=PRICE
    ),
    "seen_lines": _build_schema(file_name=TEXT, line_no=ID, digest=TEXT),
    "line_deliveries": _build_schema(
        file_name=TEXT, line_no=ID, n_rows=COUNT, first_arrival=TIME
    ),
    "hourly_arrivals": _build_schema(
        hour_start=TIME, file_name=TEXT, n_rows=COUNT, n_blank=COUNT
    ),
    "line_requests": _build_schema(
        batch_id=ID,
        service=TEXT,
        destination=TEXT,
        n_lines=COUNT,
        min_price=PRICE,
        max_price=PRICE,
    ),
    "batch_verdicts": _build_schema(
        batch_id=ID, n_lines=COUNT, n_unmapped=COUNT, n_conflicts=COUNT, status=INT
    ),
    "arrived_batches": _build_schema(batch_id=ID, effective_at=TIME),
    "waiting_lines": _build_schema(
        batch_id=ID, service=TEXT, destination=TEXT, price=PRICE
    ),
}

SCHEMAS = INPUT_SCHEMAS | MANAGED_SCHEMAS | STREAM_SCHEMAS

# Reports that a load produces in addition to the rows it stores.
AMBIGUOUS_CODES_SCHEMA = _build_schema(batch_id=ID, kind=TEXT, code=TEXT)
REPRICED_PARAMS_SCHEMA = _build_schema(
    batch_id=ID,
    element_id=ID,
    slot=INT,
    tier=INT,
    card_id=ID,
    card_version=INT,
    filed_card_id=ID,
    old_value=DOUBLE,
    new_value=DOUBLE,
)

STAGING_TABLES = ["price_mapping", "price_batches", "price_lines", "price_history"]
CARD_TABLES = [
    "card_versions",
    "card_zones",
    "card_entries",
    "card_elements",
    "card_params",
]

SOURCE_KEY = ["service", "destination"]
LINE_KEY = ["batch_id", *SOURCE_KEY]
FILE_LINE_COLUMNS = ["file_name", "line_no", "raw_line"]
TARGET_KEY = SCHEMAS["price_mapping"].names[2:]
USAGE_KEY = ["package_id", "service_id", "usage_id"]
VERSION_KEY = ["card_id", "card_version"]
PARAM_KEY = ["element_id", "slot", "tier"]
ENTRY_ADDRESS_KEY = ["card_id", "zone_id", "band_id", "rate_type_id"]
ADDRESS_KEY = [*ENTRY_ADDRESS_KEY, "tier"]

# The mapping column that holds each kind of catalog code. Its ID column is "<kind>_id".
CODE_COLUMNS = {
    "package": "package_code",
    "service": "service_code",
    "zone": "zone_name",
    "band": "band_name",
    "usage": "usage_code",
    "rate_type": "rate_type_code",
}
