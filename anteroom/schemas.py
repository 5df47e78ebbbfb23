"""Explicit schemas for all inputs, store tables and published datasets. None are inferred."""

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
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)

# The quarterly values of filing_period, in chronological order.
QUARTERS = ("first_quarter", "second_quarter", "third_quarter", "fourth_quarter")


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of ``bases`` followed by the given nullable fields."""
    inherited = [field for base in bases for field in base.fields]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def struct_array(*bases: StructType, **fields: DataType) -> ArrayType:
    """Build an array-of-structs type."""
    return ArrayType(struct(*bases, **fields))


def get_string_field_names(dtype: DataType) -> set[str]:
    """Return the names of all string fields in a type, including nested fields."""
    if isinstance(dtype, ArrayType):
        return get_string_field_names(dtype.elementType)
    fields = dtype.fields if isinstance(dtype, StructType) else []
    top_level_names = {field.name for field in fields if field.dataType == STRING}
    return top_level_names.union(
        *(get_string_field_names(field.dataType) for field in fields)
    )


# Field groups shared by the filing document and store table schemas.
REPORT_FIELDS = struct(
    filing_uuid=STRING,
    filing_type=STRING,
    filing_type_display=STRING,
    filing_year=INT,
    filing_period=STRING,
    filing_period_display=STRING,
)
REGISTRANT_FIELDS = struct(
    description=STRING,
    address_1=STRING,
    address_2=STRING,
    city=STRING,
    state=STRING,
    zip=STRING,
    country=STRING,
    ppb_country=STRING,
    contact_name=STRING,
)
CLIENT_FIELDS = struct(
    general_description=STRING,
    client_government_entity=BOOLEAN,
    client_self_select=STRING,
    state=STRING,
    country=STRING,
    ppb_state=STRING,
    ppb_country=STRING,
)
PERSON_FIELDS = struct(
    prefix=STRING,
    first_name=STRING,
    middle_name=STRING,
    last_name=STRING,
    suffix=STRING,
)
ISSUE_FIELDS = struct(
    general_issue_code=STRING, general_issue_code_display=STRING, description=STRING
)
ACTIVITY_FIELDS = struct(ISSUE_FIELDS, foreign_entity_issues=STRING)

# Timestamps, dates, amounts and loosely typed ids are read as strings and cast after validation.
DOCUMENT = struct(
    REPORT_FIELDS,
    filing_document_url=STRING,
    dt_posted=STRING,
    termination_date=STRING,
    income=STRING,
    expenses=STRING,
    expenses_method=STRING,
    posted_by_name=STRING,
    registrant=struct(
        struct(id=LONG, house_registrant_id=STRING, name=STRING),
        REGISTRANT_FIELDS,
        dt_updated=STRING,
    ),
    client=struct(
        struct(id=STRING, client_id=STRING, name=STRING),
        CLIENT_FIELDS,
        effective_date=STRING,
    ),
    lobbying_activities=struct_array(
        ACTIVITY_FIELDS,
        government_entities=struct_array(id=INT, name=STRING),
        lobbyists=struct_array(
            covered_position=STRING,
            new=BOOLEAN,
            lobbyist=struct(struct(id=LONG), PERSON_FIELDS),
        ),
    ),
)
FEED = struct(struct(delivery_id=LONG, page_no=LONG), DOCUMENT)
FETCHES = struct(fetch_id=LONG, filing_year=INT, page_no=LONG, body=STRING)

FILINGS = struct(
    REPORT_FIELDS,
    filing_document_url=STRING,
    dt_posted=TIMESTAMP_NTZ,
    termination_date=DATE,
    income=DOUBLE,
    expenses=DOUBLE,
    expenses_method=STRING,
    posted_by_name=STRING,
    registrant_id=LONG,
    client_id=LONG,
)
FIRST_SEEN = struct(
    name_norm=STRING, first_date=DATE, display_name=STRING, first_client_id=LONG
)

# The seven tables that filing documents are normalized into.
FILING_TABLES = {
    "filings": FILINGS,
    "registrants": struct(
        struct(
            registrant_id=LONG, house_registrant_id=LONG, name=STRING, name_norm=STRING
        ),
        REGISTRANT_FIELDS,
        dt_updated=TIMESTAMP_NTZ,
    ),
    "lobby_clients": struct(
        struct(client_id=LONG, name=STRING, name_norm=STRING),
        CLIENT_FIELDS,
        effective_date=DATE,
    ),
    "lobbyists": struct(struct(lobbyist_id=LONG), PERSON_FIELDS, name_norm=STRING),
    "lobbying_activities": struct(
        struct(activity_id=LONG, filing_uuid=STRING), ACTIVITY_FIELDS
    ),
    "activity_government_entities": struct(
        activity_id=LONG, entity_id=INT, entity_name=STRING
    ),
    "activity_lobbyists": struct(
        activity_id=LONG, lobbyist_id=LONG, covered_position=STRING, is_new=BOOLEAN
    ),
}
SETTING_TABLES = {
    "ingest_state": struct(state_key=STRING, state_value=STRING),
    "topic_dictionary": struct(
        topic_key=STRING,
        label=STRING,
        keywords=STRING_ARRAY,
        general_issue_codes=STRING_ARRAY,
        strip_patterns=STRING_ARRAY,
    ),
}
INPUT_TABLES = {"filing_feed": FEED, "backfill_pages": FETCHES}

# A row's position in arrival order, as an array of numbers compared lexicographically.
ARRIVAL = ArrayType(LONG)

# A store table with this column is partitioned by it.
PARTITION_COLUMN = "partition"

# The merge key of each partitioned store table.
TABLE_KEYS = {
    "filings": "filing_uuid",
    "lobbying_activities": "filing_uuid",
    "activity_government_entities": "activity_id",
    "activity_lobbyists": "activity_id",
    "activity_topics": "activity_id",
    "registrants": "registrant_id",
    "lobby_clients": "client_id",
    "lobbyists": "lobbyist_id",
    "quarantined_deliveries": "delivery_id",
    "quarantined_fetches": "fetch_id",
    "delivery_ledger": "delivery_id",
}

# The parent of each child table. Child rows inherit their parent's partition via the merge key.
PARENT_TABLES = {
    "lobbying_activities": "filings",
    "activity_government_entities": "lobbying_activities",
    "activity_lobbyists": "lobbying_activities",
    "activity_topics": "lobbying_activities",
}

PARTY_TABLES = {
    "registrants": struct(
        FILING_TABLES["registrants"], arrival=ARRIVAL, first_arrival=ARRIVAL
    ),
    "lobby_clients": struct(FILING_TABLES["lobby_clients"], arrival=ARRIVAL),
    "lobbyists": struct(FILING_TABLES["lobbyists"], arrival=ARRIVAL),
}
LOG_TABLES = {
    "quarantined_deliveries": struct(
        FEED, faults=STRING_ARRAY, run_no=INT, resolution=STRING
    ),
    "quarantined_fetches": struct(FETCHES, reason=STRING),
    "delivery_ledger": struct(
        delivery_id=LONG,
        run_no=INT,
        page_no=LONG,
        since=TIMESTAMP_NTZ,
        outcome=STRING,
        replayed=BOOLEAN,
        filing_uuid=STRING,
        registrant_id=LONG,
        client_id=LONG,
        lobbyist_ids=ArrayType(LONG),
    ),
}
FEED_FILES = struct(
    file_path=STRING, file_size=LONG, file_modification_time=TimestampType()
)

_PARTITIONED_TABLES = {
    **FILING_TABLES,
    **PARTY_TABLES,
    **LOG_TABLES,
    "filings": struct(FILINGS, arrival=ARRIVAL),
    "activity_topics": struct(activity_id=LONG, topic_key=STRING),
}
STORE_TABLES = {
    **SETTING_TABLES,
    **{
        name: struct(schema, partition=INT)
        for name, schema in _PARTITIONED_TABLES.items()
    },
    "org_first_seen": FIRST_SEEN,
    "checked_files": FEED_FILES,
    "published_runs": struct(
        run_no=INT,
        version=LONG,
        filings_rows=LONG,
        activities_rows=LONG,
        org_first_seen_rows=LONG,
    ),
}

DATASETS = {
    "filings": struct(
        REPORT_FIELDS,
        dt_posted=TIMESTAMP_NTZ,
        termination_date=DATE,
        income=DOUBLE,
        expenses=DOUBLE,
        registrant_name=STRING,
        registrant_id=LONG,
        client_name=STRING,
        client_id=LONG,
        client_state=STRING,
        client_country=STRING,
        issue_codes=STRING_ARRAY,
        government_entities=STRING_ARRAY,
        is_first_time_org=BOOLEAN,
    ),
    "activities": struct(
        struct(activity_id=LONG, filing_uuid=STRING),
        ISSUE_FIELDS,
        topics=STRING_ARRAY,
        filing_year=INT,
        filing_period=STRING,
        filing_period_display=STRING,
        dt_posted=TIMESTAMP_NTZ,
        client_id=LONG,
        client_name=STRING,
        registrant_id=LONG,
        registrant_name=STRING,
    ),
    "org_first_seen": FIRST_SEEN,
}
MANIFEST = struct(
    version=LONG,
    built_at=STRING,
    folders=struct(**dict.fromkeys(DATASETS, STRING)),
    files=struct(**dict.fromkeys(DATASETS, STRING)),
    row_counts=struct(**dict.fromkeys(DATASETS, LONG)),
    date_range=struct(min_dt_posted=STRING, max_dt_posted=STRING),
    years_covered=ArrayType(INT),
    first_time_reliable=BOOLEAN,
)
