"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
STRING_MAP = MapType(STRING, STRING)
STRING_ARRAY = ArrayType(STRING)


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The fields that the jobs rely on in each document collection.
DOCUMENT_FIELDS: dict[str, dict[str, DataType]] = {
    "customers": {
        "_id": STRING,
        "profileScore": INT,
        "firstName": STRING,
        "lastName": STRING,
        "primaryPhone": STRING,
        "primaryEmail": STRING,
        "visitorContactInfo": STRING_MAP,
        "avatar": STRING,
        "status": STRING,
    },
    "conformities": {
        "_id": STRING,
        "mainType": STRING,
        "mainTypeId": STRING,
        "relType": STRING,
        "relTypeId": STRING,
    },
    "companies": {"_id": STRING, "avatar": STRING, "links": STRING_MAP},
    "channels": {
        "_id": STRING,
        "integrationIds": STRING_ARRAY,
        "memberIds": STRING_ARRAY,
    },
    "brands": {"_id": STRING, "name": STRING},
    "integrations": {"_id": STRING, "name": STRING, "brandId": STRING},
}
# Collections from which only ids are needed. ``feature_records`` combines them in one table.
RECORD_COLLECTIONS = [
    "engage_messages",
    "deals",
    "tasks",
    "tickets",
    "knowledgebase_article",
    "response_templates",
    "email_templates",
    "scripts",
    "tags",
]

SCHEMAS: dict[str, StructType] = {
    **{name: schema(**fields) for name, fields in DOCUMENT_FIELDS.items()},
    # Widen the CRM's int score to long so that a table with written-back scores is a valid input.
    "customers": schema(**DOCUMENT_FIELDS["customers"] | {"profileScore": LONG}),
    "conformities": schema(**DOCUMENT_FIELDS["conformities"], createdAt=TIMESTAMP),
    "feature_records": schema(_id=STRING, collection_name=STRING),
    "avatar_files": schema(url=STRING, content=BINARY),
    "site_pages": schema(
        fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, html=STRING
    ),
    "job_results": schema(
        _id=STRING,
        parent_id=STRING,
        type=STRING,
        data=STRING,
        is_notified=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    "api_requests": schema(
        request_id=LONG, requested_at=TIMESTAMP, route=STRING, args=STRING_MAP
    ),
    "document_feed": schema(
        change_id=LONG,
        changed_at=TIMESTAMP,
        collection_name=STRING,
        op=STRING,
        doc=STRING,
    ),
}
