"""Explicit schemas for all data the jobs read and store. No job uses schema inference."""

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

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Merge ``bases`` and ``fields`` into a schema; a repeated name overrides the type in place."""
    merged = {field.name: field.dataType for base in bases for field in base} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# Output schema of every collector. Publication time is an ISO-8601 string until ingestion.
RECORD = struct(
    id=STRING,
    source=STRING,
    author=STRING,
    article_url=STRING,
    title=STRING,
    short_description=STRING,
    created_at_utc=STRING,
    tags=STRINGS,
    content=STRING,
)
RECORD_FIELDS = tuple(RECORD.names)

# A row of the text table.
DOCUMENT = struct(RECORD, created_at_utc=TIMESTAMP)

# Delivery metadata: arrival time, origin (landed or chunk file), the fetch, record or file id,
# and the position within it. The document version with the greatest delivery takes precedence.
DELIVERY = struct(time=TIMESTAMP, is_landed=BOOLEAN, number=LONG, position=INT)

LEXICON = struct(category=STRING, pattern=STRING, severity=STRING)
# The known severities, from least to most severe.
SEVERITIES = ("low", "medium", "high", "critical")

# A lexicon entry matched in a text.
MATCH = struct(category=STRING, keyword=STRING, severity=STRING)
MATCH_FIELDS = tuple(MATCH.names)

# A row of the enriched table. The match fields are null for a benign document.
ENRICHED = struct(
    struct(id=STRING, source=STRING, content=STRING, created_at_utc=TIMESTAMP), MATCH
)
ENRICHED_FIELDS = tuple(ENRICHED.names)

DAILY_COUNTS = struct(
    event_date=DATE, source=STRING, category=STRING, threat_count=LONG
)

_FETCH_METADATA = struct(fetch_id=LONG, crawl_id=LONG, fetched_at=TIMESTAMP, status=INT)

# Schemas of the Parquet tables in a data folder, keyed by table name.
INPUT_TABLES = {
    "api_pages": struct(_FETCH_METADATA, page_num=INT, attempt=INT, body=STRING),
    "forum_pages": struct(
        _FETCH_METADATA, channel=STRING, after_cursor=STRING, attempt=INT, body=STRING
    ),
    "blog_pages": struct(_FETCH_METADATA, for_date=DATE, attempt=INT, html=STRING),
    "article_pages": struct(_FETCH_METADATA, source=STRING, url=STRING, html=STRING),
    "pages": struct(page_id=LONG, url=STRING, html=STRING),
    "raw_files": struct(
        file_id=LONG, file_name=STRING, written_at=TIMESTAMP, body=STRING
    ),
    "raw_records": struct(struct(record_id=LONG, collected_at=TIMESTAMP), RECORD),
    "text_table": DOCUMENT,
    "review_labels": struct(
        review_id=LONG,
        id=STRING,
        reviewed_at=TIMESTAMP,
        is_threat=BOOLEAN,
        emotion=STRING,
    ),
    "reported_texts": DOCUMENT,
    "mention_labels": struct(
        label_id=LONG,
        id=STRING,
        labelled_at=TIMESTAMP,
        start_position=INT,
        end_position=INT,
        entity_type=STRING,
        entity=STRING,
    ),
    "threat_mapping": LEXICON,
    "watchlist": LEXICON,
    "mapping_files": struct(revision=LONG, saved_at=TIMESTAMP, body=STRING),
}
