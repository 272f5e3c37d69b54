"""Schemas for inputs that have the same structure for every database."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TABLE_ID = {"schema_name": StringType(), "table_name": StringType()}

# One row per existing table.
CATALOG_TABLES = _schema(**_TABLE_ID)

# One row per publication and member table.
CATALOG_PUBLICATIONS = _schema(pubname=StringType(), **_TABLE_ID)

# One row per column. System columns have an attnum below 1; time_precision is null if not declared.
CATALOG_COLUMNS = _schema(
    **_TABLE_ID,
    attnum=IntegerType(),
    column_name=StringType(),
    type_name=StringType(),
    time_precision=IntegerType(),
    not_null=BooleanType(),
    is_dropped=BooleanType(),
)

# One row per index. attnums lists its key columns in index order, with 0 for an expression.
CATALOG_INDEXES = _schema(
    index_id=LongType(),
    **_TABLE_ID,
    attnums=ArrayType(IntegerType()),
    is_primary=BooleanType(),
    is_unique=BooleanType(),
    is_valid=BooleanType(),
    is_partial=BooleanType(),
    has_expressions=BooleanType(),
    is_replica_identity=BooleanType(),
)

# One row per column with a default. default_json is null for non-constant defaults, such as now().
COLUMN_DEFAULTS = _schema(**_TABLE_ID, attnum=IntegerType(), default_json=StringType())

# One row per foreign key. Referencing and referenced columns are matched by position.
FOREIGN_KEYS = _schema(
    constraint_id=LongType(),
    **_TABLE_ID,
    attnums=ArrayType(IntegerType()),
    ref_schema_name=StringType(),
    ref_table_name=StringType(),
    ref_attnums=ArrayType(IntegerType()),
)

# One exported row of any table as a JSON object. image_id is its unique line number; snap is its restore number.
ROW_IMAGES = _schema(
    image_id=LongType(), **_TABLE_ID, snap=IntegerType(), image=StringType()
)

# One row per broker message. A message consumed twice appears as an exact duplicate with the same seq_no.
FEED_MESSAGES = _schema(
    seq_no=LongType(),
    topic=StringType(),
    partition_no=IntegerType(),
    enqueued_at=TimestampType(),
    message_key=StringType(),
    body=StringType(),
)
