"""Schemas for all input tables.

Business dates are deliberately typed as strings: feeds contain invalid and inconsistently
formatted dates, which the jobs report rather than fail on.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_BIGINT = LongType()
_TIME = TimestampNTZType()
AMOUNT_TYPE = DecimalType(18, 2)


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


# Source record schemas, in the column order agreed with the data providers.
PLAN_SCHEMA = StructType(
    _fields(
        company_ein=_TEXT,
        plan_type=_TEXT,
        carrier_name=_TEXT,
        start_date=_TEXT,
        end_date=_TEXT,
    )
)
CLAIM_SCHEMA = StructType(
    _fields(
        claim_id=_BIGINT,
        company_ein=_TEXT,
        service_date=_TEXT,
        amount=AMOUNT_TYPE,
        claim_type=_TEXT,
    )
)
EMPLOYEE_SCHEMA = StructType(
    _fields(
        person_id=_BIGINT,
        full_name=_TEXT,
        title=_TEXT,
        email=_TEXT,
        company_ein=_TEXT,
        start_date=_TEXT,
        notes=_TEXT,
    )
)

# Ingestion metadata: a row's arrival time and its position in the employee file.
_RECEIVED_AT = StructField("received_at", _TIME)
_FILE_POS = StructField("file_pos", _BIGINT)

TABLE_SCHEMAS = {
    "plans_raw": StructType([*PLAN_SCHEMA, _RECEIVED_AT]),
    "claims_raw": StructType([*CLAIM_SCHEMA, _RECEIVED_AT]),
    "claims_new_feed": StructType([*CLAIM_SCHEMA, _RECEIVED_AT]),
    "employees_raw": StructType([_FILE_POS, *EMPLOYEE_SCHEMA, _RECEIVED_AT]),
    "employee_changes": StructType(
        _fields(
            change_id=_BIGINT,
            person_id=_BIGINT,
            full_name=_TEXT,
            title=_TEXT,
            email=_TEXT,
            company_ein=_TEXT,
            start_date=_TEXT,
            is_deleted=BooleanType(),
            updated_at=_TIME,
            received_at=_TIME,
        )
    ),
    "company_lookup": StructType(_fields(domain=_TEXT, company_ein=_TEXT)),
    "lookup_files": StructType(_fields(file_id=_BIGINT, body=_TEXT)),
    "expected_counts": StructType(_fields(company_ein=_TEXT, expected=_BIGINT)),
    "enrichment_replies": StructType(
        _fields(
            company_ein=_TEXT,
            attempt=IntegerType(),
            status_code=IntegerType(),
            body=_TEXT,
        )
    ),
    "csv_lines": StructType(_fields(file_name=_TEXT, line_no=_BIGINT, line_text=_TEXT)),
    "load_marks": StructType(_fields(source_name=_TEXT, mark=_TEXT)),
}
