"""Schema definitions for the source dumps, and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Dates, flags and counts entered by users or external tools are read as strings; jobs parse them.
DUMP_SCHEMAS = {
    "deals": """
        dealid bigint, status string, client_name string, email_address string,
        home_phone string, secondary_phone string, street_address string, city string,
        state string, zip_code string, lead_source string, sub_source string, hearduson string,
        utm_term string, utm_campaign string, utm_source string, utm_medium string,
        utm_content string, datecr string, date_asap string, salesdate string, cancelsale string,
        sold_tr bigint, sold_mt bigint, sold_tr_rev bigint, sold_mt_rev bigint, mortgage string,
        hasform string, hasapp string, dnc string, lead_group string, lastdispo string,
        resort_name string, reserveuser string""",
    "activity": """
        dispid bigint, dealid bigint, userid bigint, dispo string, dispo_date string,
        time_est string, description string, loaded_at timestamp_ntz""",
    "agents": "userid bigint, fname string, lname string",
    "property_cases": """
        propertyid bigint, status string, statusarray string, startdate string, doc_date string,
        mt_tr string, resortfamily string, email string, phone1 string, phone2 string,
        client string, lastdispo string""",
    "case_log": """
        entry_id bigint, log_name string, propertyid bigint, dispo string, log_date string,
        userid bigint""",
    "vendor_addresses": """
        dealid bigint, email_address string, phone string, returned_address string,
        returned_city string, returned_state string, returned_zip string,
        returned_first_name string, returned_last_name string""",
    "inbound_records": """
        record_id bigint, feed string, submitted_at timestamp_ntz, dealid bigint,
        full_name string, phone string, email string, utm_source string, utm_ad_group string,
        mfee string""",
    "campaigns": """
        entry_id bigint, channel string, campaign_name string, email_id bigint,
        category_id string, subject string, read_count string, sent_count string,
        send_date string, filename string, sms_version string, sms_image string,
        sms_text string, list_group string""",
    "email_sends": """
        send_id bigint, email_id bigint, email_address string, date_sent timestamp_ntz,
        is_read string, date_read timestamp_ntz, open_source string, open_count string,
        last_opened timestamp_ntz, copy_id string, loaded_at timestamp_ntz""",
    "list_recipients": "filename string, dealid bigint",
    "zip_county": "row_no bigint, zip string, county string",
    "label_aliases": "alias_id bigint, kind string, raw_text string, mapped_to string",
}


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as 'dealid bigint, status string' into a schema."""
    return StructType.fromDDL(ddl)


def require_columns(
    actual_columns: Iterable[str], schema: StructType, source: str
) -> None:
    """Raise `SchemaMismatchError` if any column in `schema` is missing from `actual_columns`."""
    missing = sorted(set(schema.names) - set(actual_columns))
    if missing:
        raise SchemaMismatchError(f"{source} lacks the columns {', '.join(missing)}")


def require_exact_schema(df: DataFrame, schema: StructType, target: str) -> None:
    """Raise `SchemaMismatchError` unless column names, order and types all match `schema`."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes != expected:
        raise SchemaMismatchError(
            f"{target} takes the columns {expected}, not {df.dtypes}"
        )


def pad_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, filling missing columns with typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"`{f.name}`" if f.name in existing_cols else typed_null(f)
            for f in parse_schema(ddl)
        )
    )


def typed_null(field: StructField) -> str:
    """Return a SQL expression for a null column with the field's name and type."""
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
