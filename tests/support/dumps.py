"""Helpers for writing test rows as Parquet dumps."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leadmill.sources.schemas import DUMP_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, dump_name, rows):
    """Write dict rows to a single Parquet file using the schema of `dump_name`."""
    columns = [column.split() for column in DUMP_SCHEMAS[dump_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    assert all(set(row) <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dumps(folder, **tables):
    """Write every dump to `folder` and return its path. Dumps not in `tables` are written empty."""
    assert set(tables) <= set(DUMP_SCHEMAS)
    for name in DUMP_SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def load_timestamp(load_number):
    """Return the timestamp of the nth nightly load."""
    return datetime(2019, 2, 1, 2) + timedelta(days=load_number)


def make_call(
    dispid, dealid, dispo="LMS-Voicemail left", day="20190105", load=0, userid=1
):
    """Build a call record for the activity dump."""
    return {
        "dispid": dispid,
        "dealid": dealid,
        "userid": userid,
        "dispo": dispo,
        "dispo_date": day,
        "loaded_at": load_timestamp(load),
    }
