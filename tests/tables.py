"""Builders for input tables. All names, document IDs, emails and phone numbers are synthetic test data."""

import json
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caudal.sources.declarations import JSON, SOURCES, Source

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_ORIGIN_TYPE = pa.struct(
    {"update_id": pa.string(), "flow_name": pa.string(), "batch_id": pa.int64()}
)


def _build_schema(names: Sequence[str], **types: pa.DataType) -> pa.Schema:
    return pa.schema({name: types.get(name, pa.string()) for name in names})


SCHEMAS = {
    **{
        f"raw_{source.name}": _build_schema(
            [*source.columns, "source_file", "ingested_at"], ingested_at=_TIMESTAMP_TYPE
        )
        for source in SOURCES
    },
    "landing_files": _build_schema(
        ["file_path", "source_name", "arrived_at", "file_text"],
        arrived_at=_TIMESTAMP_TYPE,
    ),
    "flow_event_log": _build_schema(
        [
            "event_id",
            "event_ts",
            "event_type",
            "log_level",
            "message",
            "origin",
            "details",
        ],
        event_id=pa.int64(),
        event_ts=_TIMESTAMP_TYPE,
        origin=_ORIGIN_TYPE,
    ),
}


def utc_timestamp(value: str | datetime) -> datetime:
    """Parse an ISO string as a UTC timestamp. Datetimes are returned unchanged."""
    return (
        datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
        if isinstance(value, str)
        else value
    )


def transaction_id(number: int) -> str:
    return f"TXN-20240000-{number:05d}"


def transaction(
    number: int,
    loaded: str | datetime = "2024-06-01",
    user: int = 1,
    merchant: int = 1,
    **fields,
) -> dict:
    """Build a valid, approved payment record, with ``fields`` overriding the defaults."""
    return {
        "transaction_id": transaction_id(number),
        "user_id": f"USR-{user:06d}",
        "merchant_id": f"MCH-{merchant:05d}",
        "channel": "web",
        "transaction_type": "pago",
        "amount": "10.00",
        "currency": "PEN",
        "transaction_date": utc_timestamp(loaded).date().isoformat(),
        "status": "aprobado",
        "reference_id": None,
        "source_file": "transactions/a.csv",
        "ingested_at": utc_timestamp(loaded),
    } | fields


def reversal(
    number: int, original_number: int, loaded: str | datetime = "2024-06-01", **fields
) -> dict:
    return transaction(
        number,
        loaded,
        transaction_type="reversa",
        reference_id=transaction_id(original_number),
        **fields,
    )


def merchant(number: int, loaded: str | datetime = "2024-04-01", **fields) -> dict:
    return {
        "merchant_id": f"MCH-{number:05d}",
        "merchant_name": f"Tienda {number}",
        "category": "retail",
        "country": "PE",
        "affiliation_date": "2020-01-01",
        "status": "activo",
        "risk_level": "bajo",
        "source_file": "merchants/a.json",
        "ingested_at": utc_timestamp(loaded),
    } | fields


def user(number: int, loaded: str | datetime = "2024-04-01", **fields) -> dict:
    return {
        "user_id": f"USR-{number:06d}",
        "full_name": f"Persona {number}",
        "document_id": f"DOC{number}",
        "email": f"persona{number}@correo.example",
        "phone": f"9{number:08d}",
        "country": "PE",
        "segment": "estandar",
        "registration_date": "2024-05-10",
        "source_file": "users/a.txt",
        "ingested_at": utc_timestamp(loaded),
    } | fields


def landing_file(
    path: str, text: str, arrived_at: str | datetime = "2024-06-01"
) -> dict:
    return {
        "file_path": path,
        "source_name": path.split("/")[0],
        "arrived_at": utc_timestamp(arrived_at),
        "file_text": text,
    }


def landing_file_from_records(
    source: Source, name: str, records: Sequence[dict], arrived_at: str = "2024-06-01"
) -> dict:
    """Build a well-formed landing file by serializing the records in the source's format."""
    values = [
        {column: record[column] for column in source.columns} for record in records
    ]
    lines = [
        source.columns,
        *[[value or "" for value in record.values()] for record in values],
    ]
    text = (
        json.dumps(values)
        if source.file_format == JSON
        else "\n".join(map(source.delimiter.join, lines))
    )
    return landing_file(f"{source.name}/{name}", text, arrived_at)


def write_landing_files(folder: Path, *files: dict) -> str:
    """Write landing files to disk, setting each file's modification time to its arrival time."""
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
        os.utime(path, (file["arrived_at"].timestamp(),) * 2)
    return str(folder)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each of the five input tables as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def append_table_files(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to the directory of each given table."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(tables[name], schema),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)
