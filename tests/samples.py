"""Builders for small test tables. All cards, sets, prices and responses in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardtide import tables
from cardtide.tables import Table

INPUT_TABLES = (
    tables.FEED_RESPONSES,
    tables.INTEREST_FRAMES,
    tables.LISTING_RESULTS,
    *tables.WATCHLISTS,
    *tables.CORE_TABLES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.MONEY: pa.decimal128(12, 2),
    tables.INTEREST_FRAMES.columns["cells"]: pa.list_(
        pa.struct({"name": pa.string(), "value": pa.float64()})
    ),
}

Rows = Iterable[Mapping | tuple]

_ingest_seq_counter = itertools.count(1)


def day(number: int) -> date:
    """Return the given day of June 2025. Out-of-range numbers roll over into other months."""
    return date(2025, 5, 31) + timedelta(number)


def at(number: int, hour: float = 12) -> datetime:
    return datetime(2025, 5, 31, tzinfo=UTC) + timedelta(days=number, hours=hour)


def usd(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def create_arrow_table(columns: Mapping[str, str], rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns. Omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def build_column(name: str, type_: str) -> pa.Array:
        values = [record.get(name) for record in records]
        return pa.array(
            map(usd, values) if type_ == tables.MONEY else values, _ARROW_TYPES[type_]
        )

    return pa.table(
        {name: build_column(name, type_) for name, type_ in columns.items()}
    )


def create_df(
    spark: SparkSession, schema: Table | Mapping[str, str], rows: Rows
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(getattr(schema, "columns", schema), rows)
    )


def write_tables(folder: Path, parts: int = 1, **rows: Rows) -> str:
    """Write all input tables to ``folder``, each split round-robin into ``parts`` Parquet files.

    Tables not listed in ``rows`` are written empty.
    """
    for table in INPUT_TABLES:
        table_rows = list(rows.pop(table.name, ()))
        path = folder / f"{table.name}.parquet"
        path.mkdir(parents=True)
        for part in range(parts):
            pq.write_table(
                create_arrow_table(table.columns, table_rows[part::parts]),
                path / f"{part}.parquet",
            )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def land(
    landing_dir: str,
    name: str,
    *rows: Mapping | tuple,
    table: Table = tables.FEED_RESPONSES,
):
    """Add or overwrite a Parquet file in a table created by :func:`write_tables`."""
    pq.write_table(
        create_arrow_table(table.columns, rows),
        f"{landing_dir}/{table.name}.parquet/{name}.parquet",
    )


def response(
    feed: str, request_key: str, data: object = None, **overrides: object
) -> dict:
    """Build a successful response row containing ``data``, with the next ``ingest_seq``."""
    payload = {"data": data}
    if "total" in overrides:
        payload["totalCount"] = overrides.pop("total")
    return {
        "ingest_seq": next(_ingest_seq_counter),
        "run_id": 1,
        "feed": feed,
        "request_key": request_key,
        "page": 1,
        "status": 200,
        "body": json.dumps(payload),
        "fetched_at": at(30),
        **overrides,
    }


def graded_card(card_id: object, name: object = "Card", **fields: object) -> dict:
    """Build a graded card payload in the feed format. ``grades`` maps grade keys to median prices."""
    grades = fields.pop("grades", {})
    sales = {key: {"medianPrice": price, "count": 1} for key, price in grades.items()}
    return {
        "tcgPlayerId": card_id,
        "name": name,
        "ebay": {"salesByGrade": sales},
        **fields,
    }


def interest_frame(
    job: str, request_key: str, series: Mapping[str, list], **overrides: object
) -> list[dict]:
    """Build interest frame rows from the columns in ``series``, one per day starting June 1."""
    common_fields = {
        "ingest_seq": next(_ingest_seq_counter),
        "run_id": 1,
        "job": job,
        "request_key": request_key,
        "fetched_at": at(30),
        "failed": False,
        **overrides,
    }
    return [
        {
            **common_fields,
            "trend_date": day(day_number),
            "cells": list(zip(series, values)),
        }
        for day_number, values in enumerate(zip(*series.values()), start=1)
    ] or [common_fields]


def listing(listing_id: int, title: str | None = "Carta", **overrides: object) -> dict:
    return {
        "ingest_seq": next(_ingest_seq_counter),
        "listing_id": listing_id,
        "search_term": "cartas",
        "title": title,
        "price_mxn": 100,
        "fetched_at": at(30),
        **overrides,
    }
