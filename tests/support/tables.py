"""Factories for small source tables and their rows. Omitted columns get default values."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricedesk.sources.schemas import SCHEMAS

_ids = count(1)


def make_df(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so later reads do not need a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), columns)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write the given source tables to ``folder``, and an empty table for every other source."""
    assert set(tables) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        append_source_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_source_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Decimals, dates and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema), table_dir / f"part-{next(_ids):06d}.parquet"
    )


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value[:10])
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_order_line(sku: str, day, quantity, value, **columns) -> dict:
    """Build an order line with a unique order ID and defaults that pass the sales filters."""
    line_id = next(_ids)
    return {
        "line_id": line_id,
        "order_id": line_id,
        "created_at": str(day),
        "loaded_at": str(day),
        "country": "PE",
        "facility": "LIMA",
        "order_status": "DELIVERED",
        "sku": sku,
        "quantity": quantity,
        "gross_value": value,
        "net_value": value,
        **columns,
    }


def make_pack_component(
    pack_sku: str, sku: str, qty=1, is_combo: int | None = 1
) -> dict:
    return {
        "pack_sku": pack_sku,
        "component_sku": sku,
        "qty": qty,
        "is_combo": is_combo,
    }


def make_promotion(sku: str, day, regular_price=None, **columns) -> dict:
    return {
        "sku": sku,
        "feed": "offers",
        "effective_at": str(day),
        "country": "PE",
        "state_code": "LIMA",
        "campaign": "Sale",
        "regular_price": regular_price,
        **columns,
    }


def make_cost_change(sku: str, day, cost, **columns) -> dict:
    return {
        "sku": sku,
        "facility": "LIMA",
        "registered_at": str(day),
        "loaded_at": str(day),
        "sku_cost": cost,
        **columns,
    }


def make_scrape(link: str, day, current, regular=None, card=None, **columns) -> dict:
    return {
        "product_link": link,
        "site": "A",
        "effective_day": str(day),
        "scraped_at": str(day),
        "regular_price": regular,
        "current_price": current,
        "card_price": card,
        **columns,
    }


def make_curated_link(
    sku: str, link: str | None, competitor: str = "A", **columns
) -> dict:
    return {"sku": sku, "competitor": competitor, "product_link": link, **columns}


def make_match(sku: str, link: str, score: float | None = 0.9, **columns) -> dict:
    return {
        "sku": sku,
        "site": "A",
        "product_link": link,
        "similarity_score": score,
        **columns,
    }


def make_article(sku: str, description: str, **columns) -> dict:
    return {
        "record_id": next(_ids),
        "company_id": "STOREPE",
        "external_id": sku,
        "description": description,
        **columns,
    }


def make_event(
    name: str, session_id, timestamp, term: str | None = None, items=(), **columns
) -> dict:
    """Build an app event. ``items`` contains (sku, name, quantity) tuples."""
    item_fields = ("item_id", "item_name", "quantity")
    return {
        "event_id": next(_ids),
        "event_name": name,
        "event_ts": str(timestamp),
        "event_date": str(timestamp),
        "received_at": str(timestamp),
        "platform": "IOS",
        "geo_country": "Peru",
        "geo_region": "Lima",
        "event_params": json.dumps({"session_id": session_id, "search_term": term}),
        "cart_items": [
            item and dict(zip(item_fields, item, strict=True)) for item in items
        ],
        **columns,
    }
