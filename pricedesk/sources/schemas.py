"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_ID = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(18, 2)
_QUANTITY = DecimalType(18, 3)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "order_lines": _build_schema(
        line_id=_ID,
        order_id=_ID,
        created_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
        leader_id=_ID,
        country=_STRING,
        facility=_STRING,
        order_status=_STRING,
        sku=_STRING,
        item_pack_sku=_STRING,
        category=_STRING,
        description=_STRING,
        quantity=_QUANTITY,
        coupon=_STRING,
        gross_value=_MONEY,
        net_value=_MONEY,
    ),
    "pack_components": _build_schema(
        pack_sku=_STRING,
        component_sku=_STRING,
        qty=_QUANTITY,
        is_combo=IntegerType(),
    ),
    "product_master": _build_schema(
        sku=_STRING,
        category=_STRING,
        description=_STRING,
        product_family=_STRING,
        brand=_STRING,
        sku_status=_STRING,
    ),
    "logistics_skus": _build_schema(
        record_id=_ID,
        company_id=_STRING,
        external_id=_STRING,
        sku_number=_ID,
        category=_STRING,
        description=_STRING,
        product_family=_STRING,
        brand=_STRING,
    ),
    "leader_tiers": _build_schema(
        leader_id=_ID,
        calendar_month=_DATE,
        tier=_STRING,
    ),
    "promo_calendar": _build_schema(
        sku=_STRING,
        feed=_STRING,
        effective_at=_TIMESTAMP,
        country=_STRING,
        state_code=_STRING,
        campaign=_STRING,
        regular_price=_MONEY,
    ),
    "supply_stock": _build_schema(
        sku=_STRING,
        calendar_date=_DATE,
        facility=_STRING,
        nbo=_STRING,
        abc_class=_STRING,
    ),
    "cost_changes": _build_schema(
        sku=_STRING,
        facility=_STRING,
        registered_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
        tax=DecimalType(18, 2),
        sku_cost=DecimalType(18, 4),
    ),
    "curated_links": _build_schema(
        sku=_STRING,
        description=_STRING,
        competitor=_STRING,
        product_link=_STRING,
    ),
    "name_matches": _build_schema(
        sku=_STRING,
        site=_STRING,
        description=_STRING,
        competitor_sku=_STRING,
        competitor_description=_STRING,
        product_link=_STRING,
        similarity_score=DoubleType(),
    ),
    "competitor_scrapes": _build_schema(
        product_link=_STRING,
        site=_STRING,
        effective_day=_DATE,
        scraped_at=_TIMESTAMP,
        regular_price=_MONEY,
        current_price=_MONEY,
        card_price=_MONEY,
    ),
    "app_events": _build_schema(
        event_id=_ID,
        event_name=_STRING,
        event_ts=_TIMESTAMP,
        event_date=_DATE,
        received_at=_TIMESTAMP,
        platform=_STRING,
        geo_country=_STRING,
        geo_region=_STRING,
        event_params=_STRING,
        cart_items=ArrayType(
            _build_schema(item_id=_STRING, item_name=_STRING, quantity=_STRING)
        ),
    ),
    "store_sales": _build_schema(
        store_id=_ID,
        sale_day=_DATE,
        sku=_STRING,
        quantity=_QUANTITY,
        gross_value=_MONEY,
    ),
}

# The warehouse ingestion timestamp column, for the tables that have one.
ARRIVAL_COLUMNS = {
    "order_lines": "loaded_at",
    "cost_changes": "loaded_at",
    "competitor_scrapes": "scraped_at",
    "app_events": "received_at",
}

# The business date column by which an incremental source may be partitioned. It is optional for
# order lines, where it is the date of ``created_at``.
DAY_COLUMNS = {
    "order_lines": "order_day",
    "competitor_scrapes": "effective_day",
    "app_events": "event_date",
    "supply_stock": "calendar_date",
}

# The semi-structured types accepted for these columns in addition to their declared type.
SEMI_STRUCTURED_TYPES = {
    "event_params": ("variant", "struct", "map"),
    "cart_items": ("variant",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[name]:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column '{field.name}' ({expected}) is missing")
        elif actual != expected and not actual.startswith(
            SEMI_STRUCTURED_TYPES.get(field.name, ())
        ):
            errors.append(f"column '{field.name}' is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"source '{name}': " + "; ".join(errors))
