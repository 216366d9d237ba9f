"""Text file layouts and table schemas, as mappings from column name to SQL type."""

from collections.abc import Mapping

from tillroll.columns import (
    AMOUNT_TYPE,
    DATE,
    ITEM,
    LINE,
    NET_PAID,
    QUANTITY,
    RECEIVED_AT,
    SALE_KEY,
    SALE_VALUES,
    STORE,
)

Schema = Mapping[str, str]

# The fields of a sales line, in order. Names follow TPC-DS.
SALES_LAYOUT: Schema = {
    "ss_sold_date_sk": "bigint",
    "ss_sold_time_sk": "bigint",
    "ss_item_sk": "bigint",
    "ss_customer_sk": "bigint",
    "ss_cdemo_sk": "bigint",
    "ss_hdemo_sk": "bigint",
    "ss_addr_sk": "bigint",
    "ss_store_sk": "bigint",
    "ss_promo_sk": "bigint",
    "ss_ticket_number": "bigint",
    "ss_quantity": "int",
    "ss_wholesale_cost": AMOUNT_TYPE,
    "ss_list_price": AMOUNT_TYPE,
    "ss_sales_price": AMOUNT_TYPE,
    "ss_ext_discount_amt": AMOUNT_TYPE,
    "ss_ext_sales_price": AMOUNT_TYPE,
    "ss_ext_wholesale_cost": AMOUNT_TYPE,
    "ss_ext_list_price": AMOUNT_TYPE,
    "ss_ext_tax": AMOUNT_TYPE,
    "ss_coupon_amt": AMOUNT_TYPE,
    "ss_net_paid": AMOUNT_TYPE,
    "ss_net_paid_inc_tax": AMOUNT_TYPE,
    "ss_net_profit": AMOUNT_TYPE,
}

# The first eight fields of a store line, in order. No job reads the remaining fields.
STORE_LAYOUT: Schema = {
    "s_store_sk": "bigint",
    "s_store_id": "string",
    "s_rec_start_date": "date",
    "s_rec_end_date": "date",
    "s_closed_date_sk": "bigint",
    "s_store_name": "string",
    "s_number_employees": "int",
    "s_floor_space": "bigint",
}

# The subset of sales columns that rankings read and corrections update.
RANKED_SALE_SCHEMA: Schema = {
    name: SALES_LAYOUT[name] for name in (*SALE_KEY, *SALE_VALUES)
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "store_sales": {**SALES_LAYOUT, RECEIVED_AT: "timestamp_ntz"},
    "store": STORE_LAYOUT,
    "store_sales_text": {"line_id": "bigint", "file_name": "string", LINE: "string"},
    "store_text": {"line_id": "bigint", LINE: "string"},
    "store_sales_uploads": {
        "upload_id": "bigint",
        RECEIVED_AT: "timestamp_ntz",
        "line_no": "int",
        LINE: "string",
    },
    "store_sales_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **RANKED_SALE_SCHEMA,
    },
    "franchise_sales": {
        name: SALES_LAYOUT[name] for name in (DATE, ITEM, STORE, QUANTITY, NET_PAID)
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def get_field_index(field: str, layout: Schema = SALES_LAYOUT) -> int:
    """Return the zero-based index of ``field`` in ``layout``."""
    return list(layout).index(field)
