"""Declared schemas of the raw input tables.

Reading with a declared schema makes a source "typed": a file whose column
types differ fails at scan time instead of flowing wrong types downstream,
and only the declared columns are read.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(6, 4)
TS = T.TimestampNTZType()

ORDERS = _schema(
    ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()), ("o_totalprice", T.DoubleType()),
    ("o_orderdate", TS), ("o_orderpriority", T.StringType()),
)

LINEITEM = _schema(
    ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()), ("l_linenumber", T.IntegerType()),
    ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
    ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()),
    ("l_returnflag", T.StringType()), ("l_linestatus", T.StringType()),
    ("l_shipdate", TS),
)

TRANSACTION_DATA = _schema(
    ("transaction_id", T.LongType()), ("customer_id", T.LongType()),
    ("transaction_date", T.DateType()), ("amount", MONEY),
    ("transaction_type", T.StringType()),
)

INTEREST_RATES = _schema(
    ("rate_id", T.IntegerType()), ("min_balance", T.LongType()),
    ("max_balance", T.LongType()), ("interest_rate", RATE),
)

UPSTREAM_PYTHON_ASSET = _schema(("customer_id", T.LongType()), ("amount", T.DoubleType()))

CUSTOMER_DATA = _schema(
    ("c_customer_sk", T.LongType()), ("c_customer_id", T.StringType()),
    ("c_current_cdemo_sk", T.LongType()), ("c_current_hdemo_sk", T.LongType()),
    ("c_current_addr_sk", T.LongType()), ("c_salutation", T.StringType()),
    ("c_first_name", T.StringType()), ("c_last_name", T.StringType()),
    ("c_birth_country", T.StringType()), ("c_email_address", T.StringType()),
    ("load_dt", TS), ("update_dt", TS),
)

CUSTOMER_ADDRESS_DATA = _schema(
    ("ca_address_sk", T.LongType()), ("ca_street_name", T.StringType()),
    ("ca_city", T.StringType()), ("ca_state", T.StringType()),
    ("ca_country", T.StringType()), ("load_dt", TS), ("update_dt", TS),
)

CUSTOMER_CONTACT = _schema(
    ("customerid", T.LongType()), ("customername", T.StringType()),
    ("contactnumber", T.StringType()), ("email", T.StringType()),
    ("address", T.StringType()), ("customer_region", T.StringType()),
)

CUSTOMER_DETAIL = _schema(
    ("customerid", T.LongType()), ("customername", T.StringType()),
    ("contactnumber", T.StringType()), ("email", T.StringType()),
    ("address", T.StringType()), ("region", T.StringType()),
    ("creditcard", T.StringType()), ("cardprovider", T.StringType()),
    ("governmentid", T.StringType()), ("dateofbirth", T.DateType()),
)

STAGE_CUSTOMER = _schema(
    ("customerid", T.StringType()), ("customername", T.StringType()),
    ("segment", T.StringType()), ("country", T.StringType()),
    ("state", T.StringType()), ("load_dt", TS),
)

DIM_PRODUCT = _schema(
    ("product_sk", T.LongType()), ("product_code", T.StringType()),
    ("product_name", T.StringType()), ("category", T.StringType()),
    ("list_price", MONEY), ("load_dt", TS),
)

TAG_REFERENCES = _schema(
    ("object_database", T.StringType()), ("object_schema", T.StringType()),
    ("object_name", T.StringType()), ("column_name", T.StringType()),
    ("tag_name", T.StringType()),
)

EVENTS = _schema(
    ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
    ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType()),
)

SOURCES: dict[str, T.StructType] = {
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "transaction_data": TRANSACTION_DATA,
    "interest_rates": INTEREST_RATES,
    "upstream_python_asset": UPSTREAM_PYTHON_ASSET,
    "customer_data": CUSTOMER_DATA,
    "customer_address_data": CUSTOMER_ADDRESS_DATA,
    "customer_contact": CUSTOMER_CONTACT,
    "customer_detail": CUSTOMER_DETAIL,
    "stage_customer": STAGE_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "tag_references": TAG_REFERENCES,
    "events": EVENTS,
}
