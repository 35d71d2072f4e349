"""Declared schemas of the inputs and of the warehouse tables, and fixed members."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(21, 6)
RATE = T.DecimalType(18, 6)

# ---------------------------------------------------------------- ERP inputs
DOCUMENT_HEADER = T.StructType([
    T.StructField("doc_entry", T.LongType()),
    T.StructField("doc_num", T.LongType()),
    T.StructField("doc_date", T.DateType()),
    T.StructField("card_code", T.StringType()),
    T.StructField("slp_code", T.IntegerType()),
    T.StructField("doc_cur", T.StringType()),
    T.StructField("create_ts", T.TimestampType()),
])

# Some sources also name the warehouse that an invoice was served from.
INVOICE_HEADER = T.StructType([*DOCUMENT_HEADER.fields, T.StructField("whs_code", T.StringType())])

INVOICE_LINE = T.StructType([
    T.StructField("doc_entry", T.LongType()),
    T.StructField("line_num", T.IntegerType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("line_total", MONEY),
])

# Credit lines may or may not carry the link to the invoice they reverse.
CREDIT_LINK_COLUMNS = ("base_entry", "base_line")
CREDIT_LINE = T.StructType(INVOICE_LINE.fields + [
    T.StructField("base_entry", T.LongType()),
    T.StructField("base_line", T.IntegerType()),
])

PARTNERS = T.StructType([
    T.StructField("card_code", T.StringType()),
    T.StructField("card_name", T.StringType()),
    T.StructField("u_zona", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("card_type", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("u_marca", T.StringType()),
    T.StructField("on_hand", MONEY),
    T.StructField("card_code", T.StringType()),
])

SALESPEOPLE = T.StructType([
    T.StructField("slp_code", T.IntegerType()),
    T.StructField("slp_name", T.StringType()),
    T.StructField("active", T.StringType()),
    T.StructField("u_gestor", T.StringType()),
])

CODE_NAME = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

ZONES = T.StructType(CODE_NAME.fields + [T.StructField("u_pais", T.StringType())])

WAREHOUSES = T.StructType([
    T.StructField("whs_code", T.StringType()),
    T.StructField("whs_name", T.StringType()),
])

# ------------------------------------------------------------- other inputs
RATE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("tipocambio_usd_crc", T.StringType()),
])

SALE_TEXT = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("cantidad", T.StringType()),
    T.StructField("precio", T.StringType()),
])

MONTH_TEXT = T.StructType([
    T.StructField("anio", T.StringType()),
    T.StructField("mes", T.StringType()),
    T.StructField("ventas", T.ArrayType(SALE_TEXT)),
])

# --------------------------------------------------------- warehouse tables
DIM_TIME = T.StructType([
    T.StructField("idDate", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.ByteType()),
    T.StructField("day", T.ByteType()),
    T.StructField("quarter", T.ByteType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("tc_usd_crc", RATE),
])

DIM_COUNTRY = T.StructType([
    T.StructField("idCountry", T.IntegerType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("name", T.StringType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("idCustomer", T.IntegerType()),
    T.StructField("cardCode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("zona", T.StringType()),
    T.StructField("idCountry", T.IntegerType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("idProduct", T.IntegerType()),
    T.StructField("itemCode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
])

DIM_SALESPERSON = T.StructType([
    T.StructField("idSalesperson", T.IntegerType()),
    T.StructField("spCode", T.StringType()),
    T.StructField("name", T.StringType()),
])

DIM_WAREHOUSE = T.StructType([
    T.StructField("idWarehouse", T.IntegerType()),
    T.StructField("whsCode", T.StringType()),
    T.StructField("name", T.StringType()),
])

DIM_CURRENCY = T.StructType([
    T.StructField("idCurrency", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

FACT_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idDate", T.IntegerType()),
    T.StructField("idCustomer", T.IntegerType()),
    T.StructField("idProduct", T.IntegerType()),
    T.StructField("idSalesperson", T.IntegerType()),
    T.StructField("idWarehouse", T.IntegerType()),
    T.StructField("idCurrency", T.IntegerType()),
    T.StructField("quantity", MONEY),
    T.StructField("total_usd", MONEY),
    T.StructField("total_crc", MONEY),
    T.StructField("source_doc_id", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

# Declared text widths of the warehouse columns, in characters.
TEXT_WIDTHS = [
    ("country", "iso2", 2), ("country", "name", 100),
    ("customer", "cardCode", 50), ("customer", "name", 200), ("customer", "zona", 100),
    ("product", "itemCode", 50), ("product", "name", 200), ("product", "brand", 100),
    ("salesperson", "spCode", 50), ("salesperson", "name", 200),
    ("warehouse", "whsCode", 50), ("warehouse", "name", 200),
    ("currency", "code", 3), ("currency", "name", 50),
    ("calendar", "month_name", 15),
    ("fact", "source_system", 40), ("fact", "source_doc_id", 80),
]

# ------------------------------------------------------------ fixed members
SOURCE_ERP = "DB_SALES"
SOURCE_JSON = "AGG_VENTAS_USD_JSON"

# Currencies seeded on reset: (id, code, name).
SEED_CURRENCIES = [(1, "USD", "US Dollar"), (2, "CRC", "Costa Rican Colón")]
# Customers: the seeded aggregate customer and the one the JSON load uses.
SEED_CUSTOMERS = [(1, "AGG_JSON", "Ventas agregadas JSON", "AGG", None)]
JSON_CUSTOMER = ("C_JSON", "Cliente agregado JSON", "Z_JSON")
# The unknown warehouse, always id 0.
SEED_WAREHOUSES = [(0, "UNK", "Bodega Desconocida")]
# Brand given to products first seen in the monthly summaries.
JSON_BRAND = "AGG_JSON"
# Currency code aliases: a document currency read as another code.
CURRENCY_ALIASES = {"COL": "CRC"}
INT32_MAX = 2147483647
