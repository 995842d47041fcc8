"""Declared schemas of the operational source tables and the warehouse tables.

Reads use these schemas instead of inferring them, so a changed source type
fails the schema check instead of silently changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "principals": _schema(("id", LongType()), ("principal_name", StringType())),
    "distributors": _schema(
        ("id", LongType()), ("distributor_name", StringType()), ("city", StringType())
    ),
    "dist_centers": _schema(
        ("id", LongType()),
        ("dist_center_name", StringType()),
        ("distributor_id", LongType()),
        ("principal_id", LongType()),
        ("created_date", TS),
    ),
    "users": _schema(
        ("id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("user_name", StringType()),
        ("national_id", StringType()),
        ("created_date", TS),
        ("last_login", TS),
        ("qr_code", StringType()),
        ("dist_center_id", LongType()),
    ),
    "user_roles": _schema(("user_id", StringType()), ("role_id", IntegerType())),
    "shops": _schema(
        ("id", LongType()),
        ("shop_code", StringType()),
        ("shop_name", StringType()),
        ("national_id", StringType()),
        ("shop_category", StringType()),
        ("rso_id", StringType()),
        ("created_date", TS),
        ("modified_date", TS),
        ("locality", StringType()),
        ("area", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
    ),
    "distributor_shops": _schema(
        ("id", LongType()),
        ("shop_code", StringType()),
        ("shop_name", StringType()),
        ("shop_id", LongType()),
        ("dist_center_id", LongType()),
        ("induction_rso_id", StringType()),
        ("created_date", TS),
    ),
    "shop_orders": _schema(
        ("id", LongType()),
        ("distributor_shop_id", LongType()),
        ("dist_center_id", LongType()),
        ("shop_id", LongType()),
        ("delivery_man_id", StringType()),
        ("delivery_man_name", StringType()),
        ("order_date", TS),
        ("order_delivery_date", TS),
        ("net_sales", MONEY),
        ("original_net_sales", MONEY),
        ("invoice_number", StringType()),
        ("vendor_invoice_number", StringType()),
        ("order_amount_to_pay", MONEY),
        ("amount_paid", MONEY),
        ("order_status", StringType()),
    ),
    "shop_order_transactions": _schema(
        ("id", LongType()),
        ("transaction_id", StringType()),
        ("payment_type", StringType()),
        ("amount", MONEY),
        ("order_status", StringType()),
        ("created_date", TS),
        ("mfi_type", StringType()),
        ("till_id", StringType()),
        ("sender_contact_no", StringType()),
        ("delivery_qr_code", StringType()),
        ("shop_order_id", LongType()),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Replaced versions of a table's rows, with when each stopped being in force.
HISTORY_SCHEMAS: dict[str, StructType] = {
    f"{name}_history": StructType(
        [StructField("version_id", LongType()), *SOURCE_SCHEMAS[name].fields, StructField("replaced_date", TS)]
    )
    for name in ("distributors", "dist_centers", "users", "shops", "distributor_shops")
}

# Identifying column of each source table.
SOURCE_ID_COLUMN: dict[str, str] = {name: "id" for name in SOURCE_TABLES}
SOURCE_ID_COLUMN["user_roles"] = "user_id"


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_dist_center": _schema(
        ("dist_center_key", LongType()),
        ("dist_center_id", LongType()),
        ("dist_center_name", StringType()),
        ("distributor_name", StringType()),
        ("city", StringType()),
        ("principal_name", StringType()),
    ),
    "dim_user": _schema(
        ("user_id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("username", StringType()),
        ("national_id", StringType()),
        ("signup_date", TS),
        ("signup_date_key", StringType()),
        ("last_login_date", TS),
    ),
    "dim_delivery_man": _schema(
        ("delivery_man_id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("qr_code", StringType()),
        ("dist_center_name", StringType()),
    ),
    "dim_shop": _schema(
        ("shop_key", LongType()),
        ("shop_id", LongType()),
        ("shop_code", StringType()),
        ("shop_name", StringType()),
        ("national_id", StringType()),
        ("shop_category", StringType()),
        ("sector_number", IntegerType()),
        ("rso_name", StringType()),
        ("induction_date", TS),
        ("modified_date", TS),
        ("locality", StringType()),
        ("area", StringType()),
        ("sign_up", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
    ),
    "dim_distributor_shop": _schema(
        ("distributor_shop_key", LongType()),
        ("distributor_shop_id", LongType()),
        ("dist_center_key", LongType()),
        ("shop_code", StringType()),
        ("shop_name", StringType()),
        ("shop_key", LongType()),
        ("rso_name", StringType()),
    ),
    "fact_shop_order": _schema(
        ("shop_order_key", LongType()),
        ("shop_order_id", LongType()),
        ("distributor_shop_key", LongType()),
        ("dist_center_key", LongType()),
        ("shop_key", LongType()),
        ("delivery_man_id", StringType()),
        ("delivery_man_name", StringType()),
        ("order_date", TS),
        ("order_delivery_date", TS),
        ("net_sales", MONEY),
        ("original_net_sales", MONEY),
        ("invoice_number", StringType()),
        ("distributor_invoice_number", StringType()),
        ("order_amount_to_pay", MONEY),
        ("amount_paid", MONEY),
        ("order_status", StringType()),
    ),
    "fact_shop_transaction": _schema(
        ("shop_transaction_id", LongType()),
        ("transaction_id", StringType()),
        ("payment_type", StringType()),
        ("amount_paid", MONEY),
        ("transaction_status", StringType()),
        ("payment_date", TS),
        ("mfi_type", StringType()),
        ("till_id", StringType()),
        ("sender_contact_no", StringType()),
        ("delivery_qr_code", StringType()),
        ("deliveryman_name", StringType()),
        ("modified_or_actual_status", StringType()),
        ("wallet_tr_id", IntegerType()),
        ("shop_order_key", LongType()),
    ),
}

AUDIT_SCHEMA = _schema(
    ("step", IntegerType()),
    ("table_name", StringType()),
    ("rows_written", LongType()),
    ("status", StringType()),
)

SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("declared_type", StringType(), True),
        StructField("found_type", StringType(), True),
        StructField("ok", BooleanType(), True),
    ]
)

# Load audit kept beside the warehouse tables: one row per run and step.
LOAD_AUDIT_SCHEMA = StructType(
    [StructField("run_id", StringType(), True)]
    + list(AUDIT_SCHEMA.fields)
    + [StructField("seconds", DoubleType(), True)]
)
