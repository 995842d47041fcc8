"""Data-quality reports over the operational tables.

They explain, before or after a load, which source rows the warehouse leaves
out, leaves without keys, or would store twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starloom.functions import (
    EXCLUDED_DISTRIBUTOR_PATTERNS,
    contains_any,
    first_pattern,
    full_name,
    is_paid,
    month_text,
    spaced_name_key,
    text_key,
)
from starloom.operators.delta import new_rows
from starloom.plans.common import checks_table, count_if, money_sum, paid_payments, unique_payments
from starloom.plans.warehouse import delivery_men, loaded_centres
from starloom.session import ensure_checkpoint_dir, scratch_path
from starloom.sources.schemas import SOURCE_ID_COLUMN, SOURCE_SCHEMAS, SOURCE_TABLES
from starloom.sources.tables import found_schemas, ntz_literal, read_sources

Sources = Mapping[str, DataFrame]

# Dates before this are defaults written by the application, not real dates.
DEFAULT_DATE_LIMIT = dt.date(1901, 1, 1)


def date_checks(s: Sources) -> DataFrame:
    """Rows with impossible or default dates, per table and check (zeros included)."""
    limit = ntz_literal(DEFAULT_DATE_LIMIT)
    users = s["users"].agg(
        count_if(F.col("created_date") < limit).alias("c0"),
        count_if(F.col("last_login") < F.col("created_date")).alias("c1"),
    )
    shops = s["shops"].agg(
        count_if(F.col("created_date") < limit).alias("c0"),
        count_if(F.col("modified_date") < F.col("created_date")).alias("c1"),
    )
    orders = s["shop_orders"].agg(count_if(F.col("order_delivery_date") < F.col("order_date")).alias("c0"))
    o = s["shop_orders"].select(F.col("id").alias("__oid"), F.col("order_date").alias("__odate"))
    tr = s["shop_order_transactions"].select("shop_order_id", "created_date")
    paid_early = tr.join(o, tr["shop_order_id"] == F.col("__oid"), "inner").agg(
        count_if(F.col("created_date") < F.col("__odate")).alias("c0")
    )
    centres = s["dist_centers"].agg(count_if(F.col("created_date") < limit).alias("c0"))
    dshops = s["distributor_shops"].agg(count_if(F.col("created_date") < limit).alias("c0"))
    labels = [
        ("users", "default_created"),
        ("users", "login_before_created"),
        ("shops", "default_created"),
        ("shops", "modified_before_created"),
        ("shop_orders", "delivered_before_ordered"),
        ("shop_order_transactions", "paid_before_ordered"),
        ("dist_centers", "default_created"),
        ("distributor_shops", "default_created"),
    ]
    out = checks_table(labels, ["failing_rows"], [users, shops, orders, paid_early, centres, dshops])
    return out.select(
        F.col("l0").alias("table_name"), F.col("l1").alias("check_name"), F.col("failing_rows").cast("long")
    )


def amount_checks(s: Sources) -> DataFrame:
    """Orders and payments with inconsistent amounts, with the money involved."""
    o = s["shop_orders"]
    over = F.col("amount_paid") > F.col("order_amount_to_pay")
    disc = F.col("original_net_sales") < F.col("net_sales")
    above = F.col("order_amount_to_pay") > F.col("net_sales")
    orders = o.agg(
        count_if(over).alias("c0"),
        money_sum(F.when(over, F.col("amount_paid"))).alias("c1"),
        count_if(disc).alias("c2"),
        money_sum(F.when(disc, F.col("original_net_sales"))).alias("c3"),
        count_if(above).alias("c4"),
        money_sum(F.when(above, F.col("order_amount_to_pay"))).alias("c5"),
    )
    tr = unique_payments(s["shop_order_transactions"], "amount")
    neg = tr.agg(
        count_if(F.col("amount") < 0).alias("c0"),
        money_sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("c1"),
    )
    paid = paid_payments(s["shop_order_transactions"], "shop_order_id", "amount")
    to_pay = o.select(F.col("id").alias("__oid"), "order_amount_to_pay")
    big = F.col("amount") > F.col("order_amount_to_pay")
    above_order = paid.join(to_pay, paid["shop_order_id"] == F.col("__oid"), "inner").agg(
        count_if(big).alias("c0"), money_sum(F.when(big, F.col("amount"))).alias("c1")
    )
    labels = [
        ("overpaid_order",),
        ("discount_negative",),
        ("to_pay_above_sales",),
        ("negative_payment",),
        ("payment_above_order",),
    ]
    out = checks_table(labels, ["failing_rows", "amount"], [orders, neg, above_order])
    return out.select(
        F.col("l0").alias("check_name"),
        F.col("failing_rows").cast("long"),
        F.col("amount").cast("decimal(28,2)"),
    )


def duplicate_invoice_numbers(s: Sources) -> DataFrame:
    """Invoice numbers (compared exactly) used on two or more orders."""
    return (
        s["shop_orders"]
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("id").alias("first_order_id"),
            F.max("id").alias("last_order_id"),
            money_sum("net_sales", zero_if_empty=False).alias("net_sales"),
        )
        .filter(F.col("orders") >= 2)
    )


def retried_gateway_payments(s: Sources) -> DataFrame:
    """Gateway references recorded under two or more transaction ids."""
    tr = unique_payments(s["shop_order_transactions"], "transaction_id", "order_status", "amount", "shop_order_id")
    paid = is_paid("order_status")
    return (
        tr.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            count_if(paid).alias("paid_attempts"),
            money_sum(F.when(paid, F.col("amount"))).alias("paid_amount"),
            F.countDistinct("shop_order_id").alias("orders"),
        )
        .filter(F.col("attempts") >= 2)
    )


def national_id_links(s: Sources) -> DataFrame:
    """National ids (normalised) carried by more than one account or shop."""
    u = s["users"].select(
        text_key("national_id").alias("national_id"),
        F.lit(1).alias("__u"),
        F.lit(0).alias("__s"),
        F.lit(None).cast("string").alias("__code"),
    )
    sh = s["shops"].select(
        text_key("national_id").alias("national_id"),
        F.lit(0).alias("__u"),
        F.lit(1).alias("__s"),
        text_key("shop_code").alias("__code"),
    )
    return (
        u.unionByName(sh)
        .filter(F.col("national_id").isNotNull())
        .groupBy("national_id")
        .agg(
            F.sum("__u").cast("long").alias("users"),
            F.sum("__s").cast("long").alias("shops"),
            F.countDistinct("__code").alias("shop_codes"),
        )
        .filter(F.col("users") + F.col("shops") > 1)
    )


def deferred_paid_transactions(s: Sources) -> DataFrame:
    """Paid payments a full load leaves out of the payment fact, with the reason."""
    tr = paid_payments(s["shop_order_transactions"], "shop_order_id", "delivery_qr_code").select(
        F.col("id").alias("shop_transaction_id"), "shop_order_id", "delivery_qr_code"
    )
    order_ids = s["shop_orders"].select(F.col("id").alias("__oid")).distinct()
    codes = delivery_men(s).select(text_key("qr_code").alias("__code")).filter(F.col("__code").isNotNull()).distinct()
    flagged = tr.join(order_ids, tr["shop_order_id"] == F.col("__oid"), "left").join(
        codes, text_key(tr["delivery_qr_code"]) == F.col("__code"), "left"
    )
    reason = (
        F.when(F.col("__oid").isNull(), F.lit("order_missing"))
        .when(F.col("delivery_qr_code").isNull(), F.lit("no_qr_code"))
        .when(F.col("__code").isNull(), F.lit("qr_unmatched"))
    )
    return flagged.select(
        "shop_transaction_id", "shop_order_id", "delivery_qr_code", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def orphan_order_references(s: Sources) -> DataFrame:
    """Orders whose distributor shop, centre or shop cannot be resolved."""
    o = s["shop_orders"].select("id", "distributor_shop_id", "dist_center_id", "shop_id")
    ds = s["distributor_shops"].select(F.col("id").alias("__ds")).distinct()
    loaded = loaded_centres(s).select(F.col("dist_center_id").alias("__lc")).distinct()
    existing = s["dist_centers"].select(F.col("id").alias("__dc")).distinct()
    shops = s["shops"].select(F.col("id").alias("__sh")).distinct()
    j = (
        o.join(ds, o["distributor_shop_id"] == F.col("__ds"), "left")
        .join(loaded, o["dist_center_id"] == F.col("__lc"), "left")
        .join(existing, o["dist_center_id"] == F.col("__dc"), "left")
        .join(shops, o["shop_id"] == F.col("__sh"), "left")
    )
    out = j.select(
        F.col("id").alias("shop_order_id"),
        F.col("__ds").isNull().alias("no_distributor_shop"),
        F.col("__lc").isNull().alias("no_dist_center"),
        (F.col("__dc").isNotNull() & F.col("__lc").isNull()).alias("excluded_center"),
        F.col("__sh").isNull().alias("no_shop"),
    )
    return out.filter(
        F.col("no_distributor_shop") | F.col("no_dist_center") | F.col("excluded_center") | F.col("no_shop")
    )


def excluded_distributor_report(s: Sources) -> DataFrame:
    """Test or junk distributors the centre dimension leaves out, with their business."""
    patterns = EXCLUDED_DISTRIBUTOR_PATTERNS
    d = s["distributors"].filter(
        F.col("distributor_name").isNull() | contains_any("distributor_name", patterns)
    )
    centres = s["dist_centers"].select(F.col("id").alias("__dc"), "distributor_id")
    per_centre = s["shop_orders"].groupBy("dist_center_id").agg(
        F.count(F.lit(1)).alias("__orders"), F.sum("net_sales").alias("__sales")
    )
    per_distributor = (
        centres.join(per_centre, centres["__dc"] == per_centre["dist_center_id"], "left")
        .groupBy("distributor_id")
        .agg(
            F.count(F.lit(1)).alias("centres"),
            F.coalesce(F.sum("__orders"), F.lit(0)).cast("long").alias("orders"),
            money_sum("__sales").alias("net_sales"),
        )
    )
    j = d.join(per_distributor, d["id"] == per_distributor["distributor_id"], "left")
    return j.select(
        F.col("id").alias("distributor_id"),
        "distributor_name",
        F.when(F.col("distributor_name").isNull(), F.lit("no_name"))
        .otherwise(first_pattern("distributor_name", patterns))
        .alias("reason"),
        F.coalesce(F.col("centres"), F.lit(0)).cast("long").alias("centres"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("net_sales"), F.lit(0)).cast("decimal(28,2)").alias("net_sales"),
    )


def unlinked_distributor_shops(s: Sources) -> DataFrame:
    """Distributor shops that a full load leaves without a shop key or centre key."""
    ds = s["distributor_shops"].select("id", "shop_id", "dist_center_id")
    shops = s["shops"].select(F.col("id").alias("__sh")).distinct()
    existing = s["dist_centers"].select(F.col("id").alias("__dc")).distinct()
    loaded = loaded_centres(s).select(F.col("dist_center_id").alias("__lc")).distinct()
    j = (
        ds.join(shops, ds["shop_id"] == F.col("__sh"), "left")
        .join(existing, ds["dist_center_id"] == F.col("__dc"), "left")
        .join(loaded, ds["dist_center_id"] == F.col("__lc"), "left")
    )
    shop_reason = F.when(F.col("shop_id").isNull(), F.lit("no_shop_id")).when(
        F.col("__sh").isNull(), F.lit("unknown_shop")
    )
    center_reason = (
        F.when(F.col("dist_center_id").isNull(), F.lit("no_center_id"))
        .when(F.col("__dc").isNull(), F.lit("unknown_center"))
        .when(F.col("__lc").isNull(), F.lit("excluded_center"))
    )
    return j.select(
        F.col("id").alias("distributor_shop_id"),
        "shop_id",
        "dist_center_id",
        shop_reason.alias("shop_reason"),
        center_reason.alias("center_reason"),
    ).filter(F.col("shop_reason").isNotNull() | F.col("center_reason").isNotNull())


def shared_qr_codes(s: Sources) -> DataFrame:
    """QR codes held by two or more delivery men, with their paid payments."""
    men = delivery_men(s).filter(F.col("qr_code").isNotNull()).select(
        text_key("qr_code").alias("qr_code"), full_name("first_name", "last_name").alias("__name")
    )
    groups = (
        men.groupBy("qr_code")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            (
                F.countDistinct("__name")
                + F.max(F.when(F.col("__name").isNull(), F.lit(1)).otherwise(F.lit(0)))
            ).cast("long").alias("distinct_names"),
        )
        .filter(F.col("holders") >= 2)
    )
    paid = (
        paid_payments(s["shop_order_transactions"], "delivery_qr_code")
        .select(text_key("delivery_qr_code").alias("__code"))
        .filter(F.col("__code").isNotNull())
        .groupBy("__code")
        .agg(F.count(F.lit(1)).alias("__paid"))
    )
    return groups.join(paid, groups["qr_code"] == paid["__code"], "left").select(
        "qr_code",
        "holders",
        "distinct_names",
        F.coalesce(F.col("__paid"), F.lit(0)).cast("long").alias("paid_payments"),
    )


def delivery_man_name_mismatch(s: Sources) -> DataFrame:
    """Orders whose typed delivery man name differs from the account's name."""
    o = s["shop_orders"].select("id", "delivery_man_id", "delivery_man_name")
    u = s["users"].select(F.col("id").alias("__uid"), full_name("first_name", "last_name").alias("account_name"))
    j = o.join(u, o["delivery_man_id"] == F.col("__uid"), "inner")
    a, b = spaced_name_key("delivery_man_name"), spaced_name_key("account_name")
    differ = (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & (a != b))
    return j.filter(differ).select(
        F.col("id").alias("shop_order_id"), "delivery_man_id", "delivery_man_name", "account_name"
    )


def late_arriving_parents(s: Sources) -> DataFrame:
    """Per order month: orders placed before their distributor shop or delivery
    man existed in the source, or whose parent is unknown."""
    o = s["shop_orders"].select("distributor_shop_id", "delivery_man_id", "order_date")
    ds = s["distributor_shops"].select(F.col("id").alias("__ds"), F.col("created_date").alias("__ds_created"))
    u = s["users"].select(F.col("id").alias("__u"), F.col("created_date").alias("__u_created"))
    j = o.join(ds, o["distributor_shop_id"] == F.col("__ds"), "left").join(
        u, o["delivery_man_id"] == F.col("__u"), "left"
    )
    return j.groupBy(month_text("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("__ds_created") > F.col("order_date")).alias("shop_created_later"),
        count_if(F.col("__ds").isNull()).alias("shop_unknown"),
        count_if(F.col("__u_created") > F.col("order_date")).alias("man_created_later"),
        count_if(F.col("delivery_man_id").isNotNull() & F.col("__u").isNull()).alias("man_unknown"),
    )


def new_order_delta(s: Sources, held_before: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Orders a warehouse holding every order dated before ``held_before``
    has not seen: the rows the next incremental load appends."""
    orders = s["shop_orders"]
    held = orders.filter(F.col("order_date") < ntz_literal(held_before)).select(
        F.col("id").alias("shop_order_id")
    )
    return new_rows(orders, held, "id", "shop_order_id").select(
        F.col("id").alias("shop_order_id"), "order_date", "distributor_shop_id"
    )


SCHEMA_CHECK = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("declared_type", StringType()),
        StructField("found_type", StringType()),
        StructField("ok", BooleanType()),
    ]
)


class SchemaMismatch(RuntimeError):
    """A source table lacks a declared column or carries another type."""


def schema_check_rows(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Declared against found column types, over every file of every source table (footers only)."""
    rows = []
    for table in SOURCE_TABLES:
        declared = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS[table].fields}
        files = [{f.name: f.dataType.simpleString() for f in s.fields} for s in found_schemas(spark, source_dir, table)]
        for name in dict.fromkeys([*declared, *(n for f in files for n in f)]):
            dtype, types = declared.get(name), [f.get(name) for f in files]
            # Files that disagree with the declaration are what the row shows.
            got = next((t for t in types if t != dtype), dtype)
            rows.append((table, name, dtype, got, name in declared and got == dtype))
    return rows


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared (or unexpected) column of the nine source tables."""
    return spark.createDataFrame(schema_check_rows(spark, source_dir), SCHEMA_CHECK)


def require_source_schemas(spark: SparkSession, source_dir: str) -> None:
    """Raise :class:`SchemaMismatch` when any source column is missing or retyped."""
    bad = [r for r in schema_check_rows(spark, source_dir) if not r[4]]
    if bad:
        raise SchemaMismatch(f"source schema check failed: {bad[:10]}")


def source_key_profile(s: Sources) -> DataFrame:
    """Rows, NULL ids, distinct ids, rows sharing an id and exact repeats per table."""
    parts = []
    for table in SOURCE_TABLES:
        df = s[table]
        key = SOURCE_ID_COLUMN[table]
        # Whole rows are grouped once, with how often each occurs; ids are then
        # counted on that result.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_id = per_row.groupBy(key).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
        ids = per_id.agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__rows"))), F.lit(0)).alias("null_ids"),
            F.count(key).alias("distinct_ids"),
            F.coalesce(F.sum("__distinct"), F.lit(0)).alias("__distinct_rows"),
        )
        parts.append(
            ids.select(
                F.lit(table).alias("table_name"),
                "rows",
                "null_ids",
                "distinct_ids",
                (F.col("rows") - F.col("null_ids") - F.col("distinct_ids")).alias("repeated_rows"),
                (F.col("rows") - F.col("__distinct_rows")).alias("exact_repeats"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConflictingCopies(RuntimeError):
    """Two landed rows share a transaction id but differ."""


def transaction_extract_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the payment staging table holding each transaction row once.

    Exact repeats collapse; rows with different ids (gateway retries) stay.
    Fails, writing nothing, if two rows with one id differ.
    """
    tr = read_sources(spark, source_dir, ["shop_order_transactions"])["shop_order_transactions"]
    ensure_checkpoint_dir(spark)
    rows = tr.distinct().checkpoint(eager=True)  # checked and written from one pass
    clash = rows.groupBy("id").count().filter(F.col("count") > 1).limit(5).collect()
    if clash:
        raise ConflictingCopies(f"transaction ids with differing copies: {[r['id'] for r in clash]}")
    path = scratch_path(spark, "transaction_staging")
    rows.write.parquet(path)
    return spark.read.schema(SOURCE_SCHEMAS["shop_order_transactions"]).parquet(path)
