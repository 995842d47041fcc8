"""The warehouse's table loads.

Each ``*_delta`` function declares, with DataFrame operations only, the rows
one load appends: source rows joined and looked up as the warehouse defines
them, minus the natural ids the target already holds. Each ``load_*``
function pins that delta, numbers it where the table has a surrogate key,
appends it and returns the rows written.

Loads are insert-only: a row freezes at first sight. Optional lookups store
NULL for good; required ones (inner joins) defer the row to a later run.

Shops, officers and orders are joined by shuffles (``hint("merge")``), since
broadcasting them would take driver memory in proportion to the tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    EXCLUDED_DISTRIBUTOR_PATTERNS,
    contains_any,
    date_key,
    full_name,
    is_paid,
    text_key,
)
from starloom.operators.delta import new_rows
from starloom.operators.incremental import LoadResult, incremental_load
from starloom.operators.keys import ConflictingKeys, lookup_keys, repair_keys
from starloom.operators.skew import skew_join
from starloom.sources.warehouse import Warehouse

Sources = Mapping[str, DataFrame]

# Role id that marks field sales officers in user_roles.
SALES_OFFICER_ROLE = 4


# --- distribution-centre dimension -----------------------------------------

def loaded_centres(sources: Sources, patterns: Sequence[str] = EXCLUDED_DISTRIBUTOR_PATTERNS) -> DataFrame:
    """Centres the centre dimension accepts: known distributor and principal,
    distributor named and not a test or junk account."""
    dc = sources["dist_centers"]
    d = sources["distributors"].select(
        F.col("id").alias("__d_id"), "distributor_name", "city"
    )
    p = sources["principals"].select(F.col("id").alias("__p_id"), "principal_name")
    return (
        dc.join(d, dc["distributor_id"] == F.col("__d_id"), "inner")
        .join(p, dc["principal_id"] == F.col("__p_id"), "inner")
        .filter(F.col("distributor_name").isNotNull() & ~contains_any("distributor_name", patterns))
        .select(
            dc["id"].alias("dist_center_id"),
            dc["dist_center_name"],
            "distributor_name",
            "city",
            "principal_name",
            dc["principal_id"],
            dc["distributor_id"],
        )
    )


def dim_dist_center_delta(
    sources: Sources, wh: Warehouse, patterns: Sequence[str] = EXCLUDED_DISTRIBUTOR_PATTERNS
) -> DataFrame:
    rows = loaded_centres(sources, patterns).drop("principal_id", "distributor_id")
    return new_rows(rows, wh.read("dim_dist_center"), "dist_center_id", "dist_center_id")


def load_dim_dist_center(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(
        wh, "dim_dist_center", dim_dist_center_delta(sources, wh), "dist_center_id", "dist_center_key"
    )


# --- sales-officer user dimension ------------------------------------------

def officers(sources: Sources, role_id: int = SALES_OFFICER_ROLE) -> DataFrame:
    """Users holding the role at least once (a semi join: one row per user)."""
    roles = sources["user_roles"].filter(F.col("role_id") == F.lit(role_id).cast("int"))
    users = sources["users"]
    return users.join(roles.hint("merge"), users["id"] == roles["user_id"], "left_semi")


def dim_user_delta(sources: Sources, wh: Warehouse, role_id: int = SALES_OFFICER_ROLE) -> DataFrame:
    rows = officers(sources, role_id).select(
        F.col("id").alias("user_id"),
        "first_name",
        "last_name",
        F.col("user_name").alias("username"),
        "national_id",
        F.col("created_date").alias("signup_date"),
        date_key("created_date").alias("signup_date_key"),
        F.col("last_login").alias("last_login_date"),
    )
    return new_rows(rows, wh.read("dim_user"), "user_id", "user_id")


def load_dim_user(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(wh, "dim_user", dim_user_delta(sources, wh), "user_id")


# --- delivery-man dimension ------------------------------------------------

def delivery_men(sources: Sources) -> DataFrame:
    """Every user attached to an existing centre (no role filter; centres of
    excluded distributors count)."""
    users = sources["users"]
    dc = sources["dist_centers"].select(F.col("id").alias("__dc_id"), "dist_center_name")
    return users.join(dc, users["dist_center_id"] == F.col("__dc_id"), "inner").select(
        F.col("id").alias("delivery_man_id"),
        "first_name",
        "last_name",
        "qr_code",
        "dist_center_name",
    )


def dim_delivery_man_delta(sources: Sources, wh: Warehouse) -> DataFrame:
    return new_rows(
        delivery_men(sources), wh.read("dim_delivery_man"), "delivery_man_id", "delivery_man_id"
    )


def load_dim_delivery_man(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(wh, "dim_delivery_man", dim_delivery_man_delta(sources, wh), "delivery_man_id")


# --- shop dimension --------------------------------------------------------

def signed_up_codes(sources: Sources, shops: DataFrame | None = None) -> DataFrame:
    """Normalised shop codes of which some shop's national id matches a user's.

    A semi join, never a pairing: one national id shared by many shops and
    accounts produces no fan-out. ``shops`` restricts the shops considered
    (default: all). Returns distinct ``__code`` values.
    """
    if shops is None:
        shops = sources["shops"]
    shops = shops.select("shop_code", text_key("national_id").alias("__nid"))
    user_ids = (
        sources["users"]
        .select(text_key("national_id").alias("__unid"))
        .filter(F.col("__unid").isNotNull())
        .distinct()
    )
    matched = shops.filter(F.col("__nid").isNotNull()).join(
        user_ids.hint("merge"), F.col("__nid") == F.col("__unid"), "left_semi"
    )
    return matched.select(text_key("shop_code").alias("__code")).filter(F.col("__code").isNotNull()).distinct()


def with_signup(shops: DataFrame, codes: DataFrame) -> DataFrame:
    """``shops`` with ``sign_up`` 'Yes' when its normalised code is in ``codes``."""
    flagged = shops.join(codes.hint("merge"), text_key(shops["shop_code"]) == F.col("__code"), "left")
    return flagged.withColumn(
        "sign_up", F.when(F.col("__code").isNull(), F.lit("No")).otherwise(F.lit("Yes"))
    ).drop("__code")


def shops_with_signup(sources: Sources) -> DataFrame:
    """Every shop with ``sign_up`` 'Yes'/'No', decided per shop code over all
    shops and all users."""
    return with_signup(sources["shops"], signed_up_codes(sources))


def dim_shop_delta(sources: Sources, wh: Warehouse) -> DataFrame:
    """New shops with officer name and sign-up flag.

    A new shop's flag depends only on shops sharing its code, so the sign-up
    check runs over those shops alone instead of every shop on every run.
    """
    all_shops = sources["shops"]
    shops = new_rows(all_shops, wh.read("dim_shop"), "id", "shop_id")
    delta_codes = shops.select(text_key("shop_code").alias("__dcode")).filter(F.col("__dcode").isNotNull()).distinct()
    peers = all_shops.join(delta_codes.hint("merge"), text_key(all_shops["shop_code"]) == F.col("__dcode"), "left_semi")
    shops = with_signup(shops, signed_up_codes(sources, peers))
    rso = sources["users"].select(
        F.col("id").alias("__rso_id"), full_name("first_name", "last_name").alias("rso_name")
    )
    return shops.join(rso.hint("merge"), shops["rso_id"] == F.col("__rso_id"), "left").select(
        F.col("id").alias("shop_id"),
        "shop_code",
        "shop_name",
        "national_id",
        "shop_category",
        F.lit(0).cast("int").alias("sector_number"),
        "rso_name",
        F.col("created_date").alias("induction_date"),
        "modified_date",
        "locality",
        "area",
        "sign_up",
        "lat",
        "lon",
    )


def load_dim_shop(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(wh, "dim_shop", dim_shop_delta(sources, wh), "shop_id", "shop_key")


# --- distributor-shop dimension --------------------------------------------

def dim_distributor_shop_delta(sources: Sources, wh: Warehouse) -> DataFrame:
    ds = new_rows(sources["distributor_shops"], wh.read("dim_distributor_shop"), "id", "distributor_shop_id")
    ds = lookup_keys(ds, wh.read("dim_shop").hint("merge"), ("shop_id", "shop_id"), {"shop_key": "shop_key"})
    ds = lookup_keys(
        ds, wh.read("dim_dist_center"), ("dist_center_id", "dist_center_id"), {"dist_center_key": "dist_center_key"}
    )
    officers_dim = wh.read("dim_user").select(
        "user_id", full_name("first_name", "last_name").alias("rso_name")
    )
    ds = lookup_keys(ds, officers_dim.hint("merge"), ("induction_rso_id", "user_id"), ["rso_name"])
    return ds.select(
        F.col("id").alias("distributor_shop_id"),
        "dist_center_key",
        "shop_code",
        "shop_name",
        "shop_key",
        "rso_name",
    )


def load_dim_distributor_shop(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(
        wh,
        "dim_distributor_shop",
        dim_distributor_shop_delta(sources, wh),
        "distributor_shop_id",
        "distributor_shop_key",
    )


# --- repairing distributor shops' shop keys --------------------------------

def distributor_shop_key_changes(sources: Sources, wh: Warehouse) -> DataFrame:
    """Stored distributor shops whose shop key is NULL or differs from the key
    of their current source shop.

    Columns: distributor_shop_id, shop_id, previous_shop_key, shop_key, and
    ``conflict`` (the source shop resolves to several dimension keys). A row
    without a resolved key is never listed, so a key is never cleared.
    """
    ds = sources["distributor_shops"].select(F.col("id").alias("distributor_shop_id"), "shop_id")
    shop_keys = wh.read("dim_shop").select(F.col("shop_id").alias("__sid"), "shop_key")
    resolved = (
        ds.join(shop_keys.hint("merge"), ds["shop_id"] == F.col("__sid"), "inner")
        .groupBy("distributor_shop_id")
        .agg(
            F.min("shop_id").alias("shop_id"),
            F.min("shop_key").alias("__kmin"),
            F.max("shop_key").alias("__kmax"),
            F.countDistinct("shop_id").alias("__sids"),
        )
    )
    stored = wh.read("dim_distributor_shop").select(
        F.col("distributor_shop_id").alias("__dsid"), F.col("shop_key").alias("previous_shop_key")
    )
    joined = stored.join(resolved.hint("merge"), F.col("__dsid") == resolved["distributor_shop_id"], "inner")
    conflict = (F.col("__kmin") != F.col("__kmax")) | (F.col("__sids") > 1)
    return joined.filter(conflict | ~F.col("previous_shop_key").eqNullSafe(F.col("__kmin"))).select(
        "distributor_shop_id",
        "shop_id",
        "previous_shop_key",
        F.col("__kmin").alias("shop_key"),
        conflict.alias("conflict"),
    )


def repair_distributor_shop_keys(sources: Sources, wh: Warehouse) -> tuple[LoadResult, DataFrame]:
    """Apply the shop-key repair. Returns the keys changed and the pinned change set.

    Fails, writing nothing, when a loaded distributor shop resolves to
    several shop keys. An empty change set leaves the table's files untouched.
    """
    pinned = distributor_shop_key_changes(sources, wh).checkpoint(eager=True)
    counts = pinned.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("conflict").cast("int")).alias("conflicts")
    ).collect()[0]
    if counts["conflicts"]:
        bad = [r["distributor_shop_id"] for r in pinned.filter("conflict").limit(5).collect()]
        raise ConflictingKeys(f"distributor shops {bad} resolve to several shop keys")
    changes = pinned.drop("conflict")
    n = counts["n"]
    if n:
        repaired = repair_keys(
            wh.read("dim_distributor_shop"),
            changes.select("distributor_shop_id", F.col("shop_key").alias("current")),
            "distributor_shop_id",
            "shop_key",
        )
        wh.replace("dim_distributor_shop", repaired)
    return LoadResult("dim_distributor_shop", n), changes


# --- order fact ------------------------------------------------------------

def fact_shop_order_delta(sources: Sources, wh: Warehouse) -> DataFrame:
    """New orders with three optional dimension keys.

    The anti-join runs first so lookups touch only the delta. Orders are
    skewed on distributor_shop_id and many have no shop_id, so those lookups
    spread each key.
    """
    orders = new_rows(sources["shop_orders"], wh.read("fact_shop_order"), "id", "shop_order_id")
    ds_keys = wh.read("dim_distributor_shop").select(
        F.col("distributor_shop_id").alias("__ds_id"), "distributor_shop_key"
    )
    orders = skew_join(orders, ds_keys, "distributor_shop_id", "__ds_id", "left").drop("__ds_id")
    orders = lookup_keys(
        orders, wh.read("dim_dist_center"), ("dist_center_id", "dist_center_id"), ["dist_center_key"]
    )
    shop_keys = wh.read("dim_shop").select(F.col("shop_id").alias("__shop_id"), "shop_key")
    orders = skew_join(orders, shop_keys, "shop_id", "__shop_id", "left")
    return orders.select(
        F.col("id").alias("shop_order_id"),
        "distributor_shop_key",
        "dist_center_key",
        "shop_key",
        "delivery_man_id",
        "delivery_man_name",
        "order_date",
        "order_delivery_date",
        "net_sales",
        "original_net_sales",
        "invoice_number",
        F.col("vendor_invoice_number").alias("distributor_invoice_number"),
        "order_amount_to_pay",
        "amount_paid",
        "order_status",
    )


def load_fact_shop_order(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(
        wh, "fact_shop_order", fact_shop_order_delta(sources, wh), "shop_order_id", "shop_order_key"
    )


# --- payment fact ----------------------------------------------------------

def fact_shop_transaction_rows(transactions: DataFrame, wh: Warehouse) -> DataFrame:
    """Paid transactions not yet in the fact whose order and delivery man are loaded.

    Both lookups are required: a payment whose parent is missing waits for a
    later run. The delivery man is found by QR code, which is not unique, so
    a payment can pair with several men. Output rows are distinct (NULLs
    equal): copies of a landed row (rows with one id) collapse after the
    anti-join and before the lookups, so stored history is never shuffled by
    more than its id; holders of one
    code collapse to one row per name, and stored order ids are unique, so
    differently named holders give one row each and nothing else repeats.
    One code carries a large share of payments, so that join spreads each code.
    """
    paid = transactions.filter(is_paid("order_status"))
    tr = new_rows(paid, wh.read("fact_shop_transaction"), "id", "shop_transaction_id").dropDuplicates(["id"])
    orders = wh.read("fact_shop_order").select(F.col("shop_order_id").alias("__so_id"), "shop_order_key")
    tr = tr.join(orders.hint("merge"), tr["shop_order_id"] == F.col("__so_id"), "inner")
    tr = tr.withColumn("__qr", text_key("delivery_qr_code"))
    # Holders of one code with the same name would only repeat output rows;
    # one row per (code, name) keeps the pairing from multiplying them.
    men = (
        wh.read("dim_delivery_man")
        .select(text_key("qr_code").alias("__man_qr"), full_name("first_name", "last_name").alias("deliveryman_name"))
        .distinct()
    )
    paired = skew_join(tr, men, "__qr", "__man_qr", "inner")
    return paired.select(
        F.col("id").alias("shop_transaction_id"),
        "transaction_id",
        "payment_type",
        F.col("amount").alias("amount_paid"),
        F.col("order_status").alias("transaction_status"),
        F.col("created_date").alias("payment_date"),
        "mfi_type",
        "till_id",
        "sender_contact_no",
        "delivery_qr_code",
        "deliveryman_name",
        F.lit("Paid").alias("modified_or_actual_status"),
        F.lit(0).cast("int").alias("wallet_tr_id"),
        "shop_order_key",
    )


def fact_shop_transaction_delta(sources: Sources, wh: Warehouse) -> DataFrame:
    return fact_shop_transaction_rows(sources["shop_order_transactions"], wh)


def load_fact_shop_transaction(sources: Sources, wh: Warehouse) -> LoadResult:
    return incremental_load(
        wh, "fact_shop_transaction", fact_shop_transaction_delta(sources, wh), "shop_transaction_id"
    )
