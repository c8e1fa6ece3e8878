"""Declared schemas of the warehouse tables the jobs write."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "smallint": T.ShortType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """A schema from ``name type, ...`` text, without needing a running JVM."""
    fields = re.split(r",\s*(?![^()]*\))", spec.strip())
    return T.StructType([T.StructField(n, _type(t.strip())) for n, t in (f.split(" ", 1) for f in fields)])


# funnel_daily and funnel_month: the 29 flat funnel columns, in stored order.
FUNNEL_COLUMNS_DDL = (
    "account string, nm_id bigint, vendor_code string, title string, subject_id bigint, "
    "subject_name string, brand_name string, product_rating decimal(5,2), "
    "feedback_rating decimal(5,2), stocks_wb bigint, stocks_mp bigint, balance_sum bigint, "
    "open_count bigint, cart_count bigint, order_count bigint, orders_sum bigint, "
    "buyout_count bigint, buyout_sum bigint, cancel_count bigint, cancel_sum bigint, "
    "avg_price decimal(12,2), avg_orders_count_per_day decimal(10,2), "
    "share_order_percent decimal(10,2), add_to_wish_list bigint, time_to_ready bigint, "
    "localization_percent decimal(10,2), date date, month string, wild string"
)
FUNNEL_SCHEMA = _schema(FUNNEL_COLUMNS_DDL)
FUNNEL_COLUMNS = FUNNEL_SCHEMA.fieldNames()
# Text columns stored as VARCHAR(255).
FUNNEL_TEXT_COLUMNS = ("account", "vendor_code", "title", "subject_name", "brand_name")
FUNNEL_TEXT_LIMIT = 255

# fin_reports_full: one settlement line, 82 columns in stored order.
SETTLEMENT_DDL = (
    "realizationreport_id int, date_from date, date_to date, create_dt date, "
    "currency_name string, suppliercontract_code string, rrd_id bigint, gi_id bigint, "
    "dlv_prc string, fix_tariff_date_from date, fix_tariff_date_to date, subject_name string, "
    "nm_id bigint, brand_name string, sa_name string, ts_name string, barcode string, "
    "doc_type_name string, quantity int, retail_price decimal(12,2), retail_amount decimal(12,2), "
    "sale_percent smallint, commission_percent decimal(12,2), office_name string, "
    "supplier_oper_name string, order_dt timestamp_ntz, sale_dt timestamp_ntz, rr_dt date, "
    "shk_id bigint, retail_price_withdisc_rub decimal(12,2), delivery_amount int, "
    "return_amount int, delivery_rub decimal(12,2), gi_box_type_name string, "
    "product_discount_for_report decimal(12,2), supplier_promo decimal(12,2), "
    "ppvz_spp_prc decimal(12,2), ppvz_kvw_prc_base decimal(12,2), ppvz_kvw_prc decimal(12,2), "
    "sup_rating_prc_up decimal(12,2), is_kgvp_v2 boolean, ppvz_sales_commission decimal(12,2), "
    "ppvz_for_pay decimal(12,2), ppvz_reward decimal(12,2), acquiring_fee decimal(12,2), "
    "acquiring_percent decimal(12,2), payment_processing string, acquiring_bank string, "
    "ppvz_vw decimal(12,2), ppvz_vw_nds decimal(12,2), ppvz_office_name string, "
    "ppvz_office_id int, ppvz_supplier_id int, ppvz_supplier_name string, ppvz_inn string, "
    "declaration_number string, bonus_type_name string, sticker_id string, site_country string, "
    "srv_dbs boolean, penalty decimal(12,2), additional_payment decimal(12,2), "
    "rebill_logistic_cost decimal(12,2), rebill_logistic_org string, storage_fee decimal(12,2), "
    "deduction decimal(12,2), acceptance decimal(12,2), assembly_id bigint, srid string, "
    "report_type smallint, is_legal_entity boolean, trbx_id string, "
    "installment_cofinancing_amount decimal(12,2), wibes_wb_discount_percent smallint, "
    "cashback_amount decimal(12,2), cashback_discount decimal(12,2), account string, "
    "payment_schedule decimal(10,2), order_uid string, kiz string, "
    "cashback_commission_change int, delivery_method string"
)
SETTLEMENT_SCHEMA = _schema(SETTLEMENT_DDL)
SETTLEMENT_KEY = ("realizationreport_id", "rrd_id", "srid")

# conditions_calculation, flat-rate and rollup models (14 columns).
PNL_FLAT_DDL = (
    "account string, orders_sum bigint, sales_sum bigint, profit_by_ind_cond_orders bigint, "
    "profit_by_ind_cond_sales bigint, sales_count bigint, order_count bigint, adv_spend bigint, "
    "bonuses bigint, profit_cond_sales_minus_adv_spend bigint, cost_price_orders bigint, "
    "cost_price_sales bigint, general_profit_orders bigint, date date"
)
PNL_FLAT_SCHEMA = _schema(PNL_FLAT_DDL)

# conditions_calculation, tariff model (15 columns).
PNL_TARIFF_DDL = (
    "account string, revenue bigint, sum_sales bigint, profit_by_cond_general_orders bigint, "
    "profit_by_cond_general_sales bigint, buyot_count bigint, orders_count bigint, "
    "adv_spend bigint, bonuses bigint, profit_cond_minus_adv_spend bigint, "
    "purchase_orders_price bigint, purchase_sales_price bigint, non_cond_profit bigint, "
    "profit_percent decimal(10,2), date date"
)
PNL_TARIFF_SCHEMA = _schema(PNL_TARIFF_DDL)

# orders_articles_analyze: daily results of every product.
PRODUCT_DAYS_DDL = (
    "nm_id bigint, account string, date date, orders_sum decimal(18,2), orders_count bigint, profit_orders bigint, "
    "cost_orders decimal(18,2), sales_sum decimal(18,2), sales_count bigint, profit_sales bigint, cost_sales decimal(18,2), "
    "standard_profit decimal(18,2), adv_spend decimal(18,2), bonuses decimal(18,2)"
)
PRODUCT_DAYS_SCHEMA = _schema(PRODUCT_DAYS_DDL)

# individual_conditions: negotiated commission per category.
TARIFF_DDL = ("subject_name string, fbo_individual_conditions bigint, "
              "fbs_individual_conditions decimal(5,2), date_from date, date_to date")
TARIFF_SCHEMA = _schema(TARIFF_DDL)

# advert_general_info: the campaign registry.
REGISTRY_DDL = "advert_id bigint, nm_id bigint, type int, account string"
REGISTRY_SCHEMA = _schema(REGISTRY_DDL)
