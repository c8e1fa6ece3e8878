"""Settlements: landed weekly settlement lines to the typed settlement table and payouts.

A settlement line is one money movement in an account's weekly report: a
sale, a return, logistics, a fine, a deduction or storage.  Weeks are
re-fetched (trailing reload), so the same line lands again, sometimes revised.
``load_settlements`` keeps the last arrival of every line key
``(realizationreport_id, rrd_id, srid)``, matched null-safely, and types every
field; the payout and audit queries read that table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.functions import (DOC_RETURN, DOC_SALE, as_date, is_credit_deduction, parse_local_time,
                                  parse_number, settlement_week_start)
from sellerlake.operators.dedup import latest_per_key, rows_at_max, top_n_per_group
from sellerlake.operators.relational import fill_zero, stamp
from sellerlake.operators.tables import PartitionedTable, SnapshotTable, refresh_derived
from sellerlake.schemas import SETTLEMENT_KEY, SETTLEMENT_SCHEMA
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables

ARRIVAL = ["fetched_at", "page_no", "line_pos"]

# Columns audited for values too large for decimal(5,2), in report order.
AUDIT_COLUMNS = (
    "retail_price", "retail_amount", "sale_percent", "commission_percent",
    "retail_price_withdisc_rub", "delivery_amount", "return_amount", "delivery_rub",
    "product_discount_for_report", "supplier_promo", "ppvz_spp_prc", "ppvz_kvw_prc_base",
    "ppvz_kvw_prc", "sup_rating_prc_up", "ppvz_sales_commission", "ppvz_for_pay", "ppvz_reward",
    "acquiring_fee", "payment_processing", "ppvz_vw", "ppvz_vw_nds", "penalty",
    "additional_payment", "rebill_logistic_cost", "storage_fee", "deduction", "acceptance",
    "installment_cofinancing_amount", "wibes_wb_discount_percent", "cashback_amount",
    "cashback_discount", "cashback_commission_change",
)
AUDIT_LIMIT = 999.99
# Sentinel dates before this (such as 0001-01-01) are not real dates.
EARLIEST_DATE = dt.date(1677, 9, 22)


def _typed(name: str, target: T.DataType, source: T.DataType):
    c = F.col(name)
    if isinstance(target, T.DateType):
        # A date cast reads 'yyyy-MM-dd' and ignores any time and zone after it.
        d = F.trim(c.cast("string")).try_cast("date")
        return F.when(d >= F.lit(EARLIEST_DATE), d)
    if isinstance(target, T.TimestampNTZType):
        return parse_local_time(c.cast("string"))
    if isinstance(target, T.DecimalType):
        if isinstance(source, (T.DoubleType, T.FloatType)):
            return F.when(~F.isnan(c), c.try_cast(target))
        if isinstance(source, T.StringType):
            c = F.regexp_replace(F.trim(c), ",", ".")
        return c.try_cast(target)
    if isinstance(target, T.BooleanType):
        if isinstance(source, T.BooleanType):
            return c
        d = c.try_cast("double")
        return F.when(~F.isnan(d), d != 0)
    if isinstance(target, T.StringType):
        if isinstance(source, (T.DoubleType, T.FloatType)):
            return F.when(~F.isnan(c), c.cast("string"))
        return c.cast("string")
    return c.try_cast(target)


def normalize_settlement(lines: DataFrame) -> DataFrame:
    """Coerce raw settlement fields to the table's types in one projection.

    Dates and timestamps are parsed leniently (zone offsets dropped, blank or
    sentinel values NULL); money becomes decimal, rounding half away from zero;
    NaN and values too large for the column become NULL; flags are true when
    non-zero.  Arrival columns are kept for deduplication.
    """
    source = {f.name: f.dataType for f in lines.schema.fields}
    cols = [F.col(c) for c in ARRIVAL]
    for f in SETTLEMENT_SCHEMA.fields:
        if f.name in source:
            cols.append(_typed(f.name, f.dataType, source[f.name]).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return lines.select(cols)


def content_lines(raw: DataFrame) -> DataFrame:
    """Raw lines of good pages: error pages and lines without any id are dropped."""
    return raw.where(F.col("errors").isNull()
                     & (F.col("rrd_id").isNotNull() | F.col("realizationreport_id").isNotNull()))


# Lines tied on arrival (the same key landed twice at one page position) are decided
# by their content, compared field by field in this order.
TIEBREAK = [c for c in SETTLEMENT_SCHEMA.fieldNames() if c not in SETTLEMENT_KEY]


def settlements(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The settlement table's rows: one per line key, the last arrival winning, then typed.

    With ``columns``, only those are typed and returned.  All others still cross the network
    once, because the whole content decides ties.
    """
    wanted = [c for c in SETTLEMENT_SCHEMA.fieldNames() if columns is None or c in columns]
    lines = content_lines(raw)
    tiebreak = [c for c in TIEBREAK if c in lines.columns]
    # Line keys are nearly unique, so a map-side partial result saves almost nothing;
    # clustering by key first gives the same single shuffle and spreads the
    # wide-row reduction over every task even when the input is one large file.
    latest = latest_per_key(lines.repartition(*SETTLEMENT_KEY), list(SETTLEMENT_KEY), ARRIVAL, tiebreak)
    return normalize_settlement(latest).select(wanted)


def landed_since(raw: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """All arrivals of every line that any arrival puts into a week starting between ``first`` and ``last``.

    Only with all its arrivals can a line's last one be told: it may have moved the line to another week.
    A line stays in its report, so lines of reports without any such arrival are dropped where they are read (an account
    has about one report a week, so the list of reports is short), and only the others cross the network.
    """
    week = F.col("date_from")
    near = week >= F.lit(first.isoformat())
    if last is not None:
        near = near & (week < F.lit((last + dt.timedelta(days=1)).isoformat()))
    report = SETTLEMENT_KEY[0]
    reports = raw.where(near).select(F.col(report).alias("_report")).distinct()
    lines = raw.join(F.broadcast(reports), F.col(report).eqNullSafe(F.col("_report")), "left_semi")
    return (lines.withColumn("_near", F.max(near).over(Window.partitionBy(*SETTLEMENT_KEY)))
            .where("_near").drop("_near"))


def settlement_table(spark: SparkSession, path: str) -> PartitionedTable:
    """``fin_reports_full``, partitioned by settlement week (``date_from``).

    A reload of recent weeks rewrites only those weeks, and queries filtered on
    ``date_from`` prune the rest.  The week grows the partition count by one per
    week however many accounts there are.  A line that lands again with another or a
    newly filled week moves to that week's partition.
    """
    return PartitionedTable(spark, path, SETTLEMENT_SCHEMA, list(SETTLEMENT_KEY), "date_from")


def load_settlements(spark: SparkSession, raw: DataFrame, target: str,
                     summaries: str | None = None, as_of=None, weeks: int | None = None) -> DataFrame:
    """Upsert landed settlement lines into the settlement table, then rebuild the summaries.

    With ``as_of`` and ``weeks``, only the ``weeks`` Monday-to-Sunday settlement weeks
    counted back from the latest Sunday are loaded (the trailing reload).
    """
    if as_of is not None and weeks is not None:
        first = settlement_week_start(as_date(as_of), weeks - 1)
        last = settlement_week_start(as_date(as_of), 0)
        # A line that has left these weeks is written too, so that the stored table follows it.
        rows = settlements(landed_since(raw, first, last))
    else:
        rows = settlements(raw)
    table = settlement_table(spark, target)
    table.upsert(rows, check_keys=False)
    stored = table.read()
    if summaries is not None:
        refresh_derived(spark, summaries, lambda: settlement_penalty_summary(stored))
    return stored


# ---------------------------------------------------------------------------
# Payouts and summaries over the settlement table


def _weekly_payout(rows: DataFrame) -> DataFrame:
    doc = F.col("doc_type_name")
    sales = F.sum(F.when(doc == DOC_SALE, F.col("ppvz_for_pay")))
    returns = F.sum(F.when(doc == DOC_RETURN, F.col("ppvz_for_pay")))
    to_pay = (sales - returns - F.sum("delivery_rub") - F.sum("penalty") - F.sum("deduction"))
    credit = F.sum(F.when(is_credit_deduction("bonus_type_name"), F.col("deduction")))
    return rows.groupBy("date_from", "account").agg(
        to_pay.cast("decimal(18,2)").alias("to_pay"), credit.cast("decimal(18,2)").alias("credit"))


def payout_by_account(stored: DataFrame, since) -> DataFrame:
    """What the marketplace owes each account per settlement week since ``since``.

    ``to_pay`` is sales minus returns of ``ppvz_for_pay``, less logistics, fines and
    deductions; a part with no value at all makes it NULL, reported as 0.
    ``credit`` is the part of deductions that repays a loan or credit.
    """
    rows = stored.where(F.col("date_from") >= F.lit(as_date(since)))
    return fill_zero(_weekly_payout(rows)).select("date_from", "account", "to_pay", "credit")


def payout_daily_total(stored: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Total payout across accounts for each settlement period starting in the last ``days`` days."""
    after = as_date(as_of) - dt.timedelta(days=days + 1)
    weekly = _weekly_payout(stored.where(F.col("date_from") > F.lit(after)))
    total = weekly.groupBy("date_from").agg(F.sum("to_pay").alias("total"))
    return total.select("date_from", F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("total"))


def report_payout(spark: SparkSession, stored: DataFrame, since, publish_to: str,
                  updated_at: dt.datetime | None = None) -> DataFrame:
    """Publish payouts per week and account with the credit part, replacing the old report."""
    rows = payout_by_account(stored, since).select("date_from", "to_pay", "credit", "account")
    table = SnapshotTable(spark, publish_to)
    table.replace(stamp(rows, updated_at))
    return table.read()


def settlement_penalty_summary(stored: DataFrame) -> DataFrame:
    """Fines and deductions per account, settlement week and reason."""
    nonzero = ((F.coalesce(F.col("penalty"), F.lit(0)) != 0)
               | (F.coalesce(F.col("deduction"), F.lit(0)) != 0))
    return (stored.where(nonzero).groupBy("account", "date_from", "bonus_type_name")
            .agg(F.coalesce(F.sum("penalty"), F.lit(0)).cast("decimal(18,2)").alias("penalty"),
                 F.coalesce(F.sum("deduction"), F.lit(0)).cast("decimal(18,2)").alias("deduction"),
                 F.count(F.lit(1)).alias("lines")))


def return_rate_by_subject(stored: DataFrame) -> DataFrame:
    """Share of sold units returned per product category and settlement week."""
    doc = F.col("doc_type_name")
    rows = stored.where(doc.isin(DOC_SALE, DOC_RETURN) & F.col("subject_name").isNotNull())
    agg = rows.groupBy("subject_name", "date_from").agg(
        F.coalesce(F.sum(F.when(doc == DOC_SALE, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(doc == DOC_RETURN, F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("returned"))
    return agg.withColumn("return_rate", F.when(F.col("sold") != 0,
                                                F.col("returned").cast("double") / F.col("sold")))


def logistics_cost_share(stored: DataFrame) -> DataFrame:
    """Logistics cost as a share of sales per account and settlement week."""
    sales = F.sum(F.when(F.col("doc_type_name") == DOC_SALE, F.col("retail_amount")))
    agg = stored.groupBy("account", "date_from").agg(
        F.sum("delivery_rub").cast("decimal(18,2)").alias("logistics"),
        F.coalesce(sales, F.lit(0)).cast("decimal(18,2)").alias("sales_amount"))
    return agg.withColumn("share", F.when(F.col("sales_amount") != 0,
                                          F.col("logistics").cast("double")
                                          / F.col("sales_amount").cast("double")))


def approx_price_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sold prices per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a category holding most sales costs no more memory.
    """
    rows = stored.where((F.col("doc_type_name") == DOC_SALE) & F.col("subject_name").isNotNull()
                        & F.col("retail_price_withdisc_rub").isNotNull())
    q = F.percentile_approx(F.col("retail_price_withdisc_rub").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("subject_name").agg(q.alias("_q")).select(
        "subject_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_products(stored: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by settled sale lines.

    Counting per product is one map-side-combined aggregation whose size is the
    number of products, so the counts are exact; the top ``n`` is a bounded
    per-task top-n merged once.
    """
    counts = (stored.where((F.col("doc_type_name") == DOC_SALE) & F.col("nm_id").isNotNull())
              .groupBy("nm_id").agg(F.count(F.lit(1)).alias("est_lines")))
    top = counts.orderBy(F.col("est_lines").desc(), F.col("nm_id")).limit(n)
    return top_n_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                           [F.col("est_lines").desc(), F.col("nm_id")], n) \
        .select("nm_id", "est_lines", F.col("rank").cast("int"))


def settlement_order_reconciliation(stored: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order-line ids found in orders, in settled sales, or both, with settled line counts."""
    settled = (stored.where((F.col("doc_type_name") == DOC_SALE) & F.col("srid").isNotNull())
               .select("srid", "realizationreport_id", "rrd_id").distinct()
               .groupBy("srid").agg(F.count(F.lit(1)).alias("sale_lines")))
    ordered = (order_lines.where(F.col("srid").isNotNull()).groupBy("srid")
               .agg(F.min("date").alias("order_date")))
    both = ordered.join(settled, "srid", "full")
    return both.select("srid", F.col("order_date").isNotNull().alias("in_orders"),
                       F.col("sale_lines").isNotNull().alias("in_settlement"),
                       F.coalesce(F.col("sale_lines"), F.lit(0)).cast("bigint").alias("sale_lines"),
                       "order_date")


def numeric_overflow_audit(raw: DataFrame, columns=AUDIT_COLUMNS, limit: float = AUDIT_LIMIT,
                           samples: int = 5) -> DataFrame:
    """Audited columns holding values above ``limit``: how many, the largest and the first few.

    The audited columns are unpivoted into (column, value) pairs and filtered in
    the same stage; counts and maxima are a map-side-combined aggregation and
    the samples a per-column top-n by arrival, so no column's values are ever
    collected in one place.
    """
    rows = raw.where(F.col("errors").isNull())
    source = {f.name: f.dataType for f in rows.schema.fields}
    present = [c for c in columns if c in source]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 parse_number(F.col(c), isinstance(source[c], T.StringType)).alias("value"))
        for c in present]))
    long = rows.select(*ARRIVAL, pairs.alias("p")).select(*ARRIVAL, "p.column_name", "p.value")
    over = long.where(F.col("value") > F.lit(limit))
    stats = over.groupBy("column_name").agg(F.count(F.lit(1)).alias("over_count"),
                                            F.max("value").alias("max_value"))
    first = top_n_per_group(over, ["column_name"], [F.col(c) for c in ARRIVAL], samples)
    picked = first.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"])
        .alias("samples"))
    return stats.join(picked, "column_name").select("column_name", "over_count", "max_value", "samples")


def payout_revisions(raw: DataFrame) -> DataFrame:
    """How much each weekly report changed between the first and the last arrival of its lines."""
    doc, amount = F.col("doc_type_name"), F.when(~F.isnan("ppvz_for_pay"), F.col("ppvz_for_pay")).cast("decimal(12,2)")
    pay = F.coalesce(F.when(doc == DOC_SALE, amount).when(doc == DOC_RETURN, -amount), F.lit(0)).cast("decimal(12,2)")
    content = [c for c in TIEBREAK if c in raw.columns]
    lines = content_lines(raw).select(*SETTLEMENT_KEY, "account", _typed("date_from", T.DateType(), T.StringType()).alias("date_from"),
                                      pay.alias("pay"), F.struct(*ARRIVAL, *content).alias("arrival"))
    ends = lines.groupBy(*SETTLEMENT_KEY).agg(F.min_by("pay", "arrival").alias("first"),
                                              F.max_by(F.struct("account", "date_from", "pay"), "arrival").alias("last"))
    sums = ends.groupBy("last.account", "last.date_from").agg(
        F.count("*").alias("lines"), F.count_if(F.col("first") != F.col("last.pay")).alias("revised"),
        F.sum("first").cast("decimal(18,2)").alias("first_pay"), F.sum("last.pay").cast("decimal(18,2)").alias("last_pay"))
    return sums.withColumn("change", (F.col("last_pay") - F.col("first_pay")).cast("decimal(18,2)"))


def rows_at_largest_discount(stored: DataFrame) -> DataFrame:
    """The settlement lines with the largest cashback discount, ties included."""
    return rows_at_max(stored, "cashback_discount").select(
        *SETTLEMENT_KEY, "account", "date_from", "nm_id", "cashback_discount")


def order_outcomes(order_lines: DataFrame, sale_records: DataFrame, stored: DataFrame) -> DataFrame:
    """Every order line's end (returned, bought, cancelled or open) and the money settled for it."""
    orders = latest_per_key(order_lines.select("srid", "last_change_date", "account", "nm_id", "date", "price_with_disc", "is_cancel"),
                            ["srid"], ["last_change_date"])
    kind = F.substring("sale_id", 1, 1)
    ends = sale_records.groupBy("srid").agg(F.min(F.when(kind == "R", F.col("date"))).alias("returned"),
                                            F.min(F.when(kind == "S", F.col("date"))).alias("bought"))
    doc, pay = F.col("doc_type_name"), F.col("ppvz_for_pay")
    gain = F.when(doc == DOC_SALE, pay).when(doc == DOC_RETURN, -pay)
    parts = [F.coalesce(c, F.lit(0)) for c in (gain, F.col("delivery_rub"), F.col("penalty"))]
    money = (stored.where("srid is not null").groupBy("srid")
             .agg(F.sum(parts[0] - parts[1] - parts[2]).cast("decimal(18,2)").alias("settled")))
    outcome = (F.when(F.col("returned").isNotNull(), "returned").when(F.col("bought").isNotNull(), "bought")
               .when(F.col("is_cancel"), "cancelled").otherwise("open"))
    return (orders.join(ends, "srid", "left").join(money, "srid", "left")
            .select("srid", F.upper("account").alias("account"), "nm_id", F.col("date").alias("order_date"),
                    F.col("price_with_disc").alias("price"), outcome.alias("outcome"),
                    F.coalesce("returned", "bought").alias("outcome_date"), "settled"))


# ---------------------------------------------------------------------------
# Entry points over a data folder

AS_OF = dt.date(2025, 12, 29)
SINCE = dt.date(2025, 6, 1)


PAYOUT = ["account", "date_from", "doc_type_name", "bonus_type_name", "ppvz_for_pay", "delivery_rub", "penalty", "deduction"]


def _stored(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    return settlements(Tables(spark, folder).settlement_lines, columns)


def run_load_settlements(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "fin_reports_full")
    return load_settlements(spark, Tables(spark, folder).settlement_lines, target,
                            summaries=target + "_penalty_summary")


def run_rows_at_max(spark: SparkSession, folder: str) -> DataFrame:
    return rows_at_largest_discount(_stored(spark, folder, [*SETTLEMENT_KEY, "account", "date_from", "nm_id", "cashback_discount"]))


def run_payout_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return payout_revisions(Tables(spark, folder).settlement_lines)


def run_order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return order_outcomes(tables.order_lines, tables.sale_records, _stored(spark, folder, ["srid", *PAYOUT]))


def run_payout_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return payout_by_account(_stored(spark, folder, PAYOUT), SINCE)


def run_payout_daily_total(spark: SparkSession, folder: str) -> DataFrame:
    recent = landed_since(Tables(spark, folder).settlement_lines, AS_OF - dt.timedelta(days=14))
    return payout_daily_total(settlements(recent, PAYOUT), AS_OF, 14)


def run_report_payout(spark: SparkSession, folder: str) -> DataFrame:
    return report_payout(spark, _stored(spark, folder, PAYOUT), SINCE, fresh_folder(spark, "report_payout"))


def run_settlement_penalty_summary(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "settlement_penalty_summary")
    table = SnapshotTable(spark, target)
    table.replace(settlement_penalty_summary(_stored(spark, folder, PAYOUT)))
    return table.read()


def run_return_rate_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    return return_rate_by_subject(_stored(spark, folder, ["doc_type_name", "subject_name", "date_from", "quantity"]))


def run_logistics_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return logistics_cost_share(_stored(spark, folder, ["account", "date_from", "doc_type_name", "delivery_rub", "retail_amount"]))


def run_approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(_stored(spark, folder, ["doc_type_name", "subject_name", "retail_price_withdisc_rub"]))


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(_stored(spark, folder, ["doc_type_name", "nm_id"]))


def run_settlement_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_order_reconciliation(_stored(spark, folder, ["doc_type_name", *SETTLEMENT_KEY]), Tables(spark, folder).order_lines)


def run_numeric_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_overflow_audit(Tables(spark, folder).settlement_lines)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The settlement table is rebuilt from the landed lines
# with the same rules: dedup on the null-safe line key, last arrival wins.

_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in TIEBREAK)
_PARSED = f"""(SELECT *, row_number() OVER (PARTITION BY realizationreport_id, rrd_id, srid
    ORDER BY fetched_at DESC, page_no DESC, line_pos DESC, {_TIES}) AS rk
  FROM settlement_lines WHERE errors IS NULL AND (rrd_id IS NOT NULL OR realizationreport_id IS NOT NULL))"""

STORED_SQL = f"""
SELECT account, TRY_CAST(date_from AS DATE) AS date_from, doc_type_name, bonus_type_name, subject_name,
  nm_id, srid, realizationreport_id, rrd_id, CAST(quantity AS INTEGER) AS quantity,
  CAST(CASE WHEN isnan(ppvz_for_pay) THEN NULL ELSE ppvz_for_pay END AS DECIMAL(12,2)) AS ppvz_for_pay,
  CAST(CASE WHEN isnan(delivery_rub) THEN NULL ELSE delivery_rub END AS DECIMAL(12,2)) AS delivery_rub,
  CAST(CASE WHEN isnan(penalty) THEN NULL ELSE penalty END AS DECIMAL(12,2)) AS penalty,
  CAST(CASE WHEN isnan(deduction) THEN NULL ELSE deduction END AS DECIMAL(12,2)) AS deduction,
  CAST(CASE WHEN isnan(retail_amount) THEN NULL ELSE retail_amount END AS DECIMAL(12,2)) AS retail_amount
FROM {_PARSED} WHERE rk = 1"""

_WEEKLY_SQL = """SELECT date_from, account,
  CAST(SUM(CASE WHEN doc_type_name = 'Продажа' THEN ppvz_for_pay END)
     - SUM(CASE WHEN doc_type_name = 'Возврат' THEN ppvz_for_pay END)
     - SUM(delivery_rub) - SUM(penalty) - SUM(deduction) AS DECIMAL(18,2)) AS to_pay,
  CAST(SUM(CASE WHEN lower(bonus_type_name) LIKE '%заём%' OR lower(bonus_type_name) LIKE '%займ%'
      OR lower(bonus_type_name) LIKE '%кредит%' THEN deduction END) AS DECIMAL(18,2)) AS credit
FROM stored {where} GROUP BY date_from, account"""

PAYOUT_BY_ACCOUNT_SQL = f"""
WITH stored AS ({STORED_SQL}), w AS ({_WEEKLY_SQL.format(where="WHERE date_from >= DATE '2025-06-01'")})
SELECT date_from, account, COALESCE(to_pay, 0) AS to_pay, COALESCE(credit, 0) AS credit FROM w"""

PAYOUT_DAILY_TOTAL_SQL = f"""
WITH stored AS ({STORED_SQL}), w AS ({_WEEKLY_SQL.format(where="WHERE date_from > DATE '2025-12-14'")})
SELECT date_from, CAST(COALESCE(SUM(to_pay), 0) AS DECIMAL(18,2)) AS total FROM w GROUP BY date_from"""

SETTLEMENT_PENALTY_SUMMARY_SQL = f"""
WITH stored AS ({STORED_SQL})
SELECT account, date_from, bonus_type_name,
  CAST(COALESCE(SUM(penalty), 0) AS DECIMAL(18,2)) AS penalty,
  CAST(COALESCE(SUM(deduction), 0) AS DECIMAL(18,2)) AS deduction, COUNT(*) AS lines
FROM stored WHERE COALESCE(penalty, 0) <> 0 OR COALESCE(deduction, 0) <> 0
GROUP BY account, date_from, bonus_type_name"""

RETURN_RATE_BY_SUBJECT_SQL = f"""
WITH stored AS ({STORED_SQL}),
a AS (SELECT subject_name, date_from,
    CAST(COALESCE(SUM(CASE WHEN doc_type_name = 'Продажа' THEN quantity END), 0) AS BIGINT) AS sold,
    CAST(COALESCE(SUM(CASE WHEN doc_type_name = 'Возврат' THEN quantity END), 0) AS BIGINT) AS returned
  FROM stored WHERE doc_type_name IN ('Продажа', 'Возврат') AND subject_name IS NOT NULL
  GROUP BY subject_name, date_from)
SELECT subject_name, date_from, sold, returned,
  CASE WHEN sold <> 0 THEN returned::DOUBLE / sold END AS return_rate FROM a"""

LOGISTICS_COST_SHARE_SQL = f"""
WITH stored AS ({STORED_SQL}),
a AS (SELECT account, date_from, CAST(SUM(delivery_rub) AS DECIMAL(18,2)) AS logistics,
    CAST(COALESCE(SUM(CASE WHEN doc_type_name = 'Продажа' THEN retail_amount END), 0) AS DECIMAL(18,2))
      AS sales_amount
  FROM stored GROUP BY account, date_from)
SELECT account, date_from, logistics, sales_amount,
  CASE WHEN sales_amount <> 0 THEN logistics::DOUBLE / sales_amount::DOUBLE END AS share FROM a"""

SETTLEMENT_ORDER_RECONCILIATION_SQL = f"""
WITH stored AS ({STORED_SQL}),
s AS (SELECT srid, COUNT(DISTINCT (realizationreport_id, rrd_id)) AS sale_lines FROM stored
  WHERE doc_type_name = 'Продажа' AND srid IS NOT NULL GROUP BY srid),
o AS (SELECT srid, MIN(date) AS order_date FROM order_lines WHERE srid IS NOT NULL GROUP BY srid)
SELECT COALESCE(o.srid, s.srid) AS srid, o.srid IS NOT NULL AS in_orders, s.srid IS NOT NULL AS in_settlement,
  CAST(COALESCE(s.sale_lines, 0) AS BIGINT) AS sale_lines, o.order_date
FROM o FULL JOIN s ON o.srid = s.srid"""

ORDER_OUTCOMES_SQL = f"""
WITH stored AS ({STORED_SQL}),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY srid ORDER BY last_change_date DESC) AS rk FROM order_lines) WHERE rk = 1),
e AS (SELECT srid, MIN(date) FILTER (sale_id LIKE 'R%') AS r, MIN(date) FILTER (sale_id LIKE 'S%') AS b FROM sale_records GROUP BY srid),
m AS (SELECT srid, CAST(SUM(COALESCE(CASE doc_type_name WHEN 'Продажа' THEN ppvz_for_pay WHEN 'Возврат' THEN -ppvz_for_pay END, 0)
    - COALESCE(delivery_rub, 0) - COALESCE(penalty, 0)) AS DECIMAL(18,2)) AS settled FROM stored WHERE srid IS NOT NULL GROUP BY srid)
SELECT o.srid, upper(o.account) AS account, o.nm_id, o.date AS order_date, o.price_with_disc AS price,
  CASE WHEN r IS NOT NULL THEN 'returned' WHEN b IS NOT NULL THEN 'bought' WHEN o.is_cancel THEN 'cancelled' ELSE 'open' END AS outcome,
  COALESCE(r, b) AS outcome_date, settled
FROM o LEFT JOIN e ON o.srid = e.srid LEFT JOIN m ON o.srid = m.srid"""

REPORT_PAYOUT_ROWS_SQL = f"SELECT date_from, to_pay, credit, account FROM ({PAYOUT_BY_ACCOUNT_SQL})"


def _typed_sql(name: str, target: T.DataType) -> str:
    c = name
    if isinstance(target, T.DateType):
        d = f"TRY_CAST(substr(trim(CAST({c} AS VARCHAR)), 1, 10) AS DATE)"
        return f"CASE WHEN {d} >= DATE '1677-09-22' THEN {d} END"
    if isinstance(target, T.TimestampNTZType):
        t = f"TRY_CAST(regexp_replace(trim({c}), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"
        return (f"CASE WHEN {t} >= TIMESTAMP '1677-09-22 00:00:00' AND {t} < TIMESTAMP '2262-04-11 00:00:00' "
                f"THEN {t} END")
    if isinstance(target, T.DecimalType):
        return (f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL "
                f"ELSE TRY_CAST({c} AS DECIMAL({target.precision},{target.scale})) END")
    if isinstance(target, T.BooleanType):
        return f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) <> 0 END"
    if isinstance(target, T.StringType):
        return f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS VARCHAR) END"
    sql_type = {T.IntegerType: "INTEGER", T.ShortType: "SMALLINT", T.LongType: "BIGINT"}[type(target)]
    return f"TRY_CAST({c} AS {sql_type})"


LOAD_SETTLEMENTS_SQL = (
    "SELECT " + ",\n  ".join(f"{_typed_sql(f.name, f.dataType)} AS {f.name}" for f in SETTLEMENT_SCHEMA.fields)
    + f"\nFROM {_PARSED} WHERE rk = 1")

PAYOUT_REVISIONS_SQL = f"""
WITH a AS (SELECT *, CAST(CASE WHEN isnan(ppvz_for_pay) OR ppvz_for_pay IS NULL THEN 0 WHEN doc_type_name = 'Продажа' THEN ppvz_for_pay
      WHEN doc_type_name = 'Возврат' THEN -ppvz_for_pay ELSE 0 END AS DECIMAL(12,2)) AS pay, row_number() OVER (
    PARTITION BY realizationreport_id, rrd_id, srid ORDER BY fetched_at NULLS FIRST, page_no NULLS FIRST, line_pos NULLS FIRST, {_TIES.replace(" DESC NULLS LAST", " NULLS FIRST")}) AS nth FROM {_PARSED}),
f AS (SELECT realizationreport_id AS r, rrd_id AS d, srid AS s, pay AS first FROM a WHERE nth = 1)
SELECT account, TRY_CAST(date_from AS DATE) AS date_from, COUNT(*) AS lines, COUNT(*) FILTER (first <> pay) AS revised,
  CAST(SUM(first) AS DECIMAL(18,2)) AS first_pay, CAST(SUM(pay) AS DECIMAL(18,2)) AS last_pay, CAST(SUM(pay) - SUM(first) AS DECIMAL(18,2)) AS change
FROM a JOIN f ON realizationreport_id IS NOT DISTINCT FROM r AND rrd_id IS NOT DISTINCT FROM d AND srid IS NOT DISTINCT FROM s
WHERE rk = 1 GROUP BY 1, 2"""
