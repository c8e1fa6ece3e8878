"""An account's settlement weeks: charges that name no product, and the weeks in which returns or logistics shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions import DOC_RETURN, DOC_SALE, account_key
from sellerlake.plans.settlements import LOAD_SETTLEMENTS_SQL, settlements
from sellerlake.sources.tables import Tables

#: Parts into which the products of a week are split for running sums.
PARTS = 256
#: What one more shift costs, as a share of the series' squared deviations from its mean.
SHIFT_COST = 0.2
WEEK = ["account", "date_from"]


def _or_zero(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(0))


def _money(amount: Column) -> Column:
    return amount.cast("decimal(18,2)")


def _line_payout() -> Column:
    """What one settlement line adds to the payout; the lines' document types are matched exactly."""
    doc, paid = F.col("doc_type_name"), _or_zero("ppvz_for_pay")
    return (F.when(doc == DOC_SALE, paid).when(doc == DOC_RETURN, -paid).otherwise(0)
            - _or_zero("delivery_rub") - _or_zero("penalty") - _or_zero("deduction"))


def share_account_charges(stored: DataFrame) -> DataFrame:
    """Payout per product and week, with the week's lines that name no product spread by revenue.

    The running revenue up to a product decides how many kopecks have been handed out by then; a product gets the
    difference, so shares add up exactly and each stays within a kopeck of its exact proportion.  Running sums are taken
    inside ``PARTS`` parts of a week first and then over the parts, so that an account with most of the products does not
    end up in one task.  A week without revenue keeps the amount in a row without a product.
    """
    named, sale = F.col("nm_id").isNotNull(), F.col("doc_type_name") == DOC_SALE
    sold = _or_zero(F.sum(F.when(named & sale, F.col("retail_price_withdisc_rub"))))
    products = (stored.groupBy(*WEEK, "nm_id").agg(_money(F.sum(_line_payout())).alias("payout"), _money(F.greatest(sold, F.lit(0))).alias("revenue"))
                .withColumn("part", F.pmod(F.xxhash64("nm_id"), F.lit(PARTS))))

    week = Window.partitionBy(*WEEK)  # at most PARTS rows
    parts = products.groupBy(*WEEK, "part").agg(F.sum("revenue").alias("revenue"), F.sum(F.when(~named, F.col("payout"))).alias("unnamed")).select(
        F.col("account").alias("_account"), F.col("date_from").alias("_from"), F.col("part").alias("_part"),
        _or_zero(F.sum("unnamed").over(week)).alias("unnamed"), F.sum("revenue").over(week).alias("whole"),
        (F.sum("revenue").over(week.orderBy("part")) - F.col("revenue")).alias("before"))
    placed = products.join(parts, F.col("account").eqNullSafe(F.col("_account")) & F.col("date_from").eqNullSafe(F.col("_from"))
                           & (F.col("part") == F.col("_part")))
    inside = F.sum("revenue").over(Window.partitionBy(*WEEK, "part").orderBy("nm_id"))

    def handed_out(revenue: Column) -> Column:
        unnamed, upto, whole = [(c * 100).cast("decimal(19,0)") for c in (F.col("unnamed"), revenue, F.col("whole"))]
        return F.when(whole > 0, F.call_function("div", unnamed * upto, whole)).otherwise(0)

    kopecks = handed_out(F.col("upto")) - handed_out(F.col("upto") - F.col("revenue"))
    left_whole = ~named & (F.col("whole") == 0) & (F.col("payout") != 0)
    return (placed.withColumn("upto", F.col("before") + inside).where(named | left_whole)
            .withColumn("direct", _money(F.when(named, F.col("payout")).otherwise(0)))
            .withColumn("shared", _money(F.when(named, kopecks.cast("decimal(20,0)") / 100).otherwise(F.col("payout"))))
            .select(*WEEK, "nm_id", "direct", "revenue", "shared", _money(F.col("direct") + F.col("shared")).alias("total")))


def weekly_shares(stored: DataFrame) -> DataFrame:
    """Logistics cost as a share of sales, and returned as a share of sold units, per account and settlement week.

    Weeks without sales have no share."""
    sale, returned = F.col("doc_type_name") == DOC_SALE, F.col("doc_type_name") == DOC_RETURN
    sums = stored.where("date_from is not null").groupBy(account_key("account").alias("account"), F.col("date_from").alias("week")).agg(
        _or_zero(F.sum("delivery_rub")).cast("double").alias("logistics"), F.sum(F.when(sale, F.col("retail_amount"))).cast("double").alias("sales"),
        _or_zero(F.sum(F.when(returned, F.col("quantity")))).cast("double").alias("returns"), F.sum(F.when(sale, F.col("quantity"))).cast("double").alias("sold"))
    series = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.when(F.col(base) > 0, F.col(name) / F.col(base)).alias("value"))
                                 for name, base in (("logistics", "sales"), ("returns", "sold"))]))
    return sums.select("account", "week", series.alias("s")).select("account", "s.measure", "week", "s.value").where("value is not null")


def cut_series(values: np.ndarray, cost: float = SHIFT_COST) -> list[int]:
    """Where runs of a steady level begin, the first run left out.

    The cuts make the squared deviations from each run's mean, plus ``cost`` times those of the whole series for each
    cut, as small as possible.  Among equals the fewest cuts win, then the earliest.
    """
    n = len(values)
    if n < 2 or values.min() == values.max():
        return []
    scaled = values - values.mean()
    scaled = scaled / np.sqrt(np.sum(scaled ** 2))  # the whole series now deviates by 1
    sums, squares = np.append(0, np.cumsum(scaled)), np.append(0, np.cumsum(scaled ** 2))
    # From the back: the least total of the values from i on, its number of runs, and where its first run ends.
    total, runs, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        inside = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        totals = inside + total[ends] + cost * (ends < n)
        least = np.flatnonzero(totals <= totals.min() + 1e-10)  # equal but for rounding
        best = least[np.argmin(runs[ends[least]])]
        total[i], runs[i], end[i] = totals[best], runs[ends[best]] + 1, ends[best]
    cuts, at = [], int(end[0])
    while at < n:
        cuts.append(at)
        at = int(end[at])
    return cuts


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week", ignore_index=True)
    values, cuts = series["value"].to_numpy(), cut_series(series["value"].to_numpy())
    means = [float(run.mean()) for run in np.split(values, cuts)]
    shifts = series.loc[cuts, ["account", "measure", "week"]]
    return shifts.assign(mean_before=means[:-1], mean_after=means[1:])


def settlement_shifts(stored: DataFrame) -> DataFrame:
    """The weeks in which an account's return rate or logistics share moved to a new level.

    Spark adds up the lines; a task then gets one number per calendar week of an account, so its input does not grow with the sales."""
    return weekly_shares(stored).groupBy("account", "measure").applyInPandas(
        _shifts, "account string, measure string, week date, mean_before double, mean_after double")


def run_share_account_charges(spark: SparkSession, folder: str) -> DataFrame:
    return share_account_charges(settlements(Tables(spark, folder).settlement_lines, [
        *WEEK, "nm_id", "doc_type_name", "ppvz_for_pay", "delivery_rub", "penalty", "deduction", "retail_price_withdisc_rub"]))


def run_settlement_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_shifts(settlements(Tables(spark, folder).settlement_lines, [
        *WEEK, "doc_type_name", "delivery_rub", "retail_amount", "quantity"]))


#: Payout per account and week over all its lines, which the totals per product must add up to.  Weeks with neither a
#: product nor a payout have no rows.
WEEKLY_PAYOUT_SQL = f"""
SELECT account, date_from, CAST(SUM(CASE doc_type_name WHEN 'Продажа' THEN COALESCE(ppvz_for_pay, 0) WHEN 'Возврат' THEN -COALESCE(ppvz_for_pay, 0) ELSE 0 END
  - COALESCE(delivery_rub, 0) - COALESCE(penalty, 0) - COALESCE(deduction, 0)) AS DECIMAL(18,2)) AS total
FROM ({LOAD_SETTLEMENTS_SQL}) GROUP BY account, date_from HAVING COUNT(nm_id) > 0 OR total <> 0"""
