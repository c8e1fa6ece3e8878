"""Product cards: the VAT rate attribute and its copy into the planning sheet.

A card lists attributes as ``{id, name, value}`` where ``value`` is JSON text.
The VAT attribute may be missing, repeated, an empty list, text or a number;
:func:`card_vat` states the outcome of each card row explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import parse_strict_int
from sellerlake.operators.dedup import latest_per_key
from sellerlake.operators.tables import update_columns
from sellerlake.sources.tables import Tables

# The card attribute holding the VAT rate.
VAT_ATTRIBUTE = "Ставка НДС"


def card_vat(cards: DataFrame, attribute: str = VAT_ATTRIBUTE) -> DataFrame:
    """Per card row: ``vat_rate`` and ``status`` from the first attribute named ``attribute``.

    * no such attribute, or no attribute list: rate 0, status ``absent``;
    * found with a NULL value, JSON ``null`` or an empty array: rate NULL, status ``empty``;
    * otherwise the first array element (or the value itself) as a strict integer:
      status ``ok``; a value that is not an integer gives the row no entry (NULL status).
    """
    found = F.get(F.filter(F.col("characteristics"), lambda a: a["name"] == F.lit(attribute)), 0)
    value = F.trim(found["value"])
    is_array = value.startswith("[")
    element = F.when(is_array, F.get_json_object(value, "$[0]")).otherwise(
        F.when(value.startswith('"'), F.get_json_object(value, "$")).otherwise(value))
    empty = value.isNull() | (value == "null") | (is_array & (F.json_array_length(value) == 0))
    number = parse_strict_int(element)
    status = (F.when(found.isNull(), F.lit("absent"))
              .when(empty, F.lit("empty"))
              .when(number.isNotNull(), F.lit("ok")))
    rate = (F.when(found.isNull(), F.lit(0))
            .when(empty, F.lit(None).cast("int"))
            .otherwise(number))
    return cards.select("nm_id", "updated_at", "page_no", rate.alias("vat_rate"), status.alias("status"))


def sync_vat(cards: DataFrame) -> DataFrame:
    """One VAT entry per product: among its card rows with an entry, the latest ``updated_at``
    wins, then the higher page."""
    entries = card_vat(cards).where(F.col("status").isNotNull())
    return latest_per_key(entries, ["nm_id"], ["updated_at", "page_no"]).select("nm_id", "vat_rate", "status")


def update_plan_vat(plan: DataFrame, vat: DataFrame, id_column: str = "Артикул",
                    vat_column: str = "НДС", row_key: str = "row_no") -> DataFrame:
    """Write each product's VAT rate into the planning sheet's VAT column, row by row.

    A planning row's id is read as a strict integer; blank, non-numeric and
    unknown ids get a blank VAT cell.  Every other cell and every row stays.
    """
    ids = plan.select(row_key, parse_strict_int(F.col(id_column)).cast("bigint").alias("_nm"))
    rates = vat.select(F.col("nm_id").alias("_nm"), F.col("vat_rate").cast("string").alias(vat_column))
    values = ids.join(rates, "_nm", "left").select(row_key, vat_column)
    return update_columns(plan, values, [vat_column], row_key)


def run_sync_vat(spark: SparkSession, folder: str) -> DataFrame:
    return sync_vat(Tables(spark, folder).product_cards)


SYNC_VAT_SQL = """
WITH c AS (SELECT nm_id, updated_at, page_no,
    list_filter(characteristics, lambda x: x.name = 'Ставка НДС')[1] AS found FROM product_cards),
v AS (SELECT *, trim(found.value) AS val FROM c),
e AS (SELECT *, CASE WHEN starts_with(val, '[') THEN json_extract_string(val, '$[0]')
                     WHEN starts_with(val, '"') THEN json_extract_string(val, '$')
                     ELSE val END AS elem,
    (val IS NULL OR val = 'null' OR (starts_with(val, '[') AND json_array_length(val) = 0)) AS empty
  FROM v),
s AS (SELECT nm_id, updated_at, page_no,
    CASE WHEN found IS NULL THEN 0 WHEN empty THEN NULL
         WHEN regexp_full_match(trim(elem), '[+-]?[0-9]+') THEN TRY_CAST(trim(elem) AS INTEGER) END AS vat_rate,
    CASE WHEN found IS NULL THEN 'absent' WHEN empty THEN 'empty'
         WHEN regexp_full_match(trim(elem), '[+-]?[0-9]+') AND TRY_CAST(trim(elem) AS INTEGER) IS NOT NULL
         THEN 'ok' END AS status
  FROM e)
SELECT nm_id, vat_rate, status FROM (SELECT *, row_number() OVER (PARTITION BY nm_id
    ORDER BY updated_at DESC, page_no DESC) AS rk FROM s WHERE status IS NOT NULL) WHERE rk = 1"""
