"""Cast raw text rows to the order table's declared types without dropping any row.

Unreadable text becomes null, so a bad cell never loses its row; the
validation rules then report and quarantine it.  All parsing is done with
Spark's own string and cast expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.sources.tables import ORDER_SCHEMA

# Text patterns accepted for each typed column, after trimming white space.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


# The Unicode White_Space characters, removed from both ends of number and date text.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Text without surrounding white space, Unicode spaces included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def whole_number(text: Column, type_name: str) -> Column:
    """The integer a whole-valued number text names (``12`` or ``12.0``), else null."""
    t = trimmed(text)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast(type_name))


def iso_date(text: Column) -> Column:
    """A real calendar date from ``YYYY-MM-DD``, optionally followed by a time of day."""
    t = trimmed(text)
    day = F.substring(t, 1, 10)
    ok = t.rlike(ISO_DATE) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(day, "yyyy-MM-dd"))


def money(text: Column) -> Column:
    """An optionally signed decimal, rounded half away from zero to cents; null outside decimal(10,2).

    Only the first three decimals can decide a half-away-from-zero rounding to
    two places, so the text is cut to three before the exact cast.
    """
    t = trimmed(text)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    int_part = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    frac = F.regexp_extract(t, r"^[+-]?[0-9]*\.?([0-9]{0,3})", 1)
    exact = F.concat(sign, F.when(int_part == "", F.lit("0")).otherwise(int_part), F.lit("."), F.rpad(frac, 3, "0")).try_cast("decimal(38,3)")
    return F.when(t.rlike(DECIMAL_NUMBER), F.round(exact, 2).try_cast("decimal(10,2)"))


def conform_rows(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed order columns for each raw row, keyed by ``source_file`` and ``row_number``.

    With ``keep_text`` the original text cells are kept too, as ``raw_<name>``.
    """
    typed = [
        whole_number(F.col("order_id"), "bigint").alias("order_id"),
        whole_number(F.col("customer_id"), "bigint").alias("customer_id"),
        iso_date(F.col("order_date")).alias("order_date"),
        F.col("product_category").alias("product_category"),
        money(F.col("order_value")).alias("order_value"),
        F.col("payment_method").alias("payment_method"),
        whole_number(F.col("delivered"), "smallint").alias("delivered"),
    ]
    extra = [F.col(f.name).alias(f"raw_{f.name}") for f in ORDER_SCHEMA.fields] if keep_text else []
    return raw.select(F.col("source_file"), F.col("row_number").cast("int").alias("row_number"), *typed, *extra)


def conformed_column_types(conformed: DataFrame) -> DataFrame:
    """The Spark SQL type name of each column of the conformed rows, from their schema."""
    spark = conformed.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in conformed.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def _sql_trim(col: str) -> str:
    return f"trim({col}, {_SQL_WHITE_SPACE})"


_SQL_WHITE_SPACE = "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE) + ")"


def _sql_whole(col: str, type_name: str) -> str:
    t = _sql_trim(col)
    return rf"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {type_name}) END"


def _sql_date(col: str) -> str:
    t = _sql_trim(col)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$') "
        rf"AND substr({t}, 1, 4) <> '0000' THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END"
    )


def _sql_money(col: str) -> str:
    t = _sql_trim(col)
    exact = (
        rf"TRY_CAST(concat(regexp_extract({t}, '^([+-]?)', 1), coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0'), '.', "
        rf"rpad(regexp_extract({t}, '^[+-]?[0-9]*\.?([0-9]{{0,3}})', 1), 3, '0')) AS DECIMAL(38,3))"
    )
    return rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round({exact}, 2) AS DECIMAL(10,2)) END"


CONFORMED_ROWS_CTE = f"""conformed AS (
  SELECT source_file, CAST(row_number AS INTEGER) AS row_number,
         {_sql_whole('order_id', 'BIGINT')} AS order_id,
         {_sql_whole('customer_id', 'BIGINT')} AS customer_id,
         {_sql_date('order_date')} AS order_date,
         product_category,
         {_sql_money('order_value')} AS order_value,
         payment_method,
         {_sql_whole('delivered', 'SMALLINT')} AS delivered,
         order_id AS raw_order_id, customer_id AS raw_customer_id, order_date AS raw_order_date,
         product_category AS raw_product_category, order_value AS raw_order_value,
         payment_method AS raw_payment_method, delivered AS raw_delivered
  FROM raw_order_rows
)"""

CONFORM_ORDER_ROWS_SQL = f"""
WITH {CONFORMED_ROWS_CTE}
SELECT source_file, row_number, order_id, customer_id, order_date, product_category, order_value, payment_method, delivered FROM conformed
"""

CONFORMED_COLUMN_TYPES_SQL = """
SELECT * FROM (VALUES ('source_file', 'string'), ('row_number', 'int'), ('order_id', 'bigint'), ('customer_id', 'bigint'),
  ('order_date', 'date'), ('product_category', 'string'), ('order_value', 'decimal(10,2)'), ('payment_method', 'string'),
  ('delivered', 'smallint')) AS t(column_name, data_type)
"""
