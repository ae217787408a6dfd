"""Validation of conformed order rows against the declared table constraints.

The declared table has a primary key, seven not-null columns, two length
limits, a non-negative amount and a 0/1 flag.  Parquet tables enforce none of
these, so the rules are checked here as a job: counted per rule, listed per
row with the rules each row breaks, and traced back to the file a row came
from.  Rows that pass every per-row rule but share an order id with a
different passing row break ``order_id_conflict``; identical repeats do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize
from ordersight.sources.conform import CONFORMED_ROWS_CTE
from ordersight.sources.tables import CATEGORY_MAX_CHARS, ORDER_COLUMNS, PAYMENT_METHOD_MAX_CHARS

UNIQUE_RULE = "order_id_unique"
CONFLICT_RULE = "order_id_conflict"


def row_rules() -> list[tuple[str, Column]]:
    """The per-row rules as (name, broken-when) pairs over conformed columns."""
    rules = [(f"{c}_not_null", F.col(c).isNull()) for c in ORDER_COLUMNS]
    rules += [
        (f"product_category_max_{CATEGORY_MAX_CHARS}", F.char_length("product_category") > CATEGORY_MAX_CHARS),
        (f"payment_method_max_{PAYMENT_METHOD_MAX_CHARS}", F.char_length("payment_method") > PAYMENT_METHOD_MAX_CHARS),
        ("order_value_non_negative", F.col("order_value") < 0),
        ("delivered_in_0_1", F.col("delivered").isNotNull() & ~F.col("delivered").isin(0, 1)),
    ]
    return rules


def rule_names() -> list[str]:
    """Every rule name reported by the violation count, in report order."""
    names = [name for name, _ in row_rules()]
    return names[:1] + [UNIQUE_RULE] + names[1:]


def constraint_violations(conformed: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it, zero counts included.

    Counts are first combined per order id, so the uniqueness count needs no
    separate distinct pass and a hot id costs one row per map task.
    """
    rules = row_rules()
    per_id = conformed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.coalesce(test, F.lit(False))).alias(name) for name, test in rules]
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in rules],
        F.coalesce(F.sum(F.when(F.col("order_id").isNotNull(), F.col("_rows") - 1)), F.lit(0)).cast("long").alias(UNIQUE_RULE),
    )
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rule_names()])
    return totals.select(F.inline(pairs))


def _failed_rules(rules: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def rows_with_failures(conformed: DataFrame) -> DataFrame:
    """Conformed rows with ``failed_rules``, the sorted names of the rules each row breaks by itself."""
    return conformed.withColumn("failed_rules", F.array_sort(_failed_rules(row_rules())))


def checked_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows with ``failed_rules``, the sorted names of all rules each row breaks, conflicts included.

    Conflicts are found among rows passing every per-row rule: per order id,
    the smallest and largest of the seven values differ only if two passing
    rows differ.  That per-id aggregate is map-side combined.  Only passing rows
    are joined back to it, so the many rows without a readable id meet no join.
    The rows are conformed once and checkpointed.
    """
    rows = materialize(rows_with_failures(conformed))
    clean = rows.where(F.size("failed_rules") == 0)
    values = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    conflicts = (
        clean.groupBy("order_id")
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("order_id", F.lit(True).alias("_conflict"))
    )
    failed = F.when(F.col("_conflict"), F.array(F.lit(CONFLICT_RULE))).otherwise(F.col("failed_rules"))
    compared = clean.join(conflicts, on="order_id", how="left").withColumn("failed_rules", failed).drop("_conflict")
    return rows.where(F.size("failed_rules") > 0).unionByName(compared)


def quarantine(checked: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with their original text cells and ``failed_rules``."""
    text = [F.col(f"raw_{c}").alias(c) for c in ORDER_COLUMNS]
    return checked.where(F.size("failed_rules") > 0).select("source_file", "row_number", *text, "failed_rules")


def valid_orders(checked: DataFrame) -> DataFrame:
    """One row per order id among rows breaking no rule (their repeats are identical)."""
    return checked.where(F.size("failed_rules") == 0).select(*ORDER_COLUMNS).dropDuplicates(["order_id"])


def quality_report(checked: DataFrame) -> DataFrame:
    """Per source file and broken rule: rows breaking it, the file's rows and its quarantined rows."""
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_rows"), F.count_if(F.size("failed_rules") > 0).alias("quarantined_rows")
    )
    per_rule = (
        checked.where(F.size("failed_rules") > 0)
        .select("source_file", F.explode("failed_rules").alias("rule"))
        .groupBy("source_file", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_rule.join(per_file, on="source_file").select("source_file", "rule", "rows", "file_rows", "quarantined_rows")


def _sql_rules() -> list[tuple[str, str]]:
    rules = [(f"{c}_not_null", f"{c} IS NULL") for c in ORDER_COLUMNS]
    rules += [
        (f"product_category_max_{CATEGORY_MAX_CHARS}", f"coalesce(length(product_category) > {CATEGORY_MAX_CHARS}, false)"),
        (f"payment_method_max_{PAYMENT_METHOD_MAX_CHARS}", f"coalesce(length(payment_method) > {PAYMENT_METHOD_MAX_CHARS}, false)"),
        ("order_value_non_negative", "coalesce(order_value < 0, false)"),
        ("delivered_in_0_1", "coalesce(delivered NOT IN (0, 1), false)"),
    ]
    return rules


def _sql_checked_cte() -> str:
    flags = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in _sql_rules())
    cols = ", ".join(ORDER_COLUMNS)
    return f"""{CONFORMED_ROWS_CTE},
r AS (SELECT *, list_filter([{flags}], lambda x: x IS NOT NULL) AS row_failures FROM conformed),
conflicts AS (
  SELECT order_id FROM (SELECT DISTINCT {cols} FROM r WHERE len(row_failures) = 0) GROUP BY order_id HAVING count(*) > 1
),
checked AS (
  SELECT r.*, list_sort(CASE WHEN len(row_failures) = 0 AND r.order_id IN (SELECT order_id FROM conflicts)
                             THEN list_append(row_failures, '{CONFLICT_RULE}') ELSE row_failures END) AS failed_rules
  FROM r
)"""


ORDER_CONSTRAINT_VIOLATIONS_SQL = "WITH " + CONFORMED_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {test}) AS violations FROM conformed" for name, test in _sql_rules()]
    + [f"SELECT '{UNIQUE_RULE}', count(order_id) - count(DISTINCT order_id) FROM conformed"]
)

QUARANTINE_ORDER_ROWS_SQL = f"""
WITH {_sql_checked_cte()}
SELECT source_file, row_number, raw_order_id AS order_id, raw_customer_id AS customer_id, raw_order_date AS order_date,
       raw_product_category AS product_category, raw_order_value AS order_value, raw_payment_method AS payment_method,
       raw_delivered AS delivered, failed_rules
FROM checked WHERE len(failed_rules) > 0
"""

ORDER_DATA_QUALITY_REPORT_SQL = f"""
WITH {_sql_checked_cte()},
f AS (SELECT source_file, count(*) AS file_rows, count(*) FILTER (WHERE len(failed_rules) > 0) AS quarantined_rows FROM checked GROUP BY 1),
u AS (SELECT source_file, unnest(failed_rules) AS rule FROM checked)
SELECT u.source_file, rule, count(*) AS rows, any_value(file_rows) AS file_rows, any_value(quarantined_rows) AS quarantined_rows
FROM u JOIN f USING (source_file) GROUP BY u.source_file, rule
"""

LOAD_ORDER_TABLE_SQL = f"""
WITH {_sql_checked_cte()}
SELECT DISTINCT {", ".join(ORDER_COLUMNS)} FROM checked WHERE len(failed_rules) = 0
"""
