"""One spelling for names that differ only in case, spaces or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordersight.operators.stage import broadcast_if_small, materialize
from ordersight.sources.conform import WHITE_SPACE

_SPACES = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))


def _tidy(name: str) -> str:
    return " ".join(part for part in unicodedata.normalize("NFC", name).translate(_SPACES).split(" ") if part)


@F.pandas_udf(StructType([StructField("tidy", StringType()), StructField("folded", StringType())]))
def _forms(names: pd.Series) -> pd.DataFrame:
    tidy = names.map(_tidy)
    return pd.DataFrame({"tidy": tidy, "folded": tidy.str.lower()})


def harmonize_names(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with each name in ``columns`` in the most frequent tidy form of its spellings.

    The tidy form of a name is composed (NFC), with single spaces and none at the ends.  Names
    whose tidy forms are equal in lower case are spellings of one.  Among equally frequent forms the
    first by code point is taken.  A name of white space only becomes null.  Python sees each distinct name once.
    """
    names = list(rows.columns)
    for column in columns:
        uses = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("__name")).agg(F.count("*").alias("n"))
        forms = materialize(uses.select("__name", "n", _forms("__name").alias("f")).select("__name", "n", "f.*"))
        best = forms.groupBy("folded", "tidy").agg(F.sum("n").alias("n")).groupBy("folded").agg(F.min(F.struct(-F.col("n"), "tidy")).alias("best"))
        chosen = forms.join(best, "folded").select("__name", F.nullif("best.tidy", F.lit("")).alias("__chosen"))
        rows = rows.join(broadcast_if_small(materialize(chosen)), rows[column] == F.col("__name"), "left").drop("__name", column).withColumnRenamed("__chosen", column)
    return rows.select(*names)
