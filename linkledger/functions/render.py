"""Text rendering of result values for chat digests.

Digest lines print each value the way Python's ``str`` prints it: ``None``
for NULL, ``True``/``False`` for booleans, the shortest round-trip form of a
float (``12345678.0``, ``1e-05``, ``nan``), and ``yyyy-MM-dd HH:MM:SS+00:00``
for UTC instants.  Spark's own string cast differs on all of these, so each
type gets an explicit expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _float_repr_udf():
    # Defined locally so the function travels to the Python workers by value:
    # they need neither this package nor anything beyond pandas.
    def float_repr(values: pd.Series) -> pd.Series:
        return values.map(repr)

    return F.pandas_udf(float_repr, T.StringType())


def python_float_text(c: Column) -> Column:
    """Python ``repr`` of a double (NULL stays NULL).

    The JVM's own double-to-string is not always the shortest round-trip form
    (JDK 17 prints ``6.7407896639268048E16`` for Python's ``6.740789663926805e+16``),
    so the text comes from Python through an Arrow-batched UDF.  Digests apply
    it only to the few rows they print, after the top-k, so it never sees a
    full result.
    """
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_float_repr_udf()(c.cast("double")))


def _instant_text(c: Column, suffix: str) -> Column:
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")), F.lit(suffix))


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Python ``str`` of a value of ``data_type``; NULL becomes ``None``."""
    if isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = python_float_text(c)
    elif isinstance(data_type, T.TimestampType):
        text = _instant_text(F.convert_timezone(None, F.lit("UTC"), c), "+00:00")
    elif isinstance(data_type, T.TimestampNTZType):
        text = _instant_text(c, "")
    elif isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))
