"""Coerce columns to declared types without failing on bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_types(
    df: DataFrame, schema: T.StructType, date_format: str = "yyyy-MM-dd"
) -> DataFrame:
    """Cast each declared column present in ``df`` to its declared type.

    Values that do not parse become null (``try_cast``), NaN doubles become
    null, and text columns are left exactly as stored.  Columns missing
    from ``df`` stay missing; undeclared columns pass through.
    """
    declared = {f.name: f.dataType for f in schema}
    current = dict(df.dtypes)
    cols = []
    for name in df.columns:
        target = declared.get(name)
        c = F.col(name)
        if target is None:
            cols.append(c)
            continue
        if current[name] != target.simpleString():
            if isinstance(target, T.DateType) and current[name] == "string":
                c = F.coalesce(F.try_to_date(c, date_format), c.try_cast("date"))
            elif isinstance(target, T.BooleanType) and current[name] == "string":
                low = F.lower(F.trim(c))
                c = F.when(low == "true", True).when(low == "false", False)
            else:
                c = c.try_cast(target)
        if isinstance(target, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(target))
        cols.append(c.alias(name))
    return df.select(*cols)
