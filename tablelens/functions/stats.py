"""Missing-value tests and guarded statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """A column name quoted for Spark SQL, so names with dots or spaces resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by its literal name, dots and spaces included."""
    return F.col(quote(name))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric(dtype: T.DataType) -> bool:
    """Any integer, floating or decimal type."""
    return isinstance(dtype, T.NumericType)


def is_missing(c: Column, dtype: T.DataType, nan_as_null: bool = True) -> Column:
    """True when the value is null, or NaN for floating columns when ``nan_as_null``."""
    if nan_as_null and is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: T.DataType, nan_as_null: bool = True) -> Column:
    """The value, with NaN turned into null for floating columns when ``nan_as_null``."""
    if nan_as_null and is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def percentage(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; 0 when ``whole`` is 0."""
    return F.coalesce(F.round(F.try_divide(part * F.lit(100.0), whole), digits), F.lit(0.0))


def ratio(part: Column, whole: Column, digits: int | None = None) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0, optionally rounded half up."""
    value = F.try_divide(part.cast("double"), whole.cast("double"))
    return F.round(value, digits) if digits is not None else value


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text for exact comparison; floating -0.0 is folded into 0.0 first."""
    if is_floating(dtype):
        c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c.cast("string")
