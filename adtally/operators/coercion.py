"""Enforce a partial schema, given as a mapping from column names to type tags.

==================  ===============  ========  ==================================================
tag                 result           policy    accepted strings
==================  ===============  ========  ==================================================
``bignum``          decimal(38,9)    lenient   amounts below 1e19, rounded half to even
``date``            date             lenient   exactly ``yyyy-MM-dd``
``date(A|B|...)``   date             lenient   dates in one of the patterns, like ``MM/dd/yyyy``
``bignumeric``      decimal(38,18)   strict    amounts below 1e20, rounded half away from zero
``float64``         double           strict    finite amounts
``int64``           bigint           strict    integers; numbers are truncated toward zero
``bool``            boolean          strict    SQL boolean values; nonzero numbers are true
``datetime64[ns]``  timestamp_ntz    strict    exactly ``yyyy-MM-dd HH:mm:ss``
``str``             string           strict    any
==================  ===============  ========  ==================================================

``object`` and ``category`` leave values unchanged. Any other tag is treated as a Spark SQL type
name and is strict. A lenient tag converts invalid values to null; with a strict tag,
:func:`enforce` rejects the whole DataFrame. Nulls are preserved.

Missing declared columns are skipped. Undeclared columns and column order are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
)

from adtally.errors import CoercionError, ConfigError
from adtally.functions.amounts import (
    parse_amount,
    parse_double,
    parse_float,
    parse_price,
)
from adtally.functions.dates import parse_date, parse_date_by, parse_timestamp
from adtally.functions.measures import MONEY_TYPE
from adtally.functions.text import quoted

Schema = Mapping[str, str]


@dataclass(frozen=True)
class _CoercionRule:
    """The conversion rule for a type tag. Input types that ``parse`` does not handle are cast."""

    sql_type: str
    parse: Callable[[Column], Column] | None = None
    parses_numbers: bool = False
    strict: bool = True


# Type tags used in job configurations, including common aliases.
_RULES = {
    "bignum": _CoercionRule(
        MONEY_TYPE, parse_amount, parses_numbers=True, strict=False
    ),
    "date": _CoercionRule("date", parse_date, parses_numbers=True, strict=False),
    "bignumeric": _CoercionRule("decimal(38,18)", parse_price, parses_numbers=True),
    "float64": _CoercionRule("double", parse_double),
    "float": _CoercionRule("double", parse_double),
    "float32": _CoercionRule("float", parse_float),
    "int64": _CoercionRule("bigint"),
    "int": _CoercionRule("bigint"),
    "int32": _CoercionRule("int"),
    "int16": _CoercionRule("smallint"),
    "int8": _CoercionRule("tinyint"),
    "bool": _CoercionRule("boolean"),
    "datetime64[ns]": _CoercionRule(
        "timestamp_ntz", parse_timestamp, parses_numbers=True
    ),
    "datetime64[us]": _CoercionRule(
        "timestamp_ntz", parse_timestamp, parses_numbers=True
    ),
    "str": _CoercionRule("string"),
}

# These tags only describe how pandas stores a column in memory.
_STORAGE_TAGS = ("object", "category")


@dataclass(frozen=True)
class Conversion:
    """A planned type conversion for one declared column."""

    column: str
    tag: str
    strict: bool
    raw: Column
    value: Column

    @property
    def failed(self) -> Column:
        """Whether the raw value is non-null but cannot be converted."""
        return self.raw.isNotNull() & self.value.isNull()


def conversions(df: DataFrame, schema: Schema) -> list[Conversion]:
    """Plan the conversions for ``schema`` in declared order, skipping columns that need none."""
    source_types = {field.name: field.dataType for field in df.schema}
    plan = []
    for name, tag in schema.items():
        if name not in source_types or tag in _STORAGE_TAGS:
            continue
        rule = _resolve_rule(tag)
        raw = F.col(quoted(name))
        value = _convert(raw, source_types[name], rule)
        if value is None:
            continue
        if not isinstance(source_types[name], StringType) and not _can_compute(
            df, value
        ):
            type_name = source_types[name].simpleString()
            raise ConfigError(
                f"column '{name}' is of type {type_name}, which cannot become '{tag}'"
            )
        plan.append(Conversion(name, tag, rule.strict, raw, value))
    return plan


def coerce(df: DataFrame, schema: Schema) -> DataFrame:
    """Convert the declared columns. Invalid values become null, even for strict tags."""
    return _apply_conversions(df, conversions(df, schema))


def enforce(df: DataFrame, schema: Schema) -> DataFrame:
    """Like :func:`coerce`, but raise :class:`CoercionError` for invalid values in strict columns.

    Validation runs eagerly, before the caller can write anything. It takes one pass over the strict
    columns and is skipped if they already have the target types.
    """
    plan = conversions(df, schema)
    if strict_conversions := [conv for conv in plan if conv.strict]:
        failure_counts = df.agg(
            *(F.count_if(conv.failed) for conv in strict_conversions)
        ).first()
        for conv, failure_count in zip(strict_conversions, failure_counts):
            if failure_count:
                raise CoercionError(conv.column, conv.tag, failure_count)
    return _apply_conversions(df, plan)


def first_strict_failure(df: DataFrame, schema: Schema) -> Column:
    """Return the first declared column that fails strict conversion in each raw row, or null."""
    failed_columns = [
        F.when(conv.failed, conv.column)
        for conv in conversions(df, schema)
        if conv.strict
    ]
    return F.coalesce(*failed_columns, F.lit(None).cast("string"))


def count_lenient_outcomes(df: DataFrame, schema: Schema) -> DataFrame | None:
    """Count accepted and rejected non-null values in the lenient columns in a single pass.

    Returns one row per ``column_name``, ``tag`` and rejected ``raw_value`` with its
    ``occurrences``; the row with a null ``raw_value`` counts the column's accepted values. Returns
    None if no lenient column needs conversion.
    """
    outcomes = [
        F.struct(
            F.lit(conv.column).alias("column_name"),
            F.lit(conv.tag).alias("tag"),
            F.when(conv.failed, conv.raw.cast("string")).alias("raw_value"),
            conv.raw.isNotNull().alias("present"),
        )
        for conv in conversions(df, schema)
        if not conv.strict
    ]
    if not outcomes:
        return None
    return (
        df.select(F.inline(F.array(*outcomes)))
        .where("present")
        .groupBy("column_name", "tag", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def date_patterns(tag: str) -> list[str]:
    """Return the patterns in a ``date(A|B|...)`` tag, or an empty list for any other tag."""
    return (
        tag[5:-1].split("|")
        if tag.lower().startswith("date(") and tag.endswith(")")
        else []
    )


def _resolve_rule(tag: str) -> _CoercionRule:
    if patterns := date_patterns(tag):
        parse = partial(parse_date_by, patterns=patterns)
        return _CoercionRule("date", parse, parses_numbers=True, strict=False)
    return _RULES.get(tag.lower(), _CoercionRule(tag))


def _apply_conversions(df: DataFrame, plan: Iterable[Conversion]) -> DataFrame:
    return df.withColumns({conv.column: conv.value for conv in plan})


def _can_compute(df: DataFrame, expr: Column) -> bool:
    try:
        df.select(expr)
    except AnalysisException:
        return False
    return True


def _convert(raw: Column, source_type: DataType, rule: _CoercionRule) -> Column | None:
    """Return a conversion expression that yields null on failure, or None if none is needed."""
    target_type = _parse_data_type(rule.sql_type)
    is_string = isinstance(source_type, StringType)
    if rule.parse and (
        is_string or (rule.parses_numbers and isinstance(source_type, NumericType))
    ):
        return rule.parse(raw.cast("string")).cast(target_type)
    if source_type == target_type:
        return None
    if isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        target_type, LongType
    ):
        # try_cast alone would silently clamp 2^63 to the maximum bigint.
        return F.when(raw < 2.0**63, raw.try_cast(target_type))
    return raw.try_cast(target_type)


@cache
def _parse_data_type(sql_type: str) -> DataType:
    try:
        return DataType.fromDDL(sql_type)
    except ParseException as error:
        raise ConfigError(
            f"'{sql_type}' is neither a type tag nor a SQL type"
        ) from error
