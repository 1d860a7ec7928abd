"""JSON Lines records of key sets.

A key set is written one compact JSON object per line, keys in byte order,
NULLs kept and timestamps as zone-less text. Reading validates each line
against a schema: a line is a record when it is exactly one JSON object that
holds every schema field, each JSON null or of the field's type. All parsing
runs in the JVM through Spark's variant functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.timestamps import parse_iso_timestamp, timestamp_text

# Reasons a non-blank line is not a valid record, in the order they are checked.
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def quoted(name: str) -> Column:
    """A column reference that is safe for any column name."""
    return F.col("`" + name.replace("`", "``") + "`")


def json_record(df: DataFrame, precision: str = "seconds", columns: list[str] | None = None) -> Column:
    """The compact JSON record of each row over ``columns`` (default: all), keys in byte order.

    Timestamps become ``yyyy-MM-ddTHH:mm:ss`` text (or with six fraction digits
    for ``precision="micros"``), dates ``yyyy-MM-dd``; numbers stay numbers and
    NULLs are written as ``null``.
    """
    wanted = set(df.columns if columns is None else columns)
    fields = sorted((f for f in df.schema.fields if f.name in wanted), key=lambda f: f.name.encode("utf-8"))
    parts = []
    for f in fields:
        c = quoted(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = timestamp_text(c, f.dataType, precision)
        parts.append(c.alias(f.name))
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    return F.to_json(F.struct(*parts), options)


def to_json_records(df: DataFrame, precision: str = "seconds", column: str = "value") -> DataFrame:
    """One compact JSON object per row (see :func:`json_record`), in a single column."""
    return df.select(json_record(df, precision).alias(column))


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t\r]+|[ \t\r]+$", "")


def is_single_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON object with nothing after it.

    ``try_parse_json`` ignores anything after the first value, so the text is
    also wrapped as ``[text]`` and ``[text,text]``: only a single complete value
    gives arrays of exactly one and two elements.
    """
    if parsed is None:
        parsed = F.try_parse_json(text)
    return (
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT<")
        & (F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(-1)) == 1)
        & (F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(","), text, F.lit("]"))), F.lit(-1)) == 2)
    )


def _json_path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _typed_field(field_value: Column, kind: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(well_typed, value) for one present, non-null variant field of the given variant ``kind``."""
    if isinstance(data_type, _INTEGER_TYPES):
        value = F.try_variant_get(field_value, "$", data_type.simpleString())
        return (kind == "BIGINT") & value.isNotNull(), value
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL") | (kind == "FLOAT")
        return numeric, F.try_variant_get(field_value, "$", data_type.simpleString())
    if isinstance(data_type, T.DecimalType):
        numeric = (kind == "BIGINT") | kind.startswith("DECIMAL")
        value = F.try_variant_get(field_value, "$", data_type.simpleString())
        return numeric & value.isNotNull(), value
    if isinstance(data_type, T.BooleanType):
        return kind == "BOOLEAN", F.try_variant_get(field_value, "$", "boolean")
    text = F.try_variant_get(field_value, "$", "string")
    if isinstance(data_type, T.StringType):
        return kind == "STRING", text
    if isinstance(data_type, T.TimestampNTZType):
        value = parse_iso_timestamp(text)
        return (kind == "STRING") & value.isNotNull(), value
    if isinstance(data_type, T.TimestampType):
        wall = parse_iso_timestamp(text)
        value = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), wall))
        return (kind == "STRING") & wall.isNotNull(), value
    if isinstance(data_type, T.DateType):
        value = F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        return (kind == "STRING") & value.isNotNull(), value
    raise TypeError(f"key-set fields cannot have type {data_type.simpleString()}")


def validate_key_lines(lines: DataFrame, schema: T.StructType, value_column: str = "value") -> DataFrame:
    """Check each line against ``schema``.

    Adds ``blank`` (the line is empty after trimming spaces, tabs and CR),
    ``reason`` (NULL for a valid record, else ``not_object``, ``missing_field`` or
    ``bad_value``, the first that applies; NULL for blank lines) and one typed
    column per schema field, prefixed ``_f_``. Extra JSON fields are ignored.

    Each expensive step (trim, parse, field extraction) is its own projection
    and is referenced several times, so Catalyst computes it once per line
    instead of inlining it into every consumer.
    """
    keep = [quoted(c) for c in lines.columns]
    trimmed = lines.select(*keep, _trimmed(F.col(value_column)).alias("_text"))
    parsed = trimmed.select(*keep, "_text", F.try_parse_json("_text").alias("_v"))
    fields = parsed.select(
        *keep,
        (F.col("_text") == "").alias("blank"),
        is_single_json_object(F.col("_text"), F.col("_v")).alias("_object"),
        *[F.variant_get(F.col("_v"), _json_path(f.name), "variant").alias(f"_fv{i}") for i, f in enumerate(schema.fields)],
    )
    kinds = fields.select("*", *[F.schema_of_variant(f"_fv{i}").alias(f"_k{i}") for i in range(len(schema.fields))])
    present, typed_ok, values = [], [], []
    for i, field in enumerate(schema.fields):
        fv = F.col(f"_fv{i}")
        ok, value = _typed_field(fv, F.col(f"_k{i}"), field.dataType)
        real = fv.isNotNull() & ~F.is_variant_null(fv)
        present.append(fv.isNotNull())
        typed_ok.append(~real | F.coalesce(ok, F.lit(False)))
        values.append(F.when(real, value).cast(field.dataType).alias("_f_" + field.name))

    def all_of(conds: list[Column]) -> Column:
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out

    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("_object"), F.lit(NOT_OBJECT))
        .when(~all_of(present), F.lit(MISSING_FIELD))
        .when(~all_of(typed_ok), F.lit(BAD_VALUE))
    )
    return kinds.select(*keep, "blank", reason.alias("reason"), *values)


def _rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """The rows where ``keep`` holds, projected to ``columns``.

    Written as a generator rather than a filter so the optimizer does not push
    the condition below the projections and recompute them inside it.
    """
    return df.select(F.inline(F.filter(F.array(F.struct(*columns)), lambda _: keep)))


def key_set_from_lines(
    lines: DataFrame, schema: T.StructType, value_column: str = "value", carry: Sequence[str] = ()
) -> DataFrame:
    """The valid records among ``lines`` as typed rows; blank, NULL and invalid lines are left out.

    Repeated lines give repeated rows. Columns of ``lines`` named in ``carry`` come first.
    """
    checked = validate_key_lines(lines, schema, value_column)
    return _rows_where(
        checked,
        ~F.col("blank") & F.col("reason").isNull(),
        [quoted(c) for c in carry] + [F.col("_f_" + f.name).alias(f.name) for f in schema.fields],
    )


def quarantine_key_lines(lines: DataFrame, schema: T.StructType, value_column: str = "value") -> DataFrame:
    """The non-blank lines that are not valid records, with the ``reason`` for each."""
    checked = validate_key_lines(lines, schema, value_column)
    return _rows_where(checked, F.col("reason").isNotNull(), [quoted(c) for c in lines.columns] + [F.col("reason")])


def from_json_records(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Expand a column of JSON records into typed columns; an invalid one fails the job.

    Other columns are kept. NULL and blank text gives NULLs. Timestamps are parsed from ISO
    text as in key sets. To keep going past invalid records, use :func:`key_set_from_lines`.
    """
    checked = validate_key_lines(df, schema, column)
    keep = [quoted(c) for c in df.columns if c != column]
    invalid = F.raise_error(F.concat(F.lit("invalid record ("), F.col("reason"), F.lit("): "), quoted(column)))
    return checked.select(
        *keep, *[F.when(F.col("reason").isNull(), F.col("_f_" + f.name)).otherwise(invalid).alias(f.name) for f in schema.fields]
    )


def json_field_names(lines: DataFrame, value_column: str = "value") -> DataFrame:
    """The distinct top-level field names over the lines that are single JSON objects."""
    text = _trimmed(F.col(value_column))
    objects = lines.where(is_single_json_object(text))
    return objects.select(F.explode(F.json_object_keys(text)).alias("name")).distinct()


def infer_key_set(lines: DataFrame, value_column: str = "value", names: list[str] | None = None) -> DataFrame:
    """Read records without a schema: one column per field found in any record.

    A field whose non-NULL values are all 64-bit JSON integers is bigint, all
    numbers double, all booleans boolean. A text field becomes ``timestamp_ntz``
    only if it has non-NULL values and every one is a full ISO timestamp;
    otherwise it stays text. Mixed or nested values are kept as JSON text.
    Missing fields are NULL. Field names are found in one pass and the types in
    a second; only those small summaries reach the driver.
    """
    text = _trimmed(F.col(value_column))
    records = lines.where(is_single_json_object(text)).select(F.try_parse_json(text).alias("v"))
    if names is None:
        names = sorted(
            (r["name"] for r in json_field_names(lines, value_column).collect()), key=lambda n: n.encode("utf-8")
        )
    if not names:
        return records.select()
    aggs = []
    for i, name in enumerate(names):
        fv = F.variant_get(F.col("v"), _json_path(name), "variant")
        kind = F.schema_of_variant(fv)
        real = fv.isNotNull() & ~F.is_variant_null(fv)
        s = F.try_variant_get(fv, "$", "string")
        aggs += [
            F.count(F.when(real, 1)).alias(f"n{i}"),
            F.count(F.when(real & (kind == "BIGINT"), 1)).alias(f"int{i}"),
            F.count(F.when(real & ((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")), 1)).alias(f"num{i}"),
            F.count(F.when(real & (kind == "BOOLEAN"), 1)).alias(f"bool{i}"),
            F.count(F.when(real & (kind == "STRING"), 1)).alias(f"str{i}"),
            F.count(F.when(real & (kind == "STRING") & parse_iso_timestamp(s).isNotNull(), 1)).alias(f"ts{i}"),
        ]
    summary = records.agg(*aggs).first()
    columns = []
    for i, name in enumerate(names):
        fv = F.variant_get(F.col("v"), _json_path(name), "variant")
        real = fv.isNotNull() & ~F.is_variant_null(fv)
        n = summary[f"n{i}"]
        if n > 0 and summary[f"int{i}"] == n:
            value = F.try_variant_get(fv, "$", "bigint")
        elif n > 0 and summary[f"num{i}"] == n:
            value = F.try_variant_get(fv, "$", "double")
        elif n > 0 and summary[f"bool{i}"] == n:
            value = F.try_variant_get(fv, "$", "boolean")
        elif n > 0 and summary[f"ts{i}"] == n:
            value = parse_iso_timestamp(F.try_variant_get(fv, "$", "string"))
        elif summary[f"str{i}"] == n:
            value = F.try_variant_get(fv, "$", "string")
        else:
            value = F.when(F.schema_of_variant(fv) == "STRING", F.try_variant_get(fv, "$", "string")).otherwise(
                F.to_json(fv)
            )
        columns.append(F.when(real, value).alias(name))
    return records.select(*columns)
