"""Typed loads of uploaded CSV files delivered as text lines.

Each landing row is one line of one file (``file_path``, ``line_number``,
``line``); line 1 is the header. Columns are matched by header name, ignoring
case and outer spaces; unknown names are ignored and absent columns are NULL.
Fields are comma separated, a double-quoted field may contain commas and
``""`` stands for one quote; an empty field is NULL. A line is bad when its
field count differs from the header's or a value does not convert strictly to
its column type, and a file with any bad line contributes no rows at all.

A line of any width is split by one expression, and a file's header (one row per
file) and its verdict (the first bad line, a grouped ``min`` combined map-side) are
joined back to the file's lines; no file is gathered in one task's memory or on the
driver, and a very large file is split across tasks by AQE's skew-join handling.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

# Landing dataset name -> typed raw schema it loads into.
DATASET_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """The fields of a line: quoted ones without their quotes, others as they are."""
    quoted_or_plain = r',("(?:[^"]++|"")*+"|[^,]*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(quoted_or_plain), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    is_quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
    return F.transform(fields, lambda f: F.when(is_quoted(f), inner(f)).otherwise(f))


def convert(raw: Column, data_type: T.DataType) -> Column:
    """Strict conversion of a text value; NULL when the text does not convert."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(raw.rlike(_DECIMAL), raw.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    return raw


@dataclass(frozen=True)
class LoadResult:
    rows: DataFrame        # typed rows of accepted files
    rejected: DataFrame    # file_path, dataset, first_bad_line, bad_line
    checked: DataFrame     # every parsed line, which all of the others are derived from; worth persisting
    files: DataFrame       # per-file validation summary


def _with_headers(lines: DataFrame) -> DataFrame:
    """Every line with its fields and the column names of its file's header (NULL without one)."""
    headers = lines.where(F.col("line_number") == 1).select(
        F.col("file_path").alias("_hfile"), F.transform(split_fields(F.col("line")), lambda x: F.lower(F.trim(x))).alias("_names"))
    joined = lines.join(headers, F.col("file_path") == F.col("_hfile"), "left")
    return joined.select("file_path", "dataset", "line_number", "line", "_names", split_fields(F.col("line")).alias("_fields"))


def _values(schema: T.StructType) -> tuple[list[Column], Column]:
    """Typed columns of a parsed line, and whether the line is bad."""
    typed, bad = [], F.col("_names").isNull() | (F.size("_fields") != F.size("_names"))
    for f in schema.fields:
        index = F.array_position(F.col("_names"), f.name)
        raw = F.when(index > 0, F.get(F.col("_fields"), (index - 1).cast("int")))
        raw = F.when(raw != "", raw)
        value = convert(raw, f.dataType)
        typed.append(value.alias(f.name))
        bad = bad | (raw.isNotNull() & value.isNull())
    return typed, bad


def _is_data() -> Column:
    return (F.col("line_number") > 1) & (F.col("line") != "")


def load_dataset(lines: DataFrame, dataset: str, keep: list[str] | None = None) -> LoadResult:
    """Load the files of a dataset; ``keep`` names columns of ``lines`` that its rows should keep."""
    schema = DATASET_SCHEMAS[dataset]
    typed, bad = _values(schema)
    parsed = _with_headers(lines.where(F.col("dataset") == dataset).select("file_path", "dataset", "line_number", "line"))
    checked = parsed.select("file_path", "dataset", "line_number", "line", *typed, (_is_data() & bad).alias("_bad"))
    # The verdict is an aggregate over the flag, never a filter on it: a filter on
    # a derived column would be pushed below the parse and repeat it per column.
    bad_files = (checked.groupBy("file_path")
                 .agg(F.min(F.when(F.col("_bad"), F.col("line_number"))).alias("_first_bad"))
                 .where(F.col("_first_bad").isNotNull()))
    rows = checked.where(_is_data()).join(bad_files, "file_path", "left_anti").select(*(keep or []), *[f.name for f in schema.fields])
    rejected = (checked.join(bad_files, "file_path", "inner")
                .where(F.col("line_number") == F.col("_first_bad"))
                .select("file_path", "dataset", F.col("line_number").alias("first_bad_line"),
                        F.col("line").alias("bad_line")))
    return LoadResult(rows=rows, rejected=rejected, checked=checked, files=_summarise(checked))


def validate_files(lines: DataFrame, dataset: str) -> DataFrame:
    """Per file of the dataset: data lines, rows the load takes, and loaded/rejected."""
    return load_dataset(lines, dataset).files


def _summarise(checked: DataFrame) -> DataFrame:
    """One row for each file; a file with nothing but a header has no data lines and nothing bad."""
    per_file = checked.groupBy("file_path", "dataset").agg(
        F.count_if(_is_data()).alias("data_lines"), F.coalesce(F.bool_or("_bad"), F.lit(False)).alias("_rejected"))
    return per_file.select(
        "file_path", "dataset", "data_lines",
        F.when(F.col("_rejected"), F.lit(0)).otherwise(F.col("data_lines")).cast("bigint").alias("loaded_rows"),
        F.when(F.col("_rejected"), "rejected").otherwise("loaded").alias("status"))


def load_validation(lines: DataFrame) -> DataFrame:
    """Validation summary of every uploaded file, whatever its dataset: all lines are parsed once."""
    parsed = _with_headers(lines.where(F.col("dataset").isin(*DATASET_SCHEMAS)).select("file_path", "dataset", "line_number", "line"))
    bad = F.coalesce(*[F.when(F.col("dataset") == name, _values(schema)[1]) for name, schema in DATASET_SCHEMAS.items()])
    return _summarise(parsed.select("file_path", "dataset", "line_number", "line", (_is_data() & bad).alias("_bad")))


def publish_load(store, lines: DataFrame, dataset: str) -> tuple[int, DataFrame]:
    """Replace the raw table of a dataset; returns its version and the rejected files.

    The parsed lines serve the rows and the rejections, so they are kept until both are written.
    """
    result = load_dataset(lines, dataset)
    result.checked.persist()
    try:
        version = store.publish(f"raw_{dataset}", result.rows)
        store.publish(f"rejected_{dataset}", result.rejected)
    finally:
        result.checked.unpersist()
    return version, store.read(f"rejected_{dataset}")


def full_refresh(store, lines: DataFrame) -> dict[str, int]:
    """Replace all four raw tables from the landing lines; returns the version published per table.

    Each raw table is replaced as a whole (a new version), so re-running the
    load is idempotent; rejected files of every dataset go to ``rejected_files``.
    """
    versions, rejected = {}, []
    for dataset in DATASET_SCHEMAS:
        versions[f"raw_{dataset}"], refused = publish_load(store, lines, dataset)
        rejected.append(refused)
    versions["rejected_files"] = store.publish("rejected_files", reduce(DataFrame.unionByName, rejected))
    return versions
