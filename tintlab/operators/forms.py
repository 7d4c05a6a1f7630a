"""Form extracts: header checks, cell clean-up, typing and record keys.

The raw extracts are all text. Normalising one is a single narrow plan
(scan -> project -> filter) with no shuffle, so it scales with the number of
input files and keeps every expression inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tintlab.functions.cleaning import (
    has_value_sql,
    key_part,
    null_if_missing_sql,
    parse_date,
    parse_double,
    parse_integral,
    pass_fail,
    reader_nulls,
    reader_nulls_sql,
    record_key,
    sql_ident,
    trim_unicode_sql,
)
from tintlab.schemas import (
    D_COLUMNS,
    DIM7,
    QA_EXTRACT,
    QA_SCHEMA,
    QC_EXTRACT,
    QC_SCHEMA,
    QUANTITY_COLUMNS,
    REF_EXTRACT,
    REF_SCHEMA,
    STATUS_FAIL,
    T_COLUMNS,
    FormLayout,
)


class FormValidationError(ValueError):
    """An extract lacks required headers; nothing is loaded."""

    def __init__(self, form: str, missing: list[str]):
        super().__init__(f"{form} extract lacks required headers: {', '.join(missing)}")
        self.form = form
        self.missing = missing


@dataclass(frozen=True)
class HeaderCheck:
    form: str
    ok: bool
    missing: list[str]


def check_headers(df: DataFrame, layout: FormLayout) -> HeaderCheck:
    """Required headers absent from the extract, compared exactly (case and spaces matter).

    Uses only the schema: no Spark job runs.
    """
    present = set(df.columns)
    missing = [h for h in layout.required if h not in present]
    return HeaderCheck(layout.name, not missing, missing)


def require_headers(df: DataFrame, layout: FormLayout) -> None:
    chk = check_headers(df, layout)
    if not chk.ok:
        raise FormValidationError(chk.form, chk.missing)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def apply_reader_nulls(raw: DataFrame) -> DataFrame:
    """Every cell that is exactly a reader null token becomes NULL; other cells are unchanged."""
    return raw.select([reader_nulls(_q(c)).alias(c) for c in raw.columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column, mapped or not, is NULL."""
    return df.filter(F.coalesce(*[_q(c) for c in df.columns]).isNotNull())


def _load_time(load_time: dt.datetime | Column | None) -> Column:
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time
    return F.lit(load_time).cast("timestamp")


def spread(raw: DataFrame) -> DataFrame:
    """Spread an extract that scans as fewer partitions than the cluster has cores.

    Cleaning is CPU-bound per cell; an extract stored as one file with a single
    row group would otherwise be cleaned by one task. Extracts that already
    arrive as many splits are left as they are (no shuffle).
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def _clean_cells(raw: DataFrame, layout: FormLayout) -> tuple[DataFrame, dict[str, Column]]:
    """Drop all-empty rows, then clean every mapped cell once.

    Returns the cleaned frame (one text column per mapped table column) and, per
    table column, a reference to its cleaned cell. Each step is its own
    projection, so every cell is tokenised, trimmed and null-mapped exactly once
    however many parse steps read it (Catalyst does not merge projections that
    would repeat a non-trivial expression). The projections are written as SQL
    text so that a form of any width costs one parse per step to plan.
    """
    raw = spread(raw)
    position = {c: i for i, c in enumerate(raw.columns)}
    mapped = [(hdr, col) for hdr, col in layout.columns if hdr in position]
    # The all-empty test is written on the raw cells and in a different form
    # from the token projection below: were a filter to contain the very
    # expressions the projection aliases, Catalyst's constraint bookkeeping
    # would double once per column.
    non_empty = raw.filter(F.expr(" OR ".join(has_value_sql(sql_ident(c)) for c in raw.columns)))
    tokens = non_empty.selectExpr(*[f"{reader_nulls_sql(sql_ident(h))} AS _n{position[h]}" for h, _ in mapped])
    trimmed = tokens.selectExpr(*[f"{trim_unicode_sql(f'_n{position[h]}')} AS {sql_ident('_t_' + col)}" for h, col in mapped])
    cleaned = trimmed.selectExpr(*[f"{null_if_missing_sql(sql_ident('_t_' + col))} AS {sql_ident('_c_' + col)}" for _, col in mapped])
    return cleaned, {col: F.col(f"_c_{col}") for _, col in mapped}


def qc_key() -> Column:
    """Key of an inspection row: case, date, code, lot and round."""
    return record_key(*map(key_part, ("case_id", "inspection_date", "product_code", "lot")), key_part("qc_number", "NA"))


def qa_key() -> Column:
    """Key of a complaint row: case, date and store."""
    return record_key(*map(key_part, ("case_id", "complaint_date", "store_name")))


def normalize_qc(raw: DataFrame, load_time: dt.datetime | Column | None = None, layout: FormLayout = QC_EXTRACT) -> DataFrame:
    """Raw QC extract -> typed, keyed ``qc_inspections`` rows (product attributes still NULL).

    Rows without a case id are dropped; every other input row gives one output row.
    """
    cleaned, cells = _clean_cells(raw, layout)
    typed: dict[str, Column] = {}
    for f in QC_SCHEMA.fields:
        c = cells.get(f.name)
        if c is None:
            typed[f.name] = F.lit(None).cast(f.dataType)
        elif f.name == "inspection_date":
            typed[f.name] = parse_date(c)
        elif f.name in ("month", "qc_number"):
            typed[f.name] = parse_integral(c)
        elif f.name in T_COLUMNS:
            typed[f.name] = pass_fail(c)
        elif f.name in D_COLUMNS or f.name in QUANTITY_COLUMNS:
            typed[f.name] = parse_double(c)
        else:
            typed[f.name] = c
    typed["upload_timestamp"] = _load_time(load_time)
    stage = cleaned.select([typed[f.name].alias(f.name) for f in QC_SCHEMA.fields if f.name != "qc_unique_id"])
    return stage.filter(F.col("case_id").isNotNull()).select(
        [qc_key().alias("qc_unique_id")] + [F.col(f.name) for f in QC_SCHEMA.fields if f.name != "qc_unique_id"]
    )


def normalize_qa(raw: DataFrame, load_time: dt.datetime | Column | None = None, layout: FormLayout = QA_EXTRACT) -> DataFrame:
    """Raw complaint extract -> typed, keyed ``qa_complaints`` rows.

    The key is ``case_date_store`` with NULL parts empty; rows where all three
    parts are missing are dropped.
    """
    cleaned, cells = _clean_cells(raw, layout)
    typed: dict[str, Column] = {}
    for f in QA_SCHEMA.fields:
        c = cells.get(f.name)
        if c is None:
            typed[f.name] = F.lit(None).cast(f.dataType)
        elif f.name in ("complaint_date", "lot_date"):
            typed[f.name] = parse_date(c)
        else:
            typed[f.name] = c
    typed["upload_timestamp"] = _load_time(load_time)
    stage = cleaned.select([typed[f.name].alias(f.name) for f in QA_SCHEMA.fields if f.name != "unique_id"])
    return (
        stage.select([qa_key().alias("unique_id")] + [F.col(f.name) for f in QA_SCHEMA.fields if f.name != "unique_id"])
        .filter(F.length("unique_id") > 2)
    )


def normalize_ref(raw: DataFrame, load_time: dt.datetime | Column | None = None, layout: FormLayout = REF_EXTRACT) -> DataFrame:
    """Raw product master extract -> ``product_ref`` rows; rows without a code are dropped."""
    cleaned, cells = _clean_cells(raw, layout)
    cols = [cells.get(c, F.lit(None).cast("string")).alias(c) for c in ["product_code"] + DIM7]
    return (
        cleaned
        .select(cols + [_load_time(load_time).alias("updated_at")])
        .filter(F.col("product_code").isNotNull())
        .select([f.name for f in REF_SCHEMA.fields])
    )


def qa_stats(qa: DataFrame) -> DataFrame:
    """One-row profile of a normalised complaint batch."""
    return qa.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("problem").isNull()).alias("missing_problem"),
        F.count_if(F.col("action_details").isNull()).alias("missing_action"),
        F.count_if(F.col("person_in_charge").isNull()).alias("missing_pic"),
        F.countDistinct("case_id").alias("unique_cases"),
        F.countDistinct("region").alias("regions"),
    )


def qc_stats(qc: DataFrame) -> DataFrame:
    """One-row profile of a normalised QC batch; other and NULL statuses count as passed."""
    failed = F.count_if(F.col("status") == STATUS_FAIL)
    return qc.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("qc_unique_id").alias("unique_ids"),
        F.countDistinct("lot").alias("unique_lots"),
        failed.alias("failed"),
        (F.count(F.lit(1)) - failed).alias("passed"),
        F.count("chemical_1").alias("with_chemicals"),
    )


def ref_stats(ref: DataFrame) -> DataFrame:
    """One-row profile of a normalised master extract."""
    return ref.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("product_code").alias("unique_codes"),
        F.countDistinct("brand").alias("unique_brands"),
        F.countDistinct("product_type").alias("unique_types"),
    )


QC_PREVIEW_COLUMNS = [
    "case_id",
    "inspection_date",
    "product_code",
    "product_name",
    "brand",
    "lot",
    "qc_number",
    "status",
    "t1_clarity",
    "t2_color",
    "t3_viscosity",
    "note",
]


def preview(
    df: DataFrame, key: str, columns: list[str] | None = None, complete: Callable[[DataFrame], DataFrame] = lambda rows: rows, n: int = 10
) -> DataFrame:
    """The first ``n`` rows by ``key``, restricted to the listed columns that exist; only these rows are completed.

    ``orderBy`` + ``limit`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so no full sort or shuffle of the batch happens.
    """
    cols = [c for c in (columns or df.columns) if c in df.columns]
    order = F.col(key).asc_nulls_first()
    return complete(df.orderBy(order).limit(n)).orderBy(order).select(cols)
