"""Table schemas, form layouts and the fixed domain values of the quality data.

Three warehouse tables hold the typed data:

* ``qc_inspections`` — one row per lab inspection round of a production lot,
* ``qa_complaints`` — one row per customer complaint (case x date x store),
* ``product_ref`` — the product master, one row per product code (not enforced).

Raw forms arrive as all-text extracts; a :class:`FormLayout` says which extract
header feeds which table column and which headers an extract must carry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Status texts of an inspection round: pass and fail.
STATUS_PASS = "ผ่าน"
STATUS_FAIL = "ไม่ผ่าน"

# Problem group used when a complaint names neither a problem type nor a problem ("not specified").
PROBLEM_NOT_SPECIFIED = "ไม่ระบุ"

# Risk flags of a complaint linked to an inspection round.
RISK_NO_QC = "No QC Data"
RISK_HIGH = "🔴 High Risk"
RISK_INVESTIGATE = "🟡 Investigate"
RISK_UNKNOWN = "Unknown"

# The seven product attributes copied from the product master into stored rows.
DIM7 = [
    "product_name",
    "product_type",
    "brand",
    "product_subtype",
    "product_series",
    "product_grade",
    "product_line",
]

# Pass/fail criteria columns, T1 .. T10 in form order.
T_COLUMNS = [
    "t1_clarity",
    "t2_color",
    "t3_viscosity",
    "t4_density",
    "t5_hide_power",
    "t6_ph",
    "t7_gloss",
    "t8_adhesion",
    "t9_performance",
    "t10_request_sample",
]

# Report labels of criteria T1 .. T9 (T10, "request a new sample", is not a test criterion).
CRITERIA_LABELS = [
    ("t1_clarity", "T1 ความละเอียด"),
    ("t2_color", "T2 เฉดสี"),
    ("t3_viscosity", "T3 ความหนืด"),
    ("t4_density", "T4 ความหนาแน่น"),
    ("t5_hide_power", "T5 กำลังซ่อนแสง"),
    ("t6_ph", "T6 กรด-ด่าง"),
    ("t7_gloss", "T7 ความเงา"),
    ("t8_adhesion", "T8 ความติดแน่น"),
    ("t9_performance", "T9 คุณสมบัติการใช้งาน"),
]

# Measurement columns D1 .. D9 (D2 has four parts, D7 two) in form order.
D_COLUMNS = [
    "d1_clarity",
    "d2_1_color_upper",
    "d2_2_color_lower",
    "d2_3_color_upper_approved",
    "d2_4_color_lower_approved",
    "d3_viscosity",
    "d4_density",
    "d5_hide_power",
    "d6_ph",
    "d7_1_gloss_upper",
    "d7_2_gloss_lower",
    "d8_adhesion",
    "d9_performance",
]

CHEMICAL_SLOTS = [(f"chemical_{k}", f"quantity_{k}_pct") for k in range(1, 5)]
QUANTITY_COLUMNS = [q for _, q in CHEMICAL_SLOTS]

_S, _D, _L, _B, _F, _TS = (
    T.StringType(),
    T.DateType(),
    T.LongType(),
    T.BooleanType(),
    T.DoubleType(),
    T.TimestampType(),
)


def _struct(fields: list[tuple[str, T.DataType]], not_null: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in not_null) for n, t in fields])


QC_FIELDS: list[tuple[str, T.DataType]] = (
    [
        ("qc_unique_id", _S),
        ("case_id", _S),
        ("inspection_date", _D),
        ("month", _L),
    ]
    + [(c, _S) for c in DIM7]
    + [
        ("base", _S),
        ("product_code", _S),
        ("lot", _S),
        ("qc_number", _L),
        ("status", _S),
    ]
    + [(c, _B) for c in T_COLUMNS]
    + [(c, _F) for c in D_COLUMNS]
    + [f for chem, qty in CHEMICAL_SLOTS for f in ((chem, _S), (qty, _F))]
    + [
        ("time_used", _S),
        ("note", _S),
        ("remarks", _S),
        ("upload_timestamp", _TS),
    ]
)

QA_FIELDS: list[tuple[str, T.DataType]] = (
    [
        ("unique_id", _S),
        ("case_id", _S),
        ("complaint_date", _D),
        ("country", _S),
        ("region", _S),
        ("province", _S),
        ("shop_type", _S),
        ("store_name", _S),
        ("product_code", _S),
    ]
    + [(c, _S) for c in DIM7]
    + [
        ("lot", _S),
        ("lot_date", _D),
        ("color_no", _S),
        ("primer", _S),
        ("problem", _S),
        ("problem_type", _S),
        ("inspector", _S),
        ("action_details", _S),
        ("corrective_action", _S),
        ("person_in_charge", _S),
        ("upload_timestamp", _TS),
    ]
)

REF_FIELDS: list[tuple[str, T.DataType]] = [("product_code", _S)] + [(c, _S) for c in DIM7] + [("updated_at", _TS)]

QC_SCHEMA = _struct(QC_FIELDS)
QA_SCHEMA = _struct(QA_FIELDS)
REF_SCHEMA = _struct(REF_FIELDS)

QC_TABLE = "qc_inspections"
QA_TABLE = "qa_complaints"
REF_TABLE = "product_ref"

TABLE_SCHEMAS = {QC_TABLE: QC_SCHEMA, QA_TABLE: QA_SCHEMA, REF_TABLE: REF_SCHEMA}

# The date by whose month a table's rows are stored; tables not named here are stored whole.
MONTH_SOURCE = {QC_TABLE: "inspection_date", QA_TABLE: "complaint_date"}
TABLE_KEYS = {QC_TABLE: "qc_unique_id", QA_TABLE: "unique_id", REF_TABLE: "product_code"}


@dataclass(frozen=True)
class FormLayout:
    """How an all-text form extract maps onto a table.

    ``columns`` maps extract header -> table column, in form order; headers not in it
    are ignored. ``required`` lists the headers an extract must carry, compared exactly.
    Table columns fed by no present header load as NULL.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    extra_nulls: tuple[str, ...] = field(default=())

    @property
    def mapping(self) -> dict[str, str]:
        return dict(self.columns)


# QC extract headers -> qc_inspections columns.
QC_EXTRACT = FormLayout(
    name="qc",
    columns=(
        ("caseid", "case_id"),
        ("qc_date", "inspection_date"),
        ("qc_month", "month"),
        ("base", "base"),
        ("product_code", "product_code"),
        ("lot", "lot"),
        ("qc_no", "qc_number"),
        ("status", "status"),
    )
    + tuple((f"t{i + 1}", c) for i, c in enumerate(T_COLUMNS))
    + tuple(
        zip(
            ("d1", "d2_1", "d2_2", "d2_3", "d2_4", "d3", "d4", "d5", "d6", "d7_1", "d7_2", "d8", "d9"),
            D_COLUMNS,
        )
    )
    + tuple(p for k in range(1, 5) for p in ((f"chem_{k}", f"chemical_{k}"), (f"qty_{k}_pct", f"quantity_{k}_pct")))
    + (("formula", "remarks"), ("qc_time", "time_used"), ("extra_info", "note")),
    required=("caseid", "qc_date", "base", "product_code", "lot", "qc_no", "status"),
)

# Complaint extract headers -> qa_complaints columns.
QA_EXTRACT = FormLayout(
    name="qa",
    columns=(
        ("case_date", "complaint_date"),
        ("case_id", "case_id"),
        ("country", "country"),
        ("region", "region"),
        ("province", "province"),
        ("shop_types", "shop_type"),
        ("store_name", "store_name"),
        ("product_code", "product_code"),
        ("product_name", "product_name"),
        ("product_type", "product_type"),
        ("brand", "brand"),
        ("product_subtype", "product_subtype"),
        ("product_series", "product_series"),
        ("product_grade", "product_grade"),
        ("product_line", "product_line"),
        ("lot", "lot"),
        ("lot_date", "lot_date"),
        ("color_no_ex_0000", "color_no"),
        ("primer", "primer"),
        ("problem", "problem"),
        ("problem_type", "problem_type"),
        ("inspctor", "inspector"),
        ("action_details", "action_details"),
        ("corrective_action", "corrective_action"),
        ("person_in_charge", "person_in_charge"),
    ),
    required=(
        "case_date",
        "case_id",
        "country",
        "region",
        "province",
        "shop_types",
        "store_name",
        "product_code",
        "lot",
        "lot_date",
        "color_no_ex_0000",
        "primer",
        "problem",
        "inspctor",
        "action_details",
        "corrective_action",
        "person_in_charge",
    ),
)

# Product master extract headers -> product_ref columns (names are unchanged).
REF_EXTRACT = FormLayout(
    name="ref",
    columns=tuple((c, c) for c in ["product_code"] + DIM7),
    required=("product_code",),
)

# The same forms as spreadsheets with their original headers, for sheets exported to CSV.
QC_SPREADSHEET = FormLayout(
    name="qc",
    columns=(
        ("CaseID", "case_id"),
        ("Date", "inspection_date"),
        ("Month", "month"),
        ("Base", "base"),
        ("Product Code", "product_code"),
        ("Lot", "lot"),
        ("QC #", "qc_number"),
        ("Status", "status"),
        ("T1 ความละเอียด", "t1_clarity"),
        ("T2 เฉดสี", "t2_color"),
        ("T3 ความหนืด", "t3_viscosity"),
        ("T4 ความหนาแน่น", "t4_density"),
        ("T5 ค่ากำลังซ่อนแสง", "t5_hide_power"),
        ("T6 ค่ากรด-ด่าง", "t6_ph"),
        ("T7 ค่าความเงา", "t7_gloss"),
        ("T8 ค่าความติดแน่น", "t8_adhesion"),
        ("T9 คุณสมบัติการใช้งาน", "t9_performance"),
        ("T10 ขอตัวอย่างใหม่", "t10_request_sample"),
        ("D1 ค่าความละเอียด", "d1_clarity"),
        ("D2.1 ค่าเฉดสีช่วงบน QC#1", "d2_1_color_upper"),
        ("D2.2 ค่าเฉดสีช่วงล่าง QC#1", "d2_2_color_lower"),
        ("D2.3 ค่าเฉดสีช่วงบนที่อนุมัติ", "d2_3_color_upper_approved"),
        ("D2.4 ค่าเฉดสีช่วงล่างที่อนุมัติ", "d2_4_color_lower_approved"),
        ("D3 ค่าความหนืด", "d3_viscosity"),
        ("D 4 ค่าความหนาแน่น", "d4_density"),
        ("D5 ค่ากำลังซ่อนแสง", "d5_hide_power"),
        ("D6 ค่ากรด-ด่าง", "d6_ph"),
        ("D7.1 ความเงาบน", "d7_1_gloss_upper"),
        ("D7.2 ความเงาล่าง", "d7_2_gloss_lower"),
        ("D8 ความติดแน่น", "d8_adhesion"),
        ("D9 คุณสมบัติการใช้งาน", "d9_performance"),
        ("เคมีที่ใช้ในการปรับคุณภาพ 1", "chemical_1"),
        ("ปริมาณ 1 (%)", "quantity_1_pct"),
        ("เคมีที่ใช้ในการปรับคุณภาพ 2", "chemical_2"),
        ("ปริมาณ 2 (%)", "quantity_2_pct"),
        ("เคมีที่ใช้ในการปรับคุณภาพ 3", "chemical_3"),
        ("ปริมาณ 3 (%)", "quantity_3_pct"),
        ("เคมีที่ใช้ในการปรับคุณภาพ 4", "chemical_4"),
        ("ปริมาณ 4 (%)", "quantity_4_pct"),
        ("สูตรที่ใช้", "remarks"),
        ("เวลาที่ QCใช้", "time_used"),
        ("ข้อมูลเพิ่มเติม", "note"),
    ),
    required=("CaseID", "Date", "Base", "Product Code", "Lot", "QC #", "Status"),
)

QA_SPREADSHEET = FormLayout(
    name="qa",
    columns=(
        ("DATE", "complaint_date"),
        ("CASE ID", "case_id"),
        ("COUNTRY", "country"),
        ("REGION", "region"),
        ("PROVINCE", "province"),
        ("SHOP TYPES", "shop_type"),
        ("STORE NAME", "store_name"),
        ("PRODUCT CODE", "product_code"),
        ("PRODUCT NAME", "product_name"),
        ("PRODUCT TYPE", "product_type"),
        ("BRAND", "brand"),
        ("PRODUCT SUBTYPE", "product_subtype"),
        ("PRODUCT SERIES", "product_series"),
        ("PRODUCT GRADE", "product_grade"),
        ("PRODUCT LINE", "product_line"),
        ("LOT", "lot"),
        ("LOT Date", "lot_date"),
        ("COLOR NO.(EX.0000)", "color_no"),
        ("PRIMER", "primer"),
        ("PROBLEM", "problem"),
        ("PROBLEM TYPE", "problem_type"),
        ("INSPCTOR", "inspector"),
        ("ACTION DETAILS", "action_details"),
        ("CORRECTIVE ACTION", "corrective_action"),
        ("PERSON IN CHARGE", "person_in_charge"),
    ),
    required=(
        "DATE",
        "CASE ID",
        "COUNTRY",
        "REGION",
        "PROVINCE",
        "SHOP TYPES",
        "STORE NAME",
        "PRODUCT CODE",
        "LOT",
        "LOT Date",
        "COLOR NO.(EX.0000)",
        "PRIMER",
        "PROBLEM",
        "INSPCTOR",
        "ACTION DETAILS",
        "CORRECTIVE ACTION",
        "PERSON IN CHARGE",
    ),
)

REF_SPREADSHEET = REF_EXTRACT
