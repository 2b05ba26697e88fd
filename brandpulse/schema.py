"""Column names and declared schemas shared by every job.

Every table carries ``dataset_id`` (one workbook or one table delivery) and
every grouping, join and window below includes it, so datasets never mix.
"""

from __future__ import annotations

from pyspark.sql import types as T

HORIZONS = (52, 26)

# The seven dimension columns of a penetration row, in sheet order.
PEN_DIMS = [
    "people",
    "currency",
    "total_panel",
    "total_outlets",
    "category",
    "brand_owner",
    "brand",
]
PEN_MEASURES = ["pen_26", "pen_26_vs_ya", "pen_52", "pen_52_vs_ya"]
PEN_COLS = ["dataset_id", "row_id", *PEN_DIMS, "country", *PEN_MEASURES]
FLAGS = ["tangible", "growing", "accelerating", "top_opportunity"]
SCORED_COLS = [*PEN_COLS, *FLAGS]

DRIVER_PARTS = ["buyers", "frequency", "spend"]
DRIVER_MEASURES = [
    f"{m}_{w}"
    for w in HORIZONS
    for m in ("value_change", "due_buyers", "due_frequency", "due_spend")
]
DRIVER_KEYS = ["countries", "category", "brand"]
CONTRIBUTIONS = [f"contribution_{d}_{w}" for w in HORIZONS for d in DRIVER_PARTS]

WITH_DRIVERS_COLS = [*SCORED_COLS, "driver_row_id", *DRIVER_MEASURES]

# Columns of the priority report delivered to users.
PRIORITY_REPORT_COLS = [
    "dataset_id",
    "position",
    "currency",
    "category",
    "brand_owner",
    "brand",
    "country",
    *PEN_MEASURES,
    *FLAGS,
    *DRIVER_MEASURES,
    *CONTRIBUTIONS,
]
RISK_REPORT_COLS = [
    "dataset_id",
    "owner",
    "row_id",
    "currency",
    "category",
    "brand_owner",
    "brand",
    "country",
    *PEN_MEASURES,
    *FLAGS,
    "risk",
]

NO_RISK = "No"
GROWTH_DECELERATION = "Growth Deceleration"
DECLINE_ACCELERATION = "Decline Acceleration"

DEFAULT_TANGIBLE = 2.0
DEFAULT_GROWING = 0.2
# The owner the upload app offers first, with its HTML-escaped spellings as fallbacks.
DEFAULT_PREFERRED_OWNER = "PROCTER & GAMBLE"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Times in the delivered tables carry no zone (wall-clock UTC), so they are
# read as TIMESTAMP_NTZ and results never depend on the session time zone.
S, D, L, I, TS, B = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.BinaryType(),
)

BRAND_PENETRATION = _struct(
    [("dataset_id", S), ("row_id", L)]
    + [(c, S) for c in PEN_DIMS]
    + [("country", S)]
    + [(c, D) for c in PEN_MEASURES]
)

BRAND_DRIVERS = _struct(
    [
        ("dataset_id", S),
        ("driver_row_id", L),
        ("countries", S),
        ("market", S),
        ("channel", S),
        ("category", S),
        ("segment", S),
        ("manufacturer", S),
        ("brand", S),
        ("sub_brand", S),
    ]
    + [(c, D) for c in DRIVER_MEASURES]
)

OWNER_REQUESTS = _struct(
    [
        ("request_id", L),
        ("dataset_id", S),
        ("owner", S),
        ("tangible_threshold", D),
        ("growing_threshold", D),
        ("requested_at", TS),
    ]
)

SHEET_CELLS = _struct(
    [
        ("dataset_id", S),
        ("sheet", S),
        ("sheet_idx", I),
        ("row_idx", L),
        ("col_idx", I),
        ("text", S),
        ("number", D),
    ]
)

# Cells of workbook versions that a later upload replaced.
EARLIER_SHEET_CELLS = _struct(
    [
        ("dataset_id", S),
        ("digest", S),
        ("sheet", S),
        ("sheet_idx", I),
        ("row_idx", L),
        ("col_idx", I),
        ("text", S),
        ("number", D),
    ]
)

SHEET_CATALOG = _struct(
    [("dataset_id", S), ("sheet_idx", I), ("sheet", S), ("error", S)]
)

WORKBOOK_FILES = _struct(
    [
        ("dataset_id", S),
        ("path", S),
        ("modified_at", TS),
        ("length", L),
        ("content", B),
    ]
)

WORKBOOK_UPLOADS = _struct(
    [
        ("upload_id", L),
        ("dataset_id", S),
        ("file_name", S),
        ("digest", S),
        ("size_bytes", L),
        ("uploaded_at", TS),
        ("received_at", TS),
        ("uploaded_by", S),
    ]
)

INGEST_LOG = _struct(
    [("dataset_id", S), ("digest", S), ("ingested_at", TS), ("status", S)]
)

# What the stream of current reports writes, one version of a workbook being (dataset_id, digest).
PROCESSED_UPLOADS = _struct([("dataset_id", S), ("digest", S), ("uploaded_at", TS), ("upload_id", L)])
VERSION_VIOLATIONS = _struct([("dataset_id", S), ("digest", S), ("rule", S), ("detail", S)])
VERSION_REPORTS = _struct(
    [("dataset_id", S), ("digest", S), ("report", S), ("position", L)]
    + [(c, S) for c in ("currency", "category", "brand_owner", "brand", "country")]
    + [(c, D) for c in (*PEN_MEASURES, "value_change_52", "value_change_26")]
    + [("risk", S)]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "brand_penetration": BRAND_PENETRATION,
    "brand_drivers": BRAND_DRIVERS,
    "owner_requests": OWNER_REQUESTS,
    "sheet_cells": SHEET_CELLS,
    "earlier_sheet_cells": EARLIER_SHEET_CELLS,
    "sheet_catalog": SHEET_CATALOG,
    "workbook_files": WORKBOOK_FILES,
    "workbook_uploads": WORKBOOK_UPLOADS,
    "ingest_log": INGEST_LOG,
}

# Display labels used in exported report files.
PRIORITY_LABELS = {
    "currency": "Currency",
    "category": "CATEGORY",
    "brand_owner": "BRAND OWNER",
    "brand": "BRAND",
    "country": "country",
    "pen_26": "Latest 26 Wks",
    "pen_26_vs_ya": "Latest 26 vs YA",
    "pen_52": "Latest 52 Wks",
    "pen_52_vs_ya": "Latest 52 vs YA",
    "tangible": "Tangible Brands",
    "growing": "Growing Penetration",
    "accelerating": "Accelerating Penetration",
    "top_opportunity": "Top Opportunity",
}
_DRIVER_LABEL = {
    "value_change": "Value vs YA (Abs Change)",
    "due_buyers": "Value due to Buyers YA",
    "due_frequency": "Value due to Occasions per Buyer YA",
    "due_spend": "Value due to Value per Occasion YA",
}
for _w in HORIZONS:
    for _m, _label in _DRIVER_LABEL.items():
        PRIORITY_LABELS[f"{_m}_{_w}"] = f"{_label} Latest {_w} Wks"
    for _d, _m in zip(DRIVER_PARTS, ("due_buyers", "due_frequency", "due_spend")):
        PRIORITY_LABELS[f"contribution_{_d}_{_w}"] = (
            f"Contribution {_DRIVER_LABEL[_m]} Latest {_w} Wks"
        )

# Metric header text of the value-driver sheet, per target column name.
DRIVER_HEADER_TARGETS = {
    f"{label} Latest {w} Wks": f"{m}_{w}"
    for w in HORIZONS
    for m, label in _DRIVER_LABEL.items()
}
