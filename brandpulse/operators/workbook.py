"""Decoded workbook cells: sheet roles, merged headers, reshaping and validation.

Everything works on the long ``cells`` table (one row per non-empty cell),
so workbooks with different countries and layouts share one plan and no
header is ever collected to the driver. ``dataset_id`` is in every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules
from brandpulse.functions.missing import classify_cells
from brandpulse.sources.sinks import materialize

PENETRATION = "penetration"
DRIVERS = "drivers"

# Sheet layout: rows of each header level and the first data row, by role.
PEN_HEADER_ROWS = (1, 2, 3, 4)
PEN_FIRST_DATA_ROW = 5
PEN_DIMENSION_COLS = 7
DRV_HEADER_ROWS = (1, 2)
DRV_FIRST_DATA_ROW = 3
DRV_DIMENSION_COLS = 8
DRV_KEY_HEADERS = {"Countries": "countries", "CATEGORY": "category", "BRAND": "brand"}

# Keywords that pick each role's sheet (upper-cased sheet name contains it).
ROLE_KEYWORDS = {PENETRATION: "PENETRATION", DRIVERS: "KPI"}


# ---------------------------------------------------------------- sheet roles


def sheet_roles(catalog: DataFrame) -> DataFrame:
    """Each dataset's penetration and driver sheet: the first sheet whose name has the keyword.

    Case does not matter; one sheet may take both roles. Unreadable files get nulls.
    """
    aggs = []
    for role, keyword in ROLE_KEYWORDS.items():
        hit = F.upper(F.col("sheet")).contains(keyword)
        aggs.append(
            F.min(F.when(hit, F.struct(F.col("sheet_idx"), F.col("sheet")))).alias(f"_{role}")
        )
    best = catalog.groupBy("dataset_id").agg(*aggs)
    return best.select(
        "dataset_id",
        F.col(f"_{PENETRATION}.sheet").alias("penetration_sheet"),
        F.col(f"_{PENETRATION}.sheet_idx").alias("penetration_idx"),
        F.col(f"_{DRIVERS}.sheet").alias("drivers_sheet"),
        F.col(f"_{DRIVERS}.sheet_idx").alias("drivers_idx"),
    )


def check_sheet_selection(catalog: DataFrame) -> DataFrame:
    """Workbooks that cannot be opened, lack a role sheet, or would use one sheet twice."""
    errors = catalog.groupBy("dataset_id").agg(
        F.max(F.col("error").isNotNull()).alias("_unreadable"),
        F.min("error").alias("_error"),
    )
    checked = errors.join(sheet_roles(catalog), "dataset_id", "inner")
    rule = (
        F.when(F.col("_unreadable"), F.lit("unreadable"))
        .when(
            F.col("penetration_idx").isNull() | F.col("drivers_idx").isNull(),
            F.lit("missing_sheet"),
        )
        .when(F.col("penetration_idx") == F.col("drivers_idx"), F.lit("same_sheet"))
    )
    detail = (
        F.when(F.col("_unreadable"), F.concat(F.lit("cannot open the workbook: "), F.col("_error")))
        .when(F.col("penetration_idx").isNull(), F.lit("no sheet name contains PENETRATION"))
        .when(F.col("drivers_idx").isNull(), F.lit("no sheet name contains KPI"))
        .otherwise(
            F.concat(F.lit("sheet '"), F.col("penetration_sheet"), F.lit("' would be used for both roles"))
        )
    )
    return (
        checked.withColumn("rule", rule)
        .filter(F.col("rule").isNotNull())
        .select("dataset_id", "rule", detail.alias("detail"))
    )


def role_sheets(catalog: DataFrame) -> DataFrame:
    """(dataset_id, sheet_idx, role) for every chosen sheet; a sheet may appear in both roles."""
    roles = sheet_roles(catalog)
    return roles.select(
        "dataset_id",
        F.explode(
            F.array(
                F.struct(F.lit(PENETRATION).alias("role"), F.col("penetration_idx").alias("sheet_idx")),
                F.struct(F.lit(DRIVERS).alias("role"), F.col("drivers_idx").alias("sheet_idx")),
            )
        ).alias("_r"),
    ).select("dataset_id", "_r.sheet_idx", "_r.role").filter(F.col("sheet_idx").isNotNull())


def role_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cells of the chosen sheets, tagged with their role and classified (kind, value, clean_text)."""
    return classify_cells(cells.join(role_sheets(catalog), ["dataset_id", "sheet_idx"], "inner"))


def _role(df: DataFrame, role: str) -> DataFrame:
    return df.filter(F.col("role") == role)


# ---------------------------------------------------------------- headers


def resolve_headers(rcells: DataFrame) -> DataFrame:
    """Merged multi-row headers with blank labels filled rightwards within their parent.

    One row per chosen sheet and column from 0 to the sheet's last column.
    A blank label copies the label to its left, unless a label of a higher
    level starts in this column: then it stays null, so a new measure block
    never inherits the previous block's last country. Sheets are at most
    16,384 columns wide, so each fill window is small.
    """
    keys = ["dataset_id", "sheet_idx", "role"]
    width = rcells.groupBy(*keys).agg(F.max("col_idx").alias("_max_col"))
    grid = width.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_max_col"))).alias("col_idx"))
    label = F.when(F.col("text") != "", F.col("text"))
    raw_aggs = []
    for level in range(4):
        pen_row = PEN_HEADER_ROWS[level]
        drv_row = DRV_HEADER_ROWS[level] if level < len(DRV_HEADER_ROWS) else None
        row_hit = F.when(F.col("role") == PENETRATION, F.col("row_idx") == pen_row)
        row_hit = row_hit.otherwise(
            F.col("row_idx") == drv_row if drv_row is not None else F.lit(False)
        )
        raw_aggs.append(F.max(F.when(row_hit, label)).alias(f"_raw{level}"))
    raw = (
        rcells.filter(F.col("row_idx").between(1, 4))
        .groupBy(*keys, "col_idx")
        .agg(*raw_aggs)
    )
    cols = grid.join(raw, [*keys, "col_idx"], "left")
    frame = Window.partitionBy(*keys).orderBy("col_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = []
    for level in range(4):
        starts = F.lit(False)
        for upper in range(level + 1):
            starts = starts | F.col(f"_raw{upper}").isNotNull()
        carried = F.last(F.when(starts, F.struct(F.col(f"_raw{level}").alias("v"))), ignorenulls=True)
        filled.append(carried.over(frame).getField("v").alias(f"h{level}"))
    return cols.select(*keys, "col_idx", *filled)


def measure_column_labels(headers: DataFrame) -> DataFrame:
    """Country, horizon and change flag of every penetration measure column.

    ``metric`` is ``pen_{26|52}`` (plus ``_vs_ya`` for a change) and null for
    other horizons, whose columns are ignored downstream.
    """
    horizon = F.regexp_extract(F.col("h3"), r"(\d+)\s*[Ww]", 1)
    horizon = F.when(horizon != "", horizon.try_cast("int"))
    is_change = F.coalesce(F.upper(F.col("h0")).contains("YA"), F.lit(False))
    metric = F.when(
        horizon.isin(26, 52),
        F.concat(F.lit("pen_"), horizon.cast("string"), F.when(is_change, F.lit("_vs_ya")).otherwise(F.lit(""))),
    )
    return (
        _role(headers, PENETRATION)
        .filter(F.col("col_idx") >= PEN_DIMENSION_COLS)
        .select(
            "dataset_id",
            "col_idx",
            F.coalesce(F.col("h2"), F.col("h1")).alias("country"),
            is_change.alias("is_change"),
            horizon.alias("horizon"),
            metric.alias("metric"),
        )
    )


def name_driver_columns(headers: DataFrame) -> DataFrame:
    """Name each driver measure column from its period (cut at the first '-') and metric."""
    period = rules.unicode_strip(F.substring_index(F.col("h0"), "-", 1))
    name = F.concat(F.col("h1"), F.lit(" "), period)
    target = F.lit(None).cast("string")
    for header, column in s.DRIVER_HEADER_TARGETS.items():
        target = F.when(name == F.lit(header), F.lit(column)).otherwise(target)
    return (
        _role(headers, DRIVERS)
        .filter(F.col("col_idx") >= DRV_DIMENSION_COLS)
        .select("dataset_id", "col_idx", period.alias("period"), name.alias("name"), target.alias("target"))
    )


# ---------------------------------------------------------------- validation


def _header_too_short(rcells: DataFrame) -> DataFrame:
    """Per dataset: whether a chosen sheet is too short to hold its header rows."""
    deep = rcells.groupBy("dataset_id").agg(
        F.max(F.when(F.col("role") == PENETRATION, F.col("row_idx"))).alias("_pen_rows"),
        F.max(F.when(F.col("role") == DRIVERS, F.col("row_idx"))).alias("_drv_rows"),
    )
    too_short = (
        F.coalesce(F.col("_pen_rows"), F.lit(-1)) < PEN_HEADER_ROWS[-1]
    ) | (F.coalesce(F.col("_drv_rows"), F.lit(-1)) < DRV_HEADER_ROWS[-1])
    return deep.select("dataset_id", too_short.alias("too_short"), "_pen_rows", "_drv_rows")


def stray_measure_text(rcells: DataFrame, headers: DataFrame) -> DataFrame:
    """Data cells holding unusable text where a penetration or driver number is expected."""
    pen_cols = measure_column_labels(headers).filter(F.col("metric").isNotNull()).select(
        "dataset_id", "col_idx", F.lit(PENETRATION).alias("role")
    )
    drv_cols = name_driver_columns(headers).filter(F.col("target").isNotNull()).select(
        "dataset_id", "col_idx", F.lit(DRIVERS).alias("role")
    )
    measure_cols = pen_cols.unionByName(drv_cols)
    data = rcells.filter(
        (F.col("kind") == "text")
        & (
            (
                (F.col("role") == PENETRATION)
                & (F.col("row_idx") >= PEN_FIRST_DATA_ROW)
                & (F.col("col_idx") >= PEN_DIMENSION_COLS)
            )
            | (
                (F.col("role") == DRIVERS)
                & (F.col("row_idx") >= DRV_FIRST_DATA_ROW)
                & (F.col("col_idx") >= DRV_DIMENSION_COLS)
            )
        )
    )
    return data.join(measure_cols, ["dataset_id", "role", "col_idx"], "inner").select(
        "dataset_id", "role", "row_idx", "col_idx", "text"
    )


def header_violations(
    catalog: DataFrame, rcells: DataFrame, headers: DataFrame, selection: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(violations, stray cells) of the header-layout check, for datasets with usable sheets.

    ``selection`` may pass already computed sheet-selection violations.
    """
    if selection is None:
        selection = check_sheet_selection(catalog)
    selected = catalog.select("dataset_id").distinct().join(selection, "dataset_id", "left_anti")
    shape = selected.join(_header_too_short(rcells), "dataset_id", "left").withColumn(
        "too_short", F.coalesce(F.col("too_short"), F.lit(True))
    )
    short = shape.filter(F.col("too_short")).select(
        "dataset_id",
        F.lit("header_too_short").alias("rule"),
        F.concat(
            F.lit("header needs rows up to 4 (penetration) and 2 (drivers); last rows found: "),
            F.coalesce(F.col("_pen_rows").cast("string"), F.lit("none")),
            F.lit(" and "),
            F.coalesce(F.col("_drv_rows").cast("string"), F.lit("none")),
        ).alias("detail"),
    )
    tall = shape.filter(~F.col("too_short")).select("dataset_id")
    stray = stray_measure_text(rcells, headers).join(tall, "dataset_id", "left_semi")
    stray_rule = stray.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("role", "row_idx", "col_idx", "text")).alias("_first")
    ).select(
        "dataset_id",
        F.lit("stray_text").alias("rule"),
        F.concat(
            F.col("_n").cast("string"),
            F.lit(" measure cells hold text, first in "),
            F.col("_first.role"),
            F.lit(" row "),
            F.col("_first.row_idx").cast("string"),
            F.lit(" column "),
            F.col("_first.col_idx").cast("string"),
            F.lit(": '"),
            F.col("_first.text"),
            F.lit("'"),
        ).alias("detail"),
    )
    return short.unionByName(stray_rule), stray


# ---------------------------------------------------------------- reshaping


def split_dimensions(rcells: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each penetration data row's number and its seven dimension labels, by position.

    ``carry`` may name ``row_idx``, to join on without another shuffle.
    """
    data = _role(rcells, PENETRATION).filter(F.col("row_idx") >= PEN_FIRST_DATA_ROW)
    dims = [
        F.max(F.when((F.col("col_idx") == i) & (F.col("kind") != "missing"), F.col("text"))).alias(name)
        for i, name in enumerate(s.PEN_DIMS)
    ]
    return data.groupBy("dataset_id", "row_idx").agg(*dims).select(
        "dataset_id",
        *carry,
        (F.col("row_idx") - PEN_FIRST_DATA_ROW).cast("long").alias("row_id"),
        *s.PEN_DIMS,
    )


def unpivot_measures(rcells: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per data row and labelled measure column, whether or not a cell is there."""
    data = _role(rcells, PENETRATION).filter(F.col("row_idx") >= PEN_FIRST_DATA_ROW)
    rows = data.select("dataset_id", "row_idx").distinct()
    columns = labels.filter(F.col("metric").isNotNull()).select("dataset_id", "col_idx", "country", "metric")
    grid = rows.join(columns, "dataset_id", "inner")
    values = data.select(
        "dataset_id", "row_idx", "col_idx", "value", F.col("clean_text").alias("raw_text")
    )
    return grid.join(values, ["dataset_id", "row_idx", "col_idx"], "left").select(
        "dataset_id",
        (F.col("row_idx") - PEN_FIRST_DATA_ROW).cast("long").alias("row_id"),
        "col_idx",
        "country",
        "metric",
        "value",
        "raw_text",
    )


def load_penetration(rcells: DataFrame, labels: DataFrame, valid: DataFrame) -> DataFrame:
    """Tidy penetration rows: one per source row and country with four measures.

    A row with a missing dimension is dropped, as is a row and country whose
    four measures are all missing; each measure takes the leftmost column of
    its metric that holds a number, and missing ones become 0.0. Only
    datasets in ``valid`` are loaded.
    """
    data = (
        _role(rcells, PENETRATION)
        .filter(F.col("row_idx") >= PEN_FIRST_DATA_ROW)
        .join(valid, "dataset_id", "left_semi")
    )
    columns = labels.filter(F.col("metric").isNotNull() & F.col("country").isNotNull()).select(
        "dataset_id", "col_idx", "country", "metric"
    )
    numbers = data.filter(F.col("value").isNotNull()).select("dataset_id", "row_idx", "col_idx", "value")
    long = numbers.join(columns, ["dataset_id", "col_idx"], "inner")
    measures = long.groupBy("dataset_id", "row_idx", "country").agg(
        *[
            F.min_by(F.col("value"), F.when(F.col("metric") == m, F.col("col_idx"))).alias(m)
            for m in s.PEN_MEASURES
        ]
    )
    dims = split_dimensions(data.filter((F.col("col_idx") < PEN_DIMENSION_COLS) & (F.col("kind") != "missing")), ["row_idx"])
    not_blank = F.lit(True)
    for c in s.PEN_DIMS:
        not_blank = not_blank & F.col(c).isNotNull()
    return dims.filter(not_blank).join(measures, ["dataset_id", "row_idx"], "inner").select(
        "dataset_id",
        "row_id",
        *s.PEN_DIMS,
        "country",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in s.PEN_MEASURES],
    )


def driver_columns(rcells: DataFrame, headers: DataFrame) -> DataFrame:
    """The leftmost column of each join key and each driver measure, per dataset."""
    keys = (
        _role(rcells, DRIVERS)
        .filter((F.col("row_idx") == DRV_HEADER_ROWS[-1]) & (F.col("col_idx") < DRV_DIMENSION_COLS))
        .filter(F.col("text").isin(*DRV_KEY_HEADERS))
        .select("dataset_id", "col_idx", F.col("text").alias("_header"))
    )
    key_name = F.lit(None).cast("string")
    for header, column in DRV_KEY_HEADERS.items():
        key_name = F.when(F.col("_header") == header, F.lit(column)).otherwise(key_name)
    keys = keys.select("dataset_id", "col_idx", key_name.alias("target"))
    targets = name_driver_columns(headers).filter(F.col("target").isNotNull()).select(
        "dataset_id", "col_idx", "target"
    )
    return (
        keys.unionByName(targets)
        .groupBy("dataset_id", "target")
        .agg(F.min("col_idx").alias("col_idx"))
    )


def load_value_drivers(rcells: DataFrame, headers: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per driver data row with the three join keys and the eight measures.

    Datasets lacking a key column or a measure are held back. Missing keys
    read '0' and missing measures 0.0; repeated rows and keys are kept.
    """
    targets = [*s.DRIVER_KEYS, *s.DRIVER_MEASURES]
    wanted = len(targets)
    # Stored, so that its small size is known and it goes to the cells, not the cells to it.
    placed = materialize(driver_columns(rcells, headers), "driver-columns")
    complete = (
        placed.groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == wanted)
        .select("dataset_id")
        .join(valid, "dataset_id", "left_semi")
    )
    data = (
        _role(rcells, DRIVERS)
        .filter(F.col("row_idx") >= DRV_FIRST_DATA_ROW)
        .join(complete, "dataset_id", "left_semi")
    )
    slots = placed.select("dataset_id", "col_idx", F.array_position(F.array(*map(F.lit, targets)), F.col("target")).cast("int").alias("_slot"))
    # Numbers are put together in a hash table with an entry for each row. Texts need their cells sorted, so
    # they go apart from the numbers: a task sorts the cells of the three keys alone.
    row = ["dataset_id", "row_idx"]
    slot = {name: F.col("_slot") == i for i, name in enumerate(targets, 1)}
    numbers = data.join(slots, ["dataset_id", "col_idx"], "left").groupBy(*row).agg(
        *[F.max(F.when(slot[m], F.col("value"))).alias(m) for m in s.DRIVER_MEASURES]
    )
    key_slots = slots.filter(F.col("_slot") <= len(s.DRIVER_KEYS))
    texts = data.filter((F.col("col_idx") < DRV_DIMENSION_COLS) & (F.col("kind") != "missing")).join(
        key_slots, ["dataset_id", "col_idx"]
    )
    texts = texts.groupBy(*row).agg(*[F.max(F.when(slot[k], F.col("text"))).alias(k) for k in s.DRIVER_KEYS])
    return numbers.join(texts, row, "left").select(
        "dataset_id",
        (F.col("row_idx") - DRV_FIRST_DATA_ROW).cast("long").alias("driver_row_id"),
        *[F.coalesce(F.col(k), F.lit("0")).alias(k) for k in s.DRIVER_KEYS],
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in s.DRIVER_MEASURES],
    )


def header_layout_profile(
    catalog: DataFrame, rcells: DataFrame, headers: DataFrame, selection: DataFrame | None = None
) -> DataFrame:
    """Per workbook: countries, usable and ignored measure columns, data rows, parent label."""
    if selection is None:
        selection = check_sheet_selection(catalog)
    selected = catalog.select("dataset_id").distinct().join(selection, "dataset_id", "left_anti")
    labels = measure_column_labels(headers)
    pen_headers = _role(headers, PENETRATION).filter(F.col("col_idx") >= PEN_DIMENSION_COLS)
    cols = labels.groupBy("dataset_id").agg(
        F.count_distinct(F.when(F.col("metric").isNotNull(), F.col("country"))).alias("n_countries"),
        F.count_if(F.col("metric").isNotNull()).alias("n_metric_columns"),
        F.count_if(F.col("metric").isNull()).alias("n_ignored_columns"),
    )
    parent = pen_headers.groupBy("dataset_id").agg(
        F.min_by(F.col("h1"), F.col("col_idx")).alias("parent")
    )
    rows = (
        _role(rcells, PENETRATION)
        .filter(F.col("row_idx") >= PEN_FIRST_DATA_ROW)
        .groupBy("dataset_id")
        .agg(F.count_distinct("row_idx").alias("n_data_rows"))
    )
    out = selected.join(cols, "dataset_id", "left").join(rows, "dataset_id", "left").join(
        parent, "dataset_id", "left"
    )
    return out.select(
        "dataset_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_countries", "n_metric_columns", "n_ignored_columns", "n_data_rows")
        ],
        "parent",
    )


def duplicate_source_rows(rcells: DataFrame) -> DataFrame:
    """Penetration data rows that repeat another row of the same sheet cell for cell.

    Each row's cells are gathered (at most the sheet width) into a sorted
    signature; equal signatures are grouped with map-side partial counts, so
    even a very large group of copies is counted in parallel.
    """
    data = _role(rcells, PENETRATION).filter(F.col("row_idx") >= PEN_FIRST_DATA_ROW)
    signatures = data.groupBy("dataset_id", "row_idx").agg(
        F.sort_array(F.collect_list(F.struct("col_idx", "text", "number"))).alias("_cells")
    )
    return (
        signatures.groupBy("dataset_id", "_cells")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_idx").alias("_first"))
        .filter(F.col("n_rows") >= 2)
        .select(
            "dataset_id",
            (F.col("_first") - PEN_FIRST_DATA_ROW).cast("long").alias("first_row_id"),
            F.col("n_rows").cast("long"),
        )
    )


def duplicate_driver_keys(drivers: DataFrame) -> DataFrame:
    """Driver keys found on more than one driver row (each such key repeats report rows)."""
    return (
        drivers.groupBy("dataset_id", *s.DRIVER_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("driver_row_id").alias("first_driver_row_id"))
        .filter(F.col("n_rows") >= 2)
        .select("dataset_id", *s.DRIVER_KEYS, F.col("n_rows").cast("long"), "first_driver_row_id")
    )
