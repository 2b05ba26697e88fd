"""Expected-result SQL (DuckDB dialect) stating what the workbook jobs return.

Queries run over ``sheet_cells`` and ``sheet_catalog`` registered as views.
Validation details are free text, so the checks are stated by dataset and
rule only (``*_RULES``).
"""

from __future__ import annotations

from brandpulse.functions.missing import ERROR_VALUES, MISSING_TOKENS
from brandpulse.plans import table_sql, upload_sql

_MISSING = ", ".join("'" + t.replace("'", "''") + "'" for t in sorted(set(MISSING_TOKENS) | set(ERROR_VALUES)))
# Unicode White_Space characters, as trimmed from driver periods.
_WHITESPACE = "".join(
    chr(c)
    for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
_WS_LITERAL = "'" + _WHITESPACE + "'"

SHEET_ROLES = """
select dataset_id,
  arg_min(sheet, sheet_idx) filter (where upper(sheet) like '%PENETRATION%') as penetration_sheet,
  min(sheet_idx) filter (where upper(sheet) like '%PENETRATION%') as penetration_idx,
  arg_min(sheet, sheet_idx) filter (where upper(sheet) like '%KPI%') as drivers_sheet,
  min(sheet_idx) filter (where upper(sheet) like '%KPI%') as drivers_idx
from sheet_catalog group by dataset_id
"""

DETECT_SHEET_ROLES = SHEET_ROLES

SELECTION_RULES = f"""
select dataset_id, case
    when bool_or(error is not null) then 'unreadable'
    when any_value(r.penetration_idx) is null or any_value(r.drivers_idx) is null then 'missing_sheet'
    when any_value(r.penetration_idx) = any_value(r.drivers_idx) then 'same_sheet' end as rule
from sheet_catalog c join ({SHEET_ROLES}) r using (dataset_id)
group by dataset_id
having rule is not null
"""

CLASSIFIED_CELLS = f"""
select *,
  case when number is not null and not isnan(number) then 'number'
       when number is not null then 'missing'
       when text is null or text in ({_MISSING}) then 'missing'
       else 'text' end as kind
from sheet_cells
"""

NORMALIZE_MISSING_CELLS = f"""
select dataset_id, sheet_idx, row_idx, col_idx, kind,
  case when kind = 'number' then number end as value,
  case when kind = 'text' then text end as clean_text
from ({CLASSIFIED_CELLS}) c
"""

ROLE_CELLS = f"""
select c.*, r.role from ({CLASSIFIED_CELLS}) c join (
  select dataset_id, penetration_idx as sheet_idx, 'penetration' as role from ({SHEET_ROLES}) a
  where penetration_idx is not null
  union all
  select dataset_id, drivers_idx, 'drivers' from ({SHEET_ROLES}) b where drivers_idx is not null
) r using (dataset_id, sheet_idx)
"""


def _raw(level: int) -> str:
    pen_row = level + 1
    drv = f"when role = 'drivers' and row_idx = {level + 1} then text" if level < 2 else ""
    return (
        f"max(case when text = '' then null when role = 'penetration' and row_idx = {pen_row} then text "
        f"{drv} end) as raw{level}"
    )


def _fill(level: int) -> str:
    starts = " or ".join(f"raw{u} is not null" for u in range(level + 1))
    return f"sum(case when {starts} then 1 else 0 end) over w as seg{level}"


RESOLVE_HEADERS = f"""
with rc as ({ROLE_CELLS}),
grid as (
  select dataset_id, sheet_idx, role, unnest(range(0, max(col_idx) + 1)) as col_idx
  from rc group by dataset_id, sheet_idx, role
),
raw as (
  select dataset_id, sheet_idx, role, col_idx, {", ".join(_raw(i) for i in range(4))}
  from rc where row_idx between 1 and 4 group by dataset_id, sheet_idx, role, col_idx
),
seg as (
  select g.dataset_id, g.sheet_idx, g.role, g.col_idx, {", ".join(f"raw{i}" for i in range(4))},
    {", ".join(_fill(i) for i in range(4))}
  from grid g left join raw r using (dataset_id, sheet_idx, role, col_idx)
  window w as (partition by g.dataset_id, g.sheet_idx, g.role order by g.col_idx
               rows between unbounded preceding and current row)
)
select dataset_id, sheet_idx, role, col_idx,
  {", ".join(f"case when seg{i} = 0 then null else first_value(raw{i}) over (partition by dataset_id, sheet_idx, role, seg{i} order by col_idx) end as h{i}" for i in range(4))}
from seg
"""

MEASURE_COLUMN_LABELS = f"""
with h as (select * from ({RESOLVE_HEADERS}) x where role = 'penetration' and col_idx >= 7),
l as (
  select dataset_id, col_idx, coalesce(h2, h1) as country,
    coalesce(contains(upper(h0), 'YA'), false) as is_change,
    nullif(regexp_extract(h3, '(\\d+)\\s*[Ww]', 1), '')::integer as horizon
  from h
)
select dataset_id, col_idx, country, is_change, horizon,
  case when horizon in (26, 52) then 'pen_' || horizon::varchar || case when is_change then '_vs_ya' else '' end end
    as metric
from l
"""

_TARGETS = " ".join(
    f"when name = '{label} Latest {w} Wks' then '{m}_{w}'"
    for w in (52, 26)
    for m, label in (
        ("value_change", "Value vs YA (Abs Change)"),
        ("due_buyers", "Value due to Buyers YA"),
        ("due_frequency", "Value due to Occasions per Buyer YA"),
        ("due_spend", "Value due to Value per Occasion YA"),
    )
)

NAME_DRIVER_COLUMNS = f"""
with h as (select * from ({RESOLVE_HEADERS}) x where role = 'drivers' and col_idx >= 8),
p as (
  select dataset_id, col_idx, h1,
    trim(case when position('-' in h0) > 0 then substr(h0, 1, position('-' in h0) - 1) else h0 end,
         {_WS_LITERAL}) as period
  from h
),
n as (select dataset_id, col_idx, period, h1 || ' ' || period as name from p)
select dataset_id, col_idx, period, name, case {_TARGETS} end as target from n
"""

SPLIT_DIMENSIONS = f"""
select dataset_id, (row_idx - 5)::bigint as row_id,
  {", ".join(f"max(case when col_idx = {i} and kind <> 'missing' then text end) as {n}" for i, n in enumerate(["people", "currency", "total_panel", "total_outlets", "category", "brand_owner", "brand"]))}
from ({ROLE_CELLS}) c where role = 'penetration' and row_idx >= 5
group by dataset_id, row_idx
"""

UNPIVOT_MEASURES = f"""
with rc as (select * from ({ROLE_CELLS}) c where role = 'penetration' and row_idx >= 5),
rows as (select distinct dataset_id, row_idx from rc),
cols as (select dataset_id, col_idx, country, metric from ({MEASURE_COLUMN_LABELS}) m where metric is not null)
select r.dataset_id, (r.row_idx - 5)::bigint as row_id, k.col_idx, k.country, k.metric,
  case when c.kind = 'number' then c.number end as value,
  case when c.kind = 'text' then c.text end as raw_text
from rows r join cols k using (dataset_id)
left join rc c on c.dataset_id = r.dataset_id and c.row_idx = r.row_idx and c.col_idx = k.col_idx
"""

_DRIVER_TARGET_COLS = f"""
select dataset_id, col_idx, target from ({NAME_DRIVER_COLUMNS}) n where target is not null
"""

STRAY_TEXT = f"""
with rc as ({ROLE_CELLS}),
pen_cols as (select dataset_id, col_idx from ({MEASURE_COLUMN_LABELS}) m where metric is not null),
drv_cols as (select dataset_id, col_idx from ({_DRIVER_TARGET_COLS}) t)
select rc.dataset_id, 'penetration' as role, rc.row_idx, rc.col_idx, rc.text
from rc join pen_cols using (dataset_id, col_idx)
where rc.role = 'penetration' and rc.row_idx >= 5 and rc.kind = 'text'
union all
select rc.dataset_id, 'drivers', rc.row_idx, rc.col_idx, rc.text
from rc join drv_cols using (dataset_id, col_idx)
where rc.role = 'drivers' and rc.row_idx >= 3 and rc.kind = 'text'
"""

# Datasets passing sheet selection, with whether a chosen sheet is too short for its header.
HEADER_DEPTH = f"""
with sel as (
  select distinct dataset_id from sheet_catalog
  where dataset_id not in (select dataset_id from ({SELECTION_RULES}) s)
),
depth as (
  select dataset_id, max(row_idx) filter (where role = 'penetration') as pen_rows,
    max(row_idx) filter (where role = 'drivers') as drv_rows
  from ({ROLE_CELLS}) c group by dataset_id
)
select sel.dataset_id, coalesce(pen_rows, -1) < 4 or coalesce(drv_rows, -1) < 2 as too_short
from sel left join depth using (dataset_id)
"""

HEADER_RULES = f"""
with shape as ({HEADER_DEPTH})
select dataset_id, 'header_too_short' as rule from shape where too_short
union all
select distinct dataset_id, 'stray_text' from ({STRAY_TEXT}) st
where dataset_id in (select dataset_id from shape where not too_short)
"""

QUARANTINE_MEASURE_TEXT = f"""
select * from ({STRAY_TEXT}) st
where dataset_id in (select dataset_id from ({HEADER_DEPTH}) h where not too_short)
"""

_LOADABLE = f"""
select distinct dataset_id from sheet_catalog
where dataset_id not in (select dataset_id from ({SELECTION_RULES}) s)
  and dataset_id not in (select dataset_id from ({HEADER_RULES}) h)
"""

LOAD_PENETRATION = f"""
with rc as (select * from ({ROLE_CELLS}) c where role = 'penetration' and row_idx >= 5
            and dataset_id in ({_LOADABLE})),
cols as (select dataset_id, col_idx, country, metric from ({MEASURE_COLUMN_LABELS}) m
         where metric is not null and country is not null),
v as (
  select rc.dataset_id, rc.row_idx, k.country, k.metric, rc.col_idx, rc.number as value
  from rc join cols k using (dataset_id, col_idx) where rc.kind = 'number'
),
m as (
  select dataset_id, row_idx, country,
    arg_min(value, col_idx) filter (where metric = 'pen_26') as pen_26,
    arg_min(value, col_idx) filter (where metric = 'pen_26_vs_ya') as pen_26_vs_ya,
    arg_min(value, col_idx) filter (where metric = 'pen_52') as pen_52,
    arg_min(value, col_idx) filter (where metric = 'pen_52_vs_ya') as pen_52_vs_ya
  from v group by dataset_id, row_idx, country
),
d as (
  select dataset_id, row_idx,
    {", ".join(f"max(case when col_idx = {i} and kind <> 'missing' then text end) as {n}" for i, n in enumerate(["people", "currency", "total_panel", "total_outlets", "category", "brand_owner", "brand"]))}
  from rc group by dataset_id, row_idx
)
select d.dataset_id, (d.row_idx - 5)::bigint as row_id, people, currency, total_panel, total_outlets,
  category, brand_owner, brand, m.country,
  coalesce(pen_26, 0.0) as pen_26, coalesce(pen_26_vs_ya, 0.0) as pen_26_vs_ya,
  coalesce(pen_52, 0.0) as pen_52, coalesce(pen_52_vs_ya, 0.0) as pen_52_vs_ya
from d join m using (dataset_id, row_idx)
where people is not null and currency is not null and total_panel is not null and total_outlets is not null
  and category is not null and brand_owner is not null and brand is not null
"""

_DRV_MEASURES = [
    f"{m}_{w}" for w in (52, 26) for m in ("value_change", "due_buyers", "due_frequency", "due_spend")
]

LOAD_VALUE_DRIVERS = f"""
with rc as (select * from ({ROLE_CELLS}) c where role = 'drivers'),
keys as (
  select dataset_id, case text when 'Countries' then 'countries' when 'CATEGORY' then 'category'
    else 'brand' end as target, min(col_idx) as col_idx
  from rc where row_idx = 2 and col_idx < 8 and text in ('Countries', 'CATEGORY', 'BRAND')
  group by dataset_id, text
),
placed as (
  select dataset_id, target, min(col_idx) as col_idx from (
    select * from keys union all select dataset_id, target, col_idx from ({_DRIVER_TARGET_COLS}) t
  ) u group by dataset_id, target
),
complete as (
  select dataset_id from placed group by dataset_id having count(*) = 11
  intersect select dataset_id from ({_LOADABLE}) l
),
data as (
  select rc.*, p.target from rc left join placed p using (dataset_id, col_idx)
  where rc.row_idx >= 3 and rc.dataset_id in (select dataset_id from complete)
)
select dataset_id, (row_idx - 3)::bigint as driver_row_id,
  {", ".join(f"coalesce(max(case when target = '{k}' and kind <> 'missing' then text end), '0') as {k}" for k in ("countries", "category", "brand"))},
  {", ".join(f"coalesce(max(case when target = '{m}' and kind = 'number' then number end), 0.0) as {m}" for m in _DRV_MEASURES)}
from data group by dataset_id, row_idx
"""

DUPLICATE_DRIVER_KEYS = f"""
select dataset_id, countries, category, brand, count(*)::bigint as n_rows,
  min(driver_row_id) as first_driver_row_id
from ({LOAD_VALUE_DRIVERS}) d group by all having count(*) >= 2
"""

DUPLICATE_SOURCE_ROWS = f"""
with s as (
  select dataset_id, row_idx,
    list_sort(list(struct_pack(col_idx := col_idx, text := text, number := number))) as sig
  from ({ROLE_CELLS}) c where role = 'penetration' and row_idx >= 5
  group by dataset_id, row_idx
)
select dataset_id, (min(row_idx) - 5)::bigint as first_row_id, count(*)::bigint as n_rows
from s group by dataset_id, sig having count(*) >= 2
"""

HEADER_LAYOUT_PROFILE = f"""
with sel as (
  select distinct dataset_id from sheet_catalog
  where dataset_id not in (select dataset_id from ({SELECTION_RULES}) s)
),
lab as (select * from ({MEASURE_COLUMN_LABELS}) m),
c as (
  select dataset_id, count(distinct country) filter (where metric is not null) as n_countries,
    count(*) filter (where metric is not null) as n_metric_columns,
    count(*) filter (where metric is null) as n_ignored_columns
  from lab group by dataset_id
),
p as (
  select dataset_id, arg_min(h1, col_idx) as parent from ({RESOLVE_HEADERS}) h
  where role = 'penetration' and col_idx >= 7 group by dataset_id
),
r as (
  select dataset_id, count(distinct row_idx) as n_data_rows from ({ROLE_CELLS}) rc
  where role = 'penetration' and row_idx >= 5 group by dataset_id
)
select sel.dataset_id, coalesce(n_countries, 0)::bigint as n_countries,
  coalesce(n_metric_columns, 0)::bigint as n_metric_columns,
  coalesce(n_ignored_columns, 0)::bigint as n_ignored_columns,
  coalesce(n_data_rows, 0)::bigint as n_data_rows, parent
from sel left join c using (dataset_id) left join r using (dataset_id) left join p using (dataset_id)
"""


NO_OWNER_RULES = f"""
select dataset_id, 'no_owner' as rule from ({_LOADABLE}) l
where dataset_id not in (select dataset_id from ({LOAD_PENETRATION}) p)
"""

VALIDATION_RULES = f"""
select * from ({SELECTION_RULES}) a union all select * from ({HEADER_RULES}) b
union all select * from ({NO_OWNER_RULES}) c
"""

_VALID = f"""
select distinct dataset_id from sheet_catalog
where dataset_id not in (select dataset_id from ({VALIDATION_RULES}) v)
"""

# The workbook reports are the table reports over the valid workbooks' tidy rows.
AS_TABLES = (
    "with brand_penetration as ("
    + f"select * from ({LOAD_PENETRATION}) p where dataset_id in ({_VALID})"
    + "), brand_drivers as ("
    + f"select * from ({LOAD_VALUE_DRIVERS}) d where dataset_id in ({_VALID})"
    + ") "
)

WORKBOOK_PRIORITY_REPORT = AS_TABLES + f"select * from ({table_sql.TABLE_PRIORITY_REPORT}) q"

WORKBOOK_RISK_REPORT = AS_TABLES + f"select * from ({table_sql.TABLE_RISK_REPORT}) q"

_PEN_COLS = (
    "dataset_id, row_id, people, currency, total_panel, total_outlets, category, brand_owner, brand, "
    "country, pen_26, pen_26_vs_ya, pen_52, pen_52_vs_ya"
)

REQUEST_RESOLUTION = table_sql.resolved_requests(
    f"select {_PEN_COLS} from ({table_sql.INGESTED_PENETRATION}) a where status = 'ok' "
    f"union all select {_PEN_COLS} from ({LOAD_PENETRATION}) b"
)

BATCH_BRAND_REPORTS = AS_TABLES + f"""
select c.dataset_id,
  case when c.dataset_id in (select dataset_id from ({_VALID}) v) then 'ok' else 'held_back' end as status,
  coalesce(p.n, 0)::bigint as priority_rows, coalesce(r.n, 0)::bigint as risk_rows
from (select distinct dataset_id from sheet_catalog) c
left join (select dataset_id, count(*) as n from ({table_sql.TABLE_PRIORITY_REPORT}) x group by 1) p
  using (dataset_id)
left join (select dataset_id, count(*) as n from ({table_sql.with_owner(table_sql.RISK_REPORT, None)}) y
           group by 1) r using (dataset_id)
"""

# A first incremental run: the changed workbooks of the upload log, with their batch outcome.
INCREMENTAL_WORKBOOK_REFRESH = f"""
select ch.dataset_id, ch.digest, b.status, b.priority_rows, b.risk_rows
from ({upload_sql.CHANGED_WORKBOOKS}) ch join ({BATCH_BRAND_REPORTS}) b using (dataset_id)
"""

# Reports refreshed from the upload stream: the batch outcome of logged, decoded workbooks.
STREAMING_REPORT_REFRESH = f"""
select * from ({BATCH_BRAND_REPORTS}) b where dataset_id in (select dataset_id from workbook_uploads)
"""
