"""Expected results of the version jobs as SQL: the workbook queries over cells keyed by version."""

from __future__ import annotations

from brandpulse.plans import table_sql, workbook_sql

VERSIONS = """
select dataset_id, digest, last.uploaded_at as uploaded_at,
  row_number() over (partition by dataset_id order by last) - 1 as version,
  row_number() over (partition by dataset_id order by last desc) = 1 as is_last
from (select dataset_id, digest, max({'uploaded_at': uploaded_at, 'upload_id': upload_id}) as last
      from workbook_uploads group by 1, 2) d
"""

# The workbook queries read these in place of the tables of the same names.
_KEYED = f"""
with versions as materialized ({VERSIONS}),
all_cells as materialized (
  select digest || ' ' || dataset_id as dataset_id, sheet, sheet_idx, row_idx, col_idx, text, number
  from sheet_cells join versions using (dataset_id) where is_last
  union all
  select digest || ' ' || dataset_id, sheet, sheet_idx, row_idx, col_idx, text, number
  from earlier_sheet_cells join versions using (dataset_id, digest) where not is_last),
kept as materialized (
  select v.*, digest || ' ' || dataset_id as key from versions v
  where digest || ' ' || dataset_id in (select dataset_id from all_cells)),
reports as materialized (
  with sheet_cells as (select * from all_cells),
  sheet_catalog as (select distinct dataset_id, sheet_idx, sheet, null::varchar as error from all_cells)
  select * from ({{inner}}) q)
"""


def _over_versions(inner: str) -> str:
    return _KEYED.replace("{inner}", inner)


_VALIDATION = f"select dataset_id as key, rule from ({workbook_sql.VALIDATION_RULES}) v"
_PRIORITY = f"select * from ({workbook_sql.WORKBOOK_PRIORITY_REPORT}) p"
_RISKS = workbook_sql.AS_TABLES + f"select * from ({table_sql.RISK_REPORT_ALL_OWNERS}) r"
_SCORED = workbook_sql.AS_TABLES + f"select * from ({table_sql.SCORED_PENETRATION}) s"

WORKBOOK_VERSION_BACKFILL = _over_versions(
    f"""
select c.key, coalesce(v.rule, 'ok') as status, coalesce(p.n, 0) as priority_rows, coalesce(r.n, 0) as risk_rows
from (select distinct dataset_id as key from sheet_cells) c
left join ({_VALIDATION}) v using (key)
left join (select dataset_id as key, count(*) as n from ({_PRIORITY}) a group by 1) p using (key)
left join (select dataset_id as key, count(*) as n from ({_RISKS}) b group by 1) r using (key)
"""
) + "select dataset_id, digest, version, uploaded_at, status, priority_rows, risk_rows from kept join reports using (key)"

OPPORTUNITY_HISTORY = _over_versions(_SCORED) + """
, seen as (select k.dataset_id, category, brand, country, version, bool_or(top_opportunity) as top
           from reports r join kept k on r.dataset_id = k.key group by all)
select dataset_id, category, brand, country, count(*) as n_versions, count_if(top) as n_top,
  min(version) filter (top) as first_top, max(version) filter (top) as last_top,
  max(version) filter (top) = max(newest) as still_top
from seen join (select dataset_id, max(version) as newest from kept group by 1) n using (dataset_id)
group by dataset_id, category, brand, country having count_if(top) > 0
"""

REPORT_VERSION_DIFF = _over_versions(
    f"""
select dataset_id as key, 'priority' as report, category, brand, country, to_json(p)::varchar as row
from (select * exclude (position) from ({_PRIORITY}) a) p
union all
select dataset_id, 'risk', category, brand, country, to_json(r)::varchar
from (select * exclude (row_id) from ({_RISKS}) b) r
"""
) + """
, pairs as (select dataset_id, key as to_key, digest as to_digest, lag(key) over w as from_key, lag(digest) over w as from_digest
            from kept window w as (partition by dataset_id order by version)),
grouped as (select key, report, category, brand, country, count(*) as n,
              list_sort(list(replace(row, key, ''))) as rows from reports group by all),
sides as (select p.*, report, category, brand, country, 0 as side, n, rows from pairs p join grouped on key = from_key
          union all
          select p.*, report, category, brand, country, 1, n, rows from pairs p join grouped on key = to_key
          where from_key is not null)
select dataset_id, from_digest, to_digest, report, category, brand, country,
  case when count(*) = 2 then 'changed' when max(side) = 1 then 'new' else 'dropped' end as change,
  coalesce(sum(n) filter (side = 0), 0)::bigint as rows_before, coalesce(sum(n) filter (side = 1), 0)::bigint as rows_after
from sides group by dataset_id, from_digest, to_digest, report, category, brand, country
having count(*) = 1 or min(rows) <> max(rows)
"""

_SHARED = "currency, category, brand_owner, brand, country, pen_26, pen_26_vs_ya, pen_52, pen_52_vs_ya"

CURRENT_REPORTS = _over_versions(
    f"""
select dataset_id as key, 'priority' as report, position, {_SHARED}, value_change_52, value_change_26, null as risk from ({_PRIORITY}) a
union all
select dataset_id, 'risk', null, {_SHARED}, null, null, risk from ({_RISKS}) b
"""
) + f"""
select dataset_id, digest, report, position, {_SHARED}, value_change_52, value_change_26, risk
from kept join reports using (key)
where version = (select max(k.version) from kept k where k.dataset_id = kept.dataset_id)
"""
