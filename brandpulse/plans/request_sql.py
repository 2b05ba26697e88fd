"""Expected-result SQL (DuckDB dialect) of the job that answers all report requests.

``sheet_cells`` and ``sheet_catalog`` must also hold what the workbook files decode to, and no
workbook may come both ways.
"""

from __future__ import annotations

from brandpulse import schema as s
from brandpulse.plans import table_sql, workbook_sql

_PEN = ", ".join(s.PEN_COLS)

REQUEST_BATCH_RUN = f"""
with valid as ({workbook_sql.VALIDATION_RULES}),
asked as (
  select r.*, case when dataset_id in (select dataset_id from brand_penetration) then 'table'
    when dataset_id in (select dataset_id from workbook_files) then 'file'
    when dataset_id in (select dataset_id from sheet_catalog) then 'workbook' end as source
  from owner_requests r
),
u as (
  select 'table' as kind, {_PEN} from ({table_sql.INGEST_PENETRATION_TABLE}) i where status = 'ok'
  union all select 'sheets', {_PEN} from ({workbook_sql.LOAD_PENETRATION}) p
),
d as (
  select kind, dataset_id, countries as country, category, brand, count(*) as n from (
    select 'table' as kind, dataset_id, countries, category, brand from ({table_sql.INGEST_DRIVER_TABLE}) a
    union all select 'sheets', dataset_id, countries, category, brand from ({workbook_sql.LOAD_VALUE_DRIVERS}) b
  ) x group by all
),
o as (
  select a.*, if(source = 'table', 'table', 'sheets') as kind, v.rule,
    coalesce(tangible_threshold, 2.0) as t, coalesce(growing_threshold, 0.2) as g
  from asked a left join valid v on a.dataset_id = v.dataset_id and a.source <> 'table'
),
st as (
  select o.*, case when source is null then 'unknown_dataset' when rule is not null then rule
    when not exists (select 1 from u where u.kind = o.kind and u.dataset_id = o.dataset_id) then 'no_data'
    when t < 0 or g < 0 then 'negative_threshold' else 'ok' end as status
  from o
),
named as (
  select st.*, case when status = 'ok' then coalesce(
    (select min(brand_owner) from u where u.kind = st.kind and u.dataset_id = st.dataset_id and u.brand_owner = st.owner),
    (select min(brand_owner) from u where u.kind = st.kind and u.dataset_id = st.dataset_id)) end as chosen
  from st
)
select n.request_id, n.dataset_id, n.source, n.status, n.chosen as owner,
  coalesce(sum(coalesce(d.n, 1)) filter (where pen_52 > t and pen_26_vs_ya > g and pen_26_vs_ya > pen_52_vs_ya), 0)::bigint as priority_rows,
  count(*) filter (where u.brand_owner = n.chosen and pen_52_vs_ya <> 0 and pen_26_vs_ya < pen_52_vs_ya)::bigint as risk_rows
from named n
left join u on n.status = 'ok' and u.kind = n.kind and u.dataset_id = n.dataset_id
left join d on d.kind = u.kind and d.dataset_id = u.dataset_id and d.country = u.country and d.category = u.category and d.brand = u.brand
group by all
"""
