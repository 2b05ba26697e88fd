"""Expected-result SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a query over the delivered tables registered as views
under their own names (``brand_penetration``, ``brand_drivers``,
``owner_requests``). Tests run them with DuckDB and compare with the Spark
jobs. Owner-dependent queries name the owner under review per dataset
through an ``{owners}`` table (fill it with :func:`with_owner`).
"""

from __future__ import annotations

_PEN = "people, currency, total_panel, total_outlets, category, brand_owner, brand"
_MEAS = ["pen_26", "pen_26_vs_ya", "pen_52", "pen_52_vs_ya"]
_DRV = [
    f"{m}_{w}"
    for w in (52, 26)
    for m in ("value_change", "due_buyers", "due_frequency", "due_spend")
]

# Penetration rows with NaN read as NULL and a status per row.
INGESTED_PENETRATION = f"""
with n as (
  select dataset_id, row_id, {_PEN}, country,
    {", ".join(f"case when isnan({m}) then null else {m} end as {m}" for m in _MEAS)}
  from brand_penetration
), st as (
  select *, case
    when people is null or currency is null or total_panel is null or total_outlets is null
      or category is null or brand_owner is null or brand is null then 'blank_dimension'
    when {" and ".join(f"{m} is null" for m in _MEAS)} then 'no_measures'
    else 'ok' end as status
  from n
)
select dataset_id, row_id, {_PEN}, country,
  {", ".join(f"case when status = 'ok' then coalesce({m}, 0.0) else {m} end as {m}" for m in _MEAS)},
  status
from st
"""

SCORED_PENETRATION = f"""
select dataset_id, row_id, {_PEN}, country, {", ".join(_MEAS)},
  pen_52 > 2.0::double as tangible,
  pen_26_vs_ya > 0.2::double as growing,
  pen_26_vs_ya > pen_52_vs_ya as accelerating,
  (pen_52 > 2.0::double and pen_26_vs_ya > 0.2::double and pen_26_vs_ya > pen_52_vs_ya)
    as top_opportunity
from ({INGESTED_PENETRATION}) i where status = 'ok'
"""

INGESTED_DRIVERS = f"""
select dataset_id, driver_row_id,
  coalesce(countries, '0') as countries, coalesce(category, '0') as category,
  coalesce(brand, '0') as brand,
  {", ".join(f"coalesce(case when isnan({m}) then null else {m} end, 0.0) as {m}" for m in _DRV)}
from brand_drivers
"""

TOP_OPPORTUNITIES = f"select * from ({SCORED_PENETRATION}) s where top_opportunity"

OPPORTUNITIES_WITH_DRIVERS = f"""
select t.*, d.driver_row_id, {", ".join(f"d.{m}" for m in _DRV)}
from ({TOP_OPPORTUNITIES}) t
left join ({INGESTED_DRIVERS}) d
  on t.dataset_id = d.dataset_id and t.country = d.countries
  and t.category = d.category and t.brand = d.brand
"""


def _share(part: str, total: str) -> str:
    return (
        f"case when {part} is null or {total} is null then null "
        f"when {total} = 0 then case when {part} > 0 then 'inf'::double "
        f"when {part} < 0 then '-inf'::double else null end "
        f"else {part} / {total} * 100.0 end"
    )


_CONTRIB = ", ".join(
    f"{_share(f'due_{d}_{w}', f'value_change_{w}')} as contribution_{d}_{w}"
    for w in (52, 26)
    for d in ("buyers", "frequency", "spend")
)

DRIVER_CONTRIBUTIONS = f"select *, {_CONTRIB} from ({OPPORTUNITIES_WITH_DRIVERS}) o"

RANK_PRIORITY = f"""
select *, (row_number() over (partition by dataset_id order by value_change_26 desc nulls last,
  row_id asc nulls last, country asc nulls last, driver_row_id asc nulls last) - 1)::bigint
  as position
from ({DRIVER_CONTRIBUTIONS}) c
"""

TOP_PRIORITY = f"select * from ({RANK_PRIORITY}) r where position < 5"

_REPORT = (
    "dataset_id, position, currency, category, brand_owner, brand, country, "
    + ", ".join(_MEAS)
    + ", tangible, growing, accelerating, top_opportunity, "
    + ", ".join(_DRV)
    + ", "
    + ", ".join(f"contribution_{d}_{w}" for w in (52, 26) for d in ("buyers", "frequency", "spend"))
)

TABLE_PRIORITY_REPORT = f"select {_REPORT} from ({RANK_PRIORITY}) r"

TOP_PRIORITY_PER_CATEGORY = f"""
select *, (row_number() over (partition by dataset_id, category order by position) - 1)::bigint
  as category_position
from ({TABLE_PRIORITY_REPORT}) p
qualify category_position < 5
"""

DOMINANT_VALUE_DRIVER = "select dataset_id, position, " + ", ".join(
    f"""case when due_buyers_{w} is null then null
      when due_buyers_{w} >= due_frequency_{w} and due_buyers_{w} >= due_spend_{w} then 'buyers'
      when due_frequency_{w} >= due_spend_{w} then 'frequency' else 'spend' end as dominant_{w}"""
    for w in (52, 26)
) + f" from ({TABLE_PRIORITY_REPORT}) p"

_SCORED_COLS = (
    f"dataset_id, row_id, {_PEN}, country, {', '.join(_MEAS)}, "
    "tangible, growing, accelerating, top_opportunity"
)

# Scored rows with the owner under review (``{owners}``: one row per dataset) and its label.
_CLASSIFIED = f"""
select s.*, o.owner as risk_owner,
  case when s.brand_owner is not distinct from o.owner then
    case when pen_52_vs_ya > 0 and pen_26_vs_ya < pen_52_vs_ya then 'Growth Deceleration'
         when pen_52_vs_ya < 0 and pen_26_vs_ya < pen_52_vs_ya then 'Decline Acceleration'
         else 'No' end
  else 'No' end as risk
from ({SCORED_PENETRATION}) s left join ({{owners}}) o on s.dataset_id = o.dataset_id
"""

CLASSIFY_MOMENTUM_RISK = f"select {_SCORED_COLS}, risk from ({_CLASSIFIED}) c"

FILTER_OWNER = f"select {_SCORED_COLS} from ({_CLASSIFIED}) c where brand_owner = risk_owner"

_RISK_COLS = (
    "dataset_id, owner, row_id, currency, category, brand_owner, brand, country, "
    + ", ".join(_MEAS)
    + ", tangible, growing, accelerating, top_opportunity, risk"
)

RISK_REPORT = (
    "select " + _RISK_COLS.replace("owner, row_id", "risk_owner as owner, row_id", 1)
    + f" from ({_CLASSIFIED}) c where risk <> 'No'"
)

RISK_REPORT_ALL_OWNERS = f"""
select {_RISK_COLS} from (
  select *, brand_owner as owner,
    case when pen_52_vs_ya > 0 and pen_26_vs_ya < pen_52_vs_ya then 'Growth Deceleration'
         when pen_52_vs_ya < 0 and pen_26_vs_ya < pen_52_vs_ya then 'Decline Acceleration'
         else 'No' end as risk
  from ({SCORED_PENETRATION}) s where brand_owner is not null
) r where risk <> 'No'
"""

FLAG_COUNTS = " union all ".join(
    f"select dataset_id, '{f}' as flag, {f} as value, count(*)::bigint as n "
    f"from ({SCORED_PENETRATION}) s group by dataset_id, {f}"
    for f in ("tangible", "growing", "accelerating", "top_opportunity")
)

RISK_COUNTS = f"""
select dataset_id, 'all' as scope, risk, count(*)::bigint as n from ({_CLASSIFIED}) c
group by dataset_id, risk
union all
select dataset_id, 'owner' as scope, risk, count(*)::bigint as n from ({_CLASSIFIED}) c
where brand_owner = risk_owner group by dataset_id, risk
"""

DISTINCT_OWNERS = f"""
select dataset_id, brand_owner,
  (row_number() over (partition by dataset_id order by brand_owner) - 1)::bigint as ordinal
from (select distinct dataset_id, brand_owner from ({SCORED_PENETRATION}) s
      where brand_owner is not null) d
"""

RESOLVE_DEFAULT_OWNER = f"""
select dataset_id, owner, source from (
  select dataset_id, brand_owner as owner,
    case when brand_owner = 'PROCTER & GAMBLE' then 1
         when brand_owner = 'PROCTER &amp; GAMBLE' then 2
         when brand_owner = 'PROCTER &amp;amp; GAMBLE' then 3 else 4 end as r,
    case when brand_owner = 'PROCTER & GAMBLE' then 'preferred'
         when brand_owner = 'PROCTER &amp; GAMBLE' then 'escaped'
         when brand_owner = 'PROCTER &amp;amp; GAMBLE' then 'double_escaped' else 'first' end
      as source
  from ({DISTINCT_OWNERS}) o
) c
qualify row_number() over (partition by dataset_id order by r, owner) = 1
"""

THRESHOLD_SENSITIVITY = f"""
with g as (
  select t.v as tangible_threshold, g.v as growing_threshold
  from (values (1.0::double), (2.0::double), (3.0::double), (5.0::double)) t(v),
       (values (0.0::double), (0.1::double), (0.2::double), (0.5::double)) g(v)
), d as (select distinct dataset_id from ({SCORED_PENETRATION}) s)
select d.dataset_id, g.tangible_threshold, g.growing_threshold,
  (select count(*) from ({SCORED_PENETRATION}) s
   where s.dataset_id = d.dataset_id and s.pen_52 > g.tangible_threshold
     and s.pen_26_vs_ya > g.growing_threshold and s.pen_26_vs_ya > s.pen_52_vs_ya)::bigint as n_top
from d, g
"""

CHECK_DRIVER_SUM = " union all ".join(
    f"""select dataset_id, driver_row_id, {w} as horizon, value_change_{w} as value_change,
      due_buyers_{w} + due_frequency_{w} + due_spend_{w} as parts_sum,
      due_buyers_{w} + due_frequency_{w} + due_spend_{w} - value_change_{w} as gap
    from ({INGESTED_DRIVERS}) d
    where abs(due_buyers_{w} + due_frequency_{w} + due_spend_{w} - value_change_{w}) > 0.05::double"""
    for w in (52, 26)
)

OWNER_SCORECARD = f"""
with s as ({SCORED_PENETRATION}),
c as (
  select dataset_id, brand_owner, count(*)::bigint as n_rows,
    count(*) filter (where tangible)::bigint as n_tangible,
    count(*) filter (where growing)::bigint as n_growing,
    count(*) filter (where accelerating)::bigint as n_accelerating,
    count(*) filter (where top_opportunity)::bigint as n_top,
    count(*) filter (where pen_52_vs_ya > 0 and pen_26_vs_ya < pen_52_vs_ya)::bigint
      as n_growth_deceleration,
    count(*) filter (where pen_52_vs_ya < 0 and pen_26_vs_ya < pen_52_vs_ya)::bigint
      as n_decline_acceleration
  from s where brand_owner is not null group by dataset_id, brand_owner
),
v as (
  select dataset_id, brand_owner, sum(value_change_26) as priority_value_change_26
  from ({OPPORTUNITIES_WITH_DRIVERS}) o group by dataset_id, brand_owner
)
select c.*, v.priority_value_change_26 from c
left join v on c.dataset_id = v.dataset_id and c.brand_owner = v.brand_owner
"""

CATEGORY_COUNTRY_MOMENTUM = f"""
with c as (
  select dataset_id, category, country, count(*)::bigint as n_rows,
    count(*) filter (where top_opportunity)::bigint as n_top, avg(pen_52) as mean_pen_52
  from ({SCORED_PENETRATION}) s group by dataset_id, category, country
),
v as (
  select dataset_id, category, country, sum(value_change_26) as top_value_change_26
  from ({OPPORTUNITIES_WITH_DRIVERS}) o group by dataset_id, category, country
)
select c.dataset_id, c.category, c.country, c.n_rows, c.n_top,
  c.n_top::double / c.n_rows as top_share, v.top_value_change_26, c.mean_pen_52
from c left join v on c.dataset_id = v.dataset_id and c.category = v.category
  and c.country = v.country
"""

CROSS_COUNTRY_OPPORTUNITIES = f"""
select dataset_id, category, brand, count(distinct country)::bigint as n_countries,
  list_sort(list(distinct country)) as countries
from ({TOP_OPPORTUNITIES}) t group by dataset_id, category, brand
"""

PREVIEW_ROWS = f"""
select *, (row_number() over (partition by dataset_id order by row_id, country) - 1)::bigint
  as position
from ({SCORED_PENETRATION}) s qualify position < 5
"""

TABLE_SHAPE = f"""
with d as (select dataset_id from brand_penetration union select dataset_id from brand_drivers),
st as (select * from (values ('penetration_in', 14), ('penetration_ok', 14), ('drivers', 13),
  ('top_opportunities', 18), ('priority', 34)) v(stage, n_columns)),
c as (
  select dataset_id, 'penetration_in' as stage, count(*) as n from brand_penetration group by 1
  union all select dataset_id, 'penetration_ok', count(*) from ({SCORED_PENETRATION}) s group by 1
  union all select dataset_id, 'drivers', count(*) from brand_drivers group by 1
  union all select dataset_id, 'top_opportunities', count(*) from ({TOP_OPPORTUNITIES}) t group by 1
  union all select dataset_id, 'priority', count(*) from ({OPPORTUNITIES_WITH_DRIVERS}) o group by 1
)
select d.dataset_id, st.stage, coalesce(c.n, 0)::bigint as n_rows, st.n_columns::integer as n_columns
from d cross join st left join c on c.dataset_id = d.dataset_id and c.stage = st.stage
"""

INGEST_PENETRATION_TABLE = INGESTED_PENETRATION
INGEST_DRIVER_TABLE = INGESTED_DRIVERS
SCORE_OPPORTUNITIES = SCORED_PENETRATION
FILTER_TOP_OPPORTUNITIES = TOP_OPPORTUNITIES


def with_owner(sql: str, owner: str | None) -> str:
    """Fill ``{owners}`` with one owner for every dataset, or each dataset's default owner."""
    if owner is None:
        owners = RESOLVE_DEFAULT_OWNER
    else:
        lit = "'" + owner.replace("'", "''") + "'"
        owners = f"select distinct dataset_id, {lit} as owner from brand_penetration"
    return sql.replace("{owners}", owners)

# Unicode White_Space characters, as stripped from owner names and keys.
_WS = "".join(
    chr(c)
    for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in _WS) + "]"

OWNER_NAME_VARIANTS = f"""
with n as (
  select dataset_id, brand_owner,
    upper(regexp_replace(trim(regexp_replace(brand_owner, '&(amp;)+', '&', 'g'), '{_WS}'),
                         '{_WS_CLASS}+', ' ', 'g')) as normal_owner
  from brand_penetration where brand_owner is not null
)
select dataset_id, normal_owner, list_sort(list(distinct brand_owner)) as variants, count(*)::bigint as n_rows
from n group by dataset_id, normal_owner having count(distinct brand_owner) >= 2
"""

NULL_COUNTS = " union all ".join(
    [
        f"select 'brand_penetration' as table_name, '{c}' as column_name, "
        f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if c in _MEAS else ''})::bigint as n_missing "
        f"from brand_penetration"
        for c in ["dataset_id", "row_id", *_PEN.split(", "), "country", *_MEAS]
    ]
    + [
        f"select 'brand_drivers', '{c}', "
        f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if c in _DRV else ''})::bigint "
        f"from brand_drivers"
        for c in [
            "dataset_id", "driver_row_id", "countries", "market", "channel", "category", "segment",
            "manufacturer", "brand", "sub_brand", *_DRV,
        ]
    ]
)

UNMATCHED_TOP_OPPORTUNITIES = f"""
with near as (
  select distinct dataset_id, lower(trim(countries, '{_WS}')) as c, lower(trim(category, '{_WS}')) as k,
    lower(trim(brand, '{_WS}')) as b
  from ({INGESTED_DRIVERS}) d
)
select o.dataset_id, o.row_id, {", ".join("o." + c for c in _PEN.split(", "))}, o.country,
  {", ".join("o." + m for m in _MEAS)},
  exists (select 1 from near where near.dataset_id = o.dataset_id and near.c = lower(trim(o.country, '{_WS}'))
          and near.k = lower(trim(o.category, '{_WS}')) and near.b = lower(trim(o.brand, '{_WS}'))) as near_match
from ({OPPORTUNITIES_WITH_DRIVERS}) o where o.driver_row_id is null
"""


def resolved_requests(usable_sql: str) -> str:
    """Request resolution against the usable penetration rows given by ``usable_sql``."""
    return f"""
with u as ({usable_sql}),
owners as (select distinct dataset_id, brand_owner from u where brand_owner is not null),
defaults as (
  select dataset_id, brand_owner as owner from owners
  qualify row_number() over (partition by dataset_id order by
    case when brand_owner = 'PROCTER & GAMBLE' then 1 when brand_owner = 'PROCTER &amp; GAMBLE' then 2
         when brand_owner = 'PROCTER &amp;amp; GAMBLE' then 3 else 4 end, brand_owner) = 1
),
st as (
  select r.*, case when r.dataset_id not in (select dataset_id from u) then 'no_data'
    when r.tangible_threshold < 0 or r.growing_threshold < 0 then 'negative_threshold' else 'ok' end as status
  from owner_requests r
)
select st.request_id, st.dataset_id, st.status,
  case when st.status = 'ok' then coalesce(o.brand_owner, d.owner) end as owner,
  coalesce(st.tangible_threshold, 2.0::double) as tangible_threshold,
  coalesce(st.growing_threshold, 0.2::double) as growing_threshold
from st left join owners o on o.dataset_id = st.dataset_id and o.brand_owner = st.owner
left join defaults d on d.dataset_id = st.dataset_id
"""


_USABLE = f"select * from ({INGESTED_PENETRATION}) i where status = 'ok'"


def requested_risks(usable_sql: str) -> str:
    """Risk rows of every resolved request over the usable rows given by ``usable_sql``."""
    return f"""
with u as ({usable_sql}), r as ({resolved_requests(usable_sql)}),
s as (
  select r.request_id, u.*, r.owner,
    u.pen_52 > r.tangible_threshold as tangible, u.pen_26_vs_ya > r.growing_threshold as growing,
    u.pen_26_vs_ya > u.pen_52_vs_ya as accelerating
  from u join r on u.dataset_id = r.dataset_id and u.brand_owner = r.owner where r.status = 'ok'
),
l as (
  select *, tangible and growing and accelerating as top_opportunity,
    case when pen_52_vs_ya > 0 and pen_26_vs_ya < pen_52_vs_ya then 'Growth Deceleration'
         when pen_52_vs_ya < 0 and pen_26_vs_ya < pen_52_vs_ya then 'Decline Acceleration' else 'No' end as risk
  from s
)
select request_id, {_RISK_COLS} from l where risk <> 'No'
"""


TABLE_RISK_REPORT = requested_risks(_USABLE)

PRIORITY_PER_REQUEST = f"""
with u as ({_USABLE}), r as ({resolved_requests(_USABLE)}),
s as (
  select r.request_id, u.*,
    u.pen_52 > r.tangible_threshold as tangible, u.pen_26_vs_ya > r.growing_threshold as growing,
    u.pen_26_vs_ya > u.pen_52_vs_ya as accelerating
  from u join r on u.dataset_id = r.dataset_id where r.status = 'ok'
),
t as (select *, tangible and growing and accelerating as top_opportunity from s),
j as (
  select t.*, d.driver_row_id, {", ".join(f"d.{m}" for m in _DRV)}
  from t left join ({INGESTED_DRIVERS}) d on t.dataset_id = d.dataset_id and t.country = d.countries
    and t.category = d.category and t.brand = d.brand
  where t.top_opportunity
),
c as (select *, {_CONTRIB} from j),
p as (
  select *, (row_number() over (partition by request_id order by value_change_26 desc nulls last,
    row_id asc nulls last, country asc nulls last, driver_row_id asc nulls last) - 1)::bigint as position
  from c
)
select request_id, {_REPORT} from p
"""

REPORT_EXPORT = f"""
select dataset_id, 'priority' as kind, null::bigint as request_id, null::varchar as owner, count(*)::bigint as rows
from ({TABLE_PRIORITY_REPORT}) p group by dataset_id
union all
select dataset_id, 'risks', request_id, any_value(owner), count(*)::bigint
from ({TABLE_RISK_REPORT}) r group by dataset_id, request_id
"""
