"""Expected-result SQL (DuckDB dialect) for the upload-log jobs, over ``workbook_uploads``,
``ingest_log`` and ``workbook_files`` registered as views."""

LATEST_UPLOADS = """
with u as (select distinct * from workbook_uploads),
c as (select dataset_id, count(distinct upload_id)::bigint as n_uploads,
        count(distinct digest)::bigint as n_versions from u group by dataset_id),
b as (select dataset_id, upload_id, digest, uploaded_at from u
      qualify row_number() over (partition by dataset_id order by uploaded_at desc, upload_id desc) = 1)
select b.dataset_id, b.upload_id, b.digest, b.uploaded_at, c.n_uploads, c.n_versions
from b join c using (dataset_id)
"""

CHANGED_WORKBOOKS = f"""
with cur as ({LATEST_UPLOADS}),
prev as (select dataset_id, digest as previous_digest from ingest_log where status = 'ok'
         qualify row_number() over (partition by dataset_id order by ingested_at desc, digest desc) = 1)
select cur.dataset_id, cur.digest, prev.previous_digest, cur.uploaded_at
from cur left join prev using (dataset_id)
where prev.previous_digest is null or cur.digest <> prev.previous_digest
"""

CLEAN_UPLOAD_LOG = """
select distinct upload_id, dataset_id, file_name, digest, size_bytes, uploaded_at, received_at,
  uploaded_by,
  ((epoch_us(received_at) - epoch_us(uploaded_at)) // 1000000
    + case when epoch_us(received_at) < epoch_us(uploaded_at)
             and (epoch_us(received_at) - epoch_us(uploaded_at)) % 1000000 <> 0 then 1 else 0 end
  )::bigint as delay_seconds
from workbook_uploads
"""

LATE_UPLOAD_REPORT = f"""
with u as ({CLEAN_UPLOAD_LOG})
select a.upload_id, a.dataset_id, a.uploaded_at, a.received_at, a.delay_seconds,
  exists (select 1 from u b where b.dataset_id = a.dataset_id and b.uploaded_at > a.uploaded_at
          and b.received_at < a.received_at) as out_of_order
from u a
where epoch_us(a.received_at) - epoch_us(a.uploaded_at) > 3600000000
   or exists (select 1 from u b where b.dataset_id = a.dataset_id and b.uploaded_at > a.uploaded_at
              and b.received_at < a.received_at)
"""

CONTENT_CHANGES = """
with u as (select distinct * from workbook_uploads),
l as (select *, lag(digest) over (partition by dataset_id order by uploaded_at, upload_id)
        as previous_digest from u)
select upload_id, dataset_id, digest, previous_digest, uploaded_at from l
where previous_digest is null or digest <> previous_digest
"""

UPLOAD_ACTIVITY = f"""
with u as (select distinct * from workbook_uploads),
ch as (select upload_id from ({CONTENT_CHANGES}) c)
select date_trunc('day', uploaded_at) as window_start,
  count(distinct upload_id)::bigint as n_uploads,
  count(distinct dataset_id)::bigint as n_datasets,
  count(*) filter (where upload_id in (select upload_id from ch))::bigint as n_changes,
  count(*) filter (where epoch_us(received_at) - epoch_us(uploaded_at) > 3600000000)::bigint as n_late,
  sum(size_bytes)::bigint as total_bytes
from u group by 1
"""

FINGERPRINT_WORKBOOKS = """
select dataset_id, md5(content) as digest, substr(md5(content), 1, 8) as short_digest,
  octet_length(content)::bigint as length
from workbook_files
"""
