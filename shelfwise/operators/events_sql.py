"""Plain SQL (DuckDB dialect) for event conversions and stream results.

The streaming jobs' final tables must equal these batch statements over
the whole log, whatever the arrival order or batch split.
"""

_CLEAN = """
select kind, entity_id,
  arg_min(ts, ingest_ts) as ts, arg_min(user_id, ingest_ts) as user_id, arg_min(book_id, ingest_ts) as book_id,
  arg_min(queue_id, ingest_ts) as queue_id, min(ingest_ts) as ingest_ts
from lending_log
where ts is not null and kind in ('loan_started', 'loan_ended', 'hold_placed', 'hold_ended')
group by kind, entity_id
"""

CIRCULATION_EVENTS_SQL = """
with d as (select distinct on (loan_id) * from loans)
select loan_start as ts, 'loan_started' as kind, loan_id as entity_id, user_id, book_id, queue_id from d
union all
select loan_end, 'loan_ended', loan_id, user_id, book_id, queue_id from d where loan_end is not null
union all
select queue_start, 'hold_placed', queue_id, user_id, book_id, null::bigint from queues
union all
select queue_end, 'hold_ended', queue_id, user_id, book_id, null::bigint from queues where queue_end is not null
"""

CLEAN_LENDING_LOG_SQL = f"""
select ts, kind, entity_id, user_id, book_id, queue_id, ingest_ts from ({_CLEAN})
"""

FOLD_EVENTS_SQL = f"""
with e as ({_CLEAN}),
s as (select * from e where kind = 'loan_started'),
x as (select entity_id, ts from e where kind = 'loan_ended')
select s.entity_id as loan_id, s.book_id, s.user_id, s.queue_id, s.ts as loan_start,
  s.ts + interval 14 day as loan_due, x.ts as loan_end
from s left join x using (entity_id)
"""

UPSERT_LOANS_FROM_LOG_SQL = FOLD_EVENTS_SQL

STREAM_BOOK_AVAILABILITY_SQL = f"""
with e as ({_CLEAN}),
o as (
  select book_id, (count(*) filter (where kind = 'loan_started') - count(*) filter (where kind = 'loan_ended'))::bigint
    as on_loan
  from e where kind in ('loan_started', 'loan_ended') group by book_id
)
select o.book_id, b.total_quantity, o.on_loan, (b.total_quantity - o.on_loan)::bigint as available
from o left join books b using (book_id)
"""

STREAM_USER_STANDING_SQL = f"""
with e as ({_CLEAN}),
c as (
  select user_id,
    (count(*) filter (where kind = 'loan_started') - count(*) filter (where kind = 'loan_ended'))::bigint as n_loans,
    (count(*) filter (where kind = 'hold_placed') - count(*) filter (where kind = 'hold_ended'))::bigint as n_holds
  from e group by user_id
)
select user_id, n_loans, n_holds, n_loans < 2 as can_borrow,
  n_holds < 2 and n_loans < 2 and n_holds + n_loans < 2 as can_request
from c
"""

STREAM_MONTHLY_BOOK_LOANS_SQL = f"""
select strftime(ts, '%Y-%m') as month, book_id, count(*)::bigint as loan_count
from ({_CLEAN}) where kind = 'loan_started' group by 1, 2
"""

STREAM_DAILY_CIRCULATION_SQL = f"""
select ts::date as day, kind, count(*)::bigint as n_events from ({_CLEAN}) group by 1, 2
"""

RECONCILE_LOANS_WITH_LOG_SQL = """
with s as (
  select entity_id as loan_id, max(ts) as loan_start, max(book_id) as book_id, max(user_id) as user_id, max(queue_id) as queue_id
  from lending_log where kind = 'loan_started' group by entity_id having max(ts) is not null
),
x as (select entity_id as loan_id, max(ts) as loan_end from lending_log where kind = 'loan_ended' group by entity_id),
g as (select s.*, s.loan_start + interval 14 day as loan_due, x.loan_end, true as logged from s left join x using (loan_id)),
d as (select distinct on (loan_id) *, true as stored from loans),
b as (
  select loan_id, d.stored, g.logged, unnest([
    case when d.book_id is distinct from g.book_id then 'book_id' end,
    case when d.user_id is distinct from g.user_id then 'user_id' end,
    case when d.queue_id is distinct from g.queue_id then 'queue_id' end,
    case when d.loan_start is distinct from g.loan_start then 'loan_start' end,
    case when d.loan_due is distinct from g.loan_due then 'loan_due' end,
    case when d.loan_end is distinct from g.loan_end then 'loan_end' end]) as difference
  from d join g using (loan_id)
)
select loan_id, difference from b where difference is not null
union all select loan_id, 'only_stored' from d where loan_id not in (select loan_id from g)
union all select loan_id, 'only_in_log' from g where loan_id not in (select loan_id from d)
"""
