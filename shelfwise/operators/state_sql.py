"""Plain SQL (DuckDB dialect) stating what each state job returns.

These statements are brute force on purpose (correlated counts and range
joins): they state the rules plainly and serve as the test oracle for the
Spark plans, which compute the same answers with running sums.  The
default instant T is 2015-11-25 00:00.
"""

_T = "timestamp '2015-11-25 00:00:00'"

OPEN_LOANS_SQL = f"""
select distinct on (loan_id) * from loans
where loan_start <= {_T} and (loan_end is null or loan_end > {_T})
"""

OPEN_HOLDS_SQL = f"""
select * from queues where queue_start <= {_T} and (queue_end is null or queue_end > {_T})
"""

LOANS_AS_OF_SQL = f"""
select loan_id, book_id, user_id, queue_id, loan_start, loan_due,
  case when loan_end <= {_T} then loan_end end as loan_end
from loans where loan_start <= {_T}
"""

HOLDS_AS_OF_SQL = f"""
select queue_id, queue_start, case when queue_end <= {_T} then queue_end end as queue_end, user_id, book_id
from queues where queue_start <= {_T}
"""

USER_STANDING_SQL = f"""
with l as (
  select user_id, count(distinct loan_id) as n from loans
  where loan_start <= {_T} and (loan_end is null or loan_end > {_T}) group by user_id
),
h as (
  select user_id, count(distinct queue_id) as n from queues
  where queue_start <= {_T} and (queue_end is null or queue_end > {_T}) group by user_id
),
s as (
  select u.user_id, coalesce(l.n, 0)::bigint as n_loans, coalesce(h.n, 0)::bigint as n_holds
  from users u left join l using (user_id) left join h using (user_id)
)
select user_id, n_loans, n_holds, n_loans < 2 as can_borrow,
  n_holds < 2 and n_loans < 2 and n_holds + n_loans < 2 as can_request
from s
"""

BOOK_AVAILABILITY_SQL = f"""
with o as (
  select book_id, count(distinct loan_id) as n from loans
  where loan_start <= {_T} and (loan_end is null or loan_end > {_T}) group by book_id
)
select b.book_id, b.total_quantity, coalesce(o.n, 0)::bigint as on_loan,
  (b.total_quantity - coalesce(o.n, 0))::bigint as available
from books b left join o using (book_id)
"""

NEXT_IN_LINE_SQL = f"""
with l as (
  select user_id, count(distinct loan_id) as n from loans
  where loan_start <= {_T} and (loan_end is null or loan_end > {_T}) group by user_id
),
e as (
  select q.* from queues q left join l using (user_id)
  where q.queue_start <= {_T} and (q.queue_end is null or q.queue_end > {_T}) and coalesce(l.n, 0) < 2
),
r as (select *, row_number() over (partition by book_id order by queue_start, queue_id) as rk from e)
select book_id, queue_id, user_id from r where rk = 1
"""

CLASSIFY_REQUESTS_SQL = """
with d as (select distinct on (loan_id) * from loans),
ul as (
  select r.request_id, count(distinct d.loan_id) as n from requests r join d on d.user_id = r.user_id
  where d.loan_start < r.request_ts and (d.loan_end is null or d.loan_end >= r.request_ts)
  group by r.request_id
),
uh as (
  select r.request_id, count(distinct q.queue_id) as n from requests r join queues q on q.user_id = r.user_id
  where q.queue_start < r.request_ts and (q.queue_end is null or q.queue_end >= r.request_ts)
  group by r.request_id
),
bl as (
  select r.request_id, count(distinct d.loan_id) as n from requests r join d on d.book_id = r.book_id
  where d.loan_start < r.request_ts and (d.loan_end is null or d.loan_end >= r.request_ts)
  group by r.request_id
),
s as (
  select r.request_id, coalesce(ul.n, 0) as n_loans, coalesce(uh.n, 0) as n_holds,
    b.total_quantity - coalesce(bl.n, 0) as available
  from requests r left join ul using (request_id) left join uh using (request_id)
    left join bl using (request_id) left join books b on b.book_id = r.book_id
)
select request_id,
  case when not (n_holds < 2 and n_loans < 2 and n_holds + n_loans < 2) then 'cancelled'
       when available is null then null
       when available <= 0 then 'queued'
       else 'loaned' end as status
from s
"""

REQUEST_OUTCOMES_MONTHLY_SQL = f"""
with c as ({CLASSIFY_REQUESTS_SQL}),
m as (select strftime(r.request_ts, '%Y-%m') as month, c.status from requests r join c using (request_id))
select month, count(*)::bigint as n_requests,
  count(*) filter (where status = 'loaned')::bigint as n_loaned,
  count(*) filter (where status = 'queued')::bigint as n_queued,
  count(*) filter (where status = 'cancelled')::bigint as n_cancelled,
  (count(*) filter (where status = 'cancelled') / count(*))::double as cancel_rate
from m group by month
"""

STOCK_LEDGER_SQL = """
with d as (select distinct on (loan_id) * from loans),
i as (
  select book_id, loan_start as ts from d where book_id is not null
  union select book_id, loan_end from d where loan_end is not null and book_id is not null
),
lv as (
  select i.book_id, i.ts,
    (count(*) filter (where d.loan_start <= i.ts) - count(*) filter (where d.loan_end <= i.ts))::bigint as on_loan
  from i join d on d.book_id = i.book_id group by i.book_id, i.ts
)
select lv.book_id, lv.ts, lv.on_loan, (b.total_quantity - lv.on_loan)::bigint as available
from lv left join books b using (book_id)
"""

PEAK_CONCURRENT_LOANS_SQL = f"""
with led as ({STOCK_LEDGER_SQL}),
p as (select book_id, max(on_loan) as peak from led group by book_id),
f as (select led.book_id, p.peak, min(led.ts) as first_peak_ts from led join p using (book_id)
      where led.on_loan = p.peak group by led.book_id, p.peak)
select f.book_id, f.peak::bigint as peak_on_loan, f.first_peak_ts, b.total_quantity,
  f.peak > b.total_quantity as oversold
from f left join books b using (book_id)
"""

AUDIT_LIMITS_SQL = """
with d as (select distinct on (loan_id) * from loans),
iv as (
  select 'loan' as k, book_id, user_id, loan_start as s, loan_end as e from d
  union all select 'hold', book_id, user_id, queue_start, queue_end from queues
),
bi as (
  select distinct iv.book_id, t.ts from iv, (select iv.s as ts union all select iv.e) t
  where iv.k = 'loan' and t.ts is not null and iv.book_id in (select book_id from books)
),
bl as (
  select bi.book_id, bi.ts,
    count(*) filter (where iv.s <= bi.ts) - count(*) filter (where iv.e <= bi.ts) as level
  from bi join iv on iv.book_id = bi.book_id and iv.k = 'loan' group by bi.book_id, bi.ts
),
ui as (
  select distinct iv.user_id, t.ts from iv, (select iv.s as ts union all select iv.e) t
  where t.ts is not null and iv.user_id in (select user_id from users)
),
ul as (
  select ui.user_id, ui.ts,
    count(*) filter (where iv.k = 'loan' and iv.s <= ui.ts) - count(*) filter (where iv.k = 'loan' and iv.e <= ui.ts) as nl,
    count(*) filter (where iv.k = 'hold' and iv.s <= ui.ts) - count(*) filter (where iv.k = 'hold' and iv.e <= ui.ts) as nh
  from ui join iv on iv.user_id = ui.user_id
  group by ui.user_id, ui.ts
),
lv as (
  select 'oversold' as rule, bl.book_id as entity_id, bl.ts, bl.level, b.total_quantity as lim
  from bl join books b using (book_id)
  union all select 'loan_limit', user_id, ts, nl, 2 from ul
  union all select 'hold_limit', user_id, ts, nh, 2 from ul
  union all select 'combined_limit', user_id, ts, nl + nh, 2 from ul
)
select rule, entity_id, min(ts) filter (where level > lim) as first_ts, max(level)::bigint as peak
from lv group by rule, entity_id having count(*) filter (where level > lim) > 0
"""

AUDIT_HANDOFFS_SQL = """
with d as (select distinct on (loan_id) * from loans),
f as (select * from d where queue_id is not null)
select f.loan_id, 'hold_mismatch' as rule from f left join queues q using (queue_id)
where q.queue_id is null or q.user_id is distinct from f.user_id or q.book_id is distinct from f.book_id
  or q.queue_end is null or q.queue_end <> f.loan_start
  or f.user_id is null
union all
select f.loan_id, 'no_return' from f
where not exists (select 1 from d p where p.book_id = f.book_id and p.loan_end = f.loan_start and p.loan_id <> f.loan_id)
"""

AUDIT_HOLD_ORDER_SQL = """
select h.book_id, h.queue_id from queues h
where exists (
  select 1 from queues l
  where l.book_id = h.book_id and (l.queue_start > h.queue_start or (l.queue_start = h.queue_start and l.queue_id > h.queue_id))
    and l.queue_end is not null and (h.queue_end is null or l.queue_end < h.queue_end)
)
"""

RECONCILE_CLOSEOUT_SQL = """
select distinct 'book_short' as rule, book_id as entity_id from loans where loan_end is null
union all select 'open_hold', queue_id from queues where queue_end is null
union all select 'open_loan', loan_id from (select distinct loan_id from loans where loan_end is null)
"""

HOLD_OUTCOMES_SQL = """
with s as (select queue_id, min(loan_id) as loan_id from loans where queue_id is not null group by queue_id)
select q.queue_id, q.book_id,
  case when s.loan_id is not null then 'served' when q.queue_end is null then 'waiting' else 'ended_unserved' end
    as outcome,
  s.loan_id
from queues q left join s using (queue_id)
"""

WITH_LOAN_DUE_SQL = "select loan_id, loan_start, loan_start + interval 14 day as loan_due from loans"

WITH_DURATIONS_SQL = """
select loan_id, book_id, user_id, epoch_us(loan_end) - epoch_us(loan_start) as duration_us
from (select distinct on (loan_id) * from loans)
"""

HANDOFF_CHAINS_SQL = """
with recursive d as (select distinct on (loan_id) * from loans),
par as (
  select f.loan_id, min(p.loan_id) as parent from d f join d p
    on p.book_id = f.book_id and p.loan_end = f.loan_start and p.loan_start < f.loan_start
  where f.queue_id is not null group by f.loan_id
),
walk(loan_id, cur, depth) as (
  select loan_id, loan_id, 0 from d
  union all
  select w.loan_id, par.parent, w.depth + 1 from walk w join par on par.loan_id = w.cur
)
select loan_id, arg_max(cur, depth) as root_loan_id, max(depth)::bigint as depth from walk group by loan_id
"""

CO_BORROW_COMPONENTS_SQL = """
with recursive e as (select distinct user_id, book_id from loans where user_id is not null and book_id is not null),
bb as (select distinct a.book_id as a, b.book_id as b from e a join e b using (user_id)),
reach(a, b) as (
  select a, b from bb
  union
  select r.a, bb.b from reach r join bb on bb.a = r.b
),
c as (select a as book_id, min(b) as component_id from reach group by a)
select book_id, component_id, (count(*) over (partition by component_id))::bigint as component_size from c
"""

BRANCH_REBALANCE_CANDIDATES_SQL = f"""
with o as (
  select book_id, count(distinct loan_id) as n from loans
  where loan_start <= {_T} and (loan_end is null or loan_end > {_T}) group by book_id
),
w as (
  select book_id, count(distinct queue_id) as n from queues
  where queue_start <= {_T} and (queue_end is null or queue_end > {_T}) group by book_id
),
b as (
  select b.book_id, b.title, b.library_id, b.total_quantity - coalesce(o.n, 0) as available,
    coalesce(w.n, 0) as waiting
  from books b left join o using (book_id) left join w using (book_id)
),
t as (
  select title, count(*) as n_books,
    count(distinct library_id) filter (where available > 0) as idle_branches,
    sum(case when available > 0 then available else 0 end) as idle_copies,
    count(distinct library_id) filter (where waiting > 0) as waiting_branches,
    sum(waiting) as waiting_holds,
    count(distinct library_id) filter (where available > 0 or waiting > 0) as involved_branches
  from b group by title
)
select title, n_books::bigint as n_books, idle_branches::bigint as idle_branches, idle_copies::bigint as idle_copies,
  waiting_branches::bigint as waiting_branches, waiting_holds::bigint as waiting_holds
from t where idle_branches > 0 and waiting_branches > 0 and involved_branches > 1
"""

REQUEST_WAIT_TO_LOAN_SQL = """
with h as (
  select distinct on (r.request_id) r.request_id, r.request_ts, q.queue_id, q.user_id, q.book_id
  from requests r join queues q on q.user_id = r.user_id and q.book_id = r.book_id
    and q.queue_start between r.request_ts - interval 1 minute and r.request_ts
  order by r.request_id, q.queue_start desc, q.queue_id
),
l as (
  select distinct on (queue_id, user_id, book_id) * from loans where queue_id is not null
  order by queue_id, user_id, book_id, loan_start, loan_id
)
select h.request_id, strftime(h.request_ts, '%Y-%m') as month, h.queue_id, l.loan_id,
  epoch_us(l.loan_start) - epoch_us(h.request_ts) as wait_us
from h left join l on l.queue_id = h.queue_id and l.user_id = h.user_id and l.book_id = h.book_id
"""

STOCK_OUT_PERIODS_SQL = f"""
with led as ({STOCK_LEDGER_SQL}),
f as (
  select book_id, ts, available <= 0 as is_out, lag(available <= 0, 1, false) over (partition by book_id order by ts) as was_out
  from led join books using (book_id) where total_quantity >= 1
),
p as (select book_id, ts, is_out, lead(ts) over (partition by book_id order by ts) as out_until from f where is_out <> was_out)
select book_id, ts as out_from, out_until,
  (select count(*) from requests r where r.book_id = p.book_id and r.request_ts > p.ts and (p.out_until is null or r.request_ts <= p.out_until)) as n_requests
from p where is_out
"""

HOLD_READY_DATES_SQL = f"""
with h as (
  select queue_id, user_id, book_id, row_number() over (partition by book_id order by queue_start, queue_id) as place
  from queues where queue_start <= {_T} and (queue_end is null or queue_end > {_T})
),
o as (
  select distinct on (loan_id) book_id, greatest(loan_due, {_T}) as back
  from loans where loan_start <= {_T} and (loan_end is null or loan_end > {_T})
),
free as (
  select book_id, unnest(generate_series(1, total_quantity - coalesce(n, 0))) as i
  from books left join (select book_id, count(*) as n from o group by book_id) using (book_id)
),
copies as (select book_id, back from o union all select book_id, {_T} from free),
c as (
  select book_id, back, row_number() over (partition by book_id order by back) as copy from copies
),
m as (select book_id, count(*) as m from copies group by book_id)
select queue_id, user_id, h.book_id, place, back + to_days(cast(14 * ((place - 1) // m.m) as integer)) as ready_by
from h left join m on h.book_id = m.book_id left join c on h.book_id = c.book_id and copy = 1 + (place - 1) % m.m
"""
