"""Plain SQL (DuckDB dialect) stating what each report returns.

Each statement reads the stored tables as views of the same names and is
used by the test suite to check the Spark plans row for row.  Means of
microseconds are exact: a 128-bit sum, then floor((2*sum + n) / (2*n)).
"""

COUNT_LOANS_SQL = "select count(distinct loan_id)::bigint as n from loans"
COUNT_HOLDS_SQL = "select count(distinct queue_id)::bigint as n from queues"
COUNT_USERS_SQL = "select count(distinct user_id)::bigint as n from users"
COUNT_BOOKS_SQL = "select count(distinct book_id)::bigint as n from books"
COUNT_CATEGORIES_SQL = "select count(distinct category_id)::bigint as n from categories"
COUNT_LENDING_DAYS_SQL = "select count(distinct loan_start::date)::bigint as n from loans"
COUNT_AUTHORS_SQL = "select count(distinct author)::bigint as n from books"

TOP_CATEGORIES_SQL = """
with d as (select distinct on (loan_id) * from loans)
select c.category_name, count(*)::bigint as loan_count
from d left join books b using (book_id) left join categories c on c.category_id = b.category_id
group by c.category_name
order by loan_count desc, c.category_name asc nulls last
limit 5
"""

TOP_AUTHORS_SQL = """
with d as (select distinct on (loan_id) * from loans)
select b.author, count(*)::bigint as loan_count
from d left join books b using (book_id)
group by b.author
order by loan_count desc, b.author asc nulls last
limit 5
"""

LOAN_DURATION_STATS_SQL = """
with d as (select distinct on (loan_id) * from loans where loan_end is not null),
x as (select date_diff('day', loan_start::date, loan_end::date) as days from d)
select avg(days)::double as avg_days, min(days)::int as min_days, max(days)::int as max_days from x
"""

LOAN_LENGTH_HISTOGRAM_SQL = """
with d as (select distinct on (loan_id) * from loans where loan_end is not null),
x as (select date_diff('day', loan_start::date, loan_end::date)::int as days from d)
select days, count(*)::bigint as n_loans, (count(*) / sum(count(*)) over ())::double as share
from x group by days
"""

MONTHLY_TOP_BOOK_SQL = """
with d as (select distinct on (loan_id) * from loans),
c as (select strftime(loan_start, '%Y-%m') as month, book_id, count(*) as n from d group by 1, 2),
r as (select *, row_number() over (partition by month order by n desc, book_id desc) as rk from c)
select r.month, b.title, r.n::bigint as loan_count
from r left join books b using (book_id) where rk = 1
"""

MONTHLY_TOP_CATEGORY_SQL = """
with d as (select distinct on (loan_id) * from loans),
c as (
  select strftime(d.loan_start, '%Y-%m') as month, b.category_id, count(*) as n
  from d left join books b using (book_id) group by 1, 2
),
r as (select *, row_number() over (partition by month order by n desc, category_id desc nulls first) as rk from c)
select r.month, cat.category_name, r.n::bigint as loan_count
from r left join categories cat on cat.category_id = r.category_id where rk = 1
"""

LARGEST_CATEGORIES_SQL = """
select c.category_name, count(*)::bigint as book_count
from books b left join categories c using (category_id)
group by c.category_name
order by book_count desc, c.category_name asc nulls last
limit 5
"""

LONGEST_BORROWED_BOOKS_SQL = """
with d as (select distinct on (loan_id) * from loans where loan_end is not null),
s as (
  select book_id, sum((epoch_us(loan_end) - epoch_us(loan_start))::hugeint) as s, count(*)::hugeint as n
  from d group by book_id
),
m as (
  select book_id,
    (((2 * s + n) - ((((2 * s + n) % (2 * n)) + 2 * n) % (2 * n))) // (2 * n))::bigint as avg_duration_us
  from s
),
t as (select * from m order by avg_duration_us desc, book_id asc limit 10)
select b.title, b.author, t.avg_duration_us from t left join books b using (book_id)
"""

HOLD_WAIT_STATS_SQL = """
with w as (select epoch_us(queue_end) - epoch_us(queue_start) as w from queues where queue_end is not null),
s as (select sum(w::hugeint) as s, count(*)::hugeint as n, min(w) as mn, max(w) as mx from w)
select
  case when n > 0 then (((2 * s + n) - ((((2 * s + n) % (2 * n)) + 2 * n) % (2 * n))) // (2 * n))::bigint end
    as avg_wait_us,
  mn::bigint as min_wait_us, mx::bigint as max_wait_us
from s
"""

HOLD_WAIT_BY_BOOK_SQL = """
with w as (
  select book_id, queue_end is not null as fin, epoch_us(queue_end) - epoch_us(queue_start) as w from queues
),
s as (
  select book_id, count(*) filter (where fin) as n_finished, count(*) filter (where not fin) as n_open,
    sum(w::hugeint) as s, count(w)::hugeint as n, max(w) as mx
  from w group by book_id
)
select book_id, n_finished::bigint as n_finished, n_open::bigint as n_open,
  (((2 * s + n) - ((((2 * s + n) % (2 * n)) + 2 * n) % (2 * n))) // (2 * n))::bigint as avg_wait_us,
  mx::bigint as max_wait_us
from s where n_finished > 0
"""

OVERDUE_LOANS_SQL = """
with d as (
  select distinct on (loan_id) * from loans
  where loan_start <= timestamp '2015-11-25 00:00:00'
    and (loan_end is null or loan_end > timestamp '2015-11-25 00:00:00')
    and loan_due < timestamp '2015-11-25 00:00:00'
)
select d.loan_id, d.user_id, u.email, d.book_id, b.title, d.loan_due,
  (epoch_us(timestamp '2015-11-25 00:00:00') - epoch_us(d.loan_due))::bigint as overdue_us
from d left join users u using (user_id) left join books b using (book_id)
"""

NEVER_BORROWED_BOOKS_SQL = """
select book_id, title, library_id, total_quantity from books
where book_id not in (select book_id from loans where book_id is not null)
"""

DUPLICATE_TITLES_SQL = """
select title, count(*)::bigint as n_books, count(distinct library_id)::bigint as n_libraries,
  sum(total_quantity)::bigint as total_copies, count(distinct author)::bigint as authors
from books group by title having count(*) >= 2
"""

BOOK_POPULARITY_SQL = """
with l as (select book_id, count(distinct loan_id) as n from loans group by book_id),
h as (select book_id, count(distinct queue_id) as n from queues group by book_id),
p as (
  select b.book_id, b.title, coalesce(l.n, 0)::bigint as n_loans, coalesce(h.n, 0)::bigint as n_holds
  from books b left join l using (book_id) left join h using (book_id)
)
select *, (rank() over (order by n_loans desc))::bigint as loan_rank from p
"""

BORROWER_ACTIVITY_SQL = """
with d as (select distinct on (loan_id) * from loans where user_id is not null),
l as (
  select user_id, count(*) as n, sum(epoch_us(loan_end) - epoch_us(loan_start)) as us,
    min(loan_start) as first_loan, max(loan_start) as last_loan
  from d group by user_id
),
h as (select user_id, count(distinct queue_id) as n from queues group by user_id),
r as (select user_id, count(distinct request_id) as n from requests group by user_id)
select u.user_id, coalesce(l.n, 0)::bigint as n_loans, coalesce(h.n, 0)::bigint as n_holds,
  coalesce(r.n, 0)::bigint as n_requests, coalesce(l.us, 0)::bigint as borrowed_us,
  l.first_loan, l.last_loan
from users u left join l using (user_id) left join h using (user_id) left join r using (user_id)
"""

BORROWER_COHORTS_SQL = """
with a as (select distinct user_id, strftime(loan_start, '%Y-%m') as month from loans where user_id is not null),
c as (select user_id, min(month) as cohort from a group by user_id),
s as (select cohort, count(*) as cohort_size from c group by cohort)
select c.cohort, a.month, s.cohort_size::bigint as cohort_size, count(*)::bigint as active_users,
  ((substr(a.month, 1, 4)::int * 12 + substr(a.month, 6, 2)::int)
    - (substr(c.cohort, 1, 4)::int * 12 + substr(c.cohort, 6, 2)::int))::int as months_since
from a join c using (user_id) join s using (cohort)
group by c.cohort, a.month, s.cohort_size
"""

BRANCH_STOCK_SUMMARY_SQL = """
with o as (
  select book_id, count(distinct loan_id) as on_loan from loans
  where loan_start <= timestamp '2015-11-25 00:00:00'
    and (loan_end is null or loan_end > timestamp '2015-11-25 00:00:00')
  group by book_id
),
p as (
  select b.library_id, count(*) as n_books, sum(b.total_quantity) as copies, sum(coalesce(o.on_loan, 0)) as on_loan
  from books b left join o using (book_id) group by b.library_id
),
ids as (select library_id from libraries union select library_id from books)
select ids.library_id, l.library_name, coalesce(p.n_books, 0)::bigint as n_books,
  coalesce(p.copies, 0)::bigint as copies, coalesce(p.on_loan, 0)::bigint as on_loan,
  (coalesce(p.copies, 0) - coalesce(p.on_loan, 0))::bigint as available
from ids left join libraries l using (library_id) left join p using (library_id)
"""

MONTHLY_BRANCH_ACTIVITY_SQL = """
with d as (select distinct on (loan_id) * from loans),
lo as (
  select b.library_id, strftime(d.loan_start, '%Y-%m') as month, count(*) as loans,
    count(distinct d.user_id) as borrowers
  from d left join books b using (book_id) group by 1, 2
),
ho as (
  select b.library_id, strftime(q.queue_start, '%Y-%m') as month, count(distinct q.queue_id) as holds
  from queues q left join books b using (book_id) group by 1, 2
),
j as (
  select coalesce(lo.library_id, ho.library_id) as library_id, coalesce(lo.month, ho.month) as month,
    coalesce(lo.loans, 0) as loans, coalesce(lo.borrowers, 0) as borrowers, coalesce(ho.holds, 0) as holds
  from lo full join ho on lo.library_id is not distinct from ho.library_id and lo.month = ho.month
)
select j.library_id, j.month, l.library_name, j.loans::bigint as loans, j.borrowers::bigint as borrowers,
  j.holds::bigint as holds
from j left join libraries l using (library_id)
"""

DAILY_OPEN_LOANS_SQL = """
with d as (select distinct on (loan_id) * from loans),
days as (select unnest(generate_series(date '2015-01-01', date '2015-11-24', interval 1 day))::date as day)
select days.day,
  (select count(*) from d where d.loan_start <= days.day + interval 1 day
     and (d.loan_end is null or d.loan_end > days.day + interval 1 day))::bigint as open_loans,
  (select count(*) from d where d.loan_start::date = days.day)::bigint as new_loans,
  (select count(*) from d where d.loan_end::date = days.day)::bigint as returns
from days
"""

APPROX_TOP_BOOKS_SQL = """
with d as (select distinct on (loan_id) * from loans),
c as (select strftime(loan_start, '%Y-%m') as month, book_id, count(*) as n from d group by 1, 2),
t as (select month, sum(n) as total from c group by month)
select c.month, c.book_id, c.n::bigint as est_loans from c join t using (month) where c.n >= 0.01 * t.total
"""

OVERDUE_BY_BORROWER_SQL = """
with d as (
  select distinct on (loan_id) * from loans
  where loan_start <= timestamp '2015-11-25 00:00:00'
    and (loan_end is null or loan_end > timestamp '2015-11-25 00:00:00')
    and loan_due < timestamp '2015-11-25 00:00:00' and user_id is not null
),
g as (
  select user_id, count(*) as n,
    sum((epoch_us(timestamp '2015-11-25 00:00:00') - epoch_us(loan_due))::hugeint) as us, min(loan_due) as oldest
  from d group by user_id
)
select g.user_id, u.email, g.n::bigint as n_overdue, g.us::bigint as overdue_us, g.oldest as oldest_due
from g left join users u using (user_id)
"""

HOLD_SERVICE_BY_CATEGORY_SQL = """
with s as (select distinct queue_id from loans where queue_id is not null),
h as (
  select q.queue_id, b.category_id, strftime(q.queue_start, '%Y-%m') as month,
    epoch_us(q.queue_end) - epoch_us(q.queue_start) as w, s.queue_id is not null as served
  from queues q left join books b using (book_id) left join s using (queue_id)
),
g as (
  select category_id, month, count(distinct queue_id) as placed,
    count(distinct queue_id) filter (where served) as served,
    sum(w::hugeint) as ws, count(w)::hugeint as wn
  from h group by category_id, month
)
select g.category_id, c.category_name, g.month, g.placed::bigint as holds_placed, g.served::bigint as holds_served,
  (g.served / g.placed)::double as served_share,
  case when wn > 0 then (((2 * ws + wn) - ((((2 * ws + wn) % (2 * wn)) + 2 * wn) % (2 * wn))) // (2 * wn))::bigint end
    as avg_wait_us
from g left join categories c using (category_id)
"""

BRANCH_UTILIZATION_DAILY_SQL = """
with d as (select distinct on (loan_id) * from loans),
days as (select unnest(generate_series(date '2015-01-01', date '2015-11-24', interval 1 day))::date as day),
lb as (select d.*, b.library_id from d join books b using (book_id)),
owned as (select library_id, sum(total_quantity) as copies from books group by library_id),
grid as (select l.library_id, days.day from (select distinct library_id from libraries) l, days)
select g.library_id, g.day, coalesce(o.copies, 0)::bigint as copies,
  (select count(*) from lb where lb.library_id = g.library_id and lb.loan_start <= g.day + interval 1 day
     and (lb.loan_end is null or lb.loan_end > g.day + interval 1 day))::bigint as copies_out,
  case when o.copies > 0 then (select count(*) from lb where lb.library_id = g.library_id
     and lb.loan_start <= g.day + interval 1 day
     and (lb.loan_end is null or lb.loan_end > g.day + interval 1 day)) / o.copies end::double as share_out
from grid g left join owned o using (library_id)
"""

ALSO_BORROWED_BOOKS_SQL = """
with b as (select distinct book_id, user_id from loans where user_id in (select user_id from users where user_id is not null) and book_id is not null),
n as (select book_id, count(*) as n from b group by book_id),
p as (
  select x.book_id, y.book_id as other_book_id, count(*) as shared
  from b x join b y on x.user_id = y.user_id and x.book_id <> y.book_id group by all
),
s as (
  select p.*, p.shared::double / (a.n + o.n - p.shared) as score
  from p join n a on a.book_id = p.book_id join n o on o.book_id = p.other_book_id
)
select book_id, place::int as place, other_book_id, shared, score
from (select *, row_number() over (partition by book_id order by score desc, other_book_id) as place from s) where place <= 10
"""
