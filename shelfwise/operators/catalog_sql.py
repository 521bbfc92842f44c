"""Plain SQL (DuckDB dialect) for catalogue and raw-history preparation.

Default parameters: first 300 books, library seed 7, copy-count seed
20150101, origin 2015-01-01 00:00, as-of 2015-11-25 00:00.
"""

DROP_MISSING_AUTHORS_SQL = """
select * from catalog_feed where author is not null and author not in ('', 'NA')
"""

DEDUPE_TITLES_SQL = """
select src_ord, title, author, category_name, stars, reviews
from (select *, row_number() over (partition by title order by src_ord) as rk from catalog_feed) where rk = 1
"""

FIRST_N_BOOKS_SQL = "select * from catalog_feed order by src_ord limit 300"

EXTRACT_CATEGORIES_SQL = """
select (row_number() over (order by min(src_ord)))::bigint as category_id, category_name
from catalog_feed where category_name is not null group by category_name
"""

ASSIGN_LIBRARY_SQL = """
select src_ord, ((src_ord + 7) % (select count(*) from libraries) + 1)::bigint as library_id from catalog_feed
"""

ENCODE_CATEGORIES_SQL = """
select f.src_ord, f.title, f.author, c.category_id
from catalog_feed f left join categories c on c.category_name = f.category_name
"""

ASSIGN_IDS_SQL = "select src_ord, (row_number() over (order by src_ord))::bigint as book_id from catalog_feed"

REBASE_IDS_SQL = """
select seq, user_id + 1 as user_id, book_id + 1 as book_id, loan_start, loan_end, queue_id + 1 as queue_id
from loan_hours
"""

_ORIGIN_US = "epoch_us(timestamp '2015-01-01 00:00:00')"

HOURS_TO_TIMESTAMP_SQL = f"""
select seq,
  make_timestamp({_ORIGIN_US} + round_even(loan_start * 3600000000.0, 0)::bigint) as loan_start,
  make_timestamp({_ORIGIN_US} + round_even(loan_end * 3600000000.0, 0)::bigint) as loan_end
from loan_hours
"""

CAPPED_LOAN_END_SQL = f"""
with s as (
  select seq, {_ORIGIN_US} + round_even(loan_start * 3600000000.0, 0)::bigint as s_us,
    case when loan_end is not null then greatest(least(loan_end - loan_start, 336.0), 0.0) end as d
  from loan_hours
)
select seq, make_timestamp(s_us) as loan_start,
  make_timestamp(s_us + round_even(d * 3600000000.0, 0)::bigint) as loan_end
from s
"""

NEXT_IDS_SQL = """
select seq, ((select coalesce(max(loan_id), 0) from loans) + row_number() over (order by seq))::bigint as loan_id
from loan_hours
"""

LOAD_CATALOG_SQL = """
with kept as (
  select * from catalog_feed
  where author is not null and author not in ('', 'NA') and category_name is not null
),
firsts as (select * from (select *, row_number() over (partition by title order by src_ord) as rk from kept) where rk = 1),
top as (select * from firsts order by src_ord limit 300),
numbered as (select *, row_number() over (order by src_ord) as book_id from top),
cats as (
  select category_name, row_number() over (order by min(src_ord)) as category_id from numbered group by category_name
)
select n.book_id::bigint as book_id, n.title, n.author, c.category_id::bigint as category_id,
  ((n.book_id + 7) % (select count(*) from libraries) + 1)::bigint as library_id,
  (((n.book_id * 7919 + 20150101) % 8) + 3)::int as total_quantity
from numbered n join cats c using (category_name)
"""

LOAD_HISTORY_SQL = f"""
with s as (
  select seq, user_id, book_id, queue_id,
    {_ORIGIN_US} + round_even(loan_start * 3600000000.0, 0)::bigint as s_us,
    case when loan_end is not null then greatest(least(loan_end - loan_start, 336.0), 0.0) end as d
  from loan_hours
),
c as (
  select seq + 1 as loan_id, book_id + 1 as book_id, user_id + 1 as user_id, queue_id + 1 as queue_id,
    make_timestamp(s_us) as loan_start, make_timestamp(s_us + 1209600000000) as loan_due,
    make_timestamp(s_us + round_even(d * 3600000000.0, 0)::bigint) as loan_end
  from s
)
select loan_id, book_id, user_id, queue_id, loan_start, loan_due,
  case when loan_end <= timestamp '2015-11-25 00:00:00' then loan_end end as loan_end
from c where loan_start <= timestamp '2015-11-25 00:00:00'
"""
