"""Plain SQL (DuckDB dialect) for the whole-table schema checks.

The statements are assembled from the same rule lists as the Spark checks
(required columns, keys, references, limited text columns), one SELECT
per (table, column) joined with UNION ALL.
"""

from shelfwise.operators.catalog_sql import LOAD_HISTORY_SQL


from shelfwise.schema import FOREIGN_KEYS, LIMITED_TEXT, NULLABLE, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS

_SIX = ("libraries", "categories", "books", "users", "queues", "loans")

CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {PRIMARY_KEYS[t]}::bigint as row_key from {t} where {c} is null"
    for t in _SIX
    for c in SCHEMAS[t].fieldNames()
    if (t, c) not in NULLABLE
)

CHECK_PRIMARY_KEYS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, {k}::bigint as row_key from {t} "
    f"where {k} is null or {k} in (select {k} from {t} group by {k} having count(*) > 1)"
    for t, k in ((t, PRIMARY_KEYS[t]) for t in _SIX)
)

CHECK_UNIQUE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {PRIMARY_KEYS[t]}::bigint as row_key, {c} as value from {t} "
    f"where {c} in (select {c} from {t} where {c} is not null group by {c} having count(*) > 1)"
    for t, c in UNIQUE_COLUMNS
)

CHECK_FOREIGN_KEYS_SQL = "\nunion all\n".join(
    f"select '{child}' as table_name, '{col}' as column_name, {PRIMARY_KEYS[child]}::bigint as row_key, "
    f"{col}::bigint as missing_key from {child} "
    f"where {col} is not null and {col} not in (select {key} from {parent} where {key} is not null)"
    for child, col, parent, key in FOREIGN_KEYS
)

CHECK_ROW_RULES_SQL = """
select 'books' as table_name, 'total_quantity_nonnegative' as rule, book_id::bigint as row_key
from books where not (total_quantity >= 0)
union all
select 'loans', 'due_date_after_loan_date', loan_id::bigint from loans where not (loan_due > loan_start)
union all
select 'loans', 'return_date_between_two_dates', loan_id::bigint from loans
where not (loan_end >= loan_start and loan_end <= loan_due)
"""

CHECK_LENGTHS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {PRIMARY_KEYS[t]}::bigint as row_key, "
    f"length(rtrim({c}, ' '))::int as length from {t} where length(rtrim({c}, ' ')) > 256"
    for t, c in LIMITED_TEXT
)

VALIDATE_LIBRARY_SQL = f"""
with v as (
  select table_name, 'not_null' as rule from ({CHECK_NOT_NULL_SQL})
  union all select table_name, 'primary_key' from ({CHECK_PRIMARY_KEYS_SQL})
  union all select table_name, 'unique' from ({CHECK_UNIQUE_SQL})
  union all select table_name, 'foreign_key' from ({CHECK_FOREIGN_KEYS_SQL})
  union all select table_name, 'row_rule' from ({CHECK_ROW_RULES_SQL})
  union all select table_name, 'length' from ({CHECK_LENGTHS_SQL})
)
select table_name, rule, count(*)::bigint as violation_count from v group by table_name, rule
"""

SPLIT_VALID_LOANS_SQL = """
with l as (
  select l.*,
    l.loan_id is null or l.loan_id in (select loan_id from loans group by loan_id having count(*) > 1) as pk_bad,
    l.book_id is null or l.user_id is null or l.loan_start is null or l.loan_due is null as null_bad,
    (l.book_id is not null and l.book_id not in (select book_id from books where book_id is not null))
      or (l.user_id is not null and l.user_id not in (select user_id from users where user_id is not null))
      or (l.queue_id is not null and l.queue_id not in (select queue_id from queues where queue_id is not null))
      as fk_bad,
    coalesce(not (l.loan_due > l.loan_start), false)
      or coalesce(not (l.loan_end >= l.loan_start and l.loan_end <= l.loan_due), false) as rule_bad
  from loans l
)
select loan_id,
  case when pk_bad then 'primary_key' when null_bad then 'not_null' when fk_bad then 'foreign_key'
       when rule_bad then 'row_rule' end is null as valid,
  case when pk_bad then 'primary_key' when null_bad then 'not_null' when fk_bad then 'foreign_key'
       when rule_bad then 'row_rule' end as reason
from l
"""

BUILD_LIBRARY_DATABASE_SQL = f"""
with v as ({VALIDATE_LIBRARY_SQL}),
per as (select table_name, sum(violation_count) as n from v group by table_name),
c as (
  select 'categories' as table_name, count(*) as row_count from categories
  union all select 'libraries', count(*) from libraries
  union all select 'books', count(*) from books
  union all select 'users', count(*) from users
  union all select 'queues', count(*) from queues
  union all select 'loans', count(*) from loans
)
select c.table_name, c.row_count::bigint as row_count, coalesce(per.n, 0)::bigint as violation_count,
  (select coalesce(sum(violation_count), 0) from v) = 0 as written
from c left join per using (table_name)
"""

# ``LOAD_HISTORY_SQL`` and the holds made the same way, numbered after the stored rows.
APPEND_HISTORY_BATCH_SQL = f"""
with l as ({LOAD_HISTORY_SQL}),
h as (
  select seq + 1 as seq, user_id + 1 as user_id, book_id + 1 as book_id,
    (select coalesce(max(queue_id), 0) from queues) + row_number() over (order by seq) as queue_id
  from hold_hours
  where timestamp '2015-01-01' + to_microseconds(round_even(queue_start * 3600000000, 0)::bigint) <= timestamp '2015-11-25'
),
n as (
  select (select coalesce(max(loan_id), 0) from loans) + row_number() over (order by l.loan_id) as loan_id,
    l.book_id, l.user_id, h.queue_id, l.loan_start, l.loan_due, l.loan_end,
    case when l.book_id not in (select book_id from books) then 'missing_book'
         when l.user_id not in (select user_id from users) then 'missing_user'
         when l.queue_id is not null and h.queue_id is null then 'missing_hold' end as reason
  from l left join h on h.seq = l.queue_id
)
select *, (select count(reason) from n) = 0
  and not exists (select 1 from h where book_id not in (select book_id from books) or user_id not in (select user_id from users))
  as accepted
from n
"""

# Every table as distinct rows with the first reason against each, parents first; ``ok_`` holds those that stay.
REPAIR_LIBRARY_SQL = """
with f_categories as (
  select *, case when category_id is null or category_name is null then 'not_null'
                 when length(rtrim(category_name, ' ')) > 256 then 'length' end as r0 from (select distinct * from categories)
), r_categories as (
  select *, coalesce(r0, case when row_number() over (partition by r0, category_name order by category_id) > 1 then 'unique' end) as reason from f_categories
), f_libraries as (
  select *, case when library_id is null or library_name is null then 'not_null'
                 when length(rtrim(library_name, ' ')) > 256 then 'length' end as r0 from (select distinct * from libraries)
), r_libraries as (
  select *, coalesce(r0, case when row_number() over (partition by r0, library_name order by library_id) > 1 then 'unique' end) as reason from f_libraries
), r_books as (
  select *, case
    when book_id is null or title is null or author is null or category_id is null or library_id is null or total_quantity is null then 'not_null'
    when length(rtrim(title, ' ')) > 256 or length(rtrim(author, ' ')) > 256 then 'length'
    when total_quantity < 0 then 'row_rule'
    when category_id not in (select category_id from r_categories where reason is null)
      or library_id not in (select library_id from r_libraries where reason is null) then 'foreign_key' end as reason
  from (select distinct * from books)
), f_users as (
  select *, case when user_id is null or email is null or user_name is null then 'not_null'
                 when length(rtrim(email, ' ')) > 256 or length(rtrim(user_name, ' ')) > 256 then 'length' end as r0 from (select distinct * from users)
), r_users as (
  select *, coalesce(r0, case when row_number() over (partition by r0, email order by user_id) > 1 then 'unique' end) as reason from f_users
), r_queues as (
  select *, case
    when queue_id is null or queue_start is null or user_id is null or book_id is null then 'not_null'
    when user_id not in (select user_id from r_users where reason is null)
      or book_id not in (select book_id from r_books where reason is null) then 'foreign_key' end as reason
  from (select distinct * from queues)
), r_loans as (
  select *, case
    when loan_id is null or book_id is null or user_id is null or loan_start is null or loan_due is null then 'not_null'
    when not (loan_due > loan_start) or not (loan_end >= loan_start and loan_end <= loan_due) then 'row_rule'
    when book_id not in (select book_id from r_books where reason is null)
      or user_id not in (select user_id from r_users where reason is null)
      or (queue_id is not null and queue_id not in (select queue_id from r_queues where reason is null)) then 'foreign_key' end as reason
  from (select distinct * from loans)
)
select 'categories' as table_name, category_id as row_key, reason from r_categories where reason is not null
union all select 'libraries', library_id, reason from r_libraries where reason is not null
union all select 'books', book_id, reason from r_books where reason is not null
union all select 'users', user_id, reason from r_users where reason is not null
union all select 'queues', queue_id, reason from r_queues where reason is not null
union all select 'loans', loan_id, reason from r_loans where reason is not null
"""

_BLANK = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

MERGE_BORROWER_ACCOUNTS_SQL = f"""
with a as (select user_id, lower(regexp_replace(email, '^{_BLANK}|{_BLANK}$', '', 'g')) as address from users),
k as (select user_id, min(user_id) over (partition by address) as kept_user_id from a where address != ''),
l as (select user_id, count(distinct loan_id) as n_loans from loans group by user_id),
q as (select user_id, count(*) as n_holds from queues group by user_id)
select user_id, kept_user_id, coalesce(n_loans, 0) as n_loans, coalesce(n_holds, 0) as n_holds
from k left join l using (user_id) left join q using (user_id) where user_id > kept_user_id
"""
