"""Reports against their plain SQL at sf0.01."""

from __future__ import annotations

import pytest

from shelfwise.operators import reports_sql as S
from shelfwise.plans import reports as R
from tests.compare import assert_columns, assert_same

CASES = [
    ("count_loans", "n bigint"),
    ("count_holds", "n bigint"),
    ("count_users", "n bigint"),
    ("count_books", "n bigint"),
    ("count_categories", "n bigint"),
    ("count_lending_days", "n bigint"),
    ("count_authors", "n bigint"),
    ("top_categories", "category_name string, loan_count bigint"),
    ("top_authors", "author string, loan_count bigint"),
    ("loan_duration_stats", "avg_days double, min_days int, max_days int"),
    ("loan_length_histogram", "days int, n_loans bigint, share double"),
    ("monthly_top_book", "month string, title string, loan_count bigint"),
    ("monthly_top_category", "month string, category_name string, loan_count bigint"),
    ("largest_categories", "category_name string, book_count bigint"),
    ("longest_borrowed_books", "title string, author string, avg_duration_us bigint"),
    ("hold_wait_stats", "avg_wait_us bigint, min_wait_us bigint, max_wait_us bigint"),
    ("hold_wait_by_book", "book_id bigint, n_finished bigint, n_open bigint, avg_wait_us bigint, max_wait_us bigint"),
    ("overdue_loans", "loan_id bigint, user_id bigint, email string, book_id bigint, title string, "
                      "loan_due timestamp_ntz, overdue_us bigint"),
    ("never_borrowed_books", "book_id bigint, title string, library_id bigint, total_quantity int"),
    ("duplicate_titles", "title string, n_books bigint, n_libraries bigint, total_copies bigint, authors bigint"),
    ("book_popularity", "book_id bigint, title string, n_loans bigint, n_holds bigint, loan_rank bigint"),
    ("borrower_activity", "user_id bigint, n_loans bigint, n_holds bigint, n_requests bigint, borrowed_us bigint, "
                          "first_loan timestamp_ntz, last_loan timestamp_ntz"),
    ("borrower_cohorts", "cohort string, month string, cohort_size bigint, active_users bigint, months_since int"),
    ("branch_stock_summary", "library_id bigint, library_name string, n_books bigint, copies bigint, "
                             "on_loan bigint, available bigint"),
    ("monthly_branch_activity", "library_id bigint, month string, library_name string, loans bigint, "
                                "borrowers bigint, holds bigint"),
    ("daily_open_loans", "day date, open_loans bigint, new_loans bigint, returns bigint"),
    ("approx_top_books", "month string, book_id bigint, est_loans bigint"),
    ("branch_utilization_daily", "library_id bigint, day date, copies bigint, copies_out bigint, share_out double"),
    ("overdue_by_borrower", "user_id bigint, email string, n_overdue bigint, overdue_us bigint, "
                            "oldest_due timestamp_ntz"),
    ("hold_service_by_category", "category_id bigint, category_name string, month string, holds_placed bigint, "
                                 "holds_served bigint, served_share double, avg_wait_us bigint"),
    ("also_borrowed_books", "book_id bigint, place int, other_book_id bigint, shared bigint, score double"),
]


@pytest.mark.parametrize("name,columns", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, root, duck, name, columns):
    df = getattr(R, name)(spark, root)
    assert_columns(df, columns)
    assert_same(df, duck, getattr(S, name.upper() + "_SQL"))
