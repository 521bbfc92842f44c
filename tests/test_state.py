"""State rebuilds and audits against their plain SQL at sf0.01."""

from __future__ import annotations

import pytest

from shelfwise.operators import state_sql as S
from shelfwise.plans import state as P
from tests.compare import assert_columns, assert_same

LOAN_COLS = ("loan_id bigint, book_id bigint, user_id bigint, queue_id bigint, loan_start timestamp_ntz, "
             "loan_due timestamp_ntz, loan_end timestamp_ntz")
HOLD_COLS = "queue_id bigint, queue_start timestamp_ntz, queue_end timestamp_ntz, user_id bigint, book_id bigint"

CASES = [
    ("open_loans", LOAN_COLS),
    ("open_holds", HOLD_COLS),
    ("loans_as_of", LOAN_COLS),
    ("holds_as_of", HOLD_COLS),
    ("user_standing", "user_id bigint, n_loans bigint, n_holds bigint, can_borrow boolean, can_request boolean"),
    ("book_availability", "book_id bigint, total_quantity int, on_loan bigint, available bigint"),
    ("next_in_line", "book_id bigint, queue_id bigint, user_id bigint"),
    ("classify_requests", "request_id bigint, status string"),
    ("request_outcomes_monthly", "month string, n_requests bigint, n_loaned bigint, n_queued bigint, "
                                 "n_cancelled bigint, cancel_rate double"),
    ("stock_ledger", "book_id bigint, ts timestamp_ntz, on_loan bigint, available bigint"),
    ("peak_concurrent_loans", "book_id bigint, peak_on_loan bigint, first_peak_ts timestamp_ntz, "
                              "total_quantity int, oversold boolean"),
    ("audit_limits", "rule string, entity_id bigint, first_ts timestamp_ntz, peak bigint"),
    ("audit_handoffs", "loan_id bigint, rule string"),
    ("audit_hold_order", "book_id bigint, queue_id bigint"),
    ("reconcile_closeout", "rule string, entity_id bigint"),
    ("hold_outcomes", "queue_id bigint, book_id bigint, outcome string, loan_id bigint"),
    ("with_loan_due", "loan_id bigint, loan_start timestamp_ntz, loan_due timestamp_ntz"),
    ("with_durations", "loan_id bigint, book_id bigint, user_id bigint, duration_us bigint"),
    ("handoff_chains", "loan_id bigint, root_loan_id bigint, depth bigint"),
    ("co_borrow_components", "book_id bigint, component_id bigint, component_size bigint"),
    ("branch_rebalance_candidates", "title string, n_books bigint, idle_branches bigint, idle_copies bigint, "
                                    "waiting_branches bigint, waiting_holds bigint"),
    ("stock_out_periods", "book_id bigint, out_from timestamp_ntz, out_until timestamp_ntz, n_requests bigint"),
]


@pytest.mark.parametrize("name,columns", CASES, ids=[c[0] for c in CASES])
def test_state_matches_sql(spark, root, duck, name, columns):
    df = getattr(P, name)(spark, root)
    assert_columns(df, columns)
    assert_same(df, duck, getattr(S, name.upper() + "_SQL"))
