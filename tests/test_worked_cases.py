"""Job tests on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.odd_dataset import write_dataset
from tests.rows import DAY, in_order, line, collect_sorted
from tillbook.queries import analytics, history, integrity, profiling

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a dataset built from extract lines and other tables."""

    def run_job(job, *lines, **tables):
        return job(
            spark, write_dataset(tmp_path, sales_extract=in_order(lines), **tables)
        )

    return run_job


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_sales_rows(sales) -> list[tuple]:
    """Build stored sales rows from (customer_id, sale_date, total) tuples."""
    return [
        (sale_id, day, customer_id, None, None, total)
        for sale_id, (customer_id, day, total) in enumerate(sales)
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [(history.customer_history, "country"), (history.product_history, "color")],
)
def test_new_history_period_starts_when_daily_final_state_changes(run, job, column):
    states = [(1, "A"), (2, "A"), (4, "A"), (4, "B"), (4, "A"), (7, "A"), (9, "N/A")]
    periods_df = run(
        job,
        *(
            line(sale_date=str(june_date(day)), **{column: value})
            for day, value in states
        ),
    )
    assert collect_sorted(
        periods_df, "period_no", "valid_from", "valid_to", column
    ) == [
        (1, june_date(1), june_date(4), "A"),
        (2, june_date(4), june_date(7), "B"),
        (3, june_date(7), june_date(9), "A"),
        (4, june_date(9), None, None),
    ]


def test_rerunning_earlier_day_restores_its_values_and_loads_late_rows(run):
    lines = [
        line(sale_date="2025-06-01", country="FR", arrived_at=datetime(2025, 6, 1)),
        line(sale_date="2025-06-02", country="DE", arrived_at=datetime(2025, 6, 2)),
        line(
            sale_date="2025-06-01",
            customer_id=2,
            country="IT",
            arrived_at=datetime(2025, 6, 4),
        ),
        line(sale_date="2025-06-02", customer_id=3, arrived_at=datetime(2025, 6, 4)),
    ]
    runs = [
        (1, 1, 2, "success"),
        (2, 2, 3, "success"),
        (3, 1, 5, "success"),
        (4, 2, 6, "failed"),
    ]
    run_log = [
        (run_id, june_date(day), datetime(2025, 6, run_day), 1, "manual", status)
        for run_id, day, run_day, status in runs
    ]
    replayed_df = run(history.replay_load_runs, *lines, load_runs=run_log)
    assert collect_sorted(
        replayed_df, "customer_id", "country", "last_run_id", "n_runs"
    ) == [
        (1, "FR", 3, 3),
        (2, "IT", 3, 1),
    ]


def test_retention_rate_divides_buyers_by_full_cohort_size(run):
    signups = {
        1: date(2025, 5, 31),
        2: date(2025, 5, 2),
        3: MAY,
        4: MAY,
        5: june_date(9),
        6: None,
    }
    sales = [
        (1, MAY, 5),
        (1, june_date(1), 7),
        (1, june_date(2), None),
        (2, june_date(3), 1),
        (5, MAY, 9),
    ]
    cohorts_df = run(
        analytics.cohort_retention,
        stored_customers=[
            {"customer_id": key, "signup_date": day} for key, day in signups.items()
        ],
        stored_sales=make_sales_rows(sales),
    )
    assert collect_sorted(cohorts_df) == [
        (MAY, 0, 4, 1, 5, 0.25),
        (MAY, 1, 4, 2, 8, 0.5),
    ]


def test_rfm_scores_count_customers_ranked_strictly_lower(run):
    sales = [(1, 1, 50), (2, 2, 10), (2, 3, None), (3, 3, -5), (9, 9, 99)]
    scores_df = run(
        analytics.customer_value_scores,
        stored_customers=[(1,), (2,), (3,), (4,)],
        stored_sales=make_sales_rows(
            (customer_id, june_date(day), total) for customer_id, day, total in sales
        ),
    )
    assert collect_sorted(
        scores_df, "customer_id", "recency_score", "frequency_score", "spend_score"
    ) == [
        (1, 1, 1, 4),
        (2, 2, 4, 2),
        (3, 2, 1, 1),
    ]


def test_revenue_rollup_distinguishes_null_channel_from_subtotals(run):
    report_df = run(
        analytics.channel_revenue_report,
        stored_sales=[(1, DAY, 1, "web", "mail"), (2, DAY, 1), (3, MAY, 2, "web")],
        stored_sale_items=[
            line(quantity=3, discount_applied="0.5"),
            line(item_id=2, sale_id=2, quantity=-1, item_total=-4),
            line(item_id=3, sale_id=9),
        ],
    )
    web_totals = (1, 1, 3, 10, 1.5)
    null_channel_totals = (1, 1, -1, -4, 0)
    grand_totals = (2, 1, 2, 6, 1.5)
    assert collect_sorted(report_df) == [
        (0, None, None, None, *grand_totals),
        (1, JUNE, None, None, *grand_totals),
        (2, JUNE, "web", None, *web_totals),
        (2, JUNE, None, None, *null_channel_totals),
        (3, JUNE, "web", "mail", *web_totals),
        (3, JUNE, None, None, *null_channel_totals),
    ]


def test_minimal_keys_exclude_supersets(run):
    lines = [line(item_id=n, sale_id=n // 2, product_id=n % 2) for n in range(4)]
    assert collect_sorted(run(profiling.minimal_keys, *lines)) == [
        ("item_id", 1, 4, 100),
        ("product_id,sale_id", 2, 4, 100),
    ]


def test_reconciliation_flags_not_loaded_differing_and_withdrawn_lines(run):
    discrepancies_df = run(
        integrity.reconcile_lines_with_source,
        *(
            line(),
            line(item_id=2),
            line(item_id=2, quantity=2, item_total=20),
            line(item_id=3),
        ),
        stored_sales=[(1, DAY, 1), (2, MAY, 1)],
        stored_sale_items=[
            line(),
            line(item_id=2),
            line(item_id=4),
            line(item_id=5, sale_id=2),
        ],
    )
    assert collect_sorted(discrepancies_df) == [
        (2, "differs", 3, "item_total,quantity"),
        (3, "not_loaded", 4, None),
        (4, "withdrawn", None, None),
    ]
