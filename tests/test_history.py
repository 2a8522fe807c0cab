"""Registry versions, merged export by export, and outcomes over small hand-made tables."""

import datetime as dt

from revload.operators.history import company_history, support_load_by_past_industry
from tests.conftest import COMPANY_DDL, money, tickets_df, utc

MADE = utc(2023, 1, 1)


def export(day, *rows):
    return [(c, n, MADE, i, f"crm/companies/export-{day}.csv") for c, n, i in rows]


JANUARY = export("2025-01-10", ("A", "Ann", "Retail"), ("B", "Bob", None), ("A", "Abe", "Retail"))
MARCH = export("2025-03-10", ("A", "Ann", "Retail"), ("B", "Bob", "Media"), ("C", None, None))
APRIL = export("2025-04-10", ("B", "Bob", None), ("C", None, None))


def test_versions_begin_where_values_change(spark):
    frames = [spark.createDataFrame(x, COMPANY_DDL) for x in (JANUARY, MARCH, APRIL)]
    want = [("A", "Ann", "Retail", dt.date(2025, 1, 10), None, True),
            ("B", "Bob", None, dt.date(2025, 1, 10), dt.date(2025, 3, 10), False),
            ("B", "Bob", "Media", dt.date(2025, 3, 10), dt.date(2025, 4, 10), False),
            ("B", "Bob", None, dt.date(2025, 4, 10), None, True),
            ("C", None, None, dt.date(2025, 3, 10), None, True)]
    want.sort(key=lambda r: (r[0], r[3]))
    by_day = lambda df: sorted(map(tuple, df.drop("created_at").collect()), key=lambda r: (r[0], r[3]))
    history = None
    for exports in frames:
        history = company_history(history, exports)
    assert by_day(history) == want
    assert by_day(company_history(None, frames[2].unionByName(frames[0]).unionByName(frames[1]))) == want
    # Exports applied again, and an old one alone, change nothing.
    for again in frames:
        assert by_day(company_history(history, again.unionByName(again))) == want


def test_load_counts_for_the_industry_of_its_time(spark):
    history = company_history(None, spark.createDataFrame(JANUARY + MARCH + APRIL, COMPANY_DDL))
    tickets = tickets_df(spark, [
        ("1", "B", utc(2024, 12, 1), 2, "solved", None), ("2", "B", utc(2025, 3, 9, 23), None, "open", None),
        ("3", "B", utc(2025, 3, 10), 4, "solved", None), ("4", "B", utc(2025, 4, 10), -1, "solved", None),
        ("5", "unknown", utc(2025, 3, 10), 4, "solved", None), ("6", "A", None, 4, "solved", None)])
    got = {(r[0], r[1].month): tuple(r)[2:] for r in support_load_by_past_industry(history, tickets).collect()}
    assert got == {(None, 12): (1, money(3), money(0)), (None, 3): (1, money(1), money(0)),
                   ("Media", 3): (1, money(5), money(5)), (None, 4): (1, money(0), money(0))}
