"""Reports on rejected rows against a plain reading of their dimensions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from table_comparison import data_root
from ledgerflow.jobs import ledger as jobs
from ledgerflow.plans import ledger
from ledgerflow.sources.dimensions import Dimensions
from ledgerflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def rejected(spark, folder):
    return jobs.resolved_day(spark, folder).where("not accepted").collect()


def day_of(text):
    try:
        return dt.date.fromisoformat(text or "")
    except ValueError:
        return None


def test_nearest_version(spark, folder, rejected):
    dims, expected = Dimensions(read_table(spark, folder, "dim_feed_lines")), []
    for check in ledger.CHECKS:
        if not check.dated:
            continue
        versions = defaultdict(list)
        for row in dims.table(check.feed).collect():
            if row.effective_date and row.expiration_date and row.effective_date < row.expiration_date:
                versions[tuple(row[dim] for _, dim in check.keys)].append((row.effective_date, row.expiration_date))
        for row in rejected:
            applied, best = day_of(row.transaction_applied_dt), None
            if row[f"hit_{check.code}"] or not applied:
                continue
            for start, end in versions.get(tuple(row[staged] for staged, _ in check.keys), []):
                off = (start - applied).days if start > applied else (end - applied).days - 1
                best = max(best or (-10 ** 9,), (-abs(off), start, end, off))
            if best:
                expected.append((row.segment_dt, row.line_item_balance_id, row.line_item_bill_id, check.code, applied, *best[1:]))
    found = [tuple(row) for row in jobs.run_reject_nearest_version(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_repair_list(spark, folder, rejected):
    expected = defaultdict(lambda: [0, 0])
    for row in rejected:
        failed = [code for code in ledger.ALL_CODES if code != "20" and not row[f"hit_{code}"]]
        for check in ledger.CHECKS:
            if check.code in failed:
                key = "|".join("<null>" if row[staged] is None else row[staged] for staged, _ in check.keys)
                expected[check.code, key][0] += 1
                expected[check.code, key][1] += len(failed) == 1
    found = jobs.run_dimension_repair_list(spark, folder).collect()
    assert {(r.error_code, r.key_value): [r.rejected_rows, r.released_rows] for r in found if r.error_code != "19"} == expected
    assert len({(r.error_code, r.key_value) for r in found}) == len(found)
    assert sum(r.released_rows for r in found) <= len(rejected)
    currencies = {row.currency_cd for row in Dimensions(read_table(spark, folder, "dim_feed_lines")).table("currency").collect()}
    assert not any(r.key_known for r in found if r.error_code == "21") and currencies
    assert any(r.key_known for r in found)
