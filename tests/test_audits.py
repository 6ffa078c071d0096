"""Tests for audits that parse files or run iteratively. The rest are checked against their SQL."""

from foliocut.audits import queries
from tests.support import expected, naive_pdf
from tests.support.expected import assert_rows_equal, min_or_none
from tests.support.odd_dataset import attempt, write_dataset


def test_reconcile_copies(spark, data_dir):
    trim_records = expected.get_latest_by_trimmed_path(data_dir)
    copies = expected.contents(data_dir, "trimmed_copies")
    rows = []
    for path in trim_records.keys() | copies.keys():
        record = trim_records.get(path, {})
        expected_pages = min_or_none(
            record.get("pages_after_trim"), record.get("total_pages")
        )
        actual_pages = naive_pdf.page_count(copies.get(path, b""))
        statuses = {
            "missing": path not in copies,
            "orphan": not record,
            "broken": actual_pages is None,
            "wrong_pages": expected_pages not in (None, actual_pages),
            "ok": True,
        }
        status = next(name for name, applies in statuses.items() if applies)
        rows.append(
            dict(
                copy_path=path,
                status=status,
                expected_pages=expected_pages,
                actual_pages=actual_pages,
            )
        )
    assert_rows_equal(queries.reconcile_copies(spark, data_dir), rows)


def test_lineage_resolves_long_chain_and_detects_long_cycle(spark, tmp_path):
    chain = [
        attempt(f"file:/c{n}", trimmed_path=f"/c{n + 1}", total_pages=900 - n)
        for n in range(300)
    ]
    cycle = [
        attempt(f"file:/r{n}", trimmed_path=f"/r{(n + 1) % 700}") for n in range(700)
    ]
    expected_chain = [
        dict(
            copy_path=f"/c{n}",
            origin_path="/c0",
            depth=n,
            origin_pages=900,
            cyclic=False,
        )
        for n in range(1, 301)
    ]
    expected_cycle = [
        dict(
            copy_path=f"/r{n}",
            origin_path=None,
            depth=None,
            origin_pages=None,
            cyclic=True,
        )
        for n in range(700)
    ]
    data_dir = write_dataset(tmp_path, profile_history=chain + cycle)
    assert_rows_equal(
        queries.copy_lineage(spark, data_dir), expected_chain + expected_cycle
    )
