"""Check that jobs expressible in SQL return the same rows as their DuckDB reference queries."""

from functools import partial

import pytest

from plinth.plans import attributes, inventory
from tests.support import Tables, assert_rows_equal, read_report_column

COUNTRY_FILTERS = {
    "listed": ("XME", "XAL", "XAL", "XBR", "XOR", "QSO", "xce", "ZZZ"),
    "all": None,
}
REFERENCE_SQL_BY_REPORT = {
    attributes.attribute_summary: attributes.ATTRIBUTE_SUMMARY_SQL,
    attributes.attribute_histograms: attributes.ATTRIBUTE_HISTOGRAMS_SQL,
    partial(
        attributes.apply_style, styles=("Height", "Construction year", "Type", "Roof")
    ): attributes.APPLY_STYLE_SQL,
    attributes.feature_properties: attributes.FEATURE_PROPERTIES_SQL,
    attributes.filter_licence: attributes.FILTER_LICENCE_SQL,
    inventory.read_manifest: inventory.MANIFEST_SQL,
    partial(
        inventory.select_countries, requests=COUNTRY_FILTERS, exclude=("XBR", "ZZY")
    ): inventory.SELECT_COUNTRIES_SQL,
    inventory.source_keys: inventory.SOURCE_KEYS_SQL,
    inventory.storage_report: inventory.STORAGE_REPORT_SQL,
    inventory.pending_partitions: inventory.PENDING_PARTITIONS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_REPORT)
def test_matches_reference_sql_on_sample_tables(spark, samples, job):
    tables = Tables(spark, samples / "sf0.01")
    assert_rows_equal(tables.run(job), tables.sql(REFERENCE_SQL_BY_REPORT[job]))


def test_overwrite_makes_finished_stages_pending(data):
    all_stages_sql = inventory.PENDING_PARTITIONS_SQL.replace(
        "AND o.finished IS NOT TRUE", ""
    )
    actual = data.run(inventory.pending_partitions, overwrite=True)
    assert_rows_equal(
        (row[:3] for row in actual), (row[:3] for row in data.sql(all_stages_sql))
    )


def test_malformed_entries_are_reported(data, tmp_path):
    data.run(inventory.read_manifest, tmp_path)
    invalid_entries = data.sql(
        "SELECT entry_no FROM catalogue WHERE json_valid(entry) IS NOT TRUE"
    )
    assert {entry_no for (entry_no,) in invalid_entries} <= set(
        read_report_column(tmp_path / "malformed", "entry_no")
    )
