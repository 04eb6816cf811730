"""Tests for listing edge cases that the sample extracts do not cover."""

import pytest
from pyspark.errors import PySparkException

from orderbook.plans.listings.documents import document_centres
from orderbook.plans.listings.instalments import billing_terms
from tests.builders import entry, instalment, assign_instalment_ids, order
from tests.compare import rows


def test_duplicate_centre_entry_raises_error(spark, extracts):
    source = extracts(
        billing_docs=[order(1)],
        code_lists=[entry("structure", 10, "NORTH"), entry("structure", 10, "N")],
    )
    with pytest.raises(PySparkException, match="TOO_MANY_ROWS"):
        document_centres(spark, source).collect()


def test_undated_instalment_is_labelled_in_advance_or_undated(spark, extracts):
    source = extracts(
        instalments=assign_instalment_ids(
            [instalment(1, None, 1, start="2024-01-01"), instalment(1, None, 1)]
        )
    )
    assert rows(billing_terms(spark, source)) == [
        (1, "in arrears"),
        (2, "in advance or undated"),
    ]
