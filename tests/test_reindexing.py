"""Tests for incremental reindexing of late deliveries, which must match a full rebuild."""

from __future__ import annotations

import json

import pytest
from pagefold.plans.reindexing import reindex_late_deliveries
from pagefold.plans.sql import compose_query
from tests.support import query, rows

LATEST_DOCUMENTS_SQL = compose_query(
    """SELECT * FROM fragment_documents
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_from DESC, page_downl_id DESC) = 1"""
)


def test_empty_archive_yields_empty_index(spark, empty_archive):
    assert rows(reindex_late_deliveries(spark, empty_archive)) == []
