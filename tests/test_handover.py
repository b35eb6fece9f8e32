"""Tests for exports to downstream consumers: WARC files and the URL index."""

from __future__ import annotations

import gzip
import zlib
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pagefold.sinks.tables import get_current_generation, new_generation
from tests.support import query, rows


def local(uri: str) -> Path:
    return Path(unquote(urlsplit(uri).path))


def test_only_completed_rerun_replaces_export(spark, output):
    for _ in range(2):
        with new_generation(spark, output) as completed_generation:
            pass
    with pytest.raises(InterruptedError), new_generation(spark, output):
        raise InterruptedError
    assert get_current_generation(spark, output) == completed_generation
