"""Apply a user-defined Python parser to pages."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

Parser = Callable[[str], Iterable[str]]


def apply_parser(pages: DataFrame, parser: Parser) -> DataFrame:
    """Run ``parser`` on every page and return ``content``, a ``parsed`` flag and the extracted ``texts``.

    If the parser raises or returns anything but a collection of strings, ``texts`` is null for that page
    and other pages are unaffected. Only the HTML column is sent to Python, in Arrow batches.
    """

    def parse_page(html: str) -> list[bytes] | None:
        try:
            texts = parser(html)
            # Encode here so that an invalid value fails only this page, not the whole batch.
            return None if isinstance(texts, str) else [text.encode() for text in texts]
        except Exception:
            return None

    @arrow_udf("array<string>")
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(html) for html in batch.to_pylist()], pa.list_(pa.string())
        )

    parsed = pages.select("content", parse_batch("html").alias("texts"))
    return parsed.selectExpr("content", "texts IS NOT NULL AS parsed", "texts")
