"""Explicit schemas for an archive's tables. Nothing is inferred from the files."""

from __future__ import annotations

# Metadata that the crawler records for each fetch. All values are raw strings, as the crawler wrote them.
METADATA_FIELDS = (
    "content",
    "url",
    "crawl_session",
    "date",
    "active",
    "corpus",
    "type",
    "client_country",
    "client_lang",
    "level",
)

META_COLUMNS = ("record_id", "kind", *METADATA_FIELDS)

TABLE_SCHEMAS = {
    "meta_records": ", ".join(f"{column} string" for column in META_COLUMNS),
    "data_records": "record_id string, kind string, payload binary",
    "fragment_replies": "reply_id bigint, content string, reply string",
    "delivery_lines": "line_id bigint, delivery_no int, line string",
    "warc_files": "file_name string, body binary",
    "page_labels": "label_id bigint, content string, genre string",
    "site_list": "line_no bigint, line string",
    "job_configs": "config_name string, body string",
    "search_topics": "topic_id bigint, phrase string",
    "pages": "page_id bigint, url string, html string",
}
