"""Schemas of the tables that the jobs read and write."""

RECORD_FIELDS = ("debug_level", "logged_at", "download_id", "retrieval_stage", "rest")

# Catalog export fields, in CSV column order. All are strings.
CATALOG_FIELDS = (
    "id",
    "url",
    "owner_id",
    "name",
    "language",
    "created_at",
    "forked_from",
    "deleted",
    "updated_at",
)

LOG_LINES = "line_id bigint, log_file string, line_text string"
LOG_RECORDS = (
    "record_id bigint, debug_level string, logged_at timestamp_ntz, download_id int, "
    "retrieval_stage string, rest string"
)
CATALOG_LINES = "line_id bigint, csv_file string, line_text string"
REPO_CATALOG = ", ".join(f"{field} string" for field in CATALOG_FIELDS)
LOOKUP_REQUESTS = "lookup_id bigint, field_name string, wanted string"
