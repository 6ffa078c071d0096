"""Schemas and constants for the metadata record that every job writes for each file."""

PROFILE = "profile"
PROFILE_AND_TRIM = "profile_and_trim"
MODES = (PROFILE, PROFILE_AND_TRIM)
DEFAULT_MAX_PAGES = 10

# Column names and types of a record, in order.
RECORD_TYPES = {
    "id": "string",
    "modification_time": "timestamp",
    "path": "string",
    "size_bytes": "bigint",
    "total_pages": "int",
    "trimmed": "boolean",
    "trimmed_path": "string",
    "pages_after_trim": "int",
    "error": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)
# A job's metadata table uses the same timestamp column name as Spark's file listing.
TABLE_SCHEMA = RECORD_SCHEMA.replace("modification_time", "modificationTime")

# The history table holds records from many jobs. ATTEMPT_ORDER sorts its rows from oldest to
# newest, and rows with equal values in those columns are duplicates of the same attempt.
HISTORY_SCHEMA = f"{RECORD_SCHEMA}, volume string, job_id bigint, appended_at timestamp"
ATTEMPT_ORDER = ("appended_at", "job_id", "id")

# Messages in the error column that users filter on. All but the first are followed by details.
NOT_A_PDF = "Path is not a PDF file."
NOT_FOUND = "PDF not found: "
READ_FAILED = "Read failed: "
UNREADABLE = "Unreadable PDF: "
UNSUPPORTED = "Unsupported PDF: "
WRITE_FAILED = "Write failed: "
