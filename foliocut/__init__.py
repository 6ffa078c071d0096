"""Profile, trim and audit large collections of PDF files on Apache Spark."""

from foliocut.functions.files import pdf_profile_function
from foliocut.functions.paths import flat_destination, tree_destination
from foliocut.operators.listed import once_per_file
from foliocut.operators.process import process, profile, trim
from foliocut.records import PROFILE, PROFILE_AND_TRIM
from foliocut.sources.folders import list_folder
from foliocut.sources.store import FileStore
from foliocut.streaming.fleet import Fleet
from foliocut.streaming.ingest import Ingest
from foliocut.streaming.job import IngestJob
from foliocut.streaming.profiles import NoticeIngest

__all__ = [
    "PROFILE",
    "PROFILE_AND_TRIM",
    "FileStore",
    "Fleet",
    "Ingest",
    "IngestJob",
    "NoticeIngest",
    "flat_destination",
    "list_folder",
    "once_per_file",
    "pdf_profile_function",
    "process",
    "profile",
    "tree_destination",
    "trim",
]
