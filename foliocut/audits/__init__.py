"""Audits that find inconsistencies between source files, copies, notifications and history."""
