"""The per-file helper that tasks call: just enough of ISO 32000-1 to find pages and copy them."""
