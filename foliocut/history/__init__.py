"""Read, maintain and analyze the metadata history of files and runs."""
