"""Prepare text as training data for language models: scan, filter, deduplicate, mix and pack.

Operators are DataFrame transformations. Document operators require an integer `doc_id` column and
a `text` column. Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with a null or duplicate `doc_id` are accepted, and each is evaluated on its own text.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Operators that report on
  documents ignore them, and operators that return documents pass them through.

Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only requires
rerunning its tasks. The rest of the library does not depend on this package.
"""
