"""Prepare a text corpus for training: filtering, deduplication, decontamination, mixing and output.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents with a bigint
`doc_id` and a string `text`, and share these conventions:

- Null text is treated as empty. A word is a run of characters other than space, tab and ASCII line breaks.
- A document is identified by its id and text together, so ids may be null or duplicated. Nulls sort first.
- Extra columns are ignored or passed through unchanged, unless overwritten by an output column of the same name.
- Text is never truncated, and empty input produces an empty result with the usual schema.
"""
