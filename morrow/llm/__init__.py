"""Turn a corpus of documents into training data for language models.

*Documents* are a DataFrame with an integer ``doc_id`` and a string ``text``. The operators filter,
deduplicate, scrub, score, search, tokenize, pack and shard documents, and build manifests for them.
All operators follow these conventions:

- Null text is treated as empty, except in a manifest. Empty input produces an empty result.
- Every row is a separate document, including duplicate rows and rows with a null id.
- Texts are processed in full. Task memory scales with the longest text, not with corpus size.
- Other columns, whatever their names, are read only on request. Filters pass them through.
"""
