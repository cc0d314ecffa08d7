"""Turn a crawl into training data for language models: extract, filter, deduplicate, pack and store it.

Documents are rows with an integer ``doc_id`` and a ``text`` column; pages have ``page_id``, ``url``
and ``html`` columns. Operators that return their input rows preserve all additional columns,
replacing only those whose names match the operator's documented output columns.
"""
