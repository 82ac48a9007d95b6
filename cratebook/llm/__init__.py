"""Prepare text for training language models: filter, deduplicate, score, mix and pack it.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text``, and ``source``
or ``lang`` where documented. They read no other columns, so extra columns may have any name. Null
text is treated as empty, and empty input produces an empty result with the usual schema.
"""
