"""Text preprocessing for language model training. Nothing else in linkshed depends on this package.

* Filtering: ``quality``, ``url_lists``, ``decontamination``.
* Deduplication: ``boilerplate`` (lines), ``simhash`` (documents), ``substrings`` (passages).
* Training data preparation: ``bpe``, ``token_counts``, ``chat``, ``sharding``.
* ``queries`` runs each operator on a directory of tables.

Operators that add columns preserve all input rows and all other columns. Added columns overwrite input columns of the
same name.
"""
