"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one job of
``(spark, folder)`` that applies it to the whole ``documents`` table.

All operators share these rules. A document is a row with a ``doc_id`` and a
``text``; a row without a ``doc_id`` cannot be referred to, takes no part and
is not returned. A null text counts as empty. Other columns are carried
through or ignored, whatever their names.
"""
