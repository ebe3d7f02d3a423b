"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, any further columns) and
returns a DataFrame. Rows are told apart by ``doc_id`` together with a hash of the text, so exact
repeats of a row share one result and different texts under one id do not mix.
"""
