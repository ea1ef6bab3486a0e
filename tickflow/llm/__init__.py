"""Preparing text corpora for language-model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (or web pages with ``page_id``,
``url`` and ``html``) and works on whole texts; see the modules for each one's rules about
nulls, empty texts and repeated rows. ``queries`` applies them to a folder of tables.
"""
