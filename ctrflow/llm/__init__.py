"""Preparing text corpora for language-model training: one module per operation.

Every operation takes a DataFrame, keeps all of its rows and names the text and
id columns by argument.  The functions named ``*_of_documents`` (or of pages and
conversations) apply it to the stored tables of a folder.
"""
