"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and reads whole tables and whole
texts.  A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``) wherever an operator speaks of words.
"""
