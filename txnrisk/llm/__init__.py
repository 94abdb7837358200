"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames; :mod:`txnrisk.llm.jobs`
applies them to stored tables.  Nothing else in the library imports this
package.
"""
