"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or web pages;
``earshot.llm.jobs`` applies them to a folder of tables. Nothing outside this
package imports it.
"""
