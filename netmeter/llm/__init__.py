"""Preparation of text, web and embedding tables for training language models.

Every operator takes a DataFrame and the names of its columns and returns a
DataFrame; :mod:`netmeter.llm.queries` applies them to the tables of a folder.
"""
