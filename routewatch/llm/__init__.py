"""Operators that turn a crawled text corpus into training data.

Each module holds one operator as functions on DataFrames with named columns, and the
registered job that applies it to the tables of a data folder.
"""
