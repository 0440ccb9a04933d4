"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a DataFrame function with its own general
interface, and a job that applies it to the tables of a folder.
"""
