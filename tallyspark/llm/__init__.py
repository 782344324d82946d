"""Operators that turn a raw text corpus into training data: filtering,
de-duplication, decontamination, counting and mixing.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
its own parameters. ``queries`` applies them to a folder of tables.
"""
