"""Preparing text for language-model training: filters, deduplication, scans, mixing, packing and token files.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to a folder's ``documents`` table.
"""
