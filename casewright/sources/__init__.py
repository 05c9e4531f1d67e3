"""Readers for the input tables, delimited files, XML case files and report text."""
