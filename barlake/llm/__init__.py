"""Operators that prepare text and embedding corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-to-run jobs of ``(spark, data_dir)``. Nothing else in barlake imports
this subpackage.
"""
