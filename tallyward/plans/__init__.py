"""The analyses, one package per subject.

In each package, ``queries`` holds the entry points. They take a session and the folder of the input
tables, and those that store something also take an ``output_dir``. The other modules are plain
transformations of DataFrames, and ``sql`` states the same results a second time for the tests.
"""
