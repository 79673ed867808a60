"""The daily job's rules as standalone steps, for inspecting the effect of each in isolation.

To debug a value in the report, run its upstream steps and compare their outputs.
"""
