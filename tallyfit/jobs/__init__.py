"""Job entry points that take input paths and an output folder.

A job fails if its output folder already contains a result, unless ``replace`` is set. Each result
is written as a numbered version in the folder (see ``tallyfit.sources.versions``), so a failed
rerun never corrupts the previous version.
"""
