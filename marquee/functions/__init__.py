"""Column expressions: tolerant parsing, title and genre handling, labels.

See ``marquee.functions.columns``.
"""
