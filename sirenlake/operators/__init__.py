"""DataFrame-to-DataFrame transformations.

By convention, ``raw`` has the export's 18 string columns, and ``clean`` has rows of the clean
table, either read from storage or derived with :func:`sirenlake.operators.cleaning.clean`.
"""
